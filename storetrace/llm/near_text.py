"""Near-duplicate documents: word shingles, b-bit MinHash signatures and a Hamming join of them.

Documents with the same shingle set are one class. Each class gets a signature
of 64 values of 16 bits. Two sets of Jaccard similarity s differ in a share of
1 - s of the values, so similar sets lie within a small signature distance. The
signatures are cut into 16 chunks of four values: if two signatures differ in
at most 31 values, some chunk differs in at most one. A key for each chunk and
each value left out of it therefore brings together every pair within that
distance. Signatures in a common key are compared, and groups found so are
compared once more on their full shingle sets, which alone decide the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from storetrace.llm.batches import binary_rows, mix, runs, sorted_groups, text_blocks, utf8, words
from storetrace.llm.components import grouped_components, reach
from storetrace.session import run_dir

VALUES, CHUNK = 64, 4
# A pair at the least similarity of 0.8 differs in 13 of 64 values on average; more
# than 30 differ for fewer than one such pair in a million.
DISTANCE = 30
KEY_BLOCK, SET_BLOCK = 512, 64  # rows of one key, or documents of one group, in a comparison
MARKS = 1 << 18  # most rows, of 64 bits each, in the table that marks wanted documents

_FACTORS = np.random.default_rng(7).integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of the block."""
    found = words(*utf8(block.column("text")), fold_case=True)
    shingles = runs(found.hashes, length)
    for start, stop in zip(found.bounds[:-1], found.bounds[1:]):
        n = stop - start
        if n >= length:
            yield np.unique(shingles[start:stop - length + 1])
        else:
            yield runs(found.hashes[start:stop], n) if n else np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[at:at + (1 << 14), None] * _FACTORS).min(axis=0))
    return (mix(least) >> np.uint64(48)).astype(np.uint16).tobytes()


def _signatures(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, one, two, signatures = [], [], [], []
            for s in shingle_sets(block, length):
                sizes.append(len(s))
                one.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(_signature(s))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "one", "two", "signature"])

    return run


def _chunk_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each chunk and value left out: the hash of the chunk's other values."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        chunks = values.reshape(batch.num_rows, -1, CHUNK).astype(np.uint64)
        keys = []
        for left_out in range(CHUNK):
            kept = [k for k in range(CHUNK) if k != left_out]
            packed = sum(chunks[:, :, k] << np.uint64(16 * i) for i, k in enumerate(kept))
            place = np.arange(chunks.shape[1], dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
            keys.append(mix(packed ^ mix(place + np.uint64(1))))
        flat = np.concatenate(keys, axis=1)
        doc = np.repeat(batch.column("doc").to_numpy(), flat.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(flat.ravel().view(np.int64)), pa.array(doc)], ["key", "doc"])


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The pairs of different components, each once."""
    a, b = (np.concatenate(ends) for ends in zip(*found))
    pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _near_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in sorted_groups(batches, ["key", "i", "j"]):
        known = table.column("component").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(known), VALUES)
        sizes = np.diff(bounds)
        first = bounds[:-1][sizes == 2]
        near = (values[first] != values[first + 1]).sum(axis=1) <= DISTANCE
        found = [(known[first[near] + 1], known[first[near]])]
        for start, stop in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
            own = values[start:stop]
            roots = reach(stop - start, lambda i, others: (own[others] != own[i]).sum(axis=1) <= DISTANCE)
            found.append((known[start:stop], known[start:stop][roots]))
        yield _links(found)


def _similar_sets(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, ["key", "i", "j"]):
            known, found = table.column("component").to_numpy(), []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                sets = binary_rows(table.column("shingles").slice(start, stop - start), np.uint64)
                sizes = np.array([len(s) for s in sets])
                distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
                ends = np.concatenate([[0], np.cumsum(sizes)])

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    own = np.zeros(len(distinct), bool)
                    own[ids[ends[i]:ends[i + 1]]] = True
                    before = np.concatenate([[0], np.cumsum(own[ids])])
                    common = before[ends[others + 1]] - before[ends[others]]
                    return 100 * common >= percent * (sizes[others] + sizes[i] - common)

                found.append((known[start:stop], known[start:stop][reach(stop - start, near)]))
            yield _links(found)

    return run


def _sets(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [s.tobytes() for s in shingle_sets(block, length)]
            yield pa.RecordBatch.from_arrays([block.column("doc"), pa.array(sets, pa.binary())], ["doc", "shingles"])

    return run


def _keys_in_common(classes: DataFrame) -> DataFrame:
    """The documents of each key that several have: key, doc, n, the number of its documents, and head, the first of them.

    Similar signatures share many keys, so keys with the same documents are made one.
    """
    same = Window.partitionBy("key")
    return (classes.select("doc", "signature").mapInArrow(_chunk_keys, "key long, doc long")
            .select("doc", *(f("doc").over(same).alias(name) for name, f in (
                ("n", F.count), ("least", F.min), ("most", F.max), ("bits", F.bit_xor))))
            .where("n > 1").select(F.xxhash64("n", "least", "most", "bits").alias("key"), "doc", "n", F.col("least").alias("head")).distinct())


def _mostly(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc is in ``docs``, and a few others, found where the texts lie.

    A small table marks one bit for each wanted document. Its size is bounded: the more
    documents are wanted, the more others pass, but no wanted one is ever left out.
    """
    row, bit = F.pmod(F.xxhash64("doc"), F.lit(MARKS)), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc) div {MARKS}, 64) as int))")
    marks = docs.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    return (texts.withColumn("row", row).join(F.broadcast(marks), "row")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(*texts.columns))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``shingle_words``-word shingles are similar.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Words are split at white space, A-Z equals a-z. A text with fewer words is one
    shingle; null, empty and blank texts have none and are linked with nothing.
    Two documents are linked if 100 * shared >= percent * united shingles.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links) and kept (doc_id is component_id). Repeated rows
    of one doc_id get equal results; an empty table gives an empty one. Rows without
    a doc_id are linked with nothing and kept, with a null component_id.

    Pairs are never listed: a key or group yields at most one link per row it
    holds. Large ones are compared in blocks that different tasks take, first with
    one block of their own and then only where that has not joined them.
    """
    spark = documents.sparkSession
    base = run_dir(spark, "near-text")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, one long, two long, signature binary"
                     ).write.parquet(f"{base}/signatures")
    signed = spark.read.parquet(f"{base}/signatures")
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "one", "two")
               .agg(F.min("doc_id").alias("doc"), F.min("signature").alias("signature")))
    classes.write.parquet(f"{base}/classes")
    classes = spark.read.parquet(f"{base}/classes")

    _keys_in_common(classes).write.parquet(f"{base}/keys")
    candidates = grouped_components(spark.read.parquet(f"{base}/keys"), KEY_BLOCK,
                                    lambda _: classes.select("doc", "signature"), _near_signatures)
    candidates.select(F.col("component").alias("key"), F.col("node").alias("doc")).write.parquet(f"{base}/candidates")
    candidates = spark.read.parquet(f"{base}/candidates")

    def sets(docs: DataFrame) -> DataFrame:
        return (_mostly(texts.withColumnRenamed("doc_id", "doc"), docs).join(docs.distinct(), "doc")
                .dropDuplicates(["doc"]).mapInArrow(_sets(shingle_words), "doc long, shingles binary"))

    sizes = candidates.groupBy("key").agg(F.count("*").alias("n"))
    members = candidates.join(sizes, "key").withColumn("head", F.col("key"))  # a component is named by its first document
    found = grouped_components(members, SET_BLOCK, sets, _similar_sets(percent)).select(
        F.col("node").alias("doc"), "component")

    classed = classes.join(found, "doc", "left").select(
        "n_shingles", "one", "two", F.coalesce("component", "doc").alias("component_id"))
    return (signed.drop("signature").join(classed, ["n_shingles", "one", "two"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table documents on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
