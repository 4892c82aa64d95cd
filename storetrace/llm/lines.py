"""Removal of lines that many documents share, by probing a sharded minimal perfect hash.

Lines are counted by a 128-bit hash. The hashes of frequent lines are split into
shards, and each shard gets a minimal perfect hash: it sends n hashes to the
places 0 to n - 1 of two compact arrays, a fingerprint and a document count. The
documents are then read once more, and each task looks up its lines in the
arrays. No text is shuffled or joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_digest

from storetrace.llm.batches import SPACES, mix, replace_texts, sorted_groups, text_blocks, utf8
from storetrace.session import run_dir

SHARD_LINES = 1 << 20  # about so many frequent lines in a shard: 12 MB of arrays
PROBED_BYTES = 16 << 20  # text whose lines are looked up together


class PerfectHash:
    """Sends each of n distinct 64-bit keys to its own place from 0 to n - 1.

    Keys that have a bit of the first level to themselves are placed there, the
    others go on to the next, smaller level. A key's place is the number of set
    bits before its own. Other keys get some place or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits, dtype=np.uint32) for bits in levels]
        self.before = np.cumsum([0, *(int(r[-1]) for r in self.ranks)])

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = len(keys) * 3 // 2 + 8
            bit = cls._bit(keys, len(levels), size)
            levels.append(np.bincount(bit, minlength=size) == 1)
            keys = keys[~levels[-1][bit]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            bit = self._bit(keys[left], level, len(bits))
            hit = bits[bit]
            out[left[hit]] = self.before[level] + self.ranks[level][bit[hit]] - 1
            left = left[~hit]
        return out


def _line_hashes(text: bytes) -> list[bytes]:
    """A 16-byte hash of each line as it is compared: trimmed, A-Z lower-cased; empty for a blank line."""
    return [xxh3_128_digest(key) if (key := line.strip(SPACES)) else b"" for line in text.lower().split(b"\n")]


def _texts(block: pa.RecordBatch) -> list[bytes]:
    data, offsets = utf8(block.column("text"))
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents with each line, added up over a block."""
    for block in text_blocks(batches, size=PROBED_BYTES):
        counts: Counter[bytes] = Counter()
        for text in _texts(block):
            counts.update(set(_line_hashes(text)))
        counts.pop(b"", None)
        halves = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(counts.values(), pa.int64())],
                                         ["line", "print", "n"])


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in sorted_groups(batches, ["shard"]):
        for start, stop in zip(bounds[:-1], bounds[1:]):
            rows = table.slice(start, stop - start)
            line, print_, n = (rows.column(c).to_numpy() for c in ("line", "print", "n"))
            keys = _key(line, print_)
            index = PerfectHash.build(keys)
            order = np.argsort(index.places(keys))
            yield pa.RecordBatch.from_arrays(
                [rows.column("shard").slice(0, 1).combine_chunks(),
                 pa.array([[len(bits) for bits in index.levels]], pa.list_(pa.int64())),
                 pa.array([[np.packbits(bits).tobytes() for bits in index.levels]], pa.list_(pa.binary())),
                 pa.array([print_[order].tobytes()], pa.binary()),
                 pa.array([np.minimum(n[order], 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())],
                ["shard", "sizes", "levels", "prints", "counts"])


def _key(line: np.ndarray, print_: np.ndarray) -> np.ndarray:
    return line.view(np.uint64) ^ mix(print_.view(np.uint64))


@lru_cache(maxsize=4)
def _shard(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    """A shard's arrays from the shared folder; a worker keeps the last few."""
    files, path = fs.FileSystem.from_uri(f"{folder}/shard={shard}")
    names = [f.path for f in files.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
    row = pq.read_table(names[0], filesystem=files, partitioning=None).to_pylist()[0]
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for n, b in zip(row["sizes"], row["levels"])]
    return PerfectHash(levels), np.frombuffer(row["prints"], np.int64), np.frombuffer(row["counts"], np.uint32)


def _document_counts(halves: np.ndarray, folder: str, shards: int) -> np.ndarray:
    """In how many documents each line stands, 0 for lines that are not in the index."""
    line, print_ = halves[:, 0], halves[:, 1]
    counts = np.zeros(len(line), np.int64)
    shard = (line.view(np.uint64) % np.uint64(shards)).astype(np.int64)
    for s in np.unique(shard):
        own = np.flatnonzero(shard == s)
        index, prints, numbers = _shard(folder, int(s))
        places = index.places(_key(line[own], print_[own]))
        known = (places >= 0) & (prints[places] == print_[own])
        counts[own[known]] = numbers[places[known]]
    return counts


def _kept_lines(block: pa.RecordBatch, folder: str, shards: int) -> tuple[list[int], list[int], list[str]]:
    """Number of lines, number of dropped ones and remaining text of each text of the block."""
    texts = _texts(block)
    hashes = [_line_hashes(t) for t in texts]
    halves = np.frombuffer(b"".join([h for own in hashes for h in own]), np.int64).reshape(-1, 2)
    frequent = iter((_document_counts(halves, folder, shards) > 0).tolist() if shards else [False] * len(halves))
    lines, dropped, kept = [], [], []
    for text, own in zip(texts, hashes):
        drop = [h != b"" and next(frequent) for h in own]
        lines.append(len(own))
        dropped.append(sum(drop))
        kept.append((b"\n".join([x for x, d in zip(text.split(b"\n"), drop) if not d]) if dropped[-1] else text).decode())
    return lines, dropped, kept


def index_shared_lines(documents: DataFrame, min_documents: int) -> tuple[str, int]:
    """Write the index of lines in at least ``min_documents`` documents: its folder and number of shards."""
    spark = documents.sparkSession
    base = run_dir(spark, "lines")
    (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_lines, "line long, print long, n long")
     .groupBy("line", "print").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).write.parquet(f"{base}/frequent"))
    frequent = spark.read.parquet(f"{base}/frequent")
    shards = -(-frequent.count() // SHARD_LINES)
    if shards:
        # The same remainder as of the unsigned hash in numpy.
        shard = F.expr(f"cast(pmod(pmod(line, {shards}) + if(line < 0, {2**64 % shards}, 0), {shards}) as int)")
        (frequent.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard")
         .mapInArrow(_index_shards, "shard int, sizes array<long>, levels array<binary>, prints binary, counts binary")
         .write.partitionBy("shard").parquet(f"{base}/index"))
    return f"{base}/index", shards


def drop_shared_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Texts without the lines that stand in at least ``min_documents`` documents.

    ``documents`` needs doc_id (integer) and text; other columns are ignored. Lines are
    compared without white space at their ends and with A-Z lower-cased; blank
    lines always stay. A line counts once for each row, so repeated rows count.

    Returns one row per input row: doc_id, n_lines (before dropping), n_dropped
    and text, the other lines joined by line feeds. A null or empty text is one
    empty line and becomes an empty text, as does one that loses all its lines.
    """
    folder, shards = index_shared_lines(documents, min_documents)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=PROBED_BYTES):
            lines, dropped, kept = _kept_lines(block, folder, shards)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_lines long, n_dropped long, text string")


def without_shared_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """The documents, all columns kept, with the shared lines taken out of their text."""
    folder, shards = index_shared_lines(documents, min_documents)
    return replace_texts(documents, lambda block: _kept_lines(block, folder, shards)[2], size=PROBED_BYTES)


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text for the table documents."""
    kept = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
