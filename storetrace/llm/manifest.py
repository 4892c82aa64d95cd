"""A manifest that shows whether documents are unchanged: Merkle trees in append-only logs.

Each source has a tree over its documents, and one more tree stands over the sources.
Every 16 neighbouring nodes have a parent, the hash of their joined hashes. A tree is
built in aligned segments, each by one task, which appends a node to its log as soon
as the node is complete: in postorder. A node's place in such a log follows from the sizes of
the subtrees before it, so a proof is cut out of the log without a search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storetrace.llm.batches import sorted_groups
from storetrace.session import run_dir

FAN = 16
LEVELS = 2  # above the lowest nodes of a segment
SEGMENT = FAN**LEVELS
DIGEST = 64  # characters of a hash

_SEGMENT_SCHEMA = "tree long, place long, levels int, log string, labels array<long>, claims array<string>"
_CHECK_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
_PATH_SCHEMA = "tree long, place long, label long, digest string, roots array<string>, path array<string>"


@lru_cache
def to_arrow(schema: str) -> pa.Schema:
    """Arrow's form of a schema that names long, int, string and arrays of them."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """Hash of a row's fields, each as its number of bytes, a colon and its text; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def height(size: int) -> int:
    """Levels of a segment in a tree with ``size`` nodes as low as its own: all if other segments stand beside it."""
    return next((k for k in range(LEVELS) if FAN**k >= size), LEVELS)


def append_log(nodes: list[str], levels: int) -> str:
    """The nodes and all that stand above them, in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(levels)]
    for k, node in enumerate(nodes, start=1):
        log.append(node)
        for run in open_runs:
            run.append(node)
            if len(run) < FAN and k < len(nodes):
                break
            node = digest("".join(run))
            run.clear()
            log.append(node)
    return "".join(log)


def log_place(level: int, index: int, size: int) -> int:
    """Where the log of a segment with ``size`` lowest nodes holds a node.

    Before it stand its last descendant's predecessors, the complete subtrees over
    these, and one node for each level between.
    """
    last = min((index + 1) * FAN**level, size) - 1
    return last + sum(last // FAN**k for k in range(1, LEVELS)) + level


def siblings(log: str, size: int, levels: int) -> list[list[str]]:
    """For each lowest node of a segment what stands left and right of its ancestors, level by level."""
    paths: list[list[str]] = [[] for _ in range(size)]
    for level in range(levels):
        width = -(-size // FAN**level)
        for first in range(0, width, FAN):
            places = [log_place(level, k, size) * DIGEST for k in range(first, min(first + FAN, width))]
            run = "".join(log[p:p + DIGEST] for p in places)
            for k in range(len(places)):
                sides = [run[:k * DIGEST], run[(k + 1) * DIGEST:]]
                for path in paths[(first + k) * FAN**level:(first + k + 1) * FAN**level]:
                    path += sides
    return paths


def fold(node: str, path: list[str]) -> str:
    """The root that a node leads to with the siblings of its path."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left + node + right)
    return node


def _append(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in sorted_groups(batches, ["tree", "segment"]):
        rows = table.to_pydict()
        for a, b in zip(bounds[:-1], bounds[1:]):
            levels = height(rows["size"][a])
            yield pa.RecordBatch.from_pylist([{
                "tree": rows["tree"][a], "place": rows["segment"][a], "levels": levels, "log": append_log(rows["digest"][a:b], levels),
                "labels": rows["label"][a:b], "claims": rows["claim"][a:b]}], to_arrow(_SEGMENT_SCHEMA))


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """The rows with tree (one number for each value of ``group``), place (from 0 within it) and size (rows of it).

    Tasks sort a range of all rows each; only the row counts of the ranges are added
    up, so a group of any size is dealt to many tasks. ``rows`` are read twice.
    """
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    placed = rows.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("at", 33))
    spans = placed.groupBy(F.col("range").alias("own_range"), F.col(group).alias("own_group")).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    spans = spans.selectExpr("*", "sum(n) over (partition by own_group order by own_range) - n as before",
                             "sum(n) over (partition by own_group) as size", "min(first) over (partition by own_group) as tree")
    return placed.join(spans, (F.col("range") == F.col("own_range")) & F.col(group).eqNullSafe(F.col("own_group"))).withColumn(
        "place", F.col("at") - F.col("first") + F.col("before"))


def build_logs(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Segments over ``nodes`` (tree, place, size, digest, label, claim), segments over their roots, and so on up to the roots."""
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("size")).first()[0] or 0
    logs: list[DataFrame] = []
    while not logs or largest > 1:
        (nodes.select("tree", F.expr(f"place div {SEGMENT}").alias("segment"), "place", "size", "digest", "label", "claim")
         .repartition("tree", "segment").sortWithinPartitions("tree", "segment", "place")
         .mapInArrow(_append, _SEGMENT_SCHEMA).write.parquet(f"{folder}/{len(logs)}"))
        logs.append(spark.read.parquet(f"{folder}/{len(logs)}"))
        largest = -(-largest // SEGMENT)
        sizes = logs[-1].groupBy("tree").agg(F.count("*").alias("size"))
        nodes = logs[-1].join(sizes, "tree").select(
            "tree", "place", "size", F.substring("log", -DIGEST, DIGEST).alias("digest"), F.lit(None).cast("long").alias("label"),
            F.lit(None).cast("string").alias("claim"))
    return logs


def roots(logs: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    return logs[-1].select("tree", F.substring("log", -DIGEST, DIGEST).alias("digest"))


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[str, list[str]]]]]:
    """Each segment with its lowest nodes and their paths to the top."""
    for batch in batches:
        for row in batch.to_pylist():
            log, size = row["log"], len(row["labels"])
            places = [log_place(0, k, size) * DIGEST for k in range(size)]
            yield row, [(log[p:p + DIGEST], own + row["path"]) for p, own in zip(places, siblings(log, size, row["levels"]))]


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _segments(batches):
        first = row["place"] * SEGMENT
        yield pa.RecordBatch.from_pylist([
            {"tree": row["tree"], "place": first + k, "label": row["labels"][k], "digest": node, "roots": row["roots"], "path": path}
            for k, (node, path) in enumerate(nodes)], to_arrow(_PATH_SCHEMA))


def _check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, nodes in _segments(batches):
        subroot, root = row["roots"]
        yield pa.RecordBatch.from_pylist([
            {"doc_id": row["labels"][k], "leaf": leaf, "subroot": subroot, "root": root, "proof_sha256": digest("".join(path)),
             "folded_root": fold(row["claims"][k] or leaf, path)} for k, (leaf, path) in enumerate(nodes)], to_arrow(_CHECK_SCHEMA))


def _descend(logs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Segments of the lowest log with the path of each, given those of the trees' roots."""
    for log in reversed(logs[1:]):
        tops = log.join(tops.select("tree", "place", "roots", "path"), ["tree", "place"]).mapInArrow(_spread, _PATH_SCHEMA)
    return logs[0].join(tops.select("tree", "place", "roots", "path"), ["tree", "place"])


def check_records(records: DataFrame) -> DataFrame:
    """Check copies of records against the manifest of the originals.

    ``records`` has doc_id (integer), source, leaf (hash of the original) and claim (hash
    of the copy; null if it is unchanged). Returns one row per input row: doc_id, leaf, subroot (root of the
    source's tree), root, proof_sha256 (hash of all siblings on the way up),
    folded_root (what the copy leads to with these) and verified (whether that is the
    root). A null source is a source too. Rows with the same doc_id stand by their hash;
    an empty table gives an empty result.
    """
    spark = records.sparkSession
    base = run_dir(spark, "manifest")
    records.select(F.col("doc_id").cast("long").alias("label"), "source", F.col("leaf").alias("digest"), "claim").write.parquet(f"{base}/leaves")
    leaves = numbered(spark.read.parquet(f"{base}/leaves"), "source", ["label", "digest"], f"{base}/sorted")
    logs = build_logs(leaves, f"{base}/sources")
    sources = roots(logs).withColumn("all", F.lit(0))
    sources.write.parquet(f"{base}/subroots")
    # A source's number grows with its name, as the rows are sorted.
    tops = numbered(spark.read.parquet(f"{base}/subroots").withColumnsRenamed({"tree": "label"}), "all", ["label"], f"{base}/sorted-sources")
    top_logs = build_logs(tops.withColumn("claim", F.lit(None).cast("string")), f"{base}/top")

    top = roots(top_logs).select("tree", F.lit(0).cast("long").alias("place"), F.array("digest").alias("roots"), F.array().cast("array<string>").alias("path"))
    _descend(top_logs, top).mapInArrow(_spread, _PATH_SCHEMA).select(
        F.col("label").alias("tree"), F.lit(0).cast("long").alias("place"), F.concat(F.array("digest"), "roots").alias("roots"), "path"
    ).write.parquet(f"{base}/source-paths")
    return _descend(logs, spark.read.parquet(f"{base}/source-paths")).mapInArrow(_check, _CHECK_SCHEMA).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the table documents, checked against copies of which every fifth has lost its capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = record_digest(*fields[:-1], F.translate("text", capitals, capitals.lower()))
    return check_records(spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", record_digest(*fields).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, changed).alias("claim")))
