"""Near-duplicate vectors: sorted passes over random hashes, then exact counts within each group.

A pass sorts the vectors by a string of random hyperplane signs and compares
each one with its next neighbours in that order. Vectors at a small angle share
long prefixes, so every pass brings some of the close pairs into a window. Pairs
are verified by their cosine and united across passes. Large tables and dense
groups need more passes than others: they go on until as many passes as led to the
last new link have found no further one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.batches import sorted_groups
from storetrace.llm.components import block_pairs, connected_components, reach
from storetrace.session import run_dir

PASSES, WINDOW, SIGNS = 32, 128, 62  # passes are made so many at a time
GROUP_BLOCK = 1024  # vectors of one group in a comparison, and as many others


def _unit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length one as bytes of doubles; those without a direction are left out."""
    for batch in batches:
        ids, rows = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
            v = np.array([np.nan if x is None else x for x in vector or []], np.float64)
            size = np.abs(v).max() if len(v) else 0.0
            if np.isfinite(size) and size > 0:
                v = v / size
                ids.append(vec_id)
                rows.append((v / np.sqrt(v @ v)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "unit"])


def _hyperplanes(turn: int, size: int) -> np.ndarray:
    return np.random.default_rng([turn, size]).standard_normal((size, SIGNS))


def _sign_codes(turns: range):
    """For every pass the signs of a vector against random hyperplanes, first sign highest."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        weights = np.int64(1) << np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            units = batch.column("unit")
            lengths = np.array([len(u) // 8 for u in units.to_pylist()], np.int64)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                part = batch.take(pa.array(rows))
                x = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(len(rows), size)
                for turn in turns:
                    if (turn, size) not in planes:
                        planes[turn, size] = _hyperplanes(turn, int(size))
                    codes = ((x @ planes[turn, size]) > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), turn, np.int32)), pa.array(np.full(len(rows), size, np.int32)),
                         pa.array(codes), part.column("doc"), part.column("unit")],
                        ["turn", "size", "code", "doc", "unit"])

    return run


def _matrix(table: pa.Table, start: int, stop: int) -> np.ndarray:
    rows = table.column("unit").slice(start, stop - start).to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(stop - start, -1)


def _windows(window: int, cosine: float):
    """Link close vectors among each ``window`` rows of the order and as many before them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*tail, batch]).combine_chunks()
            order = table.column("turn").to_numpy() * np.int64(1 << 32) + table.column("size").to_numpy()
            docs, a, b = table.column("doc").to_numpy(), [], []
            cuts = np.flatnonzero(np.diff(order)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(order)]):
                for at in range(start, stop, window):
                    low, end = max(start, at - window), min(at + window, stop)
                    x = _matrix(table, low, end)
                    near = x @ x.T >= cosine
                    np.fill_diagonal(near, False)
                    some = np.flatnonzero(near.any(axis=1))
                    roots = some[reach(len(some), lambda i, others: near[some[i], some[others]])]
                    a.append(docs[low + some])
                    b.append(docs[low + roots])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            tail = table.slice(max(0, table.num_rows - window)).to_batches()

    return run


def _count_links(cosine: float):
    """How many vectors of its group each row is close to, equal ones counted with their number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, ["component", "i", "j"]):
            own, copies, i, j = (table.column(c).to_numpy() for c in ("own", "copies", "i", "j"))
            counts = np.zeros(table.num_rows, np.int64)
            for start, stop in zip(bounds[:-1], bounds[1:]):
                x = _matrix(table, start, stop)
                near = x @ x.T >= cosine
                np.fill_diagonal(near, False)
                if i[start] != j[start]:  # pairs within a block are counted where it is alone
                    near &= own[start:stop, None] != own[start:stop]
                counts[start:stop] = near @ copies[start:stop]
            yield pa.RecordBatch.from_arrays([table.column("doc").combine_chunks(), pa.array(counts)], ["doc", "links"])

    return run


def _linked_groups(distinct: DataFrame, cosine: float, passes: int, window: int, base: str) -> DataFrame:
    """Groups (node, component) of the vectors; the number of passes follows from what they find."""
    spark = distinct.sparkSession
    groups = spark.createDataFrame([], "node long, component long")
    done, wanted = 0, 2 * passes
    while done < wanted:
        ordered = (distinct.mapInArrow(_sign_codes(range(done, done + passes)), "turn int, size int, code long, doc long, unit binary")
                   .repartitionByRange("turn", "size", "code", "doc").sortWithinPartitions("turn", "size", "code", "doc"))
        links = ordered.mapInArrow(_windows(window, cosine), "a long, b long").where("a <> b").distinct()
        for end in ("a", "b"):
            links = links.join(groups.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        links.where("a <> b").distinct().write.parquet(f"{base}/links-{done}")
        links = spark.read.parquet(f"{base}/links-{done}")
        done += passes
        if not links.isEmpty():
            groups = connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
            wanted = 2 * done
    return groups


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, passes: int = PASSES,
                           window: int = WINDOW) -> DataFrame:
    """Groups of vectors with a cosine of at least ``cosine``.

    ``vectors`` needs vec_id (integer) and embedding (array of numbers); other
    columns are ignored. Vectors that are null, empty, all zero, or that hold a
    null or a non-finite component are linked with nothing, as are vectors of
    different length. Cosines are taken in double precision.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable) and kept (vec_id is
    component_id). An empty table gives an empty one. vec_id identifies a row.

    Equal vectors are compared once and counted with their number. The passes
    only yield one link per vector; the links within a group are then counted
    in blocks, without listing pairs.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "near-vectors")
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    given.mapInArrow(_unit_rows, "vec_id long, unit binary").write.parquet(f"{base}/units")
    units = spark.read.parquet(f"{base}/units")
    units.groupBy("unit").agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies")
                              ).write.parquet(f"{base}/distinct")
    distinct = spark.read.parquet(f"{base}/distinct")

    groups = _linked_groups(distinct, cosine, passes, window, base).withColumnRenamed("node", "doc")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    pairs = block_pairs(groups.join(sizes, "component").join(distinct, "doc"), ["component"], GROUP_BLOCK)
    counts = pairs.mapInArrow(_count_links(cosine), "doc long, links long").groupBy("doc").agg(F.sum("links").alias("links"))

    found = (distinct.join(groups, "doc", "left").join(counts, "doc", "left")
             .select("unit", F.coalesce("component", "doc").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = units.join(found, "unit").select("vec_id", "n_links", "component_id")
    alone = given.select("vec_id").join(units.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
