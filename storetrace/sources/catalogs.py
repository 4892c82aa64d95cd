"""Stacking catalog files in priority order."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.session import exists


def row_order(scan: DataFrame, fmt: str) -> Column:
    """A number for each row of a scan that grows with the name of its file and, within a file, from row to row.

    Spark packs files into partitions by size, so its own row numbers do not follow the names.
    """
    files = sorted({path.rsplit("/", 1)[-1] for path in scan.inputFiles()}, key=unquote)
    file_no = F.array_position(F.array(*[F.lit(name) for name in files]), F.col("_metadata.file_name"))
    # With multiLine, one task reads a whole CSV file in order; the lower 33 bits count its rows.
    row = F.col("_metadata.row_index") if fmt == "parquet" else F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return file_no * F.lit(2**33) + row


def read_catalog(spark: SparkSession, paths: Sequence[str], key: str,
                 fmt: str = "csv") -> DataFrame | None:
    """Stack catalog files in the given order, all columns as text.

    Each row gets ``file_rank`` (position of its file in ``paths``),
    ``row_ord`` (row order within the table, increasing within a file) and
    ``source_file``. Missing files and files without ``key`` are skipped;
    None when nothing is left.

    A path may be a folder of files, which count in the order of their names.
    """
    frames = []
    for rank, path in enumerate(paths):
        if not exists(spark, path):
            continue
        if fmt == "csv":
            df = (spark.read.option("header", True).option("inferSchema", False)
                  .option("multiLine", True).option("escape", '"').csv(path))
        else:
            df = spark.read.parquet(path)
        if key not in df.columns:
            continue
        name = path.rstrip("/").rsplit("/", 1)[-1]
        frames.append(df.select(F.lit(rank).alias("file_rank"), row_order(df, fmt).alias("row_ord"),
                                F.lit(name).alias("source_file"), *[F.col(c).cast("string").alias(c) for c in df.columns]))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stacked_catalog(catalog: DataFrame) -> DataFrame:
    """An already stacked catalog table in (file_rank, row_ord) order, columns as stored."""
    return catalog.orderBy("file_rank", "row_ord")
