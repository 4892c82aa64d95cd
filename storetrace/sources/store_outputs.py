"""Reading back the per-store result tables of a run."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.operators.registry import harmonize_urls, union_stores
from storetrace.session import list_dirs


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        rows = spark.read.option("ignoreCorruptFiles", "false").parquet(path)
        rows.agg(F.max(F.xxhash64(*rows.columns))).collect()  # reads every value
    except (PySparkException, Py4JJavaError):
        return False
    return True


def damaged_files(spark: SparkSession, table: str) -> list[str]:
    """Files of a Parquet table that can't be read to the end.

    The table is read once as a whole; only if that fails are its files tried one by one.
    """
    if _readable(spark, table):
        return []
    files = spark.read.option("ignoreCorruptFiles", "true").parquet(table).inputFiles()
    return sorted(f for f in files if not _readable(spark, f))


def scan_store_outputs(spark: SparkSession, folder: str) -> DataFrame | None:
    """Harmonised rows of every store table under ``folder`` (one sub-folder per store).

    Tables that cannot be read, lack ``bundle_id`` or hold no rows are skipped;
    rows are tagged with their folder name as ``source_store``. None when no
    table is usable. Damaged files are passed over, and a warning names them.
    """
    frames = []
    for name in list_dirs(spark, folder):
        if name.startswith(("_", ".")):
            continue
        try:
            df = spark.read.option("ignoreCorruptFiles", "true").parquet(f"{folder}/{name}")
            if "bundle_id" not in df.columns or df.isEmpty():
                continue
            if bad := damaged_files(spark, f"{folder}/{name}"):
                logging.getLogger(__name__).warning("%s: rows of damaged files are missing: %s", name, ", ".join(bad))
        except AnalysisException:
            continue
        frames.append(harmonize_urls(df, name))
    return union_stores(frames) if frames else None
