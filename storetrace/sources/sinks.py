"""Sinks: store-partitioned route tables, versioned snapshots, appends, CSV export.

State tables (route cache, registry) are never overwritten in place: each run
writes a new version folder and readers take the newest complete one (a folder
with Spark's ``_SUCCESS`` marker). A job can therefore read version *n* and
write version *n+1* of the same table, and a lost or failed write leaves the
previous version intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storetrace.session import exists, list_dirs

ROUTES_SCHEMA = T.StructType([T.StructField("bundle_id", T.StringType()),
                              T.StructField("store", T.StringType())])

_VERSION = re.compile(r"^v(\d{6})$")


def write_routes(spark: SparkSession, routes: DataFrame, path: str) -> DataFrame:
    """Replace the routes table at ``path``, one partition folder per store; return it read back.

    Rows are gathered by store, and a store with many rows is dealt to several tasks.
    """
    (routes.select("bundle_id", "store").hint("rebalance", "store")
     .write.mode("overwrite").partitionBy("store").parquet(path))
    return read_routes(spark, path)


def read_routes(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Read the routes table; a store that received no ID reads back as zero rows."""
    df = spark.read.schema(ROUTES_SCHEMA).parquet(path)
    return df.where(F.col("store") == store) if store else df


def versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Complete versions of a state table, oldest first."""
    out = []
    for name in list_dirs(spark, state_dir):
        m = _VERSION.match(name)
        if m and exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return out


def latest_version(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame | None:
    """The newest complete version of a state table, or None when there is none."""
    done = versions(spark, state_dir)
    if not done:
        return None
    return spark.read.schema(schema).parquet(f"{state_dir}/v{done[-1]:06d}")


def write_version(spark: SparkSession, df: DataFrame, state_dir: str,
                  version: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the state table and return that version read back.

    With an explicit ``version`` an existing complete copy is kept as it is,
    which makes a replayed streaming batch harmless.
    """
    if version is None:
        done = versions(spark, state_dir)
        version = (done[-1] + 1) if done else 1
    target = f"{state_dir}/v{version:06d}"
    if not exists(spark, f"{target}/_SUCCESS"):
        df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_snapshot(spark: SparkSession, df: DataFrame, state_dir: str) -> DataFrame:
    """Replace a snapshot table by writing a new version; an empty result keeps its schema."""
    return write_version(spark, df, state_dir)


def append_batches(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if absent; earlier batches are kept."""
    df.write.mode("append").parquet(path)


def write_failures(spark: SparkSession, failures: DataFrame, path: str) -> DataFrame:
    """Replace the failure table, partitioned by store; return it read back."""
    schema = failures.schema
    failures.hint("rebalance", "store").write.mode("overwrite").partitionBy("store").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*failures.columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; quotes are doubled so values round-trip."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with the header and every column as text."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", True).option("quote", '"').option("escape", '"').csv(path))
