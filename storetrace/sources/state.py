"""State tables that runs hand on: versions in one folder, bucketed by ``bundle_id``.

A run reads the newest complete version and writes the next one, so a failed run leaves
the state as it was. A version is stored in buckets by ID, as many as the joins have partitions:
merging new rows into it moves the new rows, not the stored ones.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storetrace.session import exists, list_dirs

KEY = "bundle_id"
_VERSION = re.compile(r"^v(\d{6})-(\d+)$")


def state_versions(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """Number and buckets of each complete version, oldest first."""
    found = [(m, name) for name in list_dirs(spark, folder) if (m := _VERSION.match(name))]
    return [(int(m[1]), int(m[2])) for m, name in found if exists(spark, f"{folder}/{name}/_SUCCESS")]


def _path(folder: str, version: int, buckets: int) -> str:
    return f"{folder}/v{version:06d}-{buckets}"


def read_state(spark: SparkSession, folder: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
    """The newest (or given) version of a state table; None if there is none."""
    found = [v for v in state_versions(spark, folder) if version in (None, v[0])]
    if not found:
        return None
    # Spark takes buckets from its catalog, so the version gets an entry for this session.
    name = f"state_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    path = _path(folder, *found[-1]).replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {found[-1][1]} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def write_state(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write the next version of a state table and return it read back.

    The number of buckets is that of the last version, at first Spark's number of shuffle
    partitions. Rows that come out of a join by ID are in place already; they are not moved again.
    """
    last = state_versions(spark, folder)
    version, buckets = (last[-1][0] + 1, last[-1][1]) if last else (1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", _path(folder, version, buckets))
     .saveAsTable(f"state_{uuid.uuid4().hex}"))
    return read_state(spark, folder, rows.schema, version)
