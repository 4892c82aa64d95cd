"""Declared schemas of the input tables and a reader that never infers types.

IDs are always read as text: a bundle ID such as ``12345678`` must never pass
through a numeric type (``1.2345678E7``) on its way into the engine.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Input sheets of bundle IDs, one row per sheet row.
    "app_ids": _schema(("input_row", L), ("bundle_id", S), ("sheet", S), ("batch_no", I),
                       ("submitted_at", TS)),
    # Routes saved by earlier runs.
    "route_cache": _schema(("bundle_id", S), ("store", S)),
    # Captured store responses, one row per fetch attempt.
    "fetch_log": _schema(("fetch_id", L), ("store", S), ("bundle_id", S), ("kind", S), ("url", S),
                         ("attempt", I), ("status_code", I), ("body", S), ("error", S),
                         ("fetched_at", TS)),
    # Channel catalog, files stacked in priority order.
    "roku_catalog": _schema(("row_ord", L), ("file_rank", I), ("source_file", S),
                            ("appstore_store_id", S), ("appstore_bundle_id", S),
                            ("appstore_developer_url", S), ("url", S), ("status_code", S),
                            ("appName", S)),
    # App listing flattened from the paged listing API.
    "lg_catalog": _schema(("row_ord", L), ("file_rank", I), ("source_file", S), ("appId", S),
                          ("appName", S), ("catName", S), ("catCode", S), ("dplyDate", S),
                          ("downCount", S), ("appPath", S), ("age", S), ("sellrUsrName", S),
                          ("avgSscr", S), ("sellrUsrNo", S), ("preFlag", S),
                          ("Developer_URL", S)),
    # TV app listing parsed from tile pages.
    "vizio_catalog": _schema(("row_ord", L), ("file_rank", I), ("source_file", S),
                             ("data_app_name", S), ("data_app_id", S), ("data_bundle_id", S),
                             ("data_developer_url", S), ("category", S), ("link", S)),
    # Captured sitemap XML documents.
    "sitemap_docs": _schema(("url", S), ("body", S)),
    # Captured channel pages of the sitemaps' URLs, one row per fetch attempt.
    "channel_pages": _schema(("capture_id", L), ("url", S), ("attempt", I), ("status_code", I), ("body", S),
                             ("error", S), ("fetched_at", TS)),
    # Paged listing API captures.
    "lg_pages": _schema(("crawl_id", S), ("page", I), ("status_code", I), ("body", S),
                        ("fetched_at", TS)),
    # TV app listing HTML pages.
    "tile_pages": _schema(("page_id", L), ("html", S)),
    # Captured web search results.
    "search_hits": _schema(("app_name", S), ("query", S), ("query_ord", I), ("hit_rank", I),
                           ("href", S)),
    # The registry written by the previous run.
    "registry_history": _schema(("bundle_id", S), ("developer_url", S), ("source_store", S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, IDs as text).

    A missing table reads as an empty one, so that a store without input does not stop the others. Only the
    ID sheets must be there.
    """
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    except AnalysisException as error:
        if name == "app_ids" or error.getCondition() != "PATH_NOT_FOUND":
            raise
        logging.getLogger(__name__).warning("%s is missing in %s and counts as empty", name, base_dir)
        return spark.createDataFrame([], SCHEMAS[name])
