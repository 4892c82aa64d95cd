"""Shared first steps of the jobs: clean this run's IDs and route them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storetrace.operators import routing
from storetrace.sources.ids import read_ids
from storetrace.sources.tables import read_table


def clean_input_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped non-null IDs of the input sheets."""
    return routing.clean_ids(read_ids(spark, read_table(spark, tables_dir, "app_ids")))


def routed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(bundle_id, store) for every rule each clean ID matches (no cache)."""
    return routing.route_ids(clean_input_ids(spark, tables_dir))


def cached_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's routes, re-using the saved route cache for cached IDs."""
    return routing.route_with_cache(clean_input_ids(spark, tables_dir),
                                    read_table(spark, tables_dir, "route_cache"))


def read_captures(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The captured store responses (optionally one store's)."""
    log = read_table(spark, tables_dir, "fetch_log")
    if store is not None:
        log = log.where(log["store"] == store)
    return log


def routes_to(routes: DataFrame, store: str) -> DataFrame:
    """The IDs routed to one store."""
    return routes.where(routes["store"] == store).select("bundle_id")


# Expected-result SQL fragments (DuckDB dialect) shared by the jobs' SQL statements of
# what they return. They are written from the job descriptions, independently
# of the DataFrame code, and the tests compare both over the same tables.

# Python's str.strip() whitespace as an RE2 character class.
SQL_WS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def sql_strip(expr: str) -> str:
    """SQL that removes leading and trailing whitespace like Python's ``str.strip()``."""
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


# Distinct stripped non-null input IDs, case kept.
CLEAN_IDS_CTE = f"""clean AS (
  SELECT DISTINCT {sql_strip('bundle_id')} AS bundle_id FROM app_ids WHERE bundle_id IS NOT NULL)"""

# Store rules: case-insensitive searches, anchored only where written; amazon
# is vetoed when its ID also ends in ten digits.
ROUTES_CTE = CLEAN_IDS_CTE + r""",
routes AS (
  SELECT bundle_id, 'microsoft' AS store FROM clean WHERE regexp_matches(bundle_id, '(?i)^9[a-z0-9]{8,15}$')
  UNION ALL SELECT bundle_id, 'amazon' FROM clean
    WHERE regexp_matches(bundle_id, '(?i)^(/dp/)?[a-z0-9]{10}$') AND NOT regexp_matches(bundle_id, '[0-9]{10}$')
  UNION ALL SELECT bundle_id, 'apple' FROM clean WHERE regexp_matches(bundle_id, '[0-9]{6}')
  UNION ALL SELECT bundle_id, 'android' FROM clean WHERE regexp_matches(bundle_id, '(?i)[a-z][0-9_]*[.][a-z]')
  UNION ALL SELECT bundle_id, 'zeasn' FROM clean WHERE regexp_matches(bundle_id, '^[0-9]{8}$')
  UNION ALL SELECT bundle_id, 'roku' FROM clean WHERE regexp_matches(bundle_id, '^[0-9]+$')
  UNION ALL SELECT bundle_id, 'samsung' FROM clean WHERE regexp_matches(bundle_id, '(?i)^g[0-9]+$')
  UNION ALL SELECT bundle_id, 'lg' FROM clean WHERE regexp_matches(bundle_id, '^[0-9]+$')
  UNION ALL SELECT bundle_id, 'playstation' FROM clean WHERE regexp_matches(bundle_id, '(?i)/product/[a-z0-9_-]')
  UNION ALL SELECT bundle_id, 'galaxy' FROM clean WHERE regexp_matches(bundle_id, '(?i)[a-z][0-9_]*[.][a-z]')
  UNION ALL SELECT bundle_id, 'vizio' FROM clean WHERE regexp_matches(bundle_id, '(?i)^vizio[.][a-z0-9][a-z0-9.+-]*$'))"""

# This run's routes with the saved cache: cached IDs keep exactly their cached
# stores, the others are classified by the rules.
CACHED_ROUTES_CTE = ROUTES_CTE + """,
cached AS (
  SELECT DISTINCT c.bundle_id, c.store FROM route_cache c
  WHERE EXISTS (SELECT 1 FROM clean WHERE clean.bundle_id = c.bundle_id)),
run_routes AS (
  SELECT bundle_id, store FROM cached
  UNION
  SELECT r.bundle_id, r.store FROM routes r
  WHERE NOT EXISTS (SELECT 1 FROM route_cache c WHERE c.bundle_id = r.bundle_id))"""
