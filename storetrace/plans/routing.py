"""Routing jobs: clean the input sheets, route IDs, keep the route cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storetrace.operators import requests, routing
from storetrace.plans.common import (CACHED_ROUTES_CTE, CLEAN_IDS_CTE, ROUTES_CTE, cached_routes,
                                     clean_input_ids)
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.ids import read_ids as load_ids
from storetrace.sources.tables import read_table


def read_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ID sheet as stored: input_row and bundle_id untouched."""
    return load_ids(spark, read_table(spark, tables_dir, "app_ids")).select("input_row", "bundle_id")


def clean_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stripped non-null IDs, case kept."""
    return clean_input_ids(spark, tables_dir)


def route_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store whose rule each clean ID matches."""
    return routing.route_ids(clean_input_ids(spark, tables_dir))


def unmatched_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean IDs that match no store rule."""
    return routing.unmatched_ids(clean_input_ids(spark, tables_dir))


def routing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean IDs per store plus the unmatched count."""
    return routing.routing_summary(clean_input_ids(spark, tables_dir))


def extract_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store pattern's first match inside each raw input value."""
    return routing.extract_id(read_table(spark, tables_dir, "app_ids"))


def route_with_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's routes, classifying only IDs absent from the route cache."""
    return cached_routes(spark, tables_dir)


def current_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached routes of IDs present in this run."""
    return routing.current_routes(clean_input_ids(spark, tables_dir),
                                  read_table(spark, tables_dir, "route_cache"))


def upsert_route_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route cache after this run, written as a new version and read back."""
    cache = read_table(spark, tables_dir, "route_cache")
    updated = routing.upsert_route_cache(cache, cached_routes(spark, tables_dir))
    state = run_dir(spark, "route-cache")
    return sinks.write_version(spark, updated, state)


def route_and_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route this run's IDs with the cache, persist routes by store and the next cache version.

    Returns the routes read back from the store-partitioned table.
    """
    cache = read_table(spark, tables_dir, "route_cache")
    base = run_dir(spark, "route-and-cache")
    routes = sinks.write_routes(spark, cached_routes(spark, tables_dir), f"{base}/routes")
    sinks.write_version(spark, routing.upsert_route_cache(cache, routes), f"{base}/route_cache")
    return routes


def write_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist this run's routes partitioned by store and return them read back."""
    return sinks.write_routes(spark, cached_routes(spark, tables_dir),
                              f"{run_dir(spark, 'routes')}/routes")


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request table (store, bundle_id, kind, url) for the outside fetcher."""
    return requests.build_requests(cached_routes(spark, tables_dir))


# Expected-result SQL (DuckDB): what each routing job returns.

READ_IDS_SQL = "SELECT input_row, bundle_id FROM app_ids"

CLEAN_IDS_SQL = f"WITH {CLEAN_IDS_CTE} SELECT bundle_id FROM clean"

ROUTE_IDS_SQL = f"WITH {ROUTES_CTE} SELECT bundle_id, store FROM routes"

UNMATCHED_IDS_SQL = f"""WITH {ROUTES_CTE}
SELECT bundle_id FROM clean WHERE bundle_id NOT IN (SELECT bundle_id FROM routes)"""

ROUTING_SUMMARY_SQL = f"""WITH {ROUTES_CTE}
SELECT store, count(DISTINCT bundle_id) AS ids FROM routes GROUP BY store
UNION ALL
SELECT 'unmatched', count(*) FROM clean WHERE bundle_id NOT IN (SELECT bundle_id FROM routes)
HAVING count(*) > 0"""

# Each store's pattern, case-sensitive, over the raw values (amazon without its veto).
EXTRACT_ID_SQL = " UNION ALL ".join(
    f"""SELECT input_row, '{store}' AS store,
  CASE WHEN regexp_matches(bundle_id, '{pattern}') THEN regexp_extract(bundle_id, '{pattern}', 0) END
  AS extracted FROM app_ids"""
    for store, pattern in [
        ("microsoft", "^9[a-z0-9]{8,15}$"), ("amazon", "^(/dp/)?[a-z0-9]{10}$"),
        ("apple", "[0-9]{6}"), ("android", "[a-z][0-9_]*[.][a-z]"), ("zeasn", "^[0-9]{8}$"),
        ("roku", "^[0-9]+$"), ("samsung", "^g[0-9]+$"), ("lg", "^[0-9]+$"),
        ("playstation", "/product/[a-z0-9_-]"), ("galaxy", "[a-z][0-9_]*[.][a-z]"),
        ("vizio", "^vizio[.][a-z0-9][a-z0-9.+-]*$")])

ROUTE_WITH_CACHE_SQL = f"WITH {CACHED_ROUTES_CTE} SELECT bundle_id, store FROM run_routes"

CURRENT_ROUTES_SQL = f"WITH {CACHED_ROUTES_CTE} SELECT bundle_id, store FROM cached"

UPSERT_ROUTE_CACHE_SQL = f"""WITH {CACHED_ROUTES_CTE}
SELECT bundle_id, store FROM route_cache UNION SELECT bundle_id, store FROM run_routes"""

# Request URL templates of the fetched stores (stand-in hosts).
BUILD_REQUESTS_SQL = f"""WITH {CACHED_ROUTES_CTE},
templates(store, kind, template) AS (VALUES
  ('android', 'page', 'https://play.apps.example/store/apps/details?id={{id}}'),
  ('amazon', 'page', 'https://shop.example/dp/{{id}}'),
  ('microsoft', 'page', 'https://apps.winstore.example/detail/{{id}}'),
  ('samsung', 'page', 'https://tvapps.example/app/{{id}}'),
  ('zeasn', 'page', 'https://smarttv.example/app/{{id}}'),
  ('galaxy', 'lookup', 'https://galaxy.apps.example/api/detail?appId={{id}}'),
  ('apple', 'lookup', 'https://itunes.lookup.example/lookup?bundleId={{id}}'))
SELECT r.store, r.bundle_id, t.kind, replace(t.template, '{{id}}', r.bundle_id) AS url
FROM run_routes r JOIN templates t ON t.store = r.store"""


__all__ = ["read_ids", "clean_ids", "route_ids", "unmatched_ids", "routing_summary", "extract_id",
           "route_with_cache", "current_routes", "upsert_route_cache", "route_and_cache",
           "write_routes", "build_requests"]
