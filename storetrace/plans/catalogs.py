"""Connected-TV catalog jobs: lookups, misses and the catalog-only registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.functions.text import normalize_numeric_key as numeric_key
from storetrace.operators import lookups, ordering, registry
from storetrace.plans.common import ROUTES_CTE, routed_ids, routes_to, sql_strip
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.catalogs import stacked_catalog
from storetrace.sources.tables import read_table


def _catalogs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, f"{name}_catalog") for name in lookups.LOOKUPS}


def lookup_roku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roku catalog entry for each clean ID routed to roku."""
    return lookups.lookup_roku(routes_to(routed_ids(spark, tables_dir), "roku"),
                               read_table(spark, tables_dir, "roku_catalog"))


def lookup_lg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LG catalog entry for each clean ID routed to lg."""
    return lookups.lookup_lg(routes_to(routed_ids(spark, tables_dir), "lg"),
                             read_table(spark, tables_dir, "lg_catalog"))


def lookup_vizio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vizio catalog entry for each clean ID routed to vizio (app ID first, bundle ID second)."""
    return lookups.lookup_vizio(routes_to(routed_ids(spark, tables_dir), "vizio"),
                                read_table(spark, tables_dir, "vizio_catalog"))


def catalog_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed IDs absent from their store's catalog."""
    return lookups.catalog_misses(routed_ids(spark, tables_dir), _catalogs(spark, tables_dir))


def normalize_numeric_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roku catalog keys with whitespace and a trailing '.0' removed."""
    cat = read_table(spark, tables_dir, "roku_catalog")
    return cat.select("row_ord", numeric_key("appstore_bundle_id").alias("key"))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked roku catalog in priority order, columns as stored."""
    return stacked_catalog(read_table(spark, tables_dir, "roku_catalog"))


def dedupe_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First LG catalog row per appId in catalog order."""
    cat = read_table(spark, tables_dir, "lg_catalog").select(
        "row_ord", "file_rank", "source_file", "appId", "appName", "Developer_URL")
    return ordering.dedupe_ordered(cat, ["appId"], ["file_rank", "row_ord"])


def tv_rows(routes: DataFrame, cats: dict[str, DataFrame]) -> DataFrame:
    """Harmonised rows of the routed IDs that the catalogs (by store) hold."""
    return registry.union_stores(
        registry.harmonize_urls(fn(routes_to(routes, name), cats[name]), name)
        for name, fn in lookups.LOOKUPS.items())


def connected_tv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonised lookup rows of the three TV catalogs, before picking a winner."""
    return tv_rows(routed_ids(spark, tables_dir), _catalogs(spark, tables_dir))


def connected_tv_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developer URL per connected-TV app ID from the three catalogs, greatest URL winning."""
    return ordering.greatest_url(connected_tv_rows(spark, tables_dir))


def greatest_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ID, the harmonised catalog row with the greatest developer URL."""
    return ordering.greatest_url(connected_tv_rows(spark, tables_dir))


def overlay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with a stored non-empty registry URL taking precedence."""
    return registry.overlay_history(connected_tv_rows(spark, tables_dir),
                                    read_table(spark, tables_dir, "registry_history"))


def append_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry history plus catalog-registry rows for IDs it has never seen."""
    return registry.append_new_keys(read_table(spark, tables_dir, "registry_history"),
                                    connected_tv_registry(spark, tables_dir))


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog registry as a new snapshot version and return it read back."""
    return sinks.write_snapshot(spark, connected_tv_registry(spark, tables_dir),
                                run_dir(spark, "registry-snapshot"))


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the LG catalog as CSV with a header and return the file read back as text.

    CSV cannot tell a null from an empty value, so both read back as ''.
    """
    path = f"{run_dir(spark, 'lg-catalog-csv')}/lg_catalog.csv"
    sinks.export_csv(read_table(spark, tables_dir, "lg_catalog"), path)
    back = sinks.read_csv_text(spark, path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                         for c in ("row_ord", "appId", "appName", "Developer_URL")])


# Expected-result SQL (DuckDB): what each catalog job returns.

# A catalog text value as output: null and the 'N/A' marker become ''.
def _na(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 'N/A' THEN '' ELSE {c} END"


ROKU_LOOKUP_CTE = ROUTES_CTE + f""",
roku_hits AS (
  SELECT r.bundle_id, k.* FROM (SELECT DISTINCT bundle_id FROM routes WHERE store = 'roku') r
  JOIN (SELECT *, regexp_replace({sql_strip('appstore_bundle_id')}, '\\.0$', '') AS _key
        FROM roku_catalog) k ON k._key = r.bundle_id
  QUALIFY row_number() OVER (PARTITION BY r.bundle_id ORDER BY k.file_rank, k.row_ord) = 1),
roku_rows AS (
  SELECT bundle_id, {_na('appstore_developer_url')} AS appstore_developer_url,
         {_na('url')} AS store_url, {_na('appName')} AS appName, {_na('source_file')} AS source_file
  FROM roku_hits)"""

LG_LOOKUP_CTE = f""",
lg_hits AS (
  SELECT r.bundle_id, k.* FROM (SELECT DISTINCT bundle_id FROM routes WHERE store = 'lg') r
  JOIN lg_catalog k ON {sql_strip('k.appId')} = r.bundle_id
  QUALIFY row_number() OVER (PARTITION BY r.bundle_id ORDER BY k.file_rank, k.row_ord) = 1),
lg_rows AS (
  SELECT bundle_id, coalesce(Developer_URL, '') AS developer_url, coalesce(Developer_URL, '') AS link,
    coalesce(appName, '') AS appName, coalesce(catName, '') AS catName,
    coalesce(catCode, '') AS catCode, coalesce(dplyDate, '') AS dplyDate,
    coalesce(downCount, '') AS downCount, coalesce(appPath, '') AS appPath, coalesce(age, '') AS age,
    coalesce(sellrUsrName, '') AS sellrUsrName, coalesce(avgSscr, '') AS avgSscr,
    coalesce(sellrUsrNo, '') AS sellrUsrNo, coalesce(preFlag, '') AS preFlag,
    coalesce(source_file, '') AS source_file
  FROM lg_hits)"""

VIZIO_LOOKUP_CTE = """,
vizio_ids AS (SELECT DISTINCT bundle_id FROM routes WHERE store = 'vizio'),
vizio_by_app AS (
  SELECT i.bundle_id, k.* FROM vizio_ids i JOIN vizio_catalog k ON k.data_app_id = i.bundle_id
  QUALIFY row_number() OVER (PARTITION BY i.bundle_id ORDER BY k.file_rank, k.row_ord) = 1),
vizio_by_bundle AS (
  SELECT i.bundle_id, k.* FROM vizio_ids i JOIN vizio_catalog k ON k.data_bundle_id = i.bundle_id
  WHERE i.bundle_id NOT IN (SELECT bundle_id FROM vizio_by_app)
  QUALIFY row_number() OVER (PARTITION BY i.bundle_id ORDER BY k.file_rank, k.row_ord) = 1),
vizio_rows AS (
  SELECT bundle_id, coalesce(data_developer_url, '') AS data_developer_url,
    coalesce(data_developer_url, '') AS link, coalesce(data_app_name, '') AS data_app_name,
    coalesce(source_file, '') AS source_file
  FROM (SELECT * FROM vizio_by_app UNION ALL SELECT * FROM vizio_by_bundle))"""

TV_LOOKUPS_CTE = ROKU_LOOKUP_CTE + LG_LOOKUP_CTE + VIZIO_LOOKUP_CTE + """,
tv_rows AS (
  SELECT bundle_id, appstore_developer_url AS developer_url, 'roku' AS source_store FROM roku_rows
  UNION ALL SELECT bundle_id, developer_url, 'lg' FROM lg_rows
  UNION ALL SELECT bundle_id, data_developer_url, 'vizio' FROM vizio_rows),
tv_registry AS (
  SELECT bundle_id, coalesce(developer_url, '') AS developer_url, source_store FROM tv_rows
  QUALIFY row_number() OVER (PARTITION BY bundle_id
                             ORDER BY coalesce(developer_url, '') DESC, source_store) = 1)"""

LOOKUP_ROKU_SQL = f"WITH {ROKU_LOOKUP_CTE} SELECT * FROM roku_rows"
LOOKUP_LG_SQL = f"WITH {ROUTES_CTE}{LG_LOOKUP_CTE} SELECT * FROM lg_rows"
LOOKUP_VIZIO_SQL = f"WITH {ROUTES_CTE}{VIZIO_LOOKUP_CTE} SELECT * FROM vizio_rows"

CATALOG_MISSES_SQL = f"""WITH {TV_LOOKUPS_CTE},
checks(store, checked_columns, found, catalog_rows) AS (
  SELECT 'roku', ['appstore_bundle_id'], (SELECT list(bundle_id) FROM roku_rows),
         (SELECT count(*) FROM roku_catalog)
  UNION ALL SELECT 'lg', ['appId'], (SELECT list(bundle_id) FROM lg_rows),
         (SELECT count(*) FROM lg_catalog)
  UNION ALL SELECT 'vizio', ['data-app-id', 'data-bundle-id'], (SELECT list(bundle_id) FROM vizio_rows),
         (SELECT count(*) FROM vizio_catalog))
SELECT DISTINCT r.store, r.bundle_id,
  CASE WHEN c.catalog_rows = 0 THEN 'catalog missing' ELSE 'not found in catalog' END AS reason,
  c.checked_columns
FROM routes r JOIN checks c ON c.store = r.store
WHERE NOT list_contains(coalesce(c.found, []), r.bundle_id)"""

NORMALIZE_NUMERIC_KEY_SQL = f"""SELECT row_ord,
  regexp_replace({sql_strip('appstore_bundle_id')}, '\\.0$', '') AS key FROM roku_catalog"""

READ_CATALOG_SQL = "SELECT * FROM roku_catalog"

DEDUPE_ORDERED_SQL = """SELECT row_ord, file_rank, source_file, appId, appName, Developer_URL
FROM lg_catalog WHERE appId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appId ORDER BY file_rank, row_ord) = 1"""

CONNECTED_TV_REGISTRY_SQL = f"WITH {TV_LOOKUPS_CTE} SELECT * FROM tv_registry"

OVERLAY_HISTORY_SQL = f"""WITH {TV_LOOKUPS_CTE}
SELECT t.bundle_id,
  CASE WHEN h.developer_url <> '' THEN h.developer_url ELSE t.developer_url END AS developer_url,
  t.source_store
FROM tv_rows t LEFT JOIN registry_history h ON h.bundle_id = t.bundle_id"""

APPEND_NEW_KEYS_SQL = f"""WITH {TV_LOOKUPS_CTE}
SELECT bundle_id, developer_url, source_store FROM registry_history
UNION ALL
SELECT * FROM tv_registry WHERE bundle_id NOT IN (SELECT bundle_id FROM registry_history)"""

EXPORT_CSV_SQL = """SELECT CAST(row_ord AS VARCHAR) AS row_ord, coalesce(appId, '') AS appId,
  coalesce(appName, '') AS appName, coalesce(Developer_URL, '') AS Developer_URL FROM lg_catalog"""
