"""Store enrichment jobs over the captured responses in ``fetch_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.operators import attempts, enrich, extract, lookups, requests
from storetrace.operators.schema import conform_schema as conform
from storetrace.plans.catalogs import TV_LOOKUPS_CTE
from storetrace.plans.common import cached_routes, read_captures, routed_ids
from storetrace.plans.crawl import crawl_status
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.tables import read_table


def resolve_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per captured store request."""
    return attempts.resolve_attempts(read_table(spark, tables_dir, "fetch_log"))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok, failed and pending requests per store and request kind."""
    return attempts.outcome_counts(resolve_attempts(spark, tables_dir))


def retry_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests to hand back to the fetcher."""
    return attempts.retry_requests(
        attempts.resolve_with_fields(read_table(spark, tables_dir, "fetch_log"), fields=()))


def enrich_store(spark: SparkSession, tables_dir: str, store: str,
                 out_dir: str | None = None) -> DataFrame:
    """One fetched store's enrichment run, with its outputs written under ``out_dir``.

    Only the store's own captures are read (the store filter reaches the
    Parquet scan). Its requests are resolved once into ``resolved`` (small
    rows: extracted fields, no page bodies), which feeds both the result
    snapshot ``<store>/v...`` and the failure table ``failures`` (partitioned
    by store). Returns the snapshot read back.
    """
    out_dir = out_dir or run_dir(spark, f"enrich-{store}")
    log = read_captures(spark, tables_dir, store)
    attempts.resolve_with_fields(log, enrich.fields_of(store)).write.mode("overwrite").parquet(f"{out_dir}/resolved")
    resolved = spark.read.parquet(f"{out_dir}/resolved")
    routes = routed_ids(spark, tables_dir).where(F.col("store") == store)
    sinks.write_routes(spark, routes, f"{out_dir}/routes")
    routes = sinks.read_routes(spark, f"{out_dir}/routes", store)
    snapshot = sinks.write_snapshot(spark, enrich.enrich(resolved, routes, store),
                                    f"{out_dir}/{store}")
    sinks.write_failures(spark, enrich.fetch_failures(resolved, routes), f"{out_dir}/failures")
    return snapshot


def _enrich(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    return enrich_store(spark, tables_dir, store)


def enrich_android(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page metadata of IDs routed to android."""
    return _enrich(spark, tables_dir, "android")


def enrich_amazon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page metadata and labelled links of IDs routed to amazon."""
    return _enrich(spark, tables_dir, "amazon")


def enrich_microsoft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page metadata of IDs routed to microsoft."""
    return _enrich(spark, tables_dir, "microsoft")


def enrich_samsung(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page metadata of IDs routed to samsung."""
    return _enrich(spark, tables_dir, "samsung")


def enrich_zeasn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page metadata of IDs routed to zeasn."""
    return _enrich(spark, tables_dir, "zeasn")


def enrich_galaxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller details of IDs routed to galaxy."""
    return _enrich(spark, tables_dir, "galaxy")


def enrich_apple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple lookup fields with the store page's meta values and links."""
    return _enrich(spark, tables_dir, "apple")


def _distinct_fetches(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["fetch_id"])


def extract_store_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three appstore meta values of every captured HTML page."""
    log = read_table(spark, tables_dir, "fetch_log")
    pages = log.where((F.col("kind") == "page") & F.col("body").isNotNull())
    read = extract.with_page_fields(pages.select("fetch_id", "body"), tuple(extract.META_FIELDS))
    return _distinct_fetches(read.select("fetch_id", "page.*"))


def extract_labeled_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developer, support and privacy links of every captured HTML page."""
    log = read_table(spark, tables_dir, "fetch_log")
    pages = log.where((F.col("kind") == "page") & F.col("body").isNotNull())
    read = extract.with_page_fields(pages.select("fetch_id", "body"), tuple(extract.LINK_FIELDS))
    return _distinct_fetches(read.select("fetch_id", "page.*"))


def extract_lookup_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First result of every captured apple lookup with a JSON body, or not-found."""
    log = read_table(spark, tables_dir, "fetch_log")
    looks = log.where((F.col("store") == "apple") & (F.col("kind") == "lookup")
                      & (F.col("status_code") == 200))
    read = looks.select("fetch_id", "body", extract.json_value(F.col("body")).alias("value")).where("value is not null")
    typed = {"trackId": "bigint", "averageUserRating": "double", "userRatingCount": "bigint"}
    out = read.select("fetch_id", extract.lookup_fields(F.col("value"), F.col("body")).alias("f")).select(
        "fetch_id", F.col("f.found").alias("found"),
        *[(F.col(f"f.{c}").try_cast(typed[c]) if c in typed else F.col(f"f.{c}")).alias(c)
          for c in extract.LOOKUP_FIELDS])
    return _distinct_fetches(out)


def extract_seller_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller fields and body validity of every captured galaxy body."""
    log = read_table(spark, tables_dir, "fetch_log")
    read = log.where(F.col("store") == "galaxy").select("fetch_id", "body", extract.json_value(F.col("body")).alias("value"))
    # Only an object has fields, so the text of a JSON string that holds one gives none.
    value = F.when(F.col("body").rlike(r"^\s*\{"), F.col("value"))
    return _distinct_fetches(read.select("fetch_id", extract.seller_is_valid(F.col("value"), F.col("body")).alias("valid"),
                                         extract.seller_fields(value).alias("seller"))).select("fetch_id", "valid", "seller.*")


def build_apple_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-stage apple store page requests, one per found lookup."""
    lookups_only = read_captures(spark, tables_dir, "apple").where(F.col("kind") == "lookup")
    found = attempts.resolve_with_fields(lookups_only, fields=["lookup"]).where(
        (F.col("outcome") == "ok") & F.col("fields.lookup.found"))
    return requests.build_apple_page_requests(
        found.select("bundle_id", F.col("fields.lookup.trackId").alias("trackId")))


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that the outside fetcher must still make, over all stores and stages.

    Store requests of this run's routes, the store pages of found apple apps, and
    channel pages of the sitemaps, without those answered or given up.
    """
    first = requests.build_requests(cached_routes(spark, tables_dir))
    apple = first.where(F.col("store") == "apple").select("bundle_id")
    pages = build_apple_page_requests(spark, tables_dir).join(apple, "bundle_id", "left_semi").select(
        F.lit("apple").alias("store"), "bundle_id", F.lit("page").alias("kind"), "url")
    tried = attempts.resolve_with_fields(read_captures(spark, tables_dir), fields=()).select(
        *attempts.KEYS, "outcome", "next_attempt")
    stores = first.unionByName(pages).distinct().join(tried, attempts.KEYS, "left").where(
        F.coalesce("outcome", F.lit("pending")) == "pending")
    last = read_table(spark, tables_dir, "channel_pages").groupBy("url").agg((F.max("attempt") + 1).alias("next_attempt"))
    channels = crawl_status(spark, tables_dir).where(F.col("outcome") == "pending").join(last, "url", "left").select(
        F.lit("roku").alias("store"), F.lit("").alias("bundle_id"), F.lit("page").alias("kind"), "url", "next_attempt")
    return stores.select(*channels.columns).unionByName(channels).withColumn(
        "next_attempt", F.coalesce("next_attempt", F.lit(1)).cast("int"))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amazon results projected onto a declared column list as non-null text."""
    columns = ["url", "bundle_id", "status_code", "appstore_store_id", "appstore_bundle_id",
               "appstore_developer_url", "developerWebsite", "appSupportUrl", "privacyPolicyUrl",
               "extra_note"]
    return conform(enrich_amazon(spark, tables_dir), columns)


def failure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or missed IDs across all stores, with the reason (not yet written)."""
    routes = routed_ids(spark, tables_dir)
    cats = {name: read_table(spark, tables_dir, f"{name}_catalog") for name in lookups.LOOKUPS}
    misses = lookups.catalog_misses(routes, cats).withColumn("reason", F.lit("not found in catalog"))
    resolved = attempts.resolve_with_fields(read_captures(spark, tables_dir), fields=["lookup"])
    return enrich.store_failures(enrich.fetch_failures(resolved, routes), misses)


def write_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the failure table partitioned by store and return it read back."""
    return sinks.write_failures(spark, failure_rows(spark, tables_dir),
                                f"{run_dir(spark, 'failures')}/failures")


def store_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete failure table of all stores, persisted by store, for review and retry."""
    return write_failures(spark, tables_dir)


def append_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append android results week by week (of the successful fetch) to one growing table.

    The results are staged once in the shared folder so each weekly append
    reads the staged table instead of recomputing the extraction.
    """
    routes = routed_ids(spark, tables_dir)
    rows = enrich.enrich_page_store(
        attempts.resolve_with_fields(read_captures(spark, tables_dir, "android"), enrich.fields_of("android")),
        routes.where(F.col("store") == "android").select("bundle_id"), "android",
        keep=[F.date_trunc("week", "ok_fetched_at").alias("_week")])
    base = run_dir(spark, "android-batches")
    rows.write.mode("overwrite").partitionBy("_week").parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    weeks = [r["_week"] for r in staged.select("_week").distinct().orderBy("_week").collect()]
    target = f"{base}/android"
    for week in weeks:
        sinks.append_batches(spark, staged.where(F.col("_week") == F.lit(week)).drop("_week"),
                             target)
    return spark.read.schema(staged.drop("_week").schema).parquet(target)


# Expected-result SQL (DuckDB): what the enrichment jobs return.

def _is_object(body: str) -> str:
    return f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' END, false)"


def _seller_valid(body: str) -> str:
    return (f"({_is_object(body)} AND coalesce(CASE WHEN json_valid({body}) "
            f"THEN json_type({body}, '$.SellerInfo') <> 'NULL' END, true))")


def _json_text(body: str, path: str) -> str:
    return f"CASE WHEN json_valid({body}) THEN json_extract_string({body}, '{path}') END"


def _found(body: str) -> str:
    return (f"coalesce(CASE WHEN json_valid({body}) THEN json_array_length({body}, '$.results') END,"
            " 0) > 0")


# One row per fetch (re-loaded copies collapsed), the success test per store,
# and one resolved outcome per (store, bundle_id, kind).
RESOLVED_CTE = f"""log AS (SELECT DISTINCT * FROM fetch_log),
tried AS (
  SELECT *, CASE WHEN store = 'apple' THEN 1 ELSE 3 END AS lim,
    coalesce(attempt <= (CASE WHEN store = 'apple' THEN 1 ELSE 3 END) AND error IS NULL AND
      CASE WHEN store = 'galaxy' THEN {_seller_valid('body')}
           WHEN store = 'android' THEN status_code = 200 AND length(body) > 0
           ELSE status_code = 200 END, false) AS ok
  FROM log),
wins AS (
  SELECT * FROM tried WHERE ok
  QUALIFY row_number() OVER (PARTITION BY store, bundle_id, kind ORDER BY attempt, fetch_id) = 1),
lasts AS (
  SELECT store, bundle_id, kind, url AS last_url, error AS last_error FROM tried
  QUALIFY row_number() OVER (PARTITION BY store, bundle_id, kind
                             ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) = 1),
stats AS (
  SELECT store, bundle_id, kind, max(lim) AS lim, max(attempt) AS max_attempt,
         count(DISTINCT attempt) AS attempts
  FROM tried GROUP BY store, bundle_id, kind),
resolved AS (
  SELECT s.store, s.bundle_id, s.kind,
    CASE WHEN w.fetch_id IS NOT NULL THEN 'ok' WHEN s.max_attempt >= s.lim THEN 'failed'
         ELSE 'pending' END AS outcome,
    w.attempt,
    CASE WHEN w.fetch_id IS NOT NULL THEN CAST(w.status_code AS VARCHAR) ELSE 'N/A' END AS status_code,
    w.fetch_id, CAST(s.attempts AS INTEGER) AS attempts, w.url AS ok_url, w.body AS ok_body,
    l.last_url, l.last_error, s.max_attempt
  FROM stats s LEFT JOIN wins w USING (store, bundle_id, kind)
  LEFT JOIN lasts l USING (store, bundle_id, kind))"""

RESOLVE_ATTEMPTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT store, bundle_id, kind, outcome, attempt, status_code, fetch_id, attempts FROM resolved"""

OUTCOME_COUNTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT store, kind, count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'failed') AS failed,
  count(*) FILTER (WHERE outcome = 'pending') AS pending
FROM resolved GROUP BY store, kind"""

RETRY_REQUESTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT store, bundle_id, kind, last_url AS url, CAST(max_attempt + 1 AS INTEGER) AS next_attempt
FROM resolved WHERE outcome = 'pending'"""

EXTRACT_LOOKUP_JSON_SQL = f"""SELECT fetch_id, {_found('body')} AS found,
  TRY_CAST({_json_text('body', '$.results[0].trackId')} AS BIGINT) AS trackId,
  {_json_text('body', '$.results[0].bundleId')} AS bundleId,
  {_json_text('body', '$.results[0].trackName')} AS trackName,
  {_json_text('body', '$.results[0].artistName')} AS artistName,
  TRY_CAST({_json_text('body', '$.results[0].averageUserRating')} AS DOUBLE) AS averageUserRating,
  TRY_CAST({_json_text('body', '$.results[0].userRatingCount')} AS BIGINT) AS userRatingCount,
  {_json_text('body', '$.results[0].sellerUrl')} AS sellerUrl
FROM (SELECT DISTINCT fetch_id, body FROM fetch_log
      WHERE store = 'apple' AND kind = 'lookup' AND status_code = 200 AND json_valid(body))"""


def _seller_field(body: str, key: str) -> str:
    return f"coalesce(CASE WHEN {_is_object(body)} THEN {_json_text(body, '$.SellerInfo.' + key)} END, '')"


EXTRACT_SELLER_JSON_SQL = f"""SELECT fetch_id, {_seller_valid('body')} AS valid,
  {_seller_field('body', 'sellerTradeName')} AS trade_name,
  {_seller_field('body', 'sellerSite')} AS site,
  {_seller_field('body', 'firstSellerAddress')} AS address,
  {_seller_field('body', 'registrationNumber')} AS registration_number
FROM (SELECT DISTINCT fetch_id, body FROM fetch_log WHERE store = 'galaxy')"""

BUILD_APPLE_PAGE_REQUESTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT bundle_id, TRY_CAST({_json_text('ok_body', '$.results[0].trackId')} AS BIGINT) AS track_id,
  'https://apps.catalog.example/app/id' || TRY_CAST({_json_text('ok_body', '$.results[0].trackId')} AS BIGINT) AS url
FROM resolved WHERE store = 'apple' AND kind = 'lookup' AND outcome = 'ok' AND {_found('ok_body')}"""

ENRICH_GALAXY_SQL = f"""WITH {TV_LOOKUPS_CTE}, {RESOLVED_CTE}
SELECT x.bundle_id, {_seller_field('x.ok_body', 'sellerTradeName')} AS trade_name,
  {_seller_field('x.ok_body', 'sellerSite')} AS site,
  {_seller_field('x.ok_body', 'firstSellerAddress')} AS address,
  {_seller_field('x.ok_body', 'registrationNumber')} AS registration_number
FROM resolved x
WHERE x.store = 'galaxy' AND x.kind = 'lookup' AND x.outcome = 'ok'
  AND x.bundle_id IN (SELECT bundle_id FROM routes WHERE store = 'galaxy')"""

# Failed fetches of routed IDs (apple lookups that found nothing too), then the
# IDs each connected-TV catalog misses.
STORE_FAILURES_SQL = f"""WITH {TV_LOOKUPS_CTE}, {RESOLVED_CTE},
fetched AS (
  SELECT x.*, x.store = 'apple' AND x.outcome = 'ok' AND NOT {_found('x.ok_body')} AS not_found
  FROM resolved x
  WHERE x.kind = CASE WHEN x.store IN ('apple', 'galaxy') THEN 'lookup' ELSE 'page' END
    AND x.store IN ('android', 'amazon', 'microsoft', 'samsung', 'zeasn', 'galaxy', 'apple')
    AND EXISTS (SELECT 1 FROM routes r WHERE r.bundle_id = x.bundle_id AND r.store = x.store)),
checks(store, checked_columns, catalog_rows) AS (
  SELECT 'roku', ['appstore_bundle_id'], (SELECT count(*) FROM roku_catalog)
  UNION ALL SELECT 'lg', ['appId'], (SELECT count(*) FROM lg_catalog)
  UNION ALL SELECT 'vizio', ['data-app-id', 'data-bundle-id'], (SELECT count(*) FROM vizio_catalog)),
found AS (
  SELECT bundle_id, 'roku' AS store FROM roku_rows
  UNION ALL SELECT bundle_id, 'lg' FROM lg_rows UNION ALL SELECT bundle_id, 'vizio' FROM vizio_rows)
SELECT store, bundle_id, CASE WHEN not_found THEN ok_url ELSE last_url END AS url,
  'N/A' AS status_code, CASE WHEN not_found THEN 'not found' ELSE last_error END AS error,
  CAST(NULL AS VARCHAR[]) AS checked_columns
FROM fetched WHERE outcome = 'failed' OR not_found
UNION ALL
SELECT DISTINCT r.store, r.bundle_id, '' AS url, '' AS status_code,
  CASE WHEN c.catalog_rows = 0 THEN 'catalog missing' ELSE 'not found in catalog' END AS error,
  c.checked_columns
FROM routes r JOIN checks c ON c.store = r.store
WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.bundle_id = r.bundle_id AND f.store = r.store)"""
