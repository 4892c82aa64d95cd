"""Name-to-domain matching jobs over the channel catalog and captured search hits."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.functions import text
from storetrace.operators import matching
from storetrace.plans.common import SQL_WS, sql_strip
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "roku_catalog")


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_hits")


def url_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App name from the last path segment of each catalog page URL."""
    return _catalog(spark, tables_dir).select("row_ord", text.url_slug("url").alias("app_name"))


def url_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare host of each distinct search hit URL."""
    hrefs = _hits(spark, tables_dir).where(F.col("href").isNotNull()).select("href").distinct()
    return hrefs.select("href", text.url_domain("href").alias("domain"))


def normalize_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased ASCII-alphanumeric form of each searched app name."""
    names = _hits(spark, tables_dir).select("app_name").distinct()
    return names.select("app_name", text.normalize_name("app_name").alias("normalized"))


def pending_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog app names still lacking a developer URL."""
    return matching.pending_names(_catalog(spark, tables_dir))


def search_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names still to search for a developer URL, over the three catalogs.

    A catalog without a column of page URLs gives no rows; a log line names it.
    """
    parts = []
    for name in ("roku_catalog", "lg_catalog", "vizio_catalog"):
        catalog = read_table(spark, tables_dir, name)
        column = matching.url_column(catalog)
        if column is None:
            logging.getLogger(__name__).warning("%s has no column with page URLs", name)
            continue
        parts.append(matching.waiting_names(catalog, column).select(
            F.lit(name).alias("catalog"), F.lit(column).alias("url_column"), "app_name", "rows"))
    return reduce(DataFrame.unionByName, parts)


def compare_url_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each way to pick a developer URL finds the site that the catalog knows."""
    hits = _hits(spark, tables_dir)
    picks = {"containment": matching.pick_by_containment(hits), "first_allowed": matching.pick_first_allowed(hits),
             "score": scored_picks(hits)}
    return matching.pick_quality(_catalog(spark, tables_dir), picks, hits)


def url_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with and without a developer URL, and names left to search."""
    return matching.url_coverage(_catalog(spark, tables_dir))


def search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search queries to issue for each pending app name."""
    return matching.search_queries(matching.pending_names(_catalog(spark, tables_dir)))


def top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five hits of each search query."""
    return matching.top_hits(_hits(spark, tables_dir))


def drop_blocked_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits without blank URLs or blocked sites."""
    return matching.drop_blocked_hits(_hits(spark, tables_dir))


def candidate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked, de-duplicated and filtered candidate URLs per app name."""
    return matching.candidate_hits(_hits(spark, tables_dir))


def overlap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-overlap, long-word and acronym features per candidate."""
    feats = matching.overlap_features(matching.candidate_hits(_hits(spark, tables_dir)))
    return feats.select("app_name", "href", "shared", "partial", "acronym")


def score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity scores and the weighted total per candidate."""
    return matching.score_candidates(matching.candidate_hits(_hits(spark, tables_dir)))


def accept_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates passing any acceptance threshold."""
    return matching.accept_candidates(score_candidates(spark, tables_dir))


def pick_first_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app name, the first non-encyclopedia hit, or null."""
    return matching.pick_first_allowed(_hits(spark, tables_dir))


def pick_by_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app name, the first hit whose domain contains the name, else the first hit."""
    return matching.pick_by_containment(_hits(spark, tables_dir))


def scored_picks(hits: DataFrame) -> DataFrame:
    """Per app name, the best accepted candidate, else the first allowed hit."""
    accepted = matching.accept_candidates(matching.score_candidates(matching.candidate_hits(hits)))
    names = hits.select("app_name").distinct()
    return matching.pick_by_score(accepted, names.join(matching.pick_first_allowed(hits), "app_name", "left"))


def pick_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app name, the scored pick with the first-allowed fallback."""
    return scored_picks(_hits(spark, tables_dir))


def attach_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row with the URL picked for its app name by containment."""
    picks = matching.pick_by_containment(_hits(spark, tables_dir))
    return matching.attach_urls(_catalog(spark, tables_dir), picks) \
        .select("row_ord", "appName", "picked_url")


def backfill_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog developer URLs with only the null ones filled from the scored picks.

    The filled catalog is written once to the run folder, exported from there
    as CSV with a header (``catalog.csv``) for the people who review it, and
    returned read back.
    """
    filled = matching.backfill_urls(_catalog(spark, tables_dir), scored_picks(_hits(spark, tables_dir)))
    base = run_dir(spark, "backfilled-catalog")
    filled.write.mode("overwrite").parquet(f"{base}/catalog")
    stored = spark.read.parquet(f"{base}/catalog")
    sinks.export_csv(stored, f"{base}/catalog.csv")
    return stored.select("row_ord", "appName",
                         F.col("appstore_developer_url").alias("developer_url"))


# Expected-result SQL (DuckDB): what the matching jobs return.

def _domain(href: str) -> str:
    return f"split_part(regexp_replace({href}, '^https?://(www\\.)?', ''), '/', 1)"


def _norm(text: str) -> str:
    return f"regexp_replace(lower({text}), '[^a-z0-9]', '', 'g')"


def _words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9]+')"


_BLOCKED = ("coalesce(href, '') <> '' AND NOT contains(href, 'encyclo.example.org') "
            "AND NOT contains(href, 'channels.tvstore.example')")

URL_SLUG_SQL = f"""SELECT row_ord,
  coalesce(regexp_extract(regexp_replace({sql_strip('url')}, '/+$', ''), '[^/]*$', 0), '') AS app_name
FROM roku_catalog"""

URL_DOMAIN_SQL = f"""SELECT href, {_domain('href')} AS domain
FROM (SELECT DISTINCT href FROM search_hits WHERE href IS NOT NULL)"""

NORMALIZE_NAME_SQL = f"""SELECT app_name, {_norm('app_name')} AS normalized
FROM (SELECT DISTINCT app_name FROM search_hits)"""

SEARCH_BACKLOG_SQL = f"""WITH names AS (
  SELECT 'roku_catalog' AS catalog, 'url' AS url_column, url AS page FROM roku_catalog WHERE appstore_developer_url IS NULL
  UNION ALL SELECT 'vizio_catalog', 'link', link FROM vizio_catalog),
slugs AS (
  SELECT catalog, url_column,
    coalesce(regexp_extract(regexp_replace({sql_strip('page')}, '/+$', ''), '[^/]*$', 0), '') AS app_name
  FROM names)
SELECT catalog, url_column, app_name, count(*) AS rows FROM slugs WHERE app_name <> '' GROUP BY ALL"""

PENDING_NAMES_CTE = """pending AS (
  SELECT DISTINCT appName AS app_name FROM roku_catalog
  WHERE appstore_developer_url IS NULL AND length(appName) > 0)"""

PENDING_NAMES_SQL = f"WITH {PENDING_NAMES_CTE} SELECT app_name FROM pending"

URL_COVERAGE_SQL = f"""WITH {PENDING_NAMES_CTE}
SELECT count(appstore_developer_url) AS with_url,
  count(*) FILTER (WHERE appstore_developer_url IS NULL) AS without_url,
  (SELECT count(*) FROM pending) AS pending
FROM roku_catalog"""

# Variations in order: the cleaned name, then (for several words) the long
# words and the adjacent pairs; blanks and later repeats dropped.
SEARCH_QUERIES_SQL = f"""WITH {PENDING_NAMES_CTE},
parts AS (
  SELECT app_name,
    {sql_strip(f"regexp_replace(regexp_replace(app_name, '[^a-zA-Z0-9{SQL_WS[1:-1]}]', '', 'g'), '{SQL_WS}+', ' ', 'g')")} AS cleaned,
    {_words('app_name')} AS w
  FROM pending),
variations AS (
  SELECT app_name, list_concat([cleaned], CASE WHEN len(w) > 1 THEN list_concat(
    list_filter(w, lambda x: length(x) > 3), [w[i] || ' ' || w[i + 1] for i in range(1, len(w))])
    ELSE [] END) AS v
  FROM parts),
numbered AS (
  SELECT app_name, unnest(v) AS q, unnest(range(len(v))) AS o FROM variations),
firsts AS (
  SELECT app_name, q, min(o) AS o FROM numbered WHERE length(q) > 0 GROUP BY app_name, q)
SELECT app_name, CAST(row_number() OVER (PARTITION BY app_name ORDER BY o) - 1 AS INTEGER) AS query_ord,
  q || '.com' AS query
FROM firsts"""

TOP_HITS_SQL = """SELECT DISTINCT app_name, query, query_ord, hit_rank, href FROM search_hits
WHERE hit_rank <= 5"""

DROP_BLOCKED_HITS_SQL = f"""SELECT DISTINCT app_name, query, query_ord, hit_rank, href FROM search_hits
WHERE {_BLOCKED}"""

CANDIDATES_CTE = f"""firsts AS (
  SELECT app_name, href, query_ord, hit_rank FROM search_hits
  WHERE hit_rank <= 5 AND href IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_name, href ORDER BY query_ord, hit_rank) = 1),
candidates AS (
  SELECT app_name, href, {_domain('href')} AS domain,
    CAST(row_number() OVER (PARTITION BY app_name ORDER BY query_ord, hit_rank, href) AS INTEGER)
      AS position
  FROM firsts WHERE {_BLOCKED})"""

CANDIDATE_HITS_SQL = f"WITH {CANDIDATES_CTE} SELECT app_name, href, domain, position FROM candidates"

OVERLAP_FEATURES_SQL = f"""WITH {CANDIDATES_CTE},
words AS (
  SELECT app_name, href, domain, {_words('app_name')} AS nw, {_words('domain')} AS dw FROM candidates),
common AS (
  SELECT *, list_filter(list_distinct(nw), lambda x: list_contains(dw, x)) AS c FROM words)
SELECT app_name, href, CAST(len(c) AS INTEGER) AS shared,
  CASE WHEN len(list_filter(c, lambda x: length(x) > 3)) > 0 THEN 0.8::DOUBLE ELSE 0.0::DOUBLE END AS partial,
  CASE WHEN len(nw) >= 2
        AND contains({_norm('domain')}, array_to_string(list_transform(nw, lambda x: left(x, 1)), ''))
       THEN 0.7::DOUBLE ELSE 0.0::DOUBLE END AS acronym
FROM common"""

PICK_FIRST_ALLOWED_SQL = """WITH names AS (SELECT DISTINCT app_name FROM search_hits WHERE hit_rank <= 5),
firsts AS (
  SELECT app_name, href FROM search_hits
  WHERE hit_rank <= 5 AND coalesce(href, '') <> '' AND NOT contains(href, 'encyclo.example.org')
  QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY query_ord, hit_rank, href) = 1)
SELECT n.app_name, f.href FROM names n LEFT JOIN firsts f USING (app_name)"""

CONTAINMENT_PICKS_CTE = f"""picks AS (
  SELECT app_name, href FROM search_hits
  WHERE hit_rank <= 5 AND coalesce(href, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY
    contains({_norm(_domain('href'))}, {_norm('app_name')}) DESC, query_ord, hit_rank, href) = 1)"""

PICK_BY_CONTAINMENT_SQL = f"WITH {CONTAINMENT_PICKS_CTE} SELECT app_name, href FROM picks"

ATTACH_URLS_SQL = f"""WITH {CONTAINMENT_PICKS_CTE}
SELECT c.row_ord, c.appName, p.href AS picked_url
FROM roku_catalog c LEFT JOIN picks p ON p.app_name = c.appName"""
