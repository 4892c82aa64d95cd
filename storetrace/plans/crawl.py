"""Catalog-building jobs: sitemaps, paged listings and tile pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.operators import catalog_build, extract, listings, ordering, sitemaps, tiles
from storetrace.plans.catalogs import tv_rows
from storetrace.plans.common import routed_ids
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.tables import read_table


def explode_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every captured sitemap document."""
    return sitemaps.explode_sitemaps(read_table(spark, tables_dir, "sitemap_docs"))


def expand_sitemap_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page URLs reached from each sitemap index through its captured children.

    Children listed but never captured are written to a report table in the
    run folder.
    """
    docs = read_table(spark, tables_dir, "sitemap_docs")
    entries = sitemaps.explode_sitemaps(docs)
    sitemaps.uncaptured_children(entries, docs).write.mode("overwrite") \
        .parquet(f"{run_dir(spark, 'sitemaps')}/uncaptured_children")
    return sitemaps.expand_sitemap_index(entries)


def uncaptured_sitemaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child sitemaps that an index lists but that were never captured: the next fetches."""
    docs = read_table(spark, tables_dir, "sitemap_docs")
    return sitemaps.uncaptured_children(sitemaps.explode_sitemaps(docs), docs)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct app page URLs across all captured sitemaps."""
    return sitemaps.crawl_frontier(explode_sitemaps(spark, tables_dir))


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages to keep per crawl."""
    return listings.page_cutoff(read_table(spark, tables_dir, "lg_pages"))


def explode_catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept listing pages flattened to one row per listed app."""
    pages = read_table(spark, tables_dir, "lg_pages")
    return listings.explode_catalog_pages(pages, listings.page_cutoff(pages))


def extract_app_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per app tile on the captured TV listing pages."""
    return tiles.extract_app_tiles(read_table(spark, tables_dir, "tile_pages"))


def crawl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl status of every page URL in the sitemaps (not written)."""
    return sitemaps.channel_crawl_status(crawl_frontier(spark, tables_dir),
                                         read_table(spark, tables_dir, "channel_pages"))


def channel_crawl_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channel pages are captured, given up or still to fetch; also exported as CSV."""
    base = run_dir(spark, "channel-crawl")
    status = sinks.write_snapshot(spark, crawl_status(spark, tables_dir), f"{base}/status")
    sinks.export_csv(status, f"{base}/status.csv")
    return status


def _fetched_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meta values of each fetched channel page, from its first successful capture."""
    won = crawl_status(spark, tables_dir).where(F.col("outcome") == "ok").select("url", "status_code", "capture_id")
    captures = read_table(spark, tables_dir, "channel_pages").join(won.select("capture_id"), "capture_id", "left_semi")
    read = extract.with_page_fields(captures.select("capture_id", "body"), tuple(extract.META_FIELDS)).select(
        "capture_id", "page.*").dropDuplicates(["capture_id"])
    return won.join(read, "capture_id")


def build_roku_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel catalog from sitemaps and channel pages with search-backfilled developer URLs."""
    return catalog_build.build_roku_catalog(read_table(spark, tables_dir, "sitemap_docs"),
                                            _fetched_pages(spark, tables_dir),
                                            read_table(spark, tables_dir, "search_hits"))


def build_vizio_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV app catalog from the captured listing pages, written for the vizio lookup."""
    return sinks.write_snapshot(spark, catalog_build.build_vizio_catalog(extract_app_tiles(spark, tables_dir)),
                                run_dir(spark, "tile-catalog"))


def lookup_built_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Developer URL per connected-TV app ID, from the three catalogs built out of captures.

    Only channels whose page was fetched take part. The greatest URL wins, as
    with given catalogs.
    """
    built = {"roku": build_roku_catalog(spark, tables_dir).where(F.col("status_code") == "200"),
             "lg": build_lg_catalog(spark, tables_dir), "vizio": build_vizio_catalog(spark, tables_dir)}
    return ordering.greatest_url(tv_rows(routed_ids(spark, tables_dir), built))


def build_lg_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat listing catalog with developer URLs chosen by name containment."""
    return catalog_build.build_lg_catalog(read_table(spark, tables_dir, "lg_pages"),
                                          read_table(spark, tables_dir, "search_hits"))


# Expected-result SQL (DuckDB): what the listing-crawl jobs return.

# Per crawl in page order: pages kept before the first failed or empty page,
# and (after page 1) while the apps seen stay under page 1's totalCount.
KEPT_PAGES_CTE = """pages AS (SELECT DISTINCT crawl_id, page, status_code, body FROM lg_pages),
summary AS (
  SELECT crawl_id, page, status_code, body,
    coalesce(CASE WHEN json_valid(body) THEN json_array_length(body, '$.appList') END, 0) AS apps,
    CASE WHEN json_valid(body)
         THEN TRY_CAST(json_extract_string(body, '$.totalCount') AS DOUBLE) END AS total
  FROM pages),
running AS (
  SELECT *,
    coalesce(sum(CASE WHEN status_code = 200 AND apps > 0 THEN 0 ELSE 1 END) OVER (
      PARTITION BY crawl_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bad_before,
    coalesce(sum(apps) OVER (
      PARTITION BY crawl_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS apps_before,
    max(CASE WHEN page = 1 THEN coalesce(CAST(total AS BIGINT), 0) END) OVER (PARTITION BY crawl_id) AS total1
  FROM summary),
kept AS (
  SELECT * FROM running
  WHERE status_code = 200 AND apps > 0 AND bad_before = 0
    AND (page = 1 OR apps_before < coalesce(total1, 0)))"""

PAGE_CUTOFF_SQL = f"WITH {KEPT_PAGES_CTE} SELECT crawl_id, page, CAST(apps AS INTEGER) AS apps FROM kept"

EXPLODE_CATALOG_PAGES_SQL = f"""WITH {KEPT_PAGES_CTE},
lists AS (
  SELECT crawl_id, page, CAST(json_extract(body, '$.appList') AS MAP(VARCHAR, VARCHAR)[]) AS apps
  FROM kept)
SELECT crawl_id, page, CAST(unnest(range(1, len(apps) + 1)) AS INTEGER) AS pos, unnest(apps) AS fields
FROM lists"""
