"""Building the channel and listing catalogs from captured crawls and search hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetrace.functions.text import normalize_name, url_slug
from storetrace.operators import listings, matching, sitemaps

ROKU_COLUMNS = ["url", "appName", "appstore_store_id", "appstore_bundle_id",
                "appstore_developer_url", "status_code", "sitemap_url"]


def as_catalog(rows: DataFrame, order: list[str], source_file: str) -> DataFrame:
    """The rows with the catalog's leading columns: ``row_ord`` grows in the given order.

    A sorted frame has its partitions in order, so each numbers its own rows.
    """
    columns = rows.columns
    return rows.orderBy(*order).select(
        F.monotonically_increasing_id().alias("row_ord"), F.lit(0).alias("file_rank"),
        F.lit(source_file).alias("source_file"), *columns)


def channel_catalog(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalog rows for the channel pages of a frontier, with the pages' meta values.

    ``frontier`` holds (loc, sitemap_url); ``pages`` holds successfully fetched
    pages as (url, status_code, store_id, bundle_id_tag, developer_url). A page
    that was not fetched leaves its fields null, so its URL is searched for.
    Rows with an empty slug are dropped.
    """
    page_fields = pages.select(F.col("url").alias("loc"), "status_code",
                               F.col("store_id").alias("appstore_store_id"),
                               F.col("bundle_id_tag").alias("appstore_bundle_id"),
                               F.nullif(F.col("developer_url"), F.lit(""))
                               .alias("appstore_developer_url"))
    rows = frontier.join(page_fields, "loc", "left")
    return (rows.select(F.col("loc").alias("url"), url_slug("loc").alias("appName"),
                        "appstore_store_id", "appstore_bundle_id", "appstore_developer_url",
                        "status_code", "sitemap_url")
            .where(F.length("appName") > 0))


def build_roku_catalog(docs: DataFrame, pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Channel catalog from sitemaps and captured channel pages, missing URLs backfilled.

    The sitemap indexes are expanded to their children's page URLs (plus the
    pages listed by stand-alone urlsets), each page becomes a catalog row, and
    a null developer URL is filled from the scored search pick for its slug.
    """
    entries = sitemaps.explode_sitemaps(docs)
    frontier = (entries.where((F.col("kind") == "url") & F.col("loc").isNotNull())
                .groupBy("loc").agg(F.min("sitemap_url").alias("sitemap_url")))
    catalog = channel_catalog(frontier, pages)
    accepted = matching.accept_candidates(matching.score_candidates(matching.candidate_hits(hits)))
    picks = matching.pick_by_score(accepted, matching.pick_first_allowed(hits))
    return as_catalog(matching.backfill_urls(catalog, picks).select(*ROKU_COLUMNS), ["url"], "channel_pages")


def _match_key(name: str) -> Column:
    """Normalised name, or the text itself behind a sign that no normalised name has."""
    plain = normalize_name(name)
    return F.when(plain != "", plain).when(F.col(name) != "", F.concat(F.lit("="), F.col(name)))


def build_lg_catalog(pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Flat listing catalog from paged captures, developer URLs picked by name containment.

    Names are matched to search-hit names in normalised form (lower-case ASCII
    letters and digits), so ``Ocean Arcade Jolly`` meets the slug
    ``ocean-arcade-jolly``; when several hit names share a normalised form the
    first name's pick is used. Names that leave nothing in that form, such as
    those in other scripts, are matched by their exact text.
    """
    kept = listings.page_cutoff(pages)
    apps = listings.flatten_apps(listings.explode_catalog_pages(pages, kept))
    picks = matching.pick_by_containment(hits)
    by_norm = (picks.where(F.col("href").isNotNull())
               .groupBy(_match_key("app_name").alias("_norm"))
               .agg(F.min_by("href", "app_name").alias("Developer_URL")))
    joined = apps.join(by_norm, _match_key("appName") == F.col("_norm"), "left")
    return as_catalog(joined.select("crawl_id", "page", "pos", *listings.LG_FIELDS, "Developer_URL"),
                      ["crawl_id", "page", "pos"], "listing_pages")


def build_vizio_catalog(tiles: DataFrame) -> DataFrame:
    """The app tiles of the TV listing pages in the column layout of the catalog, in page order."""
    return as_catalog(tiles, ["page_id", "pos"], "tile_pages").drop("page_id", "pos")
