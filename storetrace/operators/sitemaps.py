"""Sitemap documents to crawl frontiers.

Sitemaps are parsed with Spark's own XML reader (``from_xml``). Namespace
prefixes are removed from element names first, so ``<sm:url>`` and ``<url>``
read alike, as the sitemap protocol intends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY = "struct<loc:string,lastmod:string,changefreq:string,priority:string>"
SITEMAP_SCHEMA = f"url array<{ENTRY}>, sitemap array<{ENTRY}>"
ENTRY_FIELDS = ["loc", "lastmod", "changefreq", "priority"]


# A whole document: the element that opens first closes last, with only comments around it.
_DOCUMENT = (r"(?s)^\x{feff}?(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*+>)*+<([\w.-]+)\b.*</\1\s*>"
             r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+\z")


def _parsed(body: Column) -> Column:
    unprefixed = F.regexp_replace(body, r"<(/?)[A-Za-z_][\w.-]*:", "<$1")
    # The element that opens first must not close before the end, or a second root follows it.
    markup = F.regexp_replace(unprefixed, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    closing = F.concat(F.lit("</"), F.regexp_extract(markup, r"<([\w.-]+)", 1), F.lit(r"\s*>"))
    whole = unprefixed.rlike(_DOCUMENT) & (F.regexp_count(markup, closing) == 1)
    return F.from_xml(F.when(whole, unprefixed), SITEMAP_SCHEMA, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"})


def explode_sitemaps(docs: DataFrame) -> DataFrame:
    """One row per ``<url>`` entry, else per ``<sitemap>`` entry, of every sitemap document.

    A document that is null, not XML or has neither kind gives one ``error``
    row with the other fields null. ``pos`` is the 1-based entry position.
    """
    p = docs.select(F.col("url").alias("sitemap_url"), _parsed(F.col("body")).alias("p"))
    has_url = F.coalesce(F.size("p.url") > 0, F.lit(False))
    has_map = F.coalesce(F.size("p.sitemap") > 0, F.lit(False))
    kind = F.when(has_url, F.lit("url")).when(has_map, F.lit("sitemap")).otherwise(F.lit("error"))
    entries = F.when(has_url, F.col("p.url")).when(has_map, F.col("p.sitemap"))
    tagged = p.select("sitemap_url", kind.alias("kind"), entries.alias("entries"))
    exploded = tagged.select("sitemap_url", "kind",
                             F.posexplode_outer("entries").alias("pos0", "e"))
    return exploded.select(
        "sitemap_url",
        F.when(F.col("kind") != "error", F.col("pos0") + 1).cast("int").alias("pos"),
        "kind", *[F.col("e")[c].alias(c) for c in ENTRY_FIELDS])


def expand_sitemap_index(entries: DataFrame) -> DataFrame:
    """(index_url, sitemap_url, loc): page URLs reached from each index through its children.

    ``entries`` is the output of :func:`explode_sitemaps`. Two levels only;
    children that were never captured or did not parse add nothing, and a loc
    repeated in a child gives repeated rows.
    """
    children = entries.where(F.col("kind") == "sitemap").select(
        F.col("sitemap_url").alias("index_url"), F.col("loc").alias("sitemap_url"))
    pages = entries.where(F.col("kind") == "url").select("sitemap_url", "loc")
    return children.join(pages, "sitemap_url").select("index_url", "sitemap_url", "loc")


def uncaptured_children(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Child sitemaps listed by an index but absent from the captured documents."""
    children = entries.where(F.col("kind") == "sitemap").select(
        F.col("sitemap_url").alias("index_url"), F.col("loc").alias("url"))
    return children.join(docs.select("url"), "url", "left_anti") \
        .select("index_url", F.col("url").alias("sitemap_url"))


def crawl_frontier(entries: DataFrame) -> DataFrame:
    """Distinct page URLs across all sitemaps."""
    return entries.where((F.col("kind") == "url") & F.col("loc").isNotNull()) \
        .select("loc").distinct()


def channel_crawl_status(frontier: DataFrame, captures: DataFrame, limit: int = 3) -> DataFrame:
    """One row per frontier URL: fetched (ok), given up (failed) or still to fetch (pending).

    ``captures`` holds every attempt; one succeeds within ``limit`` attempts, with
    status 200 and a body. An ok URL carries its first successful capture.
    Re-loaded copies of a capture change nothing.
    """
    good = ((F.col("attempt") <= limit) & F.col("error").isNull() & (F.col("status_code") == 200)
            & (F.col("body") != ""))
    tried = captures.groupBy("url").agg(
        F.min(F.when(good, F.struct("attempt", "capture_id"))).alias("win"),
        F.max("attempt").alias("last"), F.count_distinct("attempt").cast("int").alias("n"))
    ok = F.col("win").isNotNull()
    return frontier.select(F.col("loc").alias("url")).join(tried, "url", "left").select(
        "url", F.when(ok, "ok").when(F.col("last") >= limit, "failed").otherwise("pending").alias("outcome"),
        F.when(ok, "200").otherwise("N/A").alias("status_code"), F.col("win.capture_id").alias("capture_id"),
        F.coalesce("n", F.lit(0)).alias("attempts"))
