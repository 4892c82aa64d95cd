"""Paged listing API captures to a flat app catalog.

A crawl fetches pages 1, 2, ... of a listing until a page fails or comes back
empty, or until the apps seen reach page 1's ``totalCount``. Only small
per-page summaries go through the window that decides which pages to keep;
the page bodies are flattened where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_SCHEMA = "totalCount string, appList array<map<string,string>>"

# Fields of one listed app, in the catalog's column order.
LG_FIELDS = ["appId", "appName", "catName", "catCode", "dplyDate", "downCount", "appPath", "age",
             "sellrUsrName", "avgSscr", "sellrUsrNo", "preFlag"]


def _parsed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_p", F.from_json("body", PAGE_SCHEMA))


def page_summary(pages: DataFrame) -> DataFrame:
    """(crawl_id, page, status_code, apps, total) per distinct page capture."""
    p = _parsed(pages)
    total = F.coalesce(F.col("_p.totalCount").try_cast("double").cast("bigint"), F.lit(0))
    return (p.select("crawl_id", "page", "status_code",
                     F.coalesce(F.size("_p.appList"), F.lit(0)).alias("apps"),
                     F.when(F.col("_p.totalCount").isNotNull(), total).alias("total"))
            .dropDuplicates(["crawl_id", "page"]))


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Pages to keep per crawl: before the first failed or empty page and before the total.

    Page p is kept when it and every earlier page returned 200 with apps, and
    (for p > 1) the apps on earlier pages number fewer than page 1's
    ``totalCount`` (missing counts as 0). The last kept page is not truncated.
    """
    s = page_summary(pages)
    good = (F.col("status_code") == 200) & (F.col("apps") > 0)
    by_crawl = Window.partitionBy("crawl_id")
    before = by_crawl.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    s = (s.withColumn("_good", good)
         .withColumn("_bad_before", F.max((~F.col("_good")).cast("int")).over(before))
         .withColumn("_apps_before", F.sum("apps").over(before))
         .withColumn("_total1", F.max(F.when(F.col("page") == 1,
                                             F.coalesce("total", F.lit(0)))).over(by_crawl)))
    keep = (F.col("_good") & (F.coalesce("_bad_before", F.lit(0)) == 0)
            & ((F.col("page") == 1)
               | (F.coalesce("_apps_before", F.lit(0)) < F.coalesce("_total1", F.lit(0)))))
    return s.where(keep).select("crawl_id", "page", F.col("apps").cast("int").alias("apps"))


def explode_catalog_pages(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per listed app of the kept pages: crawl_id, page, 1-based pos and its fields.

    ``fields`` maps every key of the app record to its value as text (numbers
    in JSON text form, nulls kept).
    """
    distinct_pages = pages.dropDuplicates(["crawl_id", "page"])
    chosen = distinct_pages.join(kept.select("crawl_id", "page"), ["crawl_id", "page"], "left_semi")
    return _parsed(chosen).select("crawl_id", "page", F.posexplode("_p.appList")
                                  .alias("pos0", "fields")) \
        .select("crawl_id", "page", (F.col("pos0") + 1).cast("int").alias("pos"), "fields")


def flatten_apps(apps: DataFrame, fields=LG_FIELDS) -> DataFrame:
    """Catalog columns from the field maps, keys as text."""
    return apps.select("crawl_id", "page", "pos",
                       *[F.col("fields")[f].alias(f) for f in fields])
