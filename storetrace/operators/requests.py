"""Request tables for the outside fetcher."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetrace.stores import APPLE_PAGE_TEMPLATE, STORES


def build_requests(routes: DataFrame) -> DataFrame:
    """One request per routed (bundle_id, store) with a URL template; others give no row.

    The templates are a literal map, so this stays a narrow projection (no join).
    """
    fetched = [s for s in STORES if s.template]
    templates = F.create_map(*chain.from_iterable((F.lit(s.name), F.lit(s.template))
                                                  for s in fetched))
    kinds = F.create_map(*chain.from_iterable((F.lit(s.name), F.lit(s.kind)) for s in fetched))
    template = F.element_at(templates, F.col("store"))
    return (routes.where(F.col("store").isin([s.name for s in fetched]))
            .select("store", "bundle_id", F.element_at(kinds, F.col("store")).alias("kind"),
                    F.replace(template, F.lit("{id}"), F.col("bundle_id")).alias("url")))


def build_apple_page_requests(lookups: DataFrame) -> DataFrame:
    """Second-stage apple requests: one store page per found lookup track.

    ``lookups`` holds (bundle_id, trackId) of resolved, non-empty lookups. One whose
    track ID is missing or no whole number has no page to ask for and gives no row.
    """
    prefix, _, suffix = APPLE_PAGE_TEMPLATE.partition("{id}")
    tracks = lookups.select("bundle_id", F.col("trackId").try_cast("bigint").alias("track_id")).where("track_id is not null")
    return tracks.select("*", F.concat(F.lit(prefix), F.col("track_id").cast("string"), F.lit(suffix)).alias("url"))
