"""ID cleaning and routing: which stores might each bundle ID belong to.

Routing is one-to-many: an ID goes to every store whose rule it matches. All
of it is narrow Column work except the one ``distinct`` in :func:`clean_ids`,
which Spark pre-aggregates on the map side, so a hot ID (a tenth of the input)
is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetrace.functions.text import py_strip
from storetrace.stores import STORES, Store


def clean_ids(ids: DataFrame) -> DataFrame:
    """Distinct stripped non-null IDs, case kept (``' x'`` and ``'x'`` are one ID)."""
    return (ids.where(F.col("bundle_id").isNotNull())
            .select(py_strip(F.col("bundle_id").cast("string")).alias("bundle_id"))
            .distinct())


def rule_matches(c: Column, s: Store) -> Column:
    """True when ``c`` matches store ``s``'s rule (case-insensitive, ASCII)."""
    hit = c.rlike(f"(?i){s.rule}")
    if s.veto:
        hit = hit & ~c.rlike(f"(?i){s.veto}")
    return hit


def matching_stores(c: Column, stores: Sequence[Store] = STORES) -> Column:
    """Array of the names of every store whose rule matches ``c``, in rule order."""
    routed = [s for s in stores if s.rule]
    return F.filter(F.array(*[F.when(rule_matches(c, s), F.lit(s.name)) for s in routed]),
                    lambda x: x.isNotNull())


def route_ids(ids: DataFrame, stores: Sequence[Store] = STORES) -> DataFrame:
    """(bundle_id, store) for every rule each clean ID matches; unmatched IDs give no row."""
    return ids.select("bundle_id", F.explode(matching_stores(F.col("bundle_id"), stores))
                      .alias("store"))


def unmatched_ids(ids: DataFrame, stores: Sequence[Store] = STORES) -> DataFrame:
    """Clean IDs that match no store rule (including '')."""
    return ids.where(F.size(matching_stores(F.col("bundle_id"), stores)) == 0).select("bundle_id")


def routing_summary(ids: DataFrame, stores: Sequence[Store] = STORES) -> DataFrame:
    """IDs per store plus an ``unmatched`` row; zero counts are omitted.

    One pass: each ID contributes its store list (or ``['unmatched']``) and the
    counts come from a map-side-combined group-by over at most a dozen keys.
    """
    matched = matching_stores(F.col("bundle_id"), stores)
    labels = F.when(F.size(matched) == 0, F.array(F.lit("unmatched"))).otherwise(matched)
    return (ids.select(F.explode(labels).alias("store"))
            .groupBy("store").agg(F.count(F.lit(1)).alias("ids")))


def extract_id(raw: DataFrame, stores: Sequence[Store] = STORES) -> DataFrame:
    """The first whole match of each store's pattern in each raw value (case-sensitive).

    One row per (input_row, store); ``extracted`` is null when the value is null
    or nothing matches. Only the positive pattern is used (no veto).
    """
    routed = [s for s in stores if s.rule]
    per_store = F.array(*[
        F.struct(F.lit(s.name).alias("store"),
                 F.when(F.col("bundle_id").rlike(s.rule),
                        F.regexp_extract(F.col("bundle_id"), s.rule, 0)).alias("extracted"))
        for s in routed])
    return raw.select("input_row", F.inline(per_store))


def route_with_cache(ids: DataFrame, cache: DataFrame,
                     stores: Sequence[Store] = STORES) -> DataFrame:
    """Routes for this run's clean IDs, re-using cached routes for cached IDs.

    A cached ID keeps exactly its cached stores (even stale ones); only the
    others are classified. Both sides are keyed on ``bundle_id``, so Spark
    shuffles each once and AQE broadcasts the cache when it measures small.
    """
    cache = cache.select("bundle_id", "store")
    cached = cache.join(ids, "bundle_id", "left_semi")
    fresh = route_ids(ids.join(cache.select("bundle_id"), "bundle_id", "left_anti"), stores)
    return cached.unionByName(fresh).distinct()


def current_routes(ids: DataFrame, cache: DataFrame) -> DataFrame:
    """Cached routes restricted to IDs present in this run."""
    return cache.select("bundle_id", "store").join(ids, "bundle_id", "left_semi").distinct()


def upsert_route_cache(cache: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct union of the old cache and this run's routes (idempotent)."""
    return cache.select("bundle_id", "store").unionByName(routes.select("bundle_id", "store")) \
        .distinct()
