"""Store results to registry: harmonise, stack, overlay history and merge by policy.

Every store result is reduced to (bundle_id, developer_url, source_store).
Three merge policies decide one row per ID:

``max_url``      a stored non-empty URL overrides every fresh one, then the
                 greatest URL wins (ties to the first store name); IDs seen only
                 in history are dropped. A blank can never displace a found URL.
``insert_only``  history rows are kept untouched (a stored blank too); unseen IDs
                 are added with the row of their first store. Idempotent, so it
                 suits a long-lived registry fed batch by batch.
``last``         the last store in name order wins even when blank; a stored
                 non-empty URL replaces its URL; history-only IDs carry forward.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetrace.functions.text import blank_to_empty, py_strip, url_domain
from storetrace.operators.ordering import greatest_url
from storetrace.stores import BY_NAME
from storetrace.stores import store as store_spec

REGISTRY_COLUMNS = ["bundle_id", "developer_url", "source_store"]
POLICIES = ("max_url", "insert_only", "last")


def harmonize_urls(result: DataFrame, store: str) -> DataFrame:
    """Reduce one store's result to (bundle_id, developer_url, source_store).

    The URL column is the first of the store's candidate columns that exists
    in the result's schema -- a column choice, not a first-non-empty choice.
    """
    candidates = store_spec(store).url_columns if store in BY_NAME else ("appstore_developer_url",)
    url_col = next((c for c in candidates if c in result.columns), None)
    url = blank_to_empty(url_col) if url_col else F.lit("")
    return result.select("bundle_id", url.alias("developer_url"),
                         F.lit(store).alias("source_store"))


def union_stores(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all of harmonised store results (repeats kept)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def routed_rows(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """The harmonised rows whose ID is routed to their store, by one keyed join."""
    pairs = routes.select("bundle_id", F.col("store").alias("source_store"))
    return rows.join(pairs, ["bundle_id", "source_store"], "left_semi").select(*REGISTRY_COLUMNS)


def _history(history: DataFrame) -> DataFrame:
    return history.select(F.col("bundle_id"), F.col("developer_url").alias("_h_url"),
                          F.col("source_store").alias("_h_store"))


def overlay_history(rows: DataFrame, history: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Fresh rows with a stored registry URL taking precedence where one exists.

    With ``keep_blank`` a stored URL always wins (null as ''); otherwise only a
    non-empty stored URL does.
    """
    joined = rows.join(_history(history).select("bundle_id", "_h_url", F.lit(True).alias("_in_h")),
                       "bundle_id", "left")
    if keep_blank:
        url = F.when(F.col("_in_h"), blank_to_empty("_h_url")).otherwise(F.col("developer_url"))
    else:
        url = F.when(F.length(F.col("_h_url")) > 0, F.col("_h_url")).otherwise(F.col("developer_url"))
    return joined.select("bundle_id", blank_to_empty(url).alias("developer_url"), "source_store")


def append_new_keys(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Every history row unchanged plus the rows of IDs history has never seen."""
    old = history.select(*REGISTRY_COLUMNS)
    new = rows.select(*REGISTRY_COLUMNS).join(old.select("bundle_id"), "bundle_id", "left_anti")
    return old.unionByName(new)


def unseen_rows(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """The row of the first store, by name, for each ID that history has never seen."""
    first = (fresh.join(history.select("bundle_id"), "bundle_id", "left_anti").groupBy("bundle_id")
             .agg(F.min_by(F.struct("developer_url", "source_store"), F.col("source_store")).alias("_w")))
    return first.select("bundle_id", "_w.developer_url", "_w.source_store")


def merge_registry(fresh: DataFrame, history: DataFrame | None = None,
                   policy: str = "max_url") -> DataFrame:
    """One registry row per ID from harmonised fresh rows and the previous registry."""
    if policy not in POLICIES:
        raise ValueError(f"unknown merge policy {policy!r}; expected one of {POLICIES}")
    fresh = fresh.select("bundle_id", blank_to_empty("developer_url").alias("developer_url"),
                         "source_store")
    if history is None:
        history = fresh.limit(0)
    history = history.select(*REGISTRY_COLUMNS)

    if policy == "max_url":
        return greatest_url(overlay_history(fresh, history))

    if policy == "insert_only":
        kept = history.select("bundle_id", blank_to_empty("developer_url").alias("developer_url"),
                              "source_store")
        return kept.unionByName(unseen_rows(kept, fresh))

    # policy == "last"
    last = (fresh.groupBy("bundle_id")
            .agg(F.max_by(F.struct("developer_url", "source_store"), F.col("source_store"))
                 .alias("_w"))
            .select("bundle_id", "_w.developer_url", "_w.source_store"))
    h = _history(history)
    merged = last.join(h, "bundle_id", "full_outer")
    url = (F.when(F.col("source_store").isNull(), blank_to_empty("_h_url"))
           .when(F.length(F.col("_h_url")) > 0, F.col("_h_url"))
           .otherwise(F.col("developer_url")))
    store = F.coalesce(F.col("source_store"), F.col("_h_store"))
    return merged.select("bundle_id", url.alias("developer_url"), store.alias("source_store"))


def registry_changes(history: DataFrame, merged: DataFrame) -> DataFrame:
    """What a new registry changes against the previous one, one row per changed ID.

    ``change`` is ``added`` (new ID), ``dropped`` (ID no longer present),
    ``url_changed`` (developer URL differs; null counts as '') or
    ``store_changed`` (same URL, other source store). Unchanged IDs give no row.
    Both sides are keyed on ``bundle_id``, so this is one co-partitioned
    full outer join.
    """
    old = history.select("bundle_id", blank_to_empty("developer_url").alias("old_url"),
                         F.col("source_store").alias("old_store"))
    new = merged.select("bundle_id", blank_to_empty("developer_url").alias("new_url"),
                        F.col("source_store").alias("new_store"))
    joined = old.join(new, "bundle_id", "full_outer")
    change = (F.when(F.col("old_store").isNull(), F.lit("added"))
              .when(F.col("new_store").isNull(), F.lit("dropped"))
              .when(F.col("old_url") != F.col("new_url"), F.lit("url_changed"))
              .when(F.col("old_store") != F.col("new_store"), F.lit("store_changed")))
    return joined.select("bundle_id", change.alias("change"), "old_url", "new_url", "old_store",
                         "new_store").where(F.col("change").isNotNull())


def developer_sites(merged: DataFrame, fresh: DataFrame, input_rows: DataFrame) -> DataFrame:
    """The developer sites behind a registry: how many apps each has, in which stores, and how often they are asked for.

    ``fresh`` has the harmonised store rows that ``merged`` was made from, and ``input_rows`` the
    stripped bundle_id of every sheet row. Scheme, ``www.``, path and letter case of a URL make no
    difference to its site; IDs without a site are left out. A site that many apps share
    is added up before the shuffle.
    """
    site = py_strip(url_domain(F.lower(py_strip("developer_url"))))
    stores = fresh.groupBy("bundle_id").agg(F.array_sort(F.collect_set("source_store")).alias("stores"))
    asked = input_rows.groupBy("bundle_id").agg(F.count("*").alias("input_rows"))
    apps = merged.select("bundle_id", site.alias("site")).where("site != ''").join(stores, "bundle_id").join(asked, "bundle_id", "left")
    return apps.groupBy("site").agg(
        F.count("*").alias("apps"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("stores")))).alias("stores"),
        F.coalesce(F.sum("input_rows"), F.lit(0)).alias("input_rows"))
