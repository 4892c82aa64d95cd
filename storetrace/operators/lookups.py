"""Catalog lookups for the connected-TV stores, and the IDs each catalog misses.

A catalog may list one key on several rows, within and across its files; the
first row in (file_rank, row_ord) order wins. Each catalog is reduced to one
row per key with a map-side-combined ``min_by`` before it meets the IDs, so
the join is a plain equi-join on a unique key (broadcast by AQE when the
reduced catalog measures small, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetrace.functions.text import blank_to_empty, na_to_empty, normalize_numeric_key, py_strip
from storetrace.operators.ordering import dedupe_ordered
from storetrace.stores import CATALOG_KEYS

ORDER = ["file_rank", "row_ord"]

LG_FIELDS = ["appName", "catName", "catCode", "dplyDate", "downCount", "appPath", "age",
             "sellrUsrName", "avgSscr", "sellrUsrNo", "preFlag"]


def _ids(routes: DataFrame) -> DataFrame:
    return routes.select("bundle_id").distinct()


def roku_keys(catalog: DataFrame) -> DataFrame:
    """The roku catalog reduced to its first row per normalised ``appstore_bundle_id``.

    The key is stripped and loses one trailing ``.0``.
    """
    keyed = catalog.withColumn("_key", normalize_numeric_key("appstore_bundle_id"))
    return dedupe_ordered(keyed.select("_key", *ORDER, "appstore_developer_url", "url", "appName",
                                       "source_file"), ["_key"], ORDER)


def lookup_roku(routes: DataFrame, catalog: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """First catalog row whose normalised ``appstore_bundle_id`` equals each routed ID.

    Null and ``N/A`` become ''. ``keyed`` is the catalog already reduced by
    :func:`roku_keys` (when a run reduces it once for several lookups).
    """
    first = keyed if keyed is not None else roku_keys(catalog)
    hit = _ids(routes).join(first, F.col("bundle_id") == F.col("_key"))
    return hit.select("bundle_id",
                      na_to_empty("appstore_developer_url").alias("appstore_developer_url"),
                      na_to_empty("url").alias("store_url"),
                      na_to_empty("appName").alias("appName"),
                      na_to_empty("source_file").alias("source_file"))


def lg_keys(catalog: DataFrame) -> DataFrame:
    """The LG catalog reduced to its first row per stripped ``appId`` ('123.0' is not '123')."""
    keyed = catalog.withColumn("_key", py_strip("appId"))
    return dedupe_ordered(keyed.select("_key", *ORDER, "Developer_URL", *LG_FIELDS, "source_file"),
                          ["_key"], ORDER)


def lookup_lg(routes: DataFrame, catalog: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """First catalog row whose stripped ``appId`` equals each routed ID.

    ``developer_url`` and ``link`` both carry ``Developer_URL``; null becomes ''.
    """
    first = keyed if keyed is not None else lg_keys(catalog)
    hit = _ids(routes).join(first, F.col("bundle_id") == F.col("_key"))
    url = blank_to_empty("Developer_URL")
    return hit.select("bundle_id", url.alias("developer_url"), url.alias("link"),
                      *[blank_to_empty(c).alias(c) for c in LG_FIELDS],
                      blank_to_empty("source_file").alias("source_file"))


def vizio_keys(catalog: DataFrame) -> DataFrame:
    """The vizio catalog reduced to one row per key value.

    Each row offers its ``data_app_id`` (position 0) and its
    ``data_bundle_id`` (position 1) as keys; per key value the app-ID offer
    wins over any bundle-ID offer, then catalog order decides. Either key
    column may be absent.
    """
    key_cols = [c for c in ("data_app_id", "data_bundle_id") if c in catalog.columns]
    keys = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).alias("key"))
                     for i, c in enumerate(key_cols)])
    cols = ["data_developer_url", "data_app_name", "source_file"]
    exploded = (catalog.select(*ORDER, *[c for c in cols if c in catalog.columns],
                               F.inline(keys))
                .where(F.col("key").isNotNull()))
    for c in cols:
        if c not in exploded.columns:
            exploded = exploded.withColumn(c, F.lit(None).cast("string"))
    return dedupe_ordered(exploded.select("key", "pos", *ORDER, *cols), ["key"], ["pos", *ORDER])


def lookup_vizio(routes: DataFrame, catalog: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """First row whose ``data_app_id`` equals the ID, else the first whose ``data_bundle_id`` does.

    An app-ID match wins even when its URL is blank. Matching is exact and
    case-sensitive.
    """
    first = keyed if keyed is not None else vizio_keys(catalog)
    hit = _ids(routes).join(first, F.col("bundle_id") == F.col("key"))
    url = blank_to_empty("data_developer_url")
    return hit.select("bundle_id", url.alias("data_developer_url"), url.alias("link"),
                      blank_to_empty("data_app_name").alias("data_app_name"),
                      blank_to_empty("source_file").alias("source_file"))


LOOKUPS = {"roku": lookup_roku, "lg": lookup_lg, "vizio": lookup_vizio}
KEYS = {"roku": roku_keys, "lg": lg_keys, "vizio": vizio_keys}


def developer_urls(keyed: dict[str, DataFrame]) -> DataFrame:
    """(bundle_id, developer_url, source_store) of every key of the three reduced catalogs."""
    roku = keyed["roku"].select(F.col("_key").alias("bundle_id"),
                                na_to_empty("appstore_developer_url").alias("developer_url"),
                                F.lit("roku").alias("source_store"))
    lg = keyed["lg"].select(F.col("_key").alias("bundle_id"),
                            blank_to_empty("Developer_URL").alias("developer_url"),
                            F.lit("lg").alias("source_store"))
    vizio = keyed["vizio"].select(F.col("key").alias("bundle_id"),
                                  blank_to_empty("data_developer_url").alias("developer_url"),
                                  F.lit("vizio").alias("source_store"))
    return roku.unionByName(lg).unionByName(vizio)


def catalog_misses(routes: DataFrame, catalogs: dict[str, DataFrame | None],
                   keyed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Routed IDs absent from their store's catalog, with the key columns checked.

    ``routes`` holds (bundle_id, store). A catalog that is missing or has no
    rows fails every ID routed to it with reason 'catalog missing'. ``keyed``
    optionally holds catalogs already reduced to one row per key.
    """
    keyed = keyed or {}
    parts = []
    for name, lookup in LOOKUPS.items():
        ids = _ids(routes.where(F.col("store") == name))
        catalog = catalogs.get(name)
        checked = F.array(*[F.lit(c) for c in CATALOG_KEYS[name]])
        if catalog is None or catalog.isEmpty():
            missed, reason = ids, "catalog missing"
        else:
            found = lookup(ids, catalog, keyed.get(name)).select("bundle_id")
            missed, reason = ids.join(found, "bundle_id", "left_anti"), "not found in catalog"
        parts.append(missed.select(F.lit(name).alias("store"), "bundle_id",
                                   F.lit(reason).alias("reason"),
                                   checked.alias("checked_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
