"""Store enrichment from resolved requests, and the failure table.

All seven fetched stores are served by one resolved-requests table (see
:mod:`storetrace.operators.attempts`); a store's result is a filter and a
projection of it, semi-joined to the IDs routed to that store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetrace.functions.text import blank_to_empty
from storetrace.operators.extract import LOOKUP_FIELDS, PAGE_FIELDS
from storetrace.stores import FETCHED_STORES

PAGE_OUT = {"appstore_store_id": "store_id", "appstore_bundle_id": "bundle_id_tag",
            "appstore_developer_url": "developer_url"}
LINK_OUT = {"developerWebsite": "developer_website", "appSupportUrl": "app_support",
            "privacyPolicyUrl": "privacy_policy"}

# Output columns of each page store, in order.
PAGE_STORE_COLUMNS: dict[str, list[str]] = {
    "android": ["appstore_store_id", "appstore_bundle_id", "appstore_developer_url"],
    "zeasn": ["appstore_store_id", "appstore_bundle_id", "appstore_developer_url"],
    "microsoft": ["appstore_store_id", "appstore_developer_url"],
    "samsung": ["app_store_id", "appstore_bundle_id", "appstore_developer_url"],
    "amazon": ["appstore_store_id", "appstore_bundle_id", "appstore_developer_url",
               "developerWebsite", "appSupportUrl", "privacyPolicyUrl"],
}


_FIELD_OF = {"app_store_id": "store_id", **PAGE_OUT, **LINK_OUT}


def fields_of(store: str) -> tuple[str, ...]:
    """The fields to read from the store's captures, for its result and its failures."""
    if store == "galaxy":
        return ("lookup", "seller")
    return (*(PAGE_FIELDS if store == "apple" else [_FIELD_OF[c] for c in PAGE_STORE_COLUMNS[store]]), "lookup")


def _page_value(name: str) -> Column:
    return blank_to_empty(F.col("fields.page")[_FIELD_OF[name]]).alias(name)


def _ok(resolved: DataFrame, store: str, kind: str, routed: DataFrame) -> DataFrame:
    mine = resolved.where((F.col("store") == store) & (F.col("kind") == kind)
                          & (F.col("outcome") == "ok"))
    return mine.join(routed.select("bundle_id").distinct(), "bundle_id", "left_semi")


def enrich_page_store(resolved: DataFrame, routed: DataFrame, store: str,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Results of a store enriched from its captured page: one row per ok, routed ID.

    ``keep`` names extra resolved columns to carry (such as ``ok_fetched_at``).
    """
    return _ok(resolved, store, "page", routed).select(
        "bundle_id", blank_to_empty("ok_url").alias("url"), "status_code",
        *[_page_value(c) for c in PAGE_STORE_COLUMNS[store]], *keep)


def enrich_galaxy(resolved: DataFrame, routed: DataFrame) -> DataFrame:
    """Seller name, site, address and registration number of each ok, routed galaxy ID."""
    seller = F.col("fields.seller")
    return _ok(resolved, "galaxy", "lookup", routed).select(
        "bundle_id", *[blank_to_empty(seller[c]).alias(c)
                       for c in ("trade_name", "site", "address", "registration_number")])


def apple_lookups(resolved: DataFrame, routed: DataFrame) -> DataFrame:
    """Ok apple lookups of routed IDs with their first result (found or not)."""
    look = F.col("fields.lookup")
    return _ok(resolved, "apple", "lookup", routed).select(
        "bundle_id", "ok_url", look["found"].alias("found"),
        *[look[c].alias(c) for c in LOOKUP_FIELDS])


def enrich_apple(resolved: DataFrame, routed: DataFrame) -> DataFrame:
    """Lookup fields of every found apple ID joined with its store page's meta values and links.

    A page request that is not ok leaves the page columns ''.
    """
    found = apple_lookups(resolved, routed).where(F.col("found"))
    pages = _ok(resolved, "apple", "page", routed).select("bundle_id", "fields")
    joined = found.join(pages, "bundle_id", "left")
    page_cols = ["appstore_store_id", "appstore_bundle_id", "appstore_developer_url",
                 "developerWebsite", "appSupportUrl", "privacyPolicyUrl"]
    return joined.select("bundle_id", *[blank_to_empty(c).alias(c) for c in LOOKUP_FIELDS],
                         *[_page_value(c) for c in page_cols])


def enrich(resolved: DataFrame, routes: DataFrame, store: str) -> DataFrame:
    """Result table of one fetched store."""
    routed = routes.where(F.col("store") == store).select("bundle_id")
    if store == "galaxy":
        return enrich_galaxy(resolved, routed)
    if store == "apple":
        return enrich_apple(resolved, routed)
    return enrich_page_store(resolved, routed, store)


def primary_kind() -> Column:
    """The kind of request that decides whether a store has an ID."""
    return F.when(F.col("store").isin("apple", "galaxy"), F.lit("lookup")).otherwise(F.lit("page"))


def has_row() -> Column:
    """Whether a successful answer gives a result row: all do but apple lookups that found nothing."""
    return (F.col("store") != "apple") | F.col("fields.lookup.found")


def url_field() -> Column:
    """The developer URL among an answer's fields, '' if there is none."""
    fields = F.col("fields")
    return blank_to_empty(F.when(F.col("store") == "apple", fields["lookup"]["sellerUrl"])
                          .when(F.col("store") == "galaxy", fields["seller"]["site"])
                          .otherwise(fields["page"]["developer_url"]))


def developer_urls(resolved: DataFrame) -> DataFrame:
    """(bundle_id, developer_url, source_store) of every request that gives a result row.

    One pass over the resolved requests of all fetched stores; each store has
    its own field for the URL.
    """
    answered = resolved.where(F.col("store").isin(*FETCHED_STORES) & (F.col("kind") == primary_kind())
                              & (F.col("outcome") == "ok") & has_row())
    return answered.select("bundle_id", url_field().alias("developer_url"), F.col("store").alias("source_store"))


def fetch_failures(resolved: DataFrame, routes: DataFrame) -> DataFrame:
    """Failed requests of routed IDs, and apple lookups that found nothing.

    Columns match :func:`store_failures`; ``checked_columns`` is null here.
    """
    mine = resolved.where(F.col("store").isin(*FETCHED_STORES) & (F.col("kind") == primary_kind()))
    mine = mine.join(routes.select("bundle_id", "store").distinct(), ["bundle_id", "store"],
                     "left_semi")
    not_found = ((F.col("store") == "apple") & (F.col("outcome") == "ok")
                 & ~F.coalesce(F.col("fields.lookup.found"), F.lit(False)))
    failed = mine.where((F.col("outcome") == "failed") | not_found)
    return failed.select(
        "store", "bundle_id",
        F.when(not_found, F.col("ok_url")).otherwise(F.col("last_url")).alias("url"),
        F.lit("N/A").alias("status_code"),
        F.when(not_found, F.lit("not found")).otherwise(F.col("last_error")).alias("error"),
        F.lit(None).cast("array<string>").alias("checked_columns"))


def store_failures(fetch_failed: DataFrame, misses: DataFrame) -> DataFrame:
    """One table of failed or missed IDs across all stores."""
    catalog = misses.select("store", "bundle_id", F.lit("").alias("url"),
                            F.lit("").alias("status_code"), F.col("reason").alias("error"),
                            "checked_columns")
    return fetch_failed.unionByName(catalog)
