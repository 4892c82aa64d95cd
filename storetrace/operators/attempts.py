"""Resolving fetch attempts into one outcome per store request.

The outside fetcher records every attempt in ``fetch_log``. Per request
(store, bundle_id, kind) the outcome is the earliest successful attempt within
the store's retry limit, else ``failed`` once the limit is used up, else
``pending``. An ok request carries its winning attempt's status as text (null
when the capture has none, which galaxy lookups allow); the others carry
``N/A``. Fields are extracted from each successful attempt's body on the
map side, so the only shuffle carries small rows; every aggregate is
insensitive to re-loaded copies of an attempt (same ``fetch_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetrace.operators.extract import PAGE_FIELDS, json_value, lookup_fields, seller_fields, seller_is_valid, with_page_fields
from storetrace.stores import STORES

KEYS = ["store", "bundle_id", "kind"]
ALL_FIELDS = (*PAGE_FIELDS, "lookup", "seller")
# What a developer URL can come from.
URL_FIELDS = ("developer_url", "lookup", "seller")


def retry_limit(store: Column) -> Column:
    """The fetcher's attempt limit per store (3, but 1 for apple)."""
    limit = F.lit(3)
    for s in STORES:
        if s.max_attempts != 3:
            limit = F.when(store == s.name, F.lit(s.max_attempts)).otherwise(limit)
    return limit


def with_fields(fetch_log: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """The captures plus ``ok``, whether the attempt counts as a success for its store, and ``fields``.

    ``fields`` names what to read from the bodies of successful attempts: values of a page, ``lookup``
    and ``seller``. They come as a struct with the parts page, lookup and seller, as far as they are named.
    """
    columns = fetch_log.columns
    kind, store, body, ok = F.col("kind"), F.col("store"), F.col("body"), F.col("ok")
    base = (F.col("attempt") <= retry_limit(store)) & F.col("error").isNull()
    rows = fetch_log.withColumn("_value", F.when(store.isin("galaxy", "apple") & (kind == "lookup") & base, json_value(body)))
    rows = rows.withColumn("ok", F.coalesce(
        F.when(store == "galaxy", base & seller_is_valid(F.col("_value"), body))
        .when(store == "android", base & (F.col("status_code") == 200) & (F.length(body) > 0))
        .otherwise(base & (F.col("status_code") == 200)), F.lit(False)))
    parts = []
    if names := [f for f in fields if f in PAGE_FIELDS]:
        rows = with_page_fields(rows, names, ok & (kind == "page"))
        parts.append(F.col("page"))
    if "lookup" in fields:
        parts.append(F.when(ok & (store == "apple") & (kind == "lookup"), lookup_fields(F.col("_value"), body)).alias("lookup"))
    if "seller" in fields:
        parts.append(F.when(ok & (store == "galaxy"), seller_fields(F.col("_value"))).alias("seller"))
    return rows.select(*columns, "ok", (F.struct(*parts) if parts else F.lit(None)).alias("fields"))


def resolve_with_fields(fetch_log: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """One row per request with its outcome, last attempt and the winning attempt's ``fields``.

    Without any, no body is parsed beyond the success test.
    """
    rows = with_fields(fetch_log, fields).select(*KEYS, "fetch_id", "url", "attempt", "status_code", "error",
                                                 "fetched_at", "ok", "fields")
    winner = F.struct("attempt", "status_code", "fetch_id", "url", "fetched_at", "fields")
    last = F.struct("url", "error")
    agg = rows.groupBy(*KEYS).agg(
        F.min_by(winner, F.when(F.col("ok"), F.struct("attempt", "fetch_id"))).alias("win"),
        F.max("attempt").alias("max_attempt"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max_by(last, F.struct("attempt", "fetched_at", "fetch_id")).alias("last"))
    limit = retry_limit(F.col("store"))
    outcome = (F.when(F.col("win").isNotNull(), F.lit("ok"))
               .when(F.col("max_attempt") >= limit, F.lit("failed"))
               .otherwise(F.lit("pending")))
    return agg.select(
        *KEYS, outcome.alias("outcome"),
        F.col("win.attempt").alias("attempt"),
        F.when(F.col("win").isNotNull(), F.col("win.status_code").cast("string"))
        .otherwise(F.lit("N/A")).alias("status_code"),
        F.col("win.fetch_id").alias("fetch_id"),
        "attempts",
        F.col("win.url").alias("ok_url"),
        F.col("win.fetched_at").alias("ok_fetched_at"),
        F.col("win.fields").alias("fields"),
        F.col("last.url").alias("last_url"),
        F.col("last.error").alias("last_error"),
        (F.col("max_attempt") + 1).alias("next_attempt"))


RESOLVED_COLUMNS = ["store", "bundle_id", "kind", "outcome", "attempt", "status_code", "fetch_id",
                    "attempts"]


def resolve_attempts(fetch_log: DataFrame) -> DataFrame:
    """One outcome per captured store request (ok / failed / pending)."""
    return resolve_with_fields(fetch_log, fields=()).select(*RESOLVED_COLUMNS)


def outcome_counts(resolved: DataFrame) -> DataFrame:
    """Requests per (store, kind) by outcome."""
    return resolved.groupBy("store", "kind").agg(
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "pending").alias("pending"))


def retry_requests(resolved: DataFrame) -> DataFrame:
    """Pending requests as a request table: url of the last attempt and the next attempt number."""
    return resolved.where(F.col("outcome") == "pending").select(
        "store", "bundle_id", "kind", F.col("last_url").alias("url"),
        F.col("next_attempt").cast("int").alias("next_attempt"))
