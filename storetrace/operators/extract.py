"""Field extraction from captured response bodies (HTML pages, JSON lookups).

Fields are read from each capture before any shuffle, so page bodies are never
moved across the network. What several fields need, such as a page without its
comments and scripts, is a column of a projection of its own: Spark works it out
once for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetrace.functions import html

META_FIELDS = {"store_id": "appstore:store_id", "bundle_id_tag": "appstore:bundle_id",
               "developer_url": "appstore:developer_url"}
LINK_FIELDS = {"developer_website": "Developer Website", "app_support": "App Support",
               "privacy_policy": "Privacy Policy"}
PAGE_FIELDS = (*META_FIELDS, *LINK_FIELDS)
LOOKUP_FIELDS = ("trackId", "bundleId", "trackName", "artistName", "averageUserRating",
                 "userRatingCount", "sellerUrl")
SELLER_FIELDS = {"trade_name": "sellerTradeName", "site": "sellerSite",
                 "address": "firstSellerAddress", "registration_number": "registrationNumber"}

# A JSON string, and a number that stands as a value behind a key. Each match starts where the last
# one ended and passes whole strings, so that nothing inside a string is taken for a number.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = rf"(?s)\G((?:[^\"]++|{_STRING}(?!\s*+:\s*+-?[0-9]))*+{_STRING}\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)"


def with_page_fields(rows: DataFrame, names: Sequence[str] = PAGE_FIELDS, pages: Column | None = None) -> DataFrame:
    """The rows plus ``page``, a struct of the named meta values and labelled links of ``body`` ('' when absent).

    ``pages`` tells which rows to read; the others get nulls.
    """
    columns = rows.columns
    body = F.col("body") if pages is None else F.when(pages, F.col("body"))
    rows = rows.withColumn("_clean", html.inert_removed(body))
    if any(n in META_FIELDS for n in names):
        rows = rows.withColumn("_metas", html.named_metas(F.col("_clean")))
    if any(n in LINK_FIELDS for n in names):
        rows = rows.withColumn("_anchors", html.labeled_anchors(F.col("_clean")))
    values = [html.meta_content(F.col("_metas"), META_FIELDS[n]) if n in META_FIELDS
              else html.labeled_href(F.col("_anchors"), LINK_FIELDS[n]) for n in names]
    page = F.struct(*[v.alias(n) for n, v in zip(names, values)])
    return rows.select(*columns, (page if pages is None else F.when(pages, page)).alias("page"))


def json_value(body: Column) -> Column:
    """The text of the JSON value that makes up the whole body; null if anything else is there.

    The body is read as the first of two items of a list, which text behind the value
    breaks. Keys may repeat.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit(', "end of body"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.when((F.size(items) == 2) & (F.get(items, 1) == "end of body"), F.coalesce(F.get(items, 0), F.lit("null")))


def lookup_fields(value: Column, body: Column) -> Column:
    """First result of an apple lookup body, every field in its JSON text form.

    ``value`` is the body's :func:`json_value`. ``found`` is false when ``results`` is empty or missing.
    """
    # Quoted numbers keep the form they are written in: 4.00 stays 4.00, and 1e3 stays 1e3.
    written = F.regexp_replace(F.when(value.isNotNull(), body), _NUMBER, '$1"$2"')
    first = F.get(F.from_json(written, f"results array<struct<{', '.join(f'{c}: string' for c in LOOKUP_FIELDS)}>>")["results"], 0)
    size = F.size(F.from_json(F.get_json_object(value, "$.results"), "array<string>"))
    return F.struct(F.coalesce(size > 0, F.lit(False)).alias("found"), *[first[c].alias(c) for c in LOOKUP_FIELDS])


def seller_is_valid(value: Column, body: Column) -> Column:
    """Whether a galaxy detail body is a JSON object whose ``SellerInfo`` is no explicit null (a missing one is fine).

    ``value`` is the body's :func:`json_value`.
    """
    is_null = F.array_contains(F.json_object_keys(value), "SellerInfo") & F.get_json_object(value, "$.SellerInfo").isNull()
    return F.coalesce(value.isNotNull() & body.rlike(r"^\s*\{") & ~is_null, F.lit(False))


def seller_fields(value: Column) -> Column:
    """Seller fields of a galaxy detail body's :func:`json_value`; missing keys and nulls give ''."""
    seller = F.from_json(value, f"SellerInfo struct<{', '.join(f'{c}: string' for c in SELLER_FIELDS.values())}>")["SellerInfo"]
    return F.struct(*[F.coalesce(seller[key], F.lit("")).alias(name) for name, key in SELLER_FIELDS.items()])
