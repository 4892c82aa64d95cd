"""Whole jobs over small hand-written tables, with the exact rows they return.

All IDs, pages, lookups and catalog rows here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from storetrace.operators.registry import merge_registry
from storetrace.plans import enrichment, registry
from storetrace.sources.tables import SCHEMAS
from storetrace.streaming.incremental import incremental_registry

PAGE = """<html><head><meta name="appstore:store_id" content="{0}-store">
<meta name="appstore:bundle_id" content="{0}-bundle"><meta name="appstore:developer_url" content="https://{0}.example">
</head><body><a href="https://{0}.example/web">Developer Website</a><a href="https://{0}.example/help">App Support</a>
<a href="https://{0}.example/privacy">Privacy Policy</a></body></html>"""
META = ("{0}-store", "{0}-bundle", "https://{0}.example")
LINKS = ("https://{0}.example/web", "https://{0}.example/help", "https://{0}.example/privacy")
APPLE = {"results": [{"trackId": 77, "bundleId": "id123456", "trackName": "Pear", "artistName": "Pip",
                      "averageUserRating": 4.0, "userRatingCount": 9, "sellerUrl": "https://pear.example/seller"}]}
GALAXY = {"SellerInfo": {"sellerTradeName": "Star", "sellerSite": "https://star.example"}}

IDS = ["com.red.app", " com.red.app ", "com.lost.app", "B00ABCDEFG", "9NBLGGH4X", "G12345", "12345678", "id123456",
       "4321", "vizio.tv", None, "?"]


def values(pattern, name):
    return tuple(v.format(name) for v in pattern)


def capture(fetch_id, store, bundle_id, body, kind="page", attempt=1, status=200, error=None, day=1):
    return (fetch_id, store, bundle_id, kind, f"https://{store}.example/{bundle_id}", attempt, status, body, error,
            datetime(2024, 1, day))


CAPTURES = [
    capture(1, "android", "com.red.app", None, status=500, error="HTTP 500"),
    capture(2, "android", "com.red.app", PAGE.format("red"), attempt=2, day=9),
    capture(2, "android", "com.red.app", PAGE.format("red"), attempt=2, day=9),
    capture(3, "android", "com.lost.app", None, attempt=3, status=404, error="HTTP 404"),
    capture(4, "android", "com.not.routed", PAGE.format("other")),
    capture(5, "amazon", "B00ABCDEFG", PAGE.format("river")),
    capture(6, "microsoft", "9NBLGGH4X", PAGE.format("pane")),
    capture(7, "samsung", "G12345", PAGE.format("sam")),
    capture(8, "zeasn", "12345678", PAGE.format("zea")),
    capture(9, "apple", "id123456", json.dumps(APPLE), kind="lookup"),
    capture(10, "apple", "id123456", PAGE.format("pear")),
    capture(11, "apple", "12345678", '{"results": []}', kind="lookup"),
    capture(12, "galaxy", "com.red.app", json.dumps(GALAXY), kind="lookup"),
]


def row_of(table, **known):
    return tuple(known.get(name) for name in SCHEMAS[table].names)


CATALOGS = {
    "roku_catalog": [row_of("roku_catalog", row_ord=1, file_rank=0, appstore_bundle_id="4321.0",
                            appstore_developer_url="N/A", appName="Four")],
    "lg_catalog": [row_of("lg_catalog", row_ord=1, file_rank=0, appId="4321", Developer_URL="https://lg.example")],
    "vizio_catalog": [row_of("vizio_catalog", row_ord=1, file_rank=0, data_app_id="vizio.tv",
                             data_developer_url="https://tv.example")],
}
HISTORY = [("com.red.app", "", "android"), ("old", "https://old.example", "lg")]


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sheet(ids, week=1):
    return [row_of("app_ids", input_row=i, bundle_id=v, sheet="s", batch_no=week) for i, v in enumerate(ids)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), app_ids=sheet(IDS), fetch_log=CAPTURES,
                        registry_history=HISTORY, **CATALOGS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


RED = ("com.red.app", "https://android.example/com.red.app", "200", *values(META, "red"))
RIVER = ("B00ABCDEFG", "https://amazon.example/B00ABCDEFG", "200", *values(META, "river"), *values(LINKS, "river"))


@pytest.mark.parametrize("job, expected", [
    ("enrich_android", RED),
    ("append_batches", RED),
    ("enrich_amazon", RIVER),
    ("enrich_microsoft", ("9NBLGGH4X", "https://microsoft.example/9NBLGGH4X", "200", "pane-store", "https://pane.example")),
    ("enrich_samsung", ("G12345", "https://samsung.example/G12345", "200", *values(META, "sam"))),
    ("enrich_zeasn", ("12345678", "https://zeasn.example/12345678", "200", *values(META, "zea"))),
    ("enrich_galaxy", ("com.red.app", "Star", "https://star.example", "", "")),
    ("enrich_apple", ("id123456", "77", "id123456", "Pear", "Pip", "4.0", "9", "https://pear.example/seller",
                      *values(META, "pear"), *values(LINKS, "pear"))),
    ("conform_schema", (RIVER[1], RIVER[0], *RIVER[2:], "")),
])
def test_store_rows(spark, tables, job, expected):
    assert rows(getattr(enrichment, job)(spark, tables)) == [expected]


def test_failures(spark, tables):
    found = {(r["store"], r["bundle_id"]): r["error"] for r in enrichment.store_failures(spark, tables).collect()}
    assert found == {("android", "com.lost.app"): "HTTP 404", ("apple", "12345678"): "not found",
                     ("roku", "12345678"): "not found in catalog", ("lg", "12345678"): "not found in catalog"}


STORE_URLS = [
    ("12345678", "https://zea.example", "zeasn"), ("4321", "", "roku"), ("4321", "https://lg.example", "lg"),
    ("9NBLGGH4X", "https://pane.example", "microsoft"), ("B00ABCDEFG", "https://river.example", "amazon"),
    ("G12345", "https://sam.example", "samsung"), ("com.red.app", "https://red.example", "android"),
    ("com.red.app", "https://star.example", "galaxy"), ("id123456", "https://pear.example/seller", "apple"),
    ("vizio.tv", "https://tv.example", "vizio")]


def test_urls_of_all_stores(spark, tables):
    assert rows(registry.harmonize_urls(spark, tables)) == sorted(STORE_URLS, key=repr)


def test_whole_job(spark, tables):
    beaten = [("4321", "", "roku"), ("com.red.app", "https://red.example", "android")]
    expected = sorted((r for r in STORE_URLS if r not in beaten), key=repr)
    assert rows(registry.resolve_developer_urls(spark, tables)) == expected
    assert rows(registry.merge_registry_max_url(spark, tables)) == expected


def test_stream_takes_up_answers_captured_after_their_week(spark, tmp_path):
    early = write_tables(spark, tmp_path / "early", registry_history=HISTORY)
    late = write_tables(spark, tmp_path / "late", registry_history=HISTORY, fetch_log=CAPTURES, **CATALOGS)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def land(ids, week):
        spark.createDataFrame(sheet(ids, week), SCHEMAS["app_ids"]).coalesce(1).write.mode("append").parquet(landing)

    land(IDS[:6], 1)
    assert rows(incremental_registry(spark, landing, early, state)) == sorted(HISTORY, key=repr)
    land(IDS[6:], 2)
    final = rows(incremental_registry(spark, landing, late, state))
    history = spark.createDataFrame(HISTORY, SCHEMAS["registry_history"])
    fresh = spark.createDataFrame(STORE_URLS, SCHEMAS["registry_history"])
    assert final == rows(merge_registry(fresh, history, "insert_only"))
    assert rows(incremental_registry(spark, landing, late, state)) == final
    # Each batch holds its own new rows only.
    added = spark.read.parquet(f"{state}/registry")
    assert added.where("batch = 0").count() == 0
    assert added.count() == len(final) - len(HISTORY)


def test_waiting_ids_are_answered_without_a_new_sheet(spark, tmp_path):
    early = write_tables(spark, tmp_path / "early", registry_history=HISTORY)
    late = write_tables(spark, tmp_path / "late", registry_history=HISTORY, fetch_log=CAPTURES, **CATALOGS)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    spark.createDataFrame(sheet(IDS), SCHEMAS["app_ids"]).write.parquet(landing)
    assert rows(incremental_registry(spark, landing, early, state)) == sorted(HISTORY, key=repr)
    history, fresh = (spark.createDataFrame(r, SCHEMAS["registry_history"]) for r in (HISTORY, STORE_URLS))
    final = rows(incremental_registry(spark, landing, late, state))
    assert final == rows(merge_registry(fresh, history, "insert_only")) and len(final) > len(HISTORY)
    assert rows(incremental_registry(spark, landing, late, state)) == final
