"""Crawl status, built catalogs and pick quality on small made-up rows with the exact results."""

from __future__ import annotations

from storetrace.operators import catalog_build, lookups, matching, sitemaps

CAPTURES = "capture_id long, url string, attempt int, status_code int, body string, error string"


def test_crawl_status_of_each_page(spark):
    frontier = spark.createDataFrame([("ok",), ("late",), ("gone",), ("open",), ("blank",), ("never",)], "loc string")
    captures = spark.createDataFrame([
        (1, "ok", 1, None, None, "timeout"), (3, "ok", 2, 200, "<p>", None), (2, "ok", 2, 200, "<p>", None),
        (2, "ok", 2, 200, "<p>", None), (4, "ok", 3, 200, "<p>", None),
        (5, "late", 3, 500, None, None), (6, "late", 4, 200, "<p>", None),
        (7, "gone", 3, 404, None, "HTTP 404"), (8, "open", 1, 403, None, "HTTP 403"),
        (9, "blank", 1, 200, "", None), (10, "in no sitemap", 1, 200, "<p>", None)], CAPTURES)
    rows = {r[0]: tuple(r)[1:] for r in sitemaps.channel_crawl_status(frontier, captures).collect()}
    assert rows == {
        "ok": ("ok", "200", 2, 3), "late": ("failed", "N/A", None, 2), "gone": ("failed", "N/A", None, 1),
        "open": ("pending", "N/A", None, 1), "blank": ("pending", "N/A", None, 1), "never": ("pending", "N/A", None, 0)}


def test_tile_catalog_serves_the_lookup_in_page_order(spark):
    tiles = spark.createDataFrame([
        (2, 1, "Later", "vizio.a", "", "https://later.example", "", ""),
        (1, 2, "Second", "vizio.a", "", "https://second.example", "", ""),
        (1, 1, "First", "vizio.b", "vizio.a", "https://first.example", "", "")],
        "page_id long, pos int, data_app_name string, data_app_id string, data_bundle_id string, "
        "data_developer_url string, category string, link string")
    catalog = catalog_build.build_vizio_catalog(tiles)
    assert [r["data_app_name"] for r in catalog.orderBy("row_ord").collect()] == ["First", "Second", "Later"]
    found = lookups.lookup_vizio(spark.createDataFrame([("vizio.a",)], "bundle_id string"), catalog).collect()
    assert [(r["data_app_name"], r["data_developer_url"]) for r in found] == [("Second", "https://second.example")]


def test_quality_of_picks(spark):
    catalog = spark.createDataFrame([
        ("one", "https://www.one.example/x"), ("one", "https://uno.example"), ("two", "N/A"), ("three", "HTTPS://three.example")],
        "appName string, appstore_developer_url string")
    names = spark.createDataFrame([("one",), ("one",), ("two",), ("three",), ("",)], "app_name string")
    good = spark.createDataFrame([("one", "http://uno.example/about"), ("three", "https://other.example"),
                                  ("two", "https://two.example")], "app_name string, href string")
    none = spark.createDataFrame([("one", None)], "app_name string, href string")
    rows = matching.pick_quality(catalog, {"good": good, "none": none}, names).collect()
    assert sorted(map(tuple, rows)) == [("good", 2, 2, 1), ("none", 2, 0, 0)]
    rows = matching.pick_quality(catalog.limit(0), {"good": good, "none": none}, names).collect()
    assert sorted(map(tuple, rows)) == [("good", 0, 0, 0), ("none", 0, 0, 0)]


def test_names_wait_in_the_first_column_with_page_urls(spark):
    catalog = spark.createDataFrame([("https://a.example/blue/", "x"), ("https://b.example/blue", "y"), (None, "z")],
                                    "link string, domain string")
    assert matching.url_column(catalog) == "link"
    assert matching.url_column(catalog.select("link").toDF("Link")) is None
    assert list(map(tuple, matching.waiting_names(catalog, "link").collect())) == [("blue", 2)]
