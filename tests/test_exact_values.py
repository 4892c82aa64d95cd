"""Small hand-written inputs with the exact rows that the jobs must give for them."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from storetrace.operators import catalog_build, extract, requests, sitemaps
from storetrace.plans import matching as matching_jobs
from storetrace.sources import sinks


def test_csv_export_keeps_white_space(spark, tmp_path):
    rows = [(" padded ", 'say "hi"'), ("\ttab", "two\nlines")]
    sinks.export_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"))
    assert sorted(map(tuple, sinks.read_csv_text(spark, str(tmp_path / "out")).collect())) == sorted(rows)


def lookup(spark, body):
    value = extract.json_value(F.col("body"))
    return spark.createDataFrame([(body,)], "body string").select(extract.lookup_fields(value, F.col("body")).alias("f")).first()["f"]


def test_lookup_numbers_keep_their_written_form(spark):
    row = lookup(spark, '{"resultCount": 1, "results": [{"trackId": 12, "averageUserRating": 4.0}]}')
    assert (row["trackId"], row["averageUserRating"], row["found"]) == ("12", "4.0", True)
    row = lookup(spark, r'''{"results": [{"trackName": "a \": 5, \\", "artistName": ":5", "trackId" : 1e3, "userRatingCount":-4.50, "sellerUrl": null}]}''')
    assert tuple(row) == (True, "1e3", None, 'a ": 5, \\', ":5", None, "-4.50", None)


def test_only_whole_bodies_are_json(spark):
    good = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', "[1]", "null"]
    bad = ['{"a":1}<html>', '{"a":1}{"b":2}', '{"a":1}, 0]', "{'a':1}", '{"a":1,}', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "body string").select(extract.json_value(F.col("body"))).collect()
    assert [r[0] is not None for r in rows] == [True] * len(good) + [False] * len(bad)


def test_a_lookup_with_an_odd_track_gives_no_page_request(spark):
    rows = spark.createDataFrame([("a", "id12"), ("b", None), ("c", "12")], "bundle_id string, trackId string")
    assert [tuple(r) for r in requests.build_apple_page_requests(rows).collect()] == [("c", 12, "https://apps.catalog.example/app/id12")]


def test_text_after_the_root_element_is_no_sitemap(spark):
    good = "<?xml version='1.0'?><urlset><url><loc>https://a.example/x</loc></url></urlset>\n<!-- end -->"
    docs = spark.createDataFrame([("good", good), ("bad", good + "text")], "url string, body string")
    assert {r["sitemap_url"]: r["kind"] for r in sitemaps.explode_sitemaps(docs).collect()} == {"good": "url", "bad": "error"}


def test_a_second_root_element_is_no_sitemap(spark):
    one = "<urlset><url><loc>https://a.example/x</loc></url><!-- </urlset> --></urlset>"
    docs = spark.createDataFrame([("one", one), ("two", one + one), ("odd", one + "<urlset/>" + one)], "url string, body string")
    assert {r["sitemap_url"]: r["kind"] for r in sitemaps.explode_sitemaps(docs).collect()} == {"one": "url", "two": "error", "odd": "error"}


def test_names_whose_hits_all_rank_low_keep_a_row(spark, tmp_path):
    hits = [("quiz", "quiz.com", 1, 7, "https://quiz.example"), ("chess", "chess.com", 1, 1, "https://chess.example")]
    spark.createDataFrame(hits, "app_name string, query string, query_ord int, hit_rank int, href string"
                          ).write.parquet(str(tmp_path / "search_hits.parquet"))
    assert {tuple(r) for r in matching_jobs.pick_by_score(spark, str(tmp_path)).collect()} == {
        ("quiz", None), ("chess", "https://chess.example")}


def test_names_in_other_scripts_do_not_share_a_url(spark):
    apps = [{"appId": "1", "appName": "Радио"}, {"appId": "2", "appName": "新聞台"}]
    pages = spark.createDataFrame([("c", 1, 200, json.dumps({"totalCount": 2, "appList": apps}))],
                                  "crawl_id string, page int, status_code int, body string").withColumn("fetched_at", F.current_timestamp())
    hits = spark.createDataFrame([("新聞台", "q", 1, 1, "https://news.example")],
                                 "app_name string, query string, query_ord int, hit_rank int, href string")
    rows = catalog_build.build_lg_catalog(pages, hits).collect()
    assert {r["appName"]: r["Developer_URL"] for r in rows} == {"Радио": None, "新聞台": "https://news.example"}


def test_a_large_store_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        ids = spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias("bundle_id"), F.lit("android").alias("store"))
        written = sinks.write_routes(spark, ids.repartition(8), str(tmp_path / "routes"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "routes" / "store=android").glob("*.parquet"))) > 1
    assert written.count() == 100_000
    assert sinks.read_routes(spark, str(tmp_path / "routes"), "roku").count() == 0
