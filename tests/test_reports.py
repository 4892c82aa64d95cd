"""Reports and continued runs over the small hand-written tables of the job tests; all rows are made up."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from storetrace.operators import registry as operators
from storetrace.plans import crawl, enrichment, matching, registry, reruns
from test_job_rows import APPLE, CAPTURES, CATALOGS, HISTORY, IDS, capture, row_of, rows, sheet, write_tables

SITE = "https://tv.example/details"
LISTING = {"totalCount": 2, "appList": [{"appId": "4321", "appName": "Blue Chess"}, {"appId": "9", "appName": "Lone"}]}
CRAWL = {
    "sitemap_docs": [("https://tv.example/map.xml", f"<urlset><url><loc>{SITE}/quiz</loc></url><url><loc>{SITE}/news</loc></url><url><loc>{SITE}/late</loc></url></urlset>")],
    "channel_pages": [
        row_of("channel_pages", capture_id=1, url=f"{SITE}/quiz", attempt=1, status_code=200,
               body='<meta name="appstore:bundle_id" content="4321"><meta name="appstore:store_id" content="s1">'),
        row_of("channel_pages", capture_id=2, url=f"{SITE}/news", attempt=1, status_code=200,
               body='<meta name="appstore:bundle_id" content="12345678"><meta name="appstore:developer_url" content="https://news.example">'),
        row_of("channel_pages", capture_id=3, url=f"{SITE}/late", attempt=2, error="timeout")],
    "lg_pages": [row_of("lg_pages", crawl_id="c", page=1, status_code=200, body=json.dumps(LISTING))],
    "search_hits": [("quiz", "quiz.com", 0, 1, "https://quiz.example/home"), ("blue-chess", "chess.com", 0, 1, "https://bluechess.example")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    catalogs = {**CATALOGS, "roku_catalog": [*CATALOGS["roku_catalog"], row_of(
        "roku_catalog", row_ord=2, file_rank=0, appstore_bundle_id="1", url=f"{SITE}/quiz", appName="quiz")]}
    lookups = [capture(30, "apple", "7777777", json.dumps({"results": [{**APPLE["results"][0], "trackId": "id7"}]}), kind="lookup")]
    return write_tables(spark, tmp_path_factory.mktemp("reports"), app_ids=sheet([*IDS, "7777777"]), fetch_log=CAPTURES + lookups,
                        registry_history=HISTORY, **catalogs, **CRAWL)


def test_built_channel_and_listing_catalogs(spark, tables):
    assert rows(crawl.build_roku_catalog(spark, tables).select("url", "appName", "appstore_bundle_id", "appstore_developer_url", "status_code")) == [
        (f"{SITE}/late", "late", None, None, None), (f"{SITE}/news", "news", "12345678", "https://news.example", "200"),
        (f"{SITE}/quiz", "quiz", "4321", "https://quiz.example/home", "200")]
    assert rows(crawl.build_lg_catalog(spark, tables).select("appId", "appName", "Developer_URL")) == [
        ("4321", "Blue Chess", "https://bluechess.example"), ("9", "Lone", None)]
    assert rows(crawl.lookup_built_catalogs(spark, tables)) == [("12345678", "https://news.example", "roku"), ("4321", "https://quiz.example/home", "roku")]


def test_only_missing_urls_are_filled(spark, tables):
    assert rows(matching.backfill_urls(spark, tables)) == [(1, "Four", "N/A"), (2, "quiz", "https://quiz.example/home")]


def test_fetch_plan_leaves_out_what_is_answered(spark, tables):
    plan = {(r["store"], r["bundle_id"], r["kind"]): r["next_attempt"] for r in enrichment.fetch_plan(spark, tables).collect()}
    assert plan == {("galaxy", "com.lost.app", "lookup"): 1, ("galaxy", "vizio.tv", "lookup"): 1, ("android", "vizio.tv", "page"): 1, ("roku", "", "page"): 3}


def test_every_sheet_row_is_answered(spark, tables):
    found = {(r["input_row"], r["developer_url"], r["source_store"], r["status"]) for r in registry.answer_sheets(spark, tables).collect()}
    assert len(found) == len(IDS) + 1
    assert found >= {(0, "https://star.example", "galaxy", "found"), (1, "https://star.example", "galaxy", "found"), (2, "", "", "not found"),
                     (10, "", "", "unmatched"), (11, "", "", "unmatched")}


def test_second_run_goes_on_from_the_first_with_built_catalogs(spark, tables):
    found = {r["bundle_id"]: (r["developer_url"], r["source_store"], r["url_run"]) for r in reruns.rerun_with_built_catalogs(spark, tables).collect()}
    assert found["old"] == ("https://old.example", "lg", 0)  # only in the registry before both runs
    assert found["4321"] == ("https://quiz.example/home", "roku", 2)  # the roku row comes last and was blank at first
    assert found["B00ABCDEFG"] == ("https://river.example", "amazon", 1)


def test_run_report(spark, tables, tmp_path):
    found = {r["store"]: tuple(r)[1:] for r in reruns.store_run_report(spark, tables).collect()}
    assert len(found) == 11 and found["android"] == ("processed", 3, 1, 1, 0, 1, 1) and found["playstation"] == ("no source", 0, 0, 0, 0, 0, 0)
    assert found["lg"] == ("processed", 3, 1, 1, 1, 0, 2)
    # Without captures and one catalog, the other stores still get their rows.
    spark.read.parquet(f"{tables}/app_ids.parquet").write.parquet(f"{tmp_path}/app_ids.parquet")
    spark.read.parquet(f"{tables}/lg_catalog.parquet").write.parquet(f"{tmp_path}/lg_catalog.parquet")
    alone = {r["store"]: tuple(r)[1:4] for r in reruns.store_run_report(spark, str(tmp_path)).collect()}
    assert alone["lg"] == ("processed", 3, 1) and alone["roku"] == ("input missing", 3, 0) and alone["android"] == ("input missing", 3, 0)


def test_policies_are_compared(spark, tables):
    found = {r["bundle_id"]: tuple(r)[1:] for r in reruns.compare_merge_policies(spark, tables).collect()}
    assert found["old"] == (None, "https://old.example", "https://old.example", "https://old.example")
    assert found["com.red.app"] == ("https://star.example", "", "https://star.example", "")
    assert "B00ABCDEFG" not in found


def test_sites_of_developers(spark, tables):
    found = {r["site"]: (r["apps"], r["stores"], r["input_rows"]) for r in reruns.developer_portfolio(spark, tables).collect()}
    stores, apps = defaultdict(set), defaultdict(set)
    urls = {r["bundle_id"]: r["developer_url"] for r in registry.merge_registry_max_url(spark, tables).collect() if r["developer_url"]}
    for r in registry.harmonize_urls(spark, tables).collect():
        if r["bundle_id"] in urls:
            site = urls[r["bundle_id"]].split("//")[-1].split("/")[0]
            apps[site].add(r["bundle_id"])
            stores[site].add(r["source_store"])
    asked = [(i or "").strip() for i in [*IDS, "7777777"]]
    assert found and found == {s: (len(apps[s]), sorted(stores[s]), sum(i in apps[s] for i in asked)) for s in apps}


def test_spellings_of_a_site_are_one(spark):
    urls = ["https://www.Star.example/a", " HTTP://star.example", "star.example/b?c", "https://WWW.star.example:80/", "", "https://", None]
    merged = spark.createDataFrame([(f"id{k}", url, "lg") for k, url in enumerate(urls)] + [("ID0", urls[0], "roku")],
                                   "bundle_id string, developer_url string, source_store string")
    asked = spark.createDataFrame([("id0",), ("id0",), ("id1",), ("id2",), ("id3",), ("ID0",), ("other",), (None,)], "bundle_id string")
    assert rows(operators.developer_sites(merged, merged, asked)) == [
        ("star.example", 4, ["lg", "roku"], 5), ("star.example:80", 1, ["lg"], 1)]
