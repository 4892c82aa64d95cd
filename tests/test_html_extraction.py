"""Meta-tag and labelled-link extraction runs inside the JVM as regular expressions.

It is checked against a tree walk with the standard library's HTML parser,
over every captured page of the test tables and over hand-built pages with the
awkward cases: comments, scripts, quoting, entities, nesting and repeats.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from html_tree_walk import LINK_LABELS, META_NAMES, read_page
from storetrace.operators.extract import with_page_fields
from storetrace.plans import enrichment

FIELDS = list(META_NAMES) + list(LINK_LABELS)

# Made-up store pages for the test, each with the values it must yield.
PAGES = [
    ('<html><head><meta name="appstore:store_id" content="123"></head></html>',
     {"store_id": "123"}),
    ("<meta content='https://a.example/x?a=1&amp;b=2' name='appstore:developer_url'>",
     {"developer_url": "https://a.example/x?a=1&b=2"}),
    ('<meta name=appstore:bundle_id content=com.x.y>', {"bundle_id_tag": "com.x.y"}),
    ('<!-- <meta name="appstore:store_id" content="decoy"> -->'
     '<meta name="appstore:store_id" content="real">', {"store_id": "real"}),
    ('<script>var s = \'<meta name="appstore:store_id" content="decoy">\';</script>'
     '<meta name="appstore:store_id" content="after-script">', {"store_id": "after-script"}),
    ('<meta name="appstore:store_id" content="first"><meta name="appstore:store_id" content="second">',
     {"store_id": "first"}),
    ('<meta data-x="name=appstore:store_id" content="decoy"><meta name="other" content="x">', {}),
    ('<META NAME="appstore:store_id" CONTENT="upper">', {"store_id": "upper"}),
    ('<meta name="appstore:store_id" data-note="a > b" content="gt">', {"store_id": "gt"}),
    ('<a href="https://dev.example">Developer Website</a>',
     {"developer_website": "https://dev.example"}),
    ('<a href="https://x.example"><span>Developer Website</span></a>', {}),
    ('<a href="https://y.example"><img src="i.png">App Support &amp; Help</a>',
     {"app_support": "https://y.example"}),
    ('<a class="c" href="https://p.example/?q=1&amp;r=2"><span>icon</span>Privacy Policy</a>',
     {"privacy_policy": "https://p.example/?q=1&r=2"}),
    ('<a href="https://w.example">\n  <span>Developer Website</span></a>', {}),
    ('<a href="https://lower.example">developer website</a>', {}),
    ('<!-- <a href="https://decoy.example">App Support</a> -->'
     '<a href="https://s.example">App Support</a><a href="https://t.example">App Support</a>',
     {"app_support": "https://s.example"}),
    ('<a href="https://n.example"><span><svg><path d="M0"/></svg></span>Developer Website</a>',
     {"developer_website": "https://n.example"}),
    ('<a href="https://o.example"><b><i>x</i></b><span>App Support</span></a>', {}),
    ('<meta name="appstore:developer_url" content="https&colon;&sol;&sol;e.example&sol;?a&equals;1&amp;colon;">',
     {"developer_url": "https://e.example/?a=1&colon;"}),
    ('<meta name="appstore:store_id"content="close">', {"store_id": "close"}),
    ('<meta name="appstore:store_id"><meta name="appstore:store_id" content="later">', {"store_id": "later"}),
    ('<meta name="appstore:store_id" content><meta name="appstore:store_id" content="later">', {}),
    ('', {}),
    ('not html at all <<< >>>', {}),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_captured_pages_match_tree_walk(spark, folder):
    path = data_dir(folder)
    meta = {r["fetch_id"]: r for r in enrichment.extract_store_meta(spark, path).collect()}
    links = {r["fetch_id"]: r for r in enrichment.extract_labeled_links(spark, path).collect()}
    pages = duckdb.sql(f"SELECT DISTINCT fetch_id, body FROM '{path}/fetch_log.parquet' "
                       "WHERE kind = 'page' AND body IS NOT NULL").fetchall()
    assert len(pages) == len(meta) == len(links)
    for fetch_id, body in pages:
        got = {**meta[fetch_id].asDict(), **links[fetch_id].asDict()}
        got.pop("fetch_id")
        assert got == read_page(body), fetch_id


def test_hand_built_pages(spark):
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(PAGES)], "i int, body string")
    rows = with_page_fields(df).select("i", F.col("page").alias("f")).orderBy("i").collect()
    for (body, want), row in zip(PAGES, rows):
        expected = {k: want.get(k, "") for k in FIELDS}
        assert row["f"].asDict() == expected, body
        assert read_page(body) == expected, body


def test_null_page_gives_blank_fields(spark):
    df = spark.createDataFrame([(None,)], "body string")
    row = with_page_fields(df).select(F.col("page").alias("f")).first()
    assert row["f"].asDict() == {k: "" for k in FIELDS}
