"""Sitemaps, paged listing captures and tile pages, on made-up documents."""

from __future__ import annotations

import json

from storetrace.operators import listings, sitemaps

NS = 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'


def docs(spark, rows):
    return spark.createDataFrame(rows, "url string, body string")


def test_explode_sitemaps_kinds_and_errors(spark):
    d = docs(spark, [
        ("idx", f'<?xml version="1.0"?><sitemapindex {NS}><sitemap><loc>c1</loc></sitemap>'
                f'<sitemap><loc>c2</loc></sitemap></sitemapindex>'),
        ("c1", f'<urlset {NS}><url><loc>p1</loc><lastmod>2026-01-01</lastmod></url>'
               f'<url><loc>p2</loc><priority>0.5</priority></url><url><loc>p1</loc></url></urlset>'),
        ("pref", '<sm:urlset xmlns:sm="http://www.sitemaps.org/schemas/sitemap/0.9">'
                 '<sm:url><sm:loc>p3</sm:loc></sm:url></sm:urlset>'),
        ("null", None), ("html", "<html><body>Not found</body></html>"), ("junk", "not xml at all"),
    ])
    rows = {(r.sitemap_url, r.pos): (r.kind, r.loc, r.lastmod, r.priority)
            for r in sitemaps.explode_sitemaps(d).collect()}
    assert rows[("idx", 1)] == ("sitemap", "c1", None, None)
    assert rows[("c1", 1)] == ("url", "p1", "2026-01-01", None)
    assert rows[("c1", 2)] == ("url", "p2", None, "0.5")
    assert rows[("pref", 1)] == ("url", "p3", None, None)
    for bad in ("null", "html", "junk"):
        assert rows[(bad, None)] == ("error", None, None, None)
    entries = sitemaps.explode_sitemaps(d)
    expanded = sorted(tuple(r) for r in sitemaps.expand_sitemap_index(entries).collect())
    assert expanded == [("idx", "c1", "p1"), ("idx", "c1", "p1"), ("idx", "c1", "p2")]
    assert [tuple(r) for r in sitemaps.uncaptured_children(entries, d).collect()] == [("idx", "c2")]
    assert sorted(r.loc for r in sitemaps.crawl_frontier(entries).collect()) == ["p1", "p2", "p3"]


def page(total, n, start=0):
    body = {"appList": [{"appId": str(start + i), "appName": f"App {start + i}", "downCount": 7}
                        for i in range(n)]}
    if total is not None:
        body["totalCount"] = total
    return json.dumps(body)


def test_page_cutoff_and_flatten(spark):
    from datetime import datetime
    t = datetime(2026, 3, 1)
    rows = [("a", 1, 200, page(5, 2), t), ("a", 2, 200, page("5", 2, 2), t), ("a", 3, 200, page(5, 2, 4), t),
            ("a", 4, 200, page(5, 2, 6), t),                         # total reached before page 4
            ("b", 1, 200, page("7", 2), t), ("b", 2, 500, None, t), ("b", 3, 200, page(7, 2, 2), t),
            ("c", 1, 200, page(None, 3), t), ("c", 2, 200, page(None, 3, 3), t),
            ("d", 1, 200, page(9, 0), t),
            ("a", 1, 200, page(5, 2), t)]                            # a re-loaded copy
    pages = spark.createDataFrame(rows, "crawl_id string, page int, status_code int, body string, "
                                        "fetched_at timestamp")
    kept = sorted(tuple(r) for r in listings.page_cutoff(pages).collect())
    assert kept == [("a", 1, 2), ("a", 2, 2), ("a", 3, 2), ("b", 1, 2), ("c", 1, 3)]
    apps = listings.explode_catalog_pages(pages, listings.page_cutoff(pages))
    got = sorted((r.crawl_id, r.page, r.pos, r.fields["appId"], r.fields["downCount"])
                 for r in apps.collect())
    assert got[:3] == [("a", 1, 1, "0", "7"), ("a", 1, 2, "1", "7"), ("a", 2, 1, "2", "7")]
    assert len(got) == 2 + 2 + 2 + 2 + 3


# A made-up TV listing page: tab buttons (index 1 labelled twice), sections by
# tab, tiles with padded names, links inside, missing and relative, and a footer link.
TILE_PAGE = """<html><body>
<div class="tabs"><button class="v20-tabs__accordion" data-tab-index="0">Movies &amp; TV</button>
<button class="v20-tabs__accordion x" data-tab-index="1">Old</button>
<button class="v20-tabs__accordion" data-tab-index="1"> Kids </button></div>
<section data-tab-index="0">
 <div class="tile" data-app-name="  Alpha " data-app-id="vizio.alpha" data-bundle-id="com.alpha"
      data-developer-url="https://alpha.example"><a class="btn btn-primary" href="https://store/alpha">Get</a></div>
 <div class="tile" data-app-name="Beta"><a class="btn-primary" href="/relative">Get</a></div>
</section>
<section data-tab-index="1"><div><div class="tile" data-app-name="Gamma" data-app-id="vizio.gamma">
 <img src="g.png"><br></div></div></section>
<div class="tile" data-app-name="Delta"></div>
<footer><a class="btn-primary" href="https://footer.example">More</a></footer>
</body></html>"""
