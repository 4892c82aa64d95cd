"""Jobs without a SQL statement, checked against plain-Python versions over the real tables.

Scoring and picking follow the matching rules step by step over every search
hit; sitemap entries are read with the standard library's XML parser.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from difflib import SequenceMatcher

import duckdb
import pytest

from table_checks import data_dir
from storetrace.plans import crawl, matching

BLOCKED = ("encyclo.example.org", "channels.tvstore.example")


def norm(text):
    return re.sub(r"[^a-z0-9]", "", text.lower())


def domain_of(href):
    return re.sub(r"^https?://(www\.)?", "", href).split("/")[0]


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a, b):
    return 2 * lcs(a, b) / (len(a) + len(b)) if a or b else 0.0


def token_set(a, b):
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    c = " ".join(sorted(ta & tb))
    x = (c + " " + " ".join(sorted(ta - tb))).strip()
    y = (c + " " + " ".join(sorted(tb - ta))).strip()
    return max(ratio(c, x), ratio(c, y), ratio(x, y))


def python_picks(hits):
    """(scores by (name, href), pick by name) following the matching rules."""
    by_name = {}
    for name, query_ord, rank, href in sorted(hits, key=lambda h: (h[0], h[1], h[2], h[3] or "")):
        if rank <= 5:
            by_name.setdefault(name, []).append(href)
    scores, picks = {}, {}
    for name, hrefs in by_name.items():
        seen, cands = set(), []
        for href in hrefs:
            if href is None or href in seen:
                continue
            seen.add(href)
            if href and not any(b in href for b in BLOCKED):
                cands.append(href)
        accepted = []
        for pos, href in enumerate(cands, start=1):
            dom = domain_of(href)
            nw, dw = re.findall("[a-z0-9]+", name.lower()), re.findall("[a-z0-9]+", dom.lower())
            common = set(nw) & set(dw)
            partial = 0.8 if any(len(w) > 3 for w in common) else 0.0
            initials = "".join(w[0] for w in nw)
            acronym = 0.7 if len(nw) >= 2 and initials in norm(dom) else 0.0
            seq = SequenceMatcher(None, norm(name), norm(dom), autojunk=False).ratio() \
                if (norm(name) or norm(dom)) else 0.0
            tok = token_set(name, dom)
            score = 0.2 * seq + 0.4 * tok + 0.3 * partial + 0.1 * acronym
            scores[(name, href)] = (pos, round(seq, 9), round(tok, 9), len(common), partial, acronym,
                                    round(score, 9))
            if seq >= 0.4 or tok >= 0.5 or partial >= 0.5 or score >= 0.4 or common:
                accepted.append((len(common), score, -pos, href))
        if accepted:
            picks[name] = max(accepted)[3]
        else:
            picks[name] = next((h for h in hrefs if h and "encyclo.example.org" not in h), None)
    return scores, picks


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scores_and_picks(spark, folder):
    path = data_dir(folder)
    hits = duckdb.sql(f"SELECT app_name, query_ord, hit_rank, href FROM '{path}/search_hits.parquet'").fetchall()
    scores, picks = python_picks(hits)
    got = {(r.app_name, r.href): (r.position, round(r.seq, 9), round(r.token, 9), r.shared, r.partial,
                                  r.acronym, round(r.score, 9))
           for r in matching.score_candidates(spark, path).collect()}
    assert got == scores
    assert {r.app_name: r.href for r in matching.pick_by_score(spark, path).collect()} == picks


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_sitemap_entries(spark, folder):
    path = data_dir(folder)
    docs = duckdb.sql(f"SELECT url, body FROM '{path}/sitemap_docs.parquet'").fetchall()
    expected = set()
    for url, body in docs:
        try:
            root = ET.fromstring(body) if body else None
        except ET.ParseError:
            root = None
        entries = []
        if root is not None:
            def local(tag):
                return tag.rsplit("}", 1)[-1]
            urls = [e for e in root if local(e.tag) == "url"]
            maps = [e for e in root if local(e.tag) == "sitemap"]
            for kind, items in (("url", urls), ("sitemap", maps)):
                if items:
                    for pos, e in enumerate(items, start=1):
                        fields = {local(c.tag): c.text for c in e}
                        entries.append((url, pos, kind, fields.get("loc"), fields.get("lastmod"),
                                        fields.get("changefreq"), fields.get("priority")))
                    break
        expected.update(entries or [(url, None, "error", None, None, None, None)])
    got = {tuple(r) for r in crawl.explode_sitemaps(spark, path).collect()}
    assert got == expected
