"""URL lists against a plain search of all listed addresses; the addresses are made up for the test."""

from __future__ import annotations

import random

from storetrace.llm import urls

SCHEMA = "page_id long, url string, host string, verdict int"


def judge(url: str | None, listed: dict[str, str]) -> tuple:
    scheme, sign, rest = (url or "").partition("://")
    if not sign:
        return "", "", None, "allow"
    rest = rest.split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [a for a in listed if (lambda h, s, p: (host == h or host.endswith("." + h)) and (slash + path).startswith(s + p))(*a.partition("/"))]
    best = max(fits, key=lambda a: (len(a), a), default=None) if host else None
    return host, slash + path, best, listed[best] if best else "allow"


def test_rules_equal_a_plain_search(spark):
    rng = random.Random(1)
    names = ["a", "b", "mail", "shop", "x-1"]

    def address() -> str:
        return ".".join(rng.choices(names, k=rng.randint(1, 3))) + "." + rng.choice(["com", "org"])

    listed = {address() + rng.choice(["", "/", "/en/", "/en/1", f"/p{k % 40}"]): rng.choice(["allow", "block"]) for k in range(3000)}
    odd = [None, "", "no scheme", "://", "http://", "HTTP://A.COM", "https://Mail.Shop.ORG?x=/en/", "x://a.com#/en/", "http://.com/", "a://b.com/en/://c.org",
           "http://" + "a." * 3000 + "com/en/" + "1" * 5000, "http://a.com/\nen/"]
    pages = odd + [f"http://{address()}{rng.choice(['', '/', '/en/12', '/p7?q', '/EN/'])}" for _ in range(3000)]
    table = spark.createDataFrame([(k, u, "own", 7) for k, u in enumerate(pages)] + [(0, None, None, None)] * 2, SCHEMA)
    found = urls.match_urls(table, spark.createDataFrame(list(listed.items()), "address string, verdict string"))
    expected = [(k, *judge(u, listed)) for k, u in enumerate(pages)] + [(0, "", "", None, "allow")] * 2
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(r[3] is not None for r in expected) > 1000


def test_the_filter_misses_nothing_and_passes_little(spark):
    keys = [f"host{k}.example/" for k in range(20_000)]
    bloom = urls.build_filter(spark.createDataFrame([(k,) for k in keys], "address string").repartition(5))
    assert bloom.may_hold(keys).all()
    assert bloom.may_hold([f"other{k}.example/" for k in range(20_000)]).mean() < 0.01


def test_an_address_that_is_listed_twice_blocks_and_tables_may_be_empty(spark):
    listed = spark.createDataFrame([("a.com", "block"), ("a.com", "allow"), (None, "block"), ("", "block")], "address string, verdict string")
    pages = spark.createDataFrame([(1, "http://www.a.com/x", None, None), (2, "http://b.com/", None, None)], SCHEMA)
    assert sorted(map(tuple, urls.match_urls(pages, listed).collect())) == [(1, "www.a.com", "/x", "a.com", "block"), (2, "b.com", "/", None, "allow")]
    assert urls.match_urls(pages, listed.where("false")).where("verdict = 'allow'").count() == 2
    assert urls.match_urls(pages.where("false"), listed).count() == 0
