"""ID cleaning and routing rules on hand-built IDs."""

from __future__ import annotations

import pytest

from storetrace.operators import routing
from storetrace.stores import STORES


def ids_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "input_row long, bundle_id string")


def test_clean_ids_strips_python_whitespace_and_keeps_case(spark):
    raw = [" x", "x", "X", "\tx\n", "　x ", None, "   ", "a b", "a  b", "\x1cy\x1f"]
    got = sorted(r[0] for r in routing.clean_ids(ids_frame(spark, raw)).collect())
    assert got == sorted(["x", "X", "", "a b", "a  b", "y"])


@pytest.mark.parametrize("bundle_id, stores", [
    ("9NBLGGH4NNS1", {"microsoft"}),
    ("B00ABCDEFG", {"amazon"}),
    ("/dp/B00ABCDEFG", {"amazon"}),
    ("1234567890", {"apple", "roku", "lg"}),             # ten digits: amazon is vetoed
    ("12345678", {"apple", "zeasn", "roku", "lg"}),
    ("123", {"roku", "lg"}),
    ("com.Example.App", {"android", "galaxy"}),
    ("G19000000077", {"apple", "samsung"}),
    ("UP1958-CUSA00958_00-0000/product/ab", {"playstation"}),
    ("vizio.cobalt0000p5", {"android", "galaxy", "vizio"}),
    ("VIZIO.A", {"android", "galaxy", "vizio"}),
    ("", set()),
    ("n/a", set()),
    ("#N/A", set()),
    ("12.0", set()),
    ("٣٤٥", set()),                       # Arabic-Indic digits are not ASCII digits
])
def test_rules(spark, bundle_id, stores):
    df = spark.createDataFrame([(bundle_id,)], "bundle_id string")
    got = {r.store for r in routing.route_ids(df).collect()}
    assert got == stores
    unmatched = routing.unmatched_ids(df).count()
    assert unmatched == (0 if stores else 1)


def test_rules_are_python_searches(spark):
    """Each rule equals a case-insensitive Python regex search on a sample of shapes."""
    import re
    samples = ["9abcdefgh1", "A1.b", "x/product/y", "g12", "1234567", "vizio.a+b", "com.a_b.c",
               "abcdefghij", "ABCDEFGHIJ", "0123456789", "a.", ".a", "a1_.b"]
    df = spark.createDataFrame([(s,) for s in samples], "bundle_id string")
    got = {(r.bundle_id, r.store) for r in routing.route_ids(df).collect()}
    want = set()
    for s in samples:
        for st in STORES:
            hit = re.search(st.rule, s, re.I | re.A) is not None
            if st.veto and re.search(st.veto, s, re.I | re.A):
                hit = False
            if hit:
                want.add((s, st.name))
    assert got == want


def test_route_with_cache_keeps_stale_cached_routes(spark):
    ids = spark.createDataFrame([("123",), ("com.a.b",)], "bundle_id string")
    cache = spark.createDataFrame([("123", "vizio"), ("999", "roku")], "bundle_id string, store string")
    got = sorted(tuple(r) for r in routing.route_with_cache(ids, cache).collect())
    assert got == [("123", "vizio"), ("com.a.b", "android"), ("com.a.b", "galaxy")]


def test_warm_cache_equals_cold(spark):
    ids = ids_frame(spark, ["123", "com.a.b", "B00ABCDEFG", "zzz"]).select("bundle_id")
    empty = spark.createDataFrame([], "bundle_id string, store string")
    cold = routing.route_with_cache(ids, empty)
    warm = routing.route_with_cache(ids, routing.upsert_route_cache(empty, cold))
    assert sorted(cold.collect()) == sorted(warm.collect())


def test_routing_summary_counts_every_store_and_unmatched(spark):
    df = spark.createDataFrame([("123",), ("zzz",), ("",)], "bundle_id string")
    got = {r.store: r.ids for r in routing.routing_summary(df).collect()}
    assert got == {"roku": 1, "lg": 1, "unmatched": 2}


def test_extract_id_is_case_sensitive_and_unstripped(spark):
    df = spark.createDataFrame([(0, " 12345678"), (1, "ABC.d"), (2, None)], "input_row long, bundle_id string")
    got = {(r.input_row, r.store): r.extracted for r in routing.extract_id(df).collect()}
    assert got[(0, "apple")] == "123456"
    assert got[(0, "zeasn")] is None
    assert got[(1, "android")] is None and got[(1, "galaxy")] is None
    assert all(v is None for (row, _), v in got.items() if row == 2)
