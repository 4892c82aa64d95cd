"""Merge policies, history overlay and ordered picks on hand-built store rows."""

from __future__ import annotations

from storetrace.operators import ordering, registry

SCHEMA = "bundle_id string, developer_url string, source_store string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def table(df):
    return sorted(tuple(r) for r in df.collect())


FRESH = [
    ("a", "", "amazon"), ("a", "https://a.example", "android"),
    ("b", "https://b1.example", "roku"), ("b", "https://b2.example", "lg"),
    ("c", "", "vizio"),
    ("d", None, "galaxy"), ("d", "https://d.example", "zeasn"),
    ("e", "https://e.example", "apple"),
]
HISTORY = [
    ("b", "https://stored-b.example", "lg"),
    ("c", "", "roku"),
    ("e", None, "apple"),
    ("h", "https://only-history.example", "android"),
]


def test_max_url(spark):
    out = registry.merge_registry(frame(spark, FRESH), frame(spark, HISTORY), "max_url")
    assert table(out) == [
        ("a", "https://a.example", "android"),
        ("b", "https://stored-b.example", "lg"),      # stored URL overrides; tie goes to 'lg'
        ("c", "", "vizio"),
        ("d", "https://d.example", "zeasn"),
        ("e", "https://e.example", "apple"),          # a stored null does not override
    ]


def test_insert_only_keeps_history_and_is_idempotent(spark):
    fresh, history = frame(spark, FRESH), frame(spark, HISTORY)
    once = registry.merge_registry(fresh, history, "insert_only")
    assert table(once) == [
        ("a", "", "amazon"),                          # first store by name, even blank
        ("b", "https://stored-b.example", "lg"),
        ("c", "", "roku"),
        ("d", "", "galaxy"),                          # null URL shown as ''
        ("e", "", "apple"),                           # stored null shown as ''
        ("h", "https://only-history.example", "android"),
    ]
    twice = registry.merge_registry(fresh, once, "insert_only")
    assert table(twice) == table(once)


def test_last(spark):
    out = registry.merge_registry(frame(spark, FRESH), frame(spark, HISTORY), "last")
    assert table(out) == [
        ("a", "https://a.example", "android"),        # 'android' sorts after 'amazon'
        ("b", "https://stored-b.example", "roku"),
        ("c", "", "vizio"),
        ("d", "https://d.example", "zeasn"),
        ("e", "https://e.example", "apple"),
        ("h", "https://only-history.example", "android"),
    ]


def test_no_history(spark):
    fresh = frame(spark, FRESH)
    for policy in registry.POLICIES:
        keys = [r.bundle_id for r in registry.merge_registry(fresh, None, policy).collect()]
        assert sorted(keys) == ["a", "b", "c", "d", "e"]


def test_overlay_history_keep_blank(spark):
    rows, history = frame(spark, FRESH), frame(spark, HISTORY)
    kept = {(r.bundle_id, r.source_store): r.developer_url
            for r in registry.overlay_history(rows, history, keep_blank=True).collect()}
    assert kept[("c", "vizio")] == "" and kept[("e", "apple")] == ""
    plain = {(r.bundle_id, r.source_store): r.developer_url
             for r in registry.overlay_history(rows, history).collect()}
    assert plain[("e", "apple")] == "https://e.example"
    assert plain[("b", "roku")] == "https://stored-b.example"


def test_greatest_url_binary_order_and_ties(spark):
    rows = frame(spark, [("x", "https://B.example", "lg"), ("x", "https://a.example", "roku"),
                         ("y", None, "roku"), ("y", "", "lg"), ("z", "u", "vizio"), ("z", "u", "lg")])
    assert table(ordering.greatest_url(rows)) == [
        ("x", "https://a.example", "roku"), ("y", "", "lg"), ("z", "u", "lg")]


def test_dedupe_ordered_first_and_last(spark):
    df = spark.createDataFrame([("k", 1, 5, "a"), ("k", 0, 9, "b"), ("k", 1, 2, "c"),
                                (None, 0, 0, "n"), ("j", 3, 3, "d")],
                               "key string, file_rank int, row_ord long, v string")
    first = table(ordering.dedupe_ordered(df, ["key"], ["file_rank", "row_ord"]))
    last = table(ordering.dedupe_ordered(df, ["key"], ["file_rank", "row_ord"], keep="last"))
    assert first == [("j", 3, 3, "d"), ("k", 0, 9, "b")]
    assert last == [("j", 3, 3, "d"), ("k", 1, 5, "a")]


def test_harmonize_picks_column_not_value(spark):
    amazon = spark.createDataFrame([("a", "", "https://privacy.example")],
                                   "bundle_id string, appstore_developer_url string, privacyPolicyUrl string")
    no_meta = spark.createDataFrame([("a", "https://privacy.example")],
                                    "bundle_id string, privacyPolicyUrl string")
    assert table(registry.harmonize_urls(amazon, "amazon")) == [("a", "", "amazon")]
    assert table(registry.harmonize_urls(no_meta, "amazon")) == [("a", "https://privacy.example", "amazon")]


def test_registry_changes(spark):
    old = frame(spark, [("a", "u", "lg"), ("b", "u", "lg"), ("c", None, "lg"), ("d", "u", "lg")])
    new = frame(spark, [("a", "u", "lg"), ("b", "v", "lg"), ("c", "", "roku"), ("e", "w", "lg")])
    got = {r.bundle_id: r.change for r in registry.registry_changes(old, new).collect()}
    assert got == {"b": "url_changed", "c": "store_changed", "d": "dropped", "e": "added"}
