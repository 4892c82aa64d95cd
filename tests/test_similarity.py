"""The two similarity ratios and the name-matching features."""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from storetrace.functions.similarity import lcs_length, sequence_ratio, token_set_ratio
from storetrace.operators import matching

short = st.text(alphabet="abcde .", max_size=9)


def brute_lcs(a: str, b: str) -> int:
    best = 0
    for n in range(len(a), 0, -1):
        for idx in combinations(range(len(a)), n):
            sub = "".join(a[i] for i in idx)
            it = iter(b)
            if all(ch in it for ch in sub):
                return n
    return best


@given(short, short)
@settings(max_examples=150, deadline=None)
def test_lcs_matches_brute_force(a, b):
    a = a[:7]
    assert lcs_length(a, b) == brute_lcs(a, b)


@given(short, short)
@settings(max_examples=150, deadline=None)
def test_sequence_ratio_is_matching_blocks_ratio(a, b):
    expected = SequenceMatcher(None, a, b, autojunk=False).ratio() if (a or b) else 0.0
    assert sequence_ratio(a, b) == expected


def test_token_set_ratio_examples():
    assert token_set_ratio("", "x") == 0.0
    assert token_set_ratio("blue bolt", "bolt blue") == 1.0
    assert token_set_ratio("Blue Bolt", "bluebolt.com") == 2 * lcs_length("Blue Bolt", "bluebolt.com") / 21
    assert token_set_ratio("a b", "a c") == 4 / 6           # best pair is 'a b' against 'a c'
    assert token_set_ratio("blue bolt", "blue") == 1.0      # the common part equals one side


def test_search_queries_and_features(spark):
    names = spark.createDataFrame([("blue-bolt",), ("Zola Levitt Ministries",), ("ünïcode",)], "app_name string")
    got = {}
    for r in matching.search_queries(names).collect():
        got.setdefault(r.app_name, []).append((r.query_ord, r.query))
    assert [q for _, q in sorted(got["blue-bolt"])] == ["bluebolt.com", "blue.com", "bolt.com", "blue bolt.com"]
    assert [q for _, q in sorted(got["Zola Levitt Ministries"])][:2] == [
        "Zola Levitt Ministries.com", "zola.com"]
    # Non-ASCII letters split the words: 'n' and 'code'.
    assert [q for _, q in sorted(got["ünïcode"])] == ["ncode.com", "code.com", "n code.com"]
    cands = spark.createDataFrame([("zola-levitt-ministries", "https://www.levitt.org/", "levitt.org", 1),
                                   ("lunar velvet", "https://lvmedia.tv", "lvmedia.tv", 2)],
                                  "app_name string, href string, domain string, position int")
    feats = {r.href: (r.shared, r.partial, r.acronym) for r in matching.overlap_features(cands).collect()}
    assert feats["https://www.levitt.org/"] == (1, 0.8, 0.0)
    assert feats["https://lvmedia.tv"] == (0, 0.0, 0.7)
