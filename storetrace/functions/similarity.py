"""String similarity ratios for name-to-domain matching, as Arrow-batched Pandas UDFs.

Neither ratio exists as a Spark built-in, so these are the only Python steps
of the matching job; they run on distinct (name, domain) pairs only.

``sequence_ratio(a, b)``  2*M/T, M the characters in the matching blocks found
                          by taking the longest common substring (earliest in
                          ``a``, then in ``b``) and recursing on both sides; no
                          junk heuristics. 0 when both are empty.
``token_set_ratio(a, b)`` split on whitespace; ``c`` the sorted common tokens
                          joined by spaces, ``x``/``y`` = ``c`` followed by each
                          side's sorted remaining tokens; the best 2*L/T over
                          (c, x), (c, y), (x, y), L the longest common
                          subsequence. 0 when either side has no tokens.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sequence_ratio(a: str, b: str) -> float:
    """Matching-blocks ratio of two strings (difflib without the junk heuristic)."""
    if not a and not b:
        return 0.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence.

    A row of the usual table grows by 0 or 1 from each cell to the next. The steps are kept as bits of one
    integer (0 where it grows), so a character of ``b`` takes a few operations for the whole row.
    """
    places: dict[str, int] = {}
    for k, ch in enumerate(a):
        places[ch] = places.get(ch, 0) | 1 << k
    whole = (1 << len(a)) - 1
    row = whole
    for ch in b:
        hits = row & places.get(ch, 0)
        row = (row + hits | row - hits) & whole
    return len(a) - row.bit_count()


def indel_ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 2.0 * lcs_length(a, b) / total if total else 0.0


def token_set_ratio(a: str, b: str) -> float:
    """Token-set ratio in [0, 1]."""
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    common = " ".join(sorted(ta & tb))
    rest_a = " ".join(sorted(ta - tb))
    rest_b = " ".join(sorted(tb - ta))
    x = f"{common} {rest_a}".strip()
    y = f"{common} {rest_b}".strip()
    return max(indel_ratio(common, x), indel_ratio(common, y), indel_ratio(x, y))


@F.pandas_udf(T.DoubleType())
def sequence_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([sequence_ratio(x or "", y or "") for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def token_set_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([token_set_ratio(x or "", y or "") for x, y in zip(a, b)], dtype="float64")
