"""Spelling variants against a comparison of all words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from storetrace.llm import variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) < 2 and a[k + (len(a) == len(b)):] == b[k + 1:]


def expected_rows(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=repr)


def test_near_words_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("aé", k=rng.randint(1, 8))) for _ in range(400)}  # nearly all that there are: every gram is shared
    texts |= {"common" + "".join(rng.choices("xyz", k=6)) + "ending" for _ in range(300)}
    texts |= {"q" * 30 + "".join(rng.choices("xyz", k=4)) + "r" * 30 for _ in range(60)}  # longer than any gram
    texts |= {"z" * 5000, "z" * 4999}
    counts = {t: 5 ** rng.randint(1, 9) for t in sorted(texts)}
    found = variants.group_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string").repartition(5))
    assert sorted(map(tuple, found.collect()), key=repr) == expected_rows(counts)


def test_counts_equal_plain_python(spark):
    texts = [None, "", "Straße ÉTÉ été a×b÷c naïve", "one two  two\nTWO ĀbĀ", "x" * 5000, "ab1cd ab_cd İI"] + [f"word{k} letters Letters" for k in range(300)]
    rows = [(k, t, 3) for k, t in enumerate(texts)] + [(2, texts[2], 3)]
    for slip in (0, 7):
        counts: Counter[str] = Counter()
        for k, text, _ in rows:
            for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
                word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
                h = crc32(f"{k}:{word}".encode())
                if slip and h % slip == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                counts[word] += 1
        found = variants.count_words(spark.createDataFrame(rows, "doc_id long, text string, n int"), shortest=2, slip=slip)
        assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in counts.items() if len(w) > 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert variants.group_variants(variants.count_words(none, shortest=6)).count() == 0
