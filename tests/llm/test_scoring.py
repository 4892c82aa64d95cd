"""Language-model scores against plain Python that counts words and pairs in dictionaries. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storetrace.llm import scoring


def losses(texts: list[list[str]], members: list[int], i: int) -> float:
    """Mean loss of text i under a model of the other member texts."""
    others = [texts[k] for k in members if k != i]
    kinds = len({w for k in members for w in texts[k]})
    vocabulary = len({w for t in texts for w in t})
    single = Counter(w for t in others for w in t)
    pairs = Counter(p for t in others for p in zip(t, t[1:]))
    total, text = 0.0, texts[i]
    for k, word in enumerate(text):
        chance = (single[word] + kinds / vocabulary) / (sum(single.values()) + kinds)
        if k:
            chance = (pairs[text[k - 1], word] + scoring.PRIOR * chance) / (single[text[k - 1]] + scoring.PRIOR)
        total -= math.log(chance)
    return total / len(text)


@pytest.mark.parametrize("block, shard", [(1 << 22, 1 << 25), (500, 900)])
def test_scores_equal_counts_in_dictionaries(spark, monkeypatch, block, shard):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", block)
    monkeypatch.setattr(scoring, "SHARD_BYTES", shard)
    rng = random.Random(3)
    texts = [[rng.choice("ab ba cab мир dom x y the the the".split()) for _ in range(rng.randint(1, 60))] for _ in range(60)]
    texts.append(texts[0])
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    odd = [(None, None), (90, ""), (91, " \n"), (92, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumn("block", F.lit("clash")).withColumn("marked", F.lit(1))
    found = {r["doc_id"]: r for r in scoring.score_documents(table, F.col("doc_id") % 3 == 0).collect()}
    assert len(found) == len(rows) + len(odd)
    for k, text in enumerate(texts):
        target = losses(texts, [i for i in range(len(texts)) if i % 3 == 0], k)
        background = losses(texts, list(range(len(texts))), k)
        assert found[k]["n_tokens"] == len(text)
        assert [found[k][c] for c in ("target_loss", "background_loss", "difference")] == pytest.approx(
            [target, background, target - background])
    assert all(found[k]["n_tokens"] == 0 and found[k]["difference"] is None for k in (None, 90, 91, 92))


def test_repeated_rows_stay_and_score_alike(spark):
    table = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (2, "two three four")], "doc_id long, text string")
    found = sorted(scoring.score_documents(table, F.col("doc_id") == 2).collect())
    assert [r["doc_id"] for r in found] == [1, 1, 2] and found[0] == found[1]


def test_listed_documents_are_the_target(spark):
    rows = [(k, f"{'red' if k % 2 else 'blue'} sky over number {k}") for k in range(30)] + [(None, "no id"), (40, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    listed = spark.createDataFrame([(k,) for k in (1, 3, 5, 5, 40, 999, None)], "doc_id long")
    by_list, by_condition = (sorted(scoring.score_documents(table, t).collect(), key=str)
                             for t in (listed, F.col("doc_id").isin(1, 3, 5, 40)))
    assert by_list == by_condition and len(by_list) == len(rows)
