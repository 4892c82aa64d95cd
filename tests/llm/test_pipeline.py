"""Every stage of the corpus pipeline on odd rows, with columns named like those that the stages use; the texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept boolean, rejected_id long, copy_id long, component_id long, "
          "line long, rows long, n long, size long")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ko", "mi", "tu", "ser", "lan"], k=rng.randint(1, 3))) for _ in range(n))


LONG = prose(900, 120)
ROWS = [(k, f"{prose(k, 70)}\nShared line\n{prose(k + 500, 10)}") for k in range(100, 140)] + [
    (1, LONG), (1, LONG), (2, LONG + " end"), (3, None), (4, ""), (5, "two words"), (6, prose(6, 80) + ' password = "green old stone"'), (None, prose(7, 80))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), True, 1, 1, 1, 1, 1, 1, 1) for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def found(spark, stage, docs, folder):
    result = stage(spark, docs, "")
    assert result.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=repr)


def test_quality_rules_drop_short_texts_only(spark, docs, tmp_path):
    assert found(spark, corpus_pipeline.quality_rules, docs, tmp_path) == sorted([r for r in ROWS if r[0] not in (3, 4, 5)], key=repr)


def test_line_dedup_keeps_all_rows(spark, docs, tmp_path):
    expected = [(i, (t or "").replace("\nShared line", "")) for i, t in ROWS]
    assert found(spark, corpus_pipeline.line_dedup, docs, tmp_path) == sorted(expected, key=repr)


def test_near_dedup_keeps_one_row_of_a_group(spark, docs, tmp_path):
    expected = [r for k, r in enumerate(ROWS) if r[0] != 2 and r not in ROWS[:k]]
    assert found(spark, corpus_pipeline.near_dedup, docs, tmp_path) == sorted(expected, key=repr)


def test_personal_data_is_redacted(spark, docs, tmp_path):
    expected = [(i, (t or "").replace("green old stone", "[SECRET]")) for i, t in ROWS]
    assert found(spark, corpus_pipeline.personal_data, docs, tmp_path) == sorted(expected, key=repr)


def test_packing_keeps_all_rows_and_stages_take_empty_tables(spark, docs):
    assert corpus_pipeline.packing(spark, docs, "").where("start = 0").count() == len(ROWS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
