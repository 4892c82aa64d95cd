"""Language-model scores: cross-entropy under a target model less that under a background model.

Both models are interpolated two-word models with one vocabulary, all words of the
corpus. The background model counts every document, the target model those that are
marked. Texts that resemble the target more than the corpus at large get a negative
difference.

Texts are handled in blocks. Each block sends its distinct words and word pairs, packed in
arrays, to the shards that add them up, and gets the counts of all other blocks back in the
same order. So the shuffle carries a few bytes for each distinct pair of a block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from storetrace.llm.batches import mix, utf8, words
from storetrace.session import run_dir

MODELS = ("background", "target")
# Bytes of text in a block, and bytes of text whose words and pairs make one shard, on average.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20
# Weight of a word's frequency anywhere against what follows the word before it, in occurrences of that word.
PRIOR = 20.0
# Characters that are words by themselves: marks and symbols, and letters of scripts without spaces.
_ALONE = regex.compile(r"[^\p{L}\p{M}\p{N}\x20\t-\r]|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")


class _Grams(NamedTuple):
    """Keys of the words and word pairs in a block of texts; words have even keys, pairs odd ones."""

    keys: np.ndarray  # of each word, then of each pair
    row: np.ndarray  # the text of each word, then of each pair
    second: np.ndarray  # the words that end a pair: all but the first of each text


def _grams(texts: pa.ChunkedArray) -> _Grams:
    spaced = [_ALONE.sub(r" \g<0> ", (t or "").lower()) for t in texts.to_pylist()]
    found = words(*utf8(pa.array(spaced, pa.large_string())))
    sizes = np.diff(found.bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    second = np.flatnonzero(row[1:] == row[:-1]) + 1
    pairs = mix(mix(found.hashes[second - 1]) + found.hashes[second])
    return _Grams(np.concatenate([found.hashes & ~np.uint64(1), pairs | np.uint64(1)]), np.concatenate([row, row[second]]), second)


def _counts(grams: _Grams, marked: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The distinct keys, ascending, and how often each stands in the block and in its marked texts."""
    keys, background = np.unique(grams.keys, return_counts=True)
    some, times = np.unique(grams.keys[marked[grams.row]], return_counts=True)
    target = np.zeros(len(keys), np.int64)
    target[np.searchsorted(keys, some)] = times
    return keys, {"background": background, "target": target}


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes, the lowest byte of all first: small numbers take little space."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, n: int, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(dtype).ravel()


def _marked_texts(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts of a block, and which of them are marked, be it by a row of their own that holds the doc_id alone."""
    listed = block.filter(block.column("listed")).column("doc_id")
    texts = block.filter(pc.invert(block.column("listed")))
    marked = pc.or_(texts.column("marked"), pc.is_in(texts.column("doc_id"), pc.drop_null(listed)))
    return texts, np.array(marked.to_pylist(), bool)


def _sent_counts(n_shards: int):
    """A function from a block of texts to one row for each shard that has some of its words and pairs."""
    def run(block: pa.Table) -> pa.Table:
        texts, marked = _marked_texts(block)
        keys, counts = _counts(_grams(texts.column("text")), marked)
        # Shards are ranges of keys, so their parts lie one after the other.
        shard = (keys >> np.uint64(40)) * np.uint64(n_shards) >> np.uint64(24)
        shards, starts = np.unique(shard, return_index=True)
        ends = [*starts[1:], len(shard)]
        parts = [slice(a, b) for a, b in zip(starts, ends)]
        return pa.table({
            "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64()),
            "shard": pa.array(shards.astype(np.int64)),
            "n": pa.array([p.stop - p.start for p in parts], pa.int64()),
            "keys": pa.array([_packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            **{s: pa.array([_packed(counts[s][p]) for p in parts], pa.binary()) for s in MODELS}})

    return run


def _other_counts(sent: pa.Table) -> pa.Table:
    """For each block that sent keys to a shard, their counts in all other blocks, and the shard's totals of words."""
    sizes = sent.column("n").to_pylist()
    keys, at = np.unique(np.concatenate([np.cumsum(_unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in
                                         zip(sent.column("keys").to_pylist(), sizes)]), return_inverse=True)
    is_word = keys & np.uint64(1) == 0
    columns = {c: sent.column(c) for c in ("block", "shard", "n")}
    for model in MODELS:
        own = np.concatenate([_unpacked(c, n) for c, n in zip(sent.column(model).to_pylist(), sizes)])
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, own)
        columns[model] = pa.array([_packed(c) for c in np.split(total[at] - own, np.cumsum(sizes)[:-1])], pa.binary())
        columns[f"{model}_words"] = pa.array(np.full(len(sizes), total[is_word].sum()))
        columns[f"{model}_kinds"] = pa.array(np.full(len(sizes), np.count_nonzero(total[is_word])))
    return pa.table(columns)


def _losses(totals: Row):
    """A function from a block of texts and the counts of all others to the mean loss of each text."""
    def run(block: pa.Table, others: pa.Table) -> pa.Table:
        texts, marked = _marked_texts(block)
        grams = _grams(texts.column("text"))
        keys, counts = _counts(grams, marked)
        at = np.searchsorted(keys, grams.keys)
        # A text's own words are no evidence for it: ``own`` has how often each word or pair stands in its text.
        _, ids, times = np.unique(grams.row * len(keys) + at, return_inverse=True, return_counts=True)
        own = times[ids]
        n_words = len(at) - len(grams.second)
        row, second = grams.row[:n_words], grams.second
        sizes = np.bincount(row, minlength=len(marked))
        others = others.sort_by("shard")
        out = {"doc_id": texts.column("doc_id"), "n_tokens": pa.array(sizes)}
        for model in reversed(MODELS):
            elsewhere = [_unpacked(c, n) for c, n in zip(others.column(model).to_pylist(), others.column("n").to_pylist())]
            counted = np.ones(len(marked), bool) if model == "background" else marked
            n = (np.concatenate([np.zeros(0, np.int64), *elsewhere]) + counts[model])[at] - own * counted[grams.row]
            kinds = max(1, totals[f"{model}_kinds"])
            chance = (n[:n_words] + kinds / max(1, totals["background_kinds"])) / (
                totals[f"{model}_words"] - (sizes * counted)[row] + kinds)
            chance[second] = (n[n_words:] + PRIOR * chance[second]) / (n[second - 1] + PRIOR)
            loss = np.bincount(row, -np.log(chance), minlength=len(marked)) / np.maximum(sizes, 1)
            out[f"{model}_loss"] = pa.array(loss, mask=sizes == 0)
        return pa.table(out)

    return run


def score_documents(documents: DataFrame, target: Column | DataFrame) -> DataFrame:
    """Loss of each text under a target and a background model, for each word.

    ``documents`` needs doc_id (integer) and text. ``target`` is a condition on its rows, where
    null counts as false, or a table with the doc_id of each marked document. Such a table
    travels with the texts, which saves a join that moves them all once more.

    Returns one row per input row: doc_id, n_tokens (words), target_loss, background_loss and
    difference (target less background, 0 or less where a text is at least as usual in the
    target). Null, empty and blank texts have no tokens and null losses.

    Words are compared in lower case. Marks, symbols and the letters of scripts
    that put no spaces between words count as words. All words and pairs of all
    texts are counted. A text's own words are taken out of the counts it is scored with, so
    marked texts have no advantage over others like them; a repeated row counts as another text.

    The chance of a word after another blends how often it follows that one with how often it
    stands anywhere, which weighs as much as ``PRIOR`` occurrences. The first word of a text has
    only the latter.
    """
    condition = F.lit(False) if isinstance(target, DataFrame) else F.coalesce(target, F.lit(False))
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             condition.alias("marked"), F.lit(False).alias("listed"))
    size = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    if isinstance(target, DataFrame):
        given = given.unionByName(target.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                                                F.lit(True).alias("marked"), F.lit(True).alias("listed")))
    # Texts without a doc_id are spread by what they hold.
    blocks = given.withColumn("block", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(size // BLOCK_BYTES + 1)))
    sent = blocks.groupBy("block").applyInArrow(
        _sent_counts(size // SHARD_BYTES + 1), "block long, shard long, n long, keys binary, background binary, target binary")
    path = f"{run_dir(documents.sparkSession, 'scoring')}/counts"
    (sent.groupBy("shard").applyInArrow(_other_counts, "block long, shard long, n long, " + ", ".join(
        f"{s} binary, {s}_words long, {s}_kinds long" for s in MODELS)).write.parquet(path))
    others = documents.sparkSession.read.parquet(path)
    names = [f"{s}_{what}" for s in MODELS for what in ("words", "kinds")]
    totals = (others.groupBy("shard").agg(*(F.max(c).alias(c) for c in names))
              .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names)).first())
    return (blocks.groupBy("block").cogroup(others.select("block", "shard", "n", *MODELS).groupBy("block"))
            .applyInArrow(_losses(totals), "doc_id long, n_tokens long, target_loss double, background_loss double")
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the table documents; the target are those that the table labels calls good."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), good)
