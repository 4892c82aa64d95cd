"""Spelling variants: rare words grouped under a much more frequent word one edit away.

Near words are found with grams of variable length at both ends of a word. The dictionary
holds the grams that many words share; a word's own gram goes just one character
beyond these, so few others have it. The two grams bound what an edit can affect: one behind the first gram
leaves that gram as it is, and one before the last gram leaves the last one. For the edits that affect both, the
lists of what stands left and right of the edit are merged: only words with both are
compared. So each word shares a short list with every near word, and all pairs are verified.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64

from storetrace.llm.batches import text_blocks, utf8, words
from storetrace.session import run_dir

LONGEST_GRAM = 24
LIST_WORDS = 32  # words that share a gram, at most, for it not to be lengthened
FACTOR = 5  # a word's form is at least so many times as frequent
FLUSHED_WORDS = 1 << 18

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def _letters(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and a space for each that belongs to none of A-Z, a-z and U+00C0 to U+00FF."""
    wide = data == 0xC3  # the first byte of U+00C0 to U+00FF and of nothing else
    wide[1:] |= wide[:-1]
    return np.where(wide, data, np.where(_LETTERS[data] > 0, _LETTERS[data], 32)).astype(np.uint8)


def _slips(ids: list, rows: np.ndarray, lengths: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """crc32 of ``<id>:<word>`` for words with the given row, bytes and crc32.

    The checksum of joined texts is that of the second, changed by a number that only
    depends on the first and on the second's length.
    """
    pairs, where = np.unique(rows << 32 | lengths, return_inverse=True)
    changes = np.empty(len(pairs), np.uint32)
    for k, pair in enumerate(pairs.tolist()):
        zeros = bytes(pair & 0xFFFFFFFF)
        changes[k] = crc32(zeros, crc32(b"%d:" % ids[pair >> 32])) ^ crc32(zeros)
    return sums ^ changes[where]


def count_words(documents: DataFrame, shortest: int, slip: int = 0) -> DataFrame:
    """(word, n) of all runs of letters with at least ``shortest`` code points.

    Letters are A-Z, which are lower-cased, a-z and all from U+00C0 to U+00FF. With
    ``slip``, a word loses the code point h modulo its length wherever ``slip`` divides the
    checksum h of ``<doc_id>:<word>``: misspellings to test with.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for block in text_blocks(batches):
            data, offsets = utf8(block.column("text"))
            data = _letters(data)
            found = words(data, offsets)
            wide = np.concatenate([[0], np.cumsum(data == 0xC3)])
            size = found.ends - found.starts
            long = np.flatnonzero(size - (wide[found.ends] - wide[found.starts]) >= shortest)
            _, first, word = np.unique(found.hashes[long], return_index=True, return_inverse=True)
            whole = data.tobytes()
            texts = [whole[a:b] for a, b in zip(found.starts[long[first]], found.ends[long[first]])]
            kept = np.ones(len(long), bool)
            if slip:
                rows = np.searchsorted(found.bounds, long, side="right") - 1
                sums = np.fromiter(map(crc32, texts), np.uint32, len(texts))
                h = _slips(block.column("doc_id").fill_null(0).to_pylist(), rows, size[long], sums[word])
                kept = h % slip != 0
                for k in np.flatnonzero(~kept):
                    text = texts[word[k]].decode()
                    at = int(h[k]) % len(text)
                    if len(text) > shortest:
                        counts[text[:at] + text[at + 1:]] += 1
            for text, n in zip(texts, np.bincount(word[kept], minlength=len(texts)).tolist()):
                if n:
                    counts[text.decode()] += n
            if len(counts) > FLUSHED_WORDS:
                yield flushed()
        yield flushed()

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def affected_ends(vocabulary: DataFrame) -> DataFrame:
    """The words with the lengths of their first and last gram; one longer than the word means that there is none."""
    lengths = F.expr(f"sequence(1, least(length(word), {LONGEST_GRAM}))")
    grams = vocabulary.select("word", F.explode(lengths).alias("length")).select(
        "word", "length", F.explode(F.expr("array(left(word, length) || '_', '_' || right(word, length))")).alias("gram"))
    dictionary = grams.groupBy("gram").agg(F.count("*").alias("words")).where(F.col("words") > LIST_WORDS)
    shared = grams.join(dictionary, "gram", "left_semi").groupBy("word").agg(
        *(F.max(F.when(F.expr(f"{side}(gram, 1) = '_'"), F.col("length"))).alias(name) for side, name in (("right", "first"), ("left", "last"))))
    # A word whose longest gram is still shared has no rare one at that end.
    return vocabulary.join(shared, "word", "left").select("word", "n", *(
        (F.when(F.col(c) == LONGEST_GRAM, F.length("word")).otherwise(F.coalesce(c, F.lit(0))) + 1).alias(c) for c in ("first", "last")))


def list_keys(word: str, first: int, last: int) -> list[int]:
    """Hashes of the lists that the word stands in; with each word one edit away it shares one.

    Both hold the same characters left and right of the edit. If the left part has the first gram, its
    list will do; if the right part has the last gram, that list; else both parts together make the key.
    """
    ahead, behind = [xxh64(b"<").intdigest()], [xxh64(b">").intdigest()]
    for parts, sign, text in ((ahead, b"<", word), (behind, b">", word[::-1])):
        state = xxh64(sign)
        for c in text:
            state.update(c.encode())
            parts.append(state.intdigest())
    keys = {parts[n] for parts, n in ((ahead, first), (behind, last)) if n <= len(word)}
    for left in range(min(first, len(word) + 1)):
        for right in (len(word) - left, len(word) - left - 1):  # a character comes in here, or this one goes
            if 0 <= right < last:
                keys.add((ahead[left] * 3 + behind[right]) % 2**64)
    return [k - 2**63 for k in keys]


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [list_keys(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("word", "first", "last")))]
        rows = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
        yield pa.RecordBatch.from_arrays([pa.array([k for own in keys for k in own], pa.int64()), batch.column("word").take(rows), batch.column("n").take(rows)],
                                         ["key", "word", "n"])


def near_words(vocabulary: DataFrame, folder: str) -> DataFrame:
    """(word, near, near_n) for all words of ``vocabulary`` (word, n) that differ by exactly one code point."""
    affected_ends(vocabulary).mapInArrow(_listed, "key long, word string, n long").write.parquet(f"{folder}/lists")
    lists = vocabulary.sparkSession.read.parquet(f"{folder}/lists")
    others = lists.withColumnsRenamed({"word": "near", "n": "near_n"})
    return lists.join(others, "key").where((F.col("word") != F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
                                           & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n").distinct()


def group_variants(counts: DataFrame) -> DataFrame:
    """The form of every word, and the root that forms lead to.

    ``counts`` has word and n (how often it occurs), one row per word. Returns word, form (the near word
    with the largest n, the first in code-point order among equals, if it is at least
    5 times as frequent; else null), root (the last word that forms lead to, the word
    itself without one), n, n_near (number of near words) and form_n.
    """
    spark = counts.sparkSession
    base = run_dir(spark, "variants")
    counts.select("word", "n").write.parquet(f"{base}/words")
    vocabulary = spark.read.parquet(f"{base}/words")
    best = near_words(vocabulary, base).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= FACTOR * F.col("n")
    vocabulary.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")).write.parquet(f"{base}/forms")
    forms = spark.read.parquet(f"{base}/forms")
    # Each form is more frequent than the last by a factor, which bounds their number; every join doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(math.ceil(math.log2(max(2, math.log(most, FACTOR) + 1)))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{base}/roots-{k}")
        steps = spark.read.parquet(f"{base}/roots-{k}")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the words of the table documents that have 6 letters and occur 5 times, with slips put in."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return group_variants(count_words(documents, shortest=6, slip=199).where("n >= 5"))
