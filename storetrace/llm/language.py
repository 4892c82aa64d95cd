"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. Three neighbouring letters are bound
into one vector: the first one's is permuted twice, the second one's once, and all
three are multiplied. The sum over a text is its profile, the sum over the texts
of a language is the language's prototype, and a text goes to the prototype of
largest cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.batches import text_blocks

SIZE = 1024
UNKNOWN = "und"
_ROWS = 4096  # letters share a vector if their code points agree modulo this number


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Vector row of each code point (0: not a letter), and the vectors permuted 0, 1 and 2 times."""
    row = np.zeros(0x110000, np.int16)
    for code in range(0x110000):
        if chr(code).isalpha():
            row[code] = 1 + code % (_ROWS - 1)
    signs = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (_ROWS, SIZE))
    return row, np.stack([np.roll(signs, k, axis=1) for k in range(3)])


def profile(text: str) -> np.ndarray | None:
    """The text's profile at length one; None without a letter."""
    row, signs = _letters()
    letters = row[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    if not letters.any():
        return None
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]  # one gap between words
    codes, counts = np.unique((letters[:-2] * _ROWS + letters[1:-1]) * _ROWS + letters[2:], return_counts=True)
    out = np.zeros(SIZE, np.float32)
    for at in range(0, len(codes), 2048):
        c = codes[at:at + 2048]
        bound = signs[2][c // (_ROWS * _ROWS)] * signs[1][c // _ROWS % _ROWS] * signs[0][c % _ROWS]
        out += counts[at:at + 2048].astype(np.float32) @ bound.astype(np.float32)
    length = np.sqrt(out @ out)
    return out / length if length else None


def _bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the profiles of each language in a task."""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SIZE))
    for block in text_blocks(batches):
        for text, lang in zip(block.column("text").to_pylist(), block.column("lang").to_pylist()):
            own = profile(text)
            if own is not None:
                sums[lang] += own
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(list(sums), SIZE).tolist(), pa.string()), pa.array(np.tile(np.arange(SIZE, dtype=np.int32), len(sums))),
             pa.array(np.concatenate(list(sums.values())))], ["lang", "place", "value"])


def train_prototypes(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their prototypes at length one, learned from text and lang.

    Rows without a lang or a letter are left out. What reaches the driver is one
    vector for each language.
    """
    rows = (documents.where("lang is not null").select("text", "lang").mapInArrow(_bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    table = rows.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(np.float64)
    return table.index.tolist(), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def identify_languages(documents: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """The most similar language of every text.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, lang_pred and score (the cosine, at
    least 0). Texts that are null or have no letter get "und" and 0, as do all
    texts if no language was learned; the first language wins a tie.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            names, scores = [], []
            for text in block.column("text").to_pylist():
                own = profile(text) if languages else None
                cosines = prototypes @ own if own is not None else None
                best = int(cosines.argmax()) if own is not None else -1
                names.append(languages[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the table documents, learned from four of five of them.

    held_out marks the fifth that was not learned from: crc32 of doc_id as text, modulo 5, is 0.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    languages, prototypes = train_prototypes(documents.where(~held_out))
    return identify_languages(documents, languages, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
