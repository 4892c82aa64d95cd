"""Quality rules: robust multivariate outliers among the statistics of documents.

Documents of one language and source share an estimate of the centre and the
covariance of their transformed statistics. The minimum covariance determinant
method fits it to the three quarters of them that lie closest together, so junk
does not bend it. The fewer documents a group has, the more its estimate leans on
that of its language over all sources. A document far from its group by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from storetrace.llm.batches import mix, runs, text_blocks, utf8, words
from storetrace.session import run_dir

SYMBOLS = b"#*$%&|<>"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
# Transformed statistics: word length, and shares on a log scale whose small values hardly differ.
FEATURES = ["ln(word_chars / n_words)", "ln(0.05 + n_marks / word_chars)", "ln(0.05 + n_capitals / word_chars)",
            "ln(1 + n_repeat_words / n_words)", "ln(1 + n_dup_lines / n_lines)"]
CORE = 0.75  # share of a group that its estimate rests on
# The core's covariance is this much smaller than that of all normal data in five dimensions.
CONSISTENCY = 1.41
FLOOR = 0.1  # least standard deviation of a feature
STEPS = 4
PRIOR = 200  # weight of the language in the estimate of a language and source, in documents


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(members: bytes) -> np.ndarray:
        flags = np.zeros(256, bool)
        flags[list(members)] = True
        return flags

    symbols, marks, capitals = table(SYMBOLS), table(MARKS), table(bytes(range(65, 91)))
    first_bytes = ~table(bytes(range(128, 192)))
    for block in text_blocks(batches):
        data, offsets = utf8(block.column("text"))
        found = words(data, offsets)

        def total(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        chars = np.concatenate([[0], np.cumsum(first_bytes[data])])
        word_chars = chars[found.ends] - chars[found.starts]
        # Three-word windows that stand twice or more in one text, and the words in them.
        n = len(found.hashes)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(found.bounds))
        repeated = np.zeros(n, bool)
        if n > 2:
            windows = np.flatnonzero(text_of[2:] == text_of[:-2])
            keys = mix(runs(found.hashes, 3)[windows] ^ mix(text_of[windows].astype(np.uint64) + np.uint64(1)))
            _, ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
            twice = windows[counts[ids] > 1]
            for k in range(3):
                repeated[twice + k] = True
        whole, lines, copies = data.tobytes(), [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = whole[a:b].split(b"\n")
            full = [x for x in own if x.strip()] if len(own) > 1 else own[:0]
            lines.append(len(own))
            copies.append(len(full) - len(set(full)))
        columns = [np.diff(found.bounds), total(word_chars, found.bounds), total(symbols[data]), np.array(copies),
                   total(repeated, found.bounds), np.array(lines), total(marks[data]), total(capitals[data])]
        kept = [block.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c.astype(np.int64)) for c in columns)],
                                         ["doc_id", "lang", "source", *STATISTICS])


def _distance() -> Column:
    size = len(FEATURES)
    terms = [f"(f{i} - centre[{i}]) * (f{j} - centre[{j}]) * precision[{i * size + j}]" for i in range(size) for j in range(size)]
    return F.greatest(F.lit(0.0), F.expr(" + ".join(terms)))


def _estimates(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from the sums of each group's core."""
    size = len(FEATURES)
    for rows in batches:
        centres, precisions = [], []
        for n, sums, products in zip(rows["n"], rows["sums"], rows["products"]):
            centre = np.array(sums) / n
            covariance = np.array(products).reshape(size, size) / n - np.outer(centre, centre)
            centres.append(centre)
            precisions.append(np.linalg.inv(CONSISTENCY * covariance + FLOOR**2 * np.eye(size)).ravel())
        yield pd.DataFrame({"peers": rows["peers"], "centre": centres, "precision": precisions})


def _blended(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance between those of a group and of its language, by the group's size."""
    size = len(FEATURES)
    for rows in batches:
        centres, precisions = [], []
        for n, *pair in zip(rows["n"], rows["centre"], rows["lang_centre"], rows["precision"], rows["lang_precision"]):
            own = n / (n + PRIOR)
            centre, lang_centre, covariance, lang_covariance = *pair[:2], *(np.linalg.inv(np.array(p).reshape(size, size)) for p in pair[2:])
            centres.append(own * np.array(centre) + (1 - own) * np.array(lang_centre))
            precisions.append(np.linalg.inv(own * covariance + (1 - own) * lang_covariance).ravel())
        yield pd.DataFrame({"own": rows["own"], "centre": centres, "precision": precisions})


def fit_groups(points: DataFrame, base: str) -> DataFrame:
    """Estimates (peers, centre, precision) for the points (peers, f0, f1, ...) of each group.

    Starts from medians and quartiles. Each step then takes the core, the points
    nearest to the last estimate, and estimates anew from their sums. Distances
    are counted in narrow bins to find the core, so no group is sorted or gathered.
    """
    spark, size = points.sparkSession, len(FEATURES)
    quartiles = points.groupBy("peers").agg(*(F.percentile_approx(f"f{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)))
    spread = [f"1 / (pow((q{i}[2] - q{i}[0]) / 1.35, 2) + {FLOOR**2})" for i in range(size)]
    model = quartiles.select("peers", F.array(*(F.col(f"q{i}")[1] for i in range(size))).alias("centre"), F.array(
        *(F.expr(spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("precision"))
    for step in range(STEPS):
        model.write.parquet(f"{base}/estimate-{step}")
        model = spark.read.parquet(f"{base}/estimate-{step}")
        ranked = points.join(model, "peers").withColumn("bin", F.floor(F.log(_distance() + 1e-9) * 32)).drop("centre", "precision")
        counts = ranked.groupBy("peers", "bin").agg(F.count("*").alias("n"))
        group = Window.partitionBy("peers")
        core = (counts.withColumn("nearer", F.sum("n").over(group.orderBy("bin")) - F.col("n"))
                .withColumn("total", F.sum("n").over(group)).where(F.col("nearer") < CORE * F.col("total"))
                .groupBy("peers").agg(F.max("bin").alias("last")))
        sums = ranked.join(core, "peers").where("bin <= last").groupBy("peers").agg(
            F.count("*").alias("n"), F.array(*(F.sum(f"f{i}") for i in range(size))).alias("sums"),
            F.array(*(F.sum(F.col(f"f{i}") * F.col(f"f{j}")) for i in range(size) for j in range(size))).alias("products"))
        model = sums.mapInPandas(_estimates, "peers long, centre array<double>, precision array<double>")
    return model


def judge_documents(documents: DataFrame, max_distance: float = 5.5) -> DataFrame:
    """Text statistics and a verdict for every document.

    ``documents`` needs doc_id (integer), text, lang and source; other columns
    are ignored. A null lang or source is a value of its own. Words are split at
    white space. Returns one row per input row: doc_id, n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word, equal to an
    earlier line), n_repeat_words (words in three-word windows that stand twice
    or more), base_failed (under 50 words, or more than half of them repeated),
    distance (from the group's centre, null if base_failed) and kept (false if
    base_failed or farther than ``max_distance`` standard deviations).

    Null, empty and blank texts have no words and fail. Repeated rows are judged
    alike. A group is a language and source; its estimate is blended with that of
    the language, which weighs as much as 200 documents.
    """
    spark = documents.sparkSession
    base = run_dir(spark, "quality")
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")))
    given.mapInArrow(_statistics, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS)
                     ).write.parquet(f"{base}/statistics")
    counted = spark.read.parquet(f"{base}/statistics").withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).withColumn(
        "own", F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")).withColumn(
        "language", F.xxhash64(F.col("lang").isNull(), "lang"))
    (counted.where("not base_failed").select("doc_id", "own", "language", *(F.expr(x).alias(f"f{i}") for i, x in enumerate(FEATURES)))
     .write.parquet(f"{base}/points"))
    points = spark.read.parquet(f"{base}/points")
    fit_groups(points.withColumn("peers", F.explode(F.array("own", "language"))).drop("own", "language"), base).write.parquet(f"{base}/estimates")
    estimates = spark.read.parquet(f"{base}/estimates")
    groups = (points.groupBy("own", "language").agg(F.count("*").alias("n")).join(estimates.withColumnRenamed("peers", "own"), "own")
              .join(estimates.select(F.col("peers").alias("language"), F.col("centre").alias("lang_centre"),
                                     F.col("precision").alias("lang_precision")), "language")
              .mapInPandas(_blended, "own long, centre array<double>, precision array<double>"))
    judged = points.join(groups, "own").select("doc_id", F.sqrt(_distance()).alias("distance")).dropDuplicates(["doc_id"])
    return counted.join(judged, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"), "distance")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdicts for the table documents."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
