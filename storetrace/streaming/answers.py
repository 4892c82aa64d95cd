"""Answers for submitted IDs, kept up to date while ID sheets and store responses arrive.

Sheets and captures are two file streams. Both are reduced to rows for one pair of ID and
store: a sheet says that the pair is wanted, a capture what one attempt gave. Spark's
streaming aggregation keeps, for each pair, whether it is wanted, the earliest successful
attempt with its URL, and the number of the last attempt. These are minima and maxima, so
neither order nor repeats matter, and a batch only touches the pairs that it names. A pair
whose response arrives weeks later is answered by that capture alone, without a new sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.functions.text import py_strip
from storetrace.operators import attempts, enrich, routing
from storetrace.session import exists, run_dir
from storetrace.sources.tables import SCHEMAS, table_path
from storetrace.stores import FETCHED_STORES

ANSWER = "struct<attempt: int, fetch_id: bigint, has_row: boolean, developer_url: string>"
UPDATES = "bundle_id string, store string, state string, developer_url string, batch bigint"


def wanted_pairs(ids: DataFrame) -> DataFrame:
    """A row for each fetched store that an input row's ID is routed to."""
    clean = ids.where(F.col("bundle_id").isNotNull()).select(py_strip("bundle_id").alias("bundle_id"))
    return routing.route_ids(clean).where(F.col("store").isin(*FETCHED_STORES)).select(
        "bundle_id", "store", F.lit(True).alias("wanted"), F.lit(None).cast(ANSWER).alias("answer"), F.lit(0).alias("attempt"))


def captured_answers(captures: DataFrame) -> DataFrame:
    """A row for each capture of the request that decides whether its store has the ID."""
    tried = attempts.with_fields(captures.where(F.col("kind") == enrich.primary_kind()), attempts.URL_FIELDS)
    answer = F.struct("attempt", "fetch_id", enrich.has_row().alias("has_row"), enrich.url_field().alias("developer_url"))
    return tried.select("bundle_id", "store", F.lit(False).alias("wanted"), F.when(F.col("ok"), answer).cast(ANSWER).alias("answer"), "attempt")


def pair_state() -> Column:
    """found, failed or waiting, from the columns answer and attempt of a pair."""
    return (F.when(F.col("answer.has_row"), "found")
            .when(F.col("answer").isNotNull() | (F.col("attempt") >= attempts.retry_limit(F.col("store"))), "failed").otherwise("waiting"))


def follow_answers(spark: SparkSession, sheets: str, captures: str, state_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in all sheets and captures that have arrived since the last call; return every wanted pair.

    ``sheets`` and ``captures`` are folders of Parquet files, or patterns for them. The
    result has bundle_id, store, state (waiting, found or failed) and developer_url ('' unless found).
    ``state_dir`` keeps the stream's state and the changes that each batch made. A
    stopped run goes on where it was, and a batch that runs twice writes equal rows.
    """
    def stream(table: str, path: str) -> DataFrame:
        return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    pairs = wanted_pairs(stream("app_ids", sheets)).unionByName(captured_answers(stream("fetch_log", captures)))
    known = pairs.groupBy("bundle_id", "store").agg(F.max("wanted").alias("wanted"), F.min("answer").alias("answer"), F.max("attempt").alias("attempt"))
    changes = f"{state_dir}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        state = pair_state()
        (batch.where("wanted").select("bundle_id", "store", state.alias("state"), F.when(state == "found", F.col("answer.developer_url"))
                                      .otherwise("").alias("developer_url"), F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("append").parquet(changes))

    (known.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return latest_answers(spark, state_dir)


def latest_answers(spark: SparkSession, state_dir: str) -> DataFrame:
    """The last state of every wanted pair."""
    changes = f"{state_dir}/changes"
    rows = spark.read.schema(UPDATES).parquet(changes) if exists(spark, changes) else spark.createDataFrame([], UPDATES)
    return rows.groupBy("bundle_id", "store").agg(F.max_by(F.struct("state", "developer_url"), "batch").alias("last")).select(
        "bundle_id", "store", "last.state", "last.developer_url")


def found_urls(answers: DataFrame) -> DataFrame:
    """The found pairs as rows for a registry merge."""
    return answers.where(F.col("state") == "found").select("bundle_id", "developer_url", F.col("store").alias("source_store"))


def incremental_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and developer URL of every ID and fetched store, with sheets and captures read as streams.

    The found URLs are written as a table too, ready for the next registry merge.
    """
    base = run_dir(spark, "answers")
    # As patterns, the paths may name a folder or, which streams refuse otherwise, one file.
    sheets, captures = (table_path(tables_dir, t).removesuffix(".parquet") + "[.]parquet" for t in ("app_ids", "fetch_log"))
    answers = follow_answers(spark, sheets, captures, f"{base}/state")
    found_urls(answers).write.parquet(f"{base}/found")
    return answers
