"""The registry kept up to date from a stream of weekly ID sheets.

The stream lets each ID through once, however often later sheets repeat it. A
micro-batch routes its new IDs and adds those with an answer to the registry; it reads
nothing that earlier batches wrote, and writes only its own rows. Three tables in
``state_dir`` hold what the runs have found: ``routes``, ``registry``, and ``waiting``, the pairs of ID and
store whose ID has no registry row yet.

Each run reads the captures and catalogs anew. It first looks for answers to the waiting pairs, so an
ID whose response was captured later enters without a new sheet. The result equals one
``insert_only`` merge over all sheets. A batch replayed after a failure replaces its own
rows, and the stream's checkpoint makes the job restartable after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storetrace.functions.text import blank_to_empty, py_strip
from storetrace.operators import registry, routing
from storetrace.plans.registry import answered_urls
from storetrace.session import exists, list_dirs, run_dir
from storetrace.sources import sinks
from storetrace.sources.tables import SCHEMAS, read_table


def added_rows(spark: SparkSession, folder: str, schema: T.StructType, first_batch: int | None = None) -> DataFrame:
    """What the batches from ``first_batch`` on (None: all) have added to a state table."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.IntegerType())])).parquet(folder)
    return (rows if first_batch is None else rows.where(F.col("batch") >= first_batch)).drop("batch")


def fold_batch(spark: SparkSession, ids: DataFrame, batch_id: int, state_dir: str, answers: DataFrame,
               cache: DataFrame, history: DataFrame) -> None:
    """Route one batch of new IDs, then add those with an answer to the registry.

    ``cache`` and ``history`` are the tables that the stream started from.
    """
    path = f"{state_dir}/routes/batch={batch_id}"
    routing.route_with_cache(ids, cache).write.mode("overwrite").parquet(path)
    routes = spark.read.schema(SCHEMAS["route_cache"]).parquet(path)
    new = registry.unseen_rows(history, registry.routed_rows(answers, routes))
    new.write.mode("overwrite").parquet(f"{state_dir}/registry/batch={batch_id}")


def waiting_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Pairs of ID and store that have been routed and whose ID was without a registry row when last looked up."""
    done = sinks.versions(spark, f"{state_dir}/waiting")
    newer = added_rows(spark, f"{state_dir}/routes", SCHEMAS["route_cache"], done[-1] if done else None)
    last = sinks.latest_version(spark, f"{state_dir}/waiting", SCHEMAS["route_cache"])
    return newer if last is None else last.unionByName(newer)


def answer_waiting(spark: SparkSession, state_dir: str, answers: DataFrame, history: DataFrame) -> None:
    """Add the waiting IDs that have an answer by now; their rows count as a batch below zero."""
    folder = f"{state_dir}/registry"
    known = history.unionByName(added_rows(spark, folder, SCHEMAS["registry_history"]))
    late = registry.unseen_rows(known, registry.routed_rows(answers, waiting_pairs(spark, state_dir)))
    late.write.parquet(f"{folder}/batch=-{len(list_dirs(spark, folder)) + 1}")


def incremental_registry(spark: SparkSession, source_dir: str, tables_dir: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Fold every sheet file landed in ``source_dir`` into the state; return the latest registry.

    ``source_dir`` holds Parquet files with the ID sheet schema. Runs with an
    ``availableNow`` trigger: everything landed so far is processed in
    batches of ``files_per_batch`` files, then the query stops. Calling it
    again later picks up the files that arrived since, and new answers to old IDs.
    """
    answers_dir = run_dir(spark, "answers")
    answered_urls(spark, tables_dir).write.parquet(answers_dir)
    answers = spark.read.schema(SCHEMAS["registry_history"]).parquet(answers_dir)
    cache = read_table(spark, tables_dir, "route_cache")
    history = read_table(spark, tables_dir, "registry_history").withColumn(
        "developer_url", blank_to_empty("developer_url"))
    if exists(spark, f"{state_dir}/routes"):
        answer_waiting(spark, state_dir, answers, history)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, batch_id, state_dir, answers, cache, history)

    stream = (spark.readStream.schema(SCHEMAS["app_ids"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    new_ids = stream.where(F.col("bundle_id").isNotNull()).select(py_strip("bundle_id").alias("bundle_id")).dropDuplicates()
    query = (new_ids.writeStream.foreachBatch(fold)
             .option("checkpointLocation", f"{state_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()

    rows = history.unionByName(added_rows(spark, f"{state_dir}/registry", SCHEMAS["registry_history"]))
    batches = [int(name.removeprefix("batch=")) for name in list_dirs(spark, f"{state_dir}/routes")]
    if batches:
        still = waiting_pairs(spark, state_dir).join(rows.select("bundle_id"), "bundle_id", "left_anti")
        sinks.write_version(spark, still, f"{state_dir}/waiting", max(batches) + 1)
    return rows
