"""Registry jobs: every store's results merged into one developer URL per ID.

:func:`resolve_developer_urls` is the whole job: clean and route the input
IDs (re-using the route cache), resolve the captured store responses, look IDs
up in the local catalogs, and merge the results with the previous registry.
Every intermediate that feeds several branches is written once to the run
folder in the cluster's shared storage, which both avoids recomputation and
cuts the lineage, so a lost executor only recomputes from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.functions.text import py_strip
from storetrace.operators import attempts, enrich, lookups, registry, routing
from storetrace.plans.common import clean_input_ids, read_captures, routed_ids, routes_to
from storetrace.session import run_concurrently, run_dir
from storetrace.sources import sinks
from storetrace.sources.tables import read_table
from storetrace.stores import CATALOG_STORES, FETCHED_STORES


def prepare_run_inputs(spark: SparkSession, tables_dir: str,
                       out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Resolve the captured requests and reduce the three catalogs, once per run.

    All four are written under ``out_dir`` at the same time and read back:
    ``resolved`` (one small row per request with extracted fields, no page
    bodies) and ``keys/<store>`` (each catalog reduced to one row per key).
    The store results, the failures and the registry then read these tables
    instead of the captures and catalogs, and the lineage stops there.
    """
    targets = {"resolved": attempts.resolve_with_fields(read_captures(spark, tables_dir))}
    for name in CATALOG_STORES:
        targets[f"keys/{name}"] = lookups.KEYS[name](read_table(spark, tables_dir, f"{name}_catalog"))
    run_concurrently(*[(lambda df=df, path=f"{out_dir}/{key}":
                        df.write.mode("overwrite").parquet(path))
                       for key, df in targets.items()])
    resolved = spark.read.schema(targets["resolved"].schema).parquet(f"{out_dir}/resolved")
    keyed = {name: spark.read.schema(targets[f"keys/{name}"].schema).parquet(f"{out_dir}/keys/{name}")
             for name in CATALOG_STORES}
    return resolved, keyed


def developer_urls(resolved: DataFrame, keyed: dict[str, DataFrame]) -> DataFrame:
    """Harmonised rows of everything that the captures and the catalogs answer, routed or not."""
    return enrich.developer_urls(resolved).unionByName(lookups.developer_urls(keyed))


def answered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`developer_urls` straight from the captures and catalogs, each read once."""
    return developer_urls(
        attempts.resolve_with_fields(read_captures(spark, tables_dir), attempts.URL_FIELDS),
        {name: lookups.KEYS[name](read_table(spark, tables_dir, f"{name}_catalog")) for name in CATALOG_STORES})


def harmonize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store result row reduced to bundle_id, developer_url and store.

    The answers of all stores meet this run's routes in one join on ID and store.
    """
    return registry.routed_rows(answered_urls(spark, tables_dir), routed_ids(spark, tables_dir))


def union_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All harmonised store results stacked into one table."""
    return harmonize_urls(spark, tables_dir)


def _merge(spark: SparkSession, tables_dir: str, policy: str) -> DataFrame:
    fresh = harmonize_urls(spark, tables_dir)
    merged = registry.merge_registry(fresh, read_table(spark, tables_dir, "registry_history"),
                                     policy)
    return sinks.write_snapshot(spark, merged, run_dir(spark, f"registry-{policy}"))


def merge_registry_max_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's registry under ``max_url``, written as a new snapshot version."""
    return _merge(spark, tables_dir, "max_url")


def merge_registry_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's registry under ``insert_only``, written as a new snapshot version."""
    return _merge(spark, tables_dir, "insert_only")


def merge_registry_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's registry under ``last``, written as a new snapshot version."""
    return _merge(spark, tables_dir, "last")


def answer_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input row with its developer URL and store, or the reason why there is none.

    The answer is worked out once per distinct ID and then joined to the sheet
    rows, so rows with equal IDs have equal answers.
    """
    merged = merge_registry_max_url(spark, tables_dir).select("bundle_id", "developer_url", "source_store",
                                                              F.lit(True).alias("known"))
    clean = clean_input_ids(spark, tables_dir)
    unmatched = routing.unmatched_ids(clean).withColumn("unmatched", F.lit(True))
    url = F.coalesce("developer_url", F.lit(""))
    answers = clean.join(merged, "bundle_id", "left").join(unmatched, "bundle_id", "left").select(
        "bundle_id", url.alias("developer_url"), F.coalesce("source_store", F.lit("")).alias("source_store"),
        F.when(url != "", "found").when(F.col("known"), "no url").when(F.col("unmatched"), "unmatched")
        .otherwise("not found").alias("status"))
    rows = read_table(spark, tables_dir, "app_ids").select("input_row", "sheet", py_strip("bundle_id").alias("bundle_id"))
    return rows.join(answers, "bundle_id", "left").select(
        "input_row", "sheet", "bundle_id", F.coalesce("developer_url", F.lit("")).alias("developer_url"),
        F.coalesce("source_store", F.lit("")).alias("source_store"),
        F.coalesce("status", F.lit("unmatched")).alias("status"))


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs added, dropped or changed by this run's ``max_url`` registry against the last one."""
    history = read_table(spark, tables_dir, "registry_history")
    merged = registry.merge_registry(harmonize_urls(spark, tables_dir), history, "max_url")
    return registry.registry_changes(history, merged)


def run_registry_job(spark: SparkSession, ids: DataFrame, route_cache: DataFrame,
                     tables_dir: str, history: DataFrame | None, out_dir: str,
                     policy: str = "max_url") -> DataFrame:
    """IDs to registry, writing every output of the run under ``out_dir``.

    Outputs: ``routes`` (partitioned by store), ``route_cache`` (next
    version), ``resolved`` and ``keys/<store>`` (see
    :func:`prepare_run_inputs`), ``stores/<store>`` (each store's result),
    ``failures`` (partitioned by store) and ``registry`` (next version).
    Independent writes run concurrently. Returns the registry read back. A
    store with no input rows simply yields an empty result.
    """
    clean = routing.clean_ids(ids)
    routes = sinks.write_routes(spark, routing.route_with_cache(clean, route_cache),
                                f"{out_dir}/routes")
    resolved, keyed = prepare_run_inputs(spark, tables_dir, out_dir)
    results = {s: enrich.enrich(resolved, routes, s) for s in FETCHED_STORES}
    results |= {s: lookups.LOOKUPS[s](routes_to(routes, s), None, keyed[s]) for s in CATALOG_STORES}
    merged = registry.merge_registry(registry.routed_rows(developer_urls(resolved, keyed), routes), history, policy)

    catalogs = {n: read_table(spark, tables_dir, f"{n}_catalog") for n in CATALOG_STORES}
    misses = lookups.catalog_misses(routes, catalogs, keyed)
    failures = enrich.store_failures(enrich.fetch_failures(resolved, routes), misses)
    return run_concurrently(
        lambda: sinks.write_version(spark, merged, f"{out_dir}/registry"),
        lambda: sinks.write_version(spark, routing.upsert_route_cache(route_cache, routes), f"{out_dir}/route_cache"),
        lambda: sinks.write_failures(spark, failures, f"{out_dir}/failures"),
        *[(lambda df=df, path=f"{out_dir}/stores/{name}": df.write.mode("overwrite").parquet(path))
          for name, df in results.items()])[0]


def resolve_developer_urls(spark: SparkSession, tables_dir: str, policy: str = "max_url",
                           out_dir: str | None = None) -> DataFrame:
    """The whole job from the input ID sheets to the merged developer-URL registry."""
    out_dir = out_dir or run_dir(spark, "resolve")
    ids = read_table(spark, tables_dir, "app_ids")
    return run_registry_job(spark, ids, read_table(spark, tables_dir, "route_cache"), tables_dir,
                            read_table(spark, tables_dir, "registry_history"), out_dir, policy)


__all__ = ["prepare_run_inputs", "developer_urls", "answered_urls", "harmonize_urls", "union_stores",
           "merge_registry_max_url", "merge_registry_insert_only", "merge_registry_last",
           "answer_sheets", "registry_changes",
           "run_registry_job", "resolve_developer_urls"]
