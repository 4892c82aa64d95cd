"""Registry runs that go on from the last one, and reports on a run and on the choice of a policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetrace.functions.text import blank_to_empty, py_strip
from storetrace.operators import attempts, enrich, lookups, registry, routing
from storetrace.plans import crawl
from storetrace.plans.common import clean_input_ids, read_captures, routed_ids
from storetrace.plans.registry import harmonize_urls
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.state import read_state, write_state
from storetrace.sources.tables import SCHEMAS, read_table
from storetrace.stores import CATALOG_STORES, FETCHED_STORES, STORES


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def continue_registry(spark: SparkSession, tables_dir: str, state_dir: str, captured: DataFrame,
                      catalogs: dict[str, DataFrame], policy: str = "last") -> DataFrame:
    """The next registry: this run's IDs, routed and answered, merged into that of the last run.

    ``state_dir`` holds the versions of registry and route cache; the first run starts from the tables
    registry_history and route_cache. ``captured`` has the harmonised answers of
    the fetched stores and ``catalogs`` the catalog of each connected-TV store, given or built.
    """
    def state(name: str, table: str) -> DataFrame:
        last = read_state(spark, f"{state_dir}/{name}", SCHEMAS[table])
        return read_table(spark, tables_dir, table) if last is None else last

    cache, history = state("route_cache", "route_cache"), state("registry", "registry_history")
    routes = _written(spark, routing.route_with_cache(clean_input_ids(spark, tables_dir), cache), run_dir(spark, "routes"))
    answers = captured.unionByName(lookups.developer_urls({name: lookups.KEYS[name](catalogs[name]) for name in CATALOG_STORES}))
    merged = registry.merge_registry(registry.routed_rows(answers, routes), history, policy)
    result = write_state(spark, merged, f"{state_dir}/registry")
    # A cached ID keeps its routes, so only IDs that the cache lacks are new to it.
    write_state(spark, cache.unionByName(routes.join(cache.select("bundle_id"), "bundle_id", "left_anti")), f"{state_dir}/route_cache")
    return result


def built_catalogs(spark: SparkSession, tables_dir: str, folder: str) -> dict[str, DataFrame]:
    """The three catalogs built from captures, written as tables for the lookups."""
    built = {"roku": crawl.build_roku_catalog(spark, tables_dir).where(F.col("status_code") == "200"),
             "lg": crawl.build_lg_catalog(spark, tables_dir), "vizio": crawl.build_vizio_catalog(spark, tables_dir)}
    return {name: sinks.write_snapshot(spark, rows, f"{folder}/{name}") for name, rows in built.items()}


def rerun_with_built_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after two runs: the second goes on from the first and looks IDs up in newly built catalogs.

    ``url_run`` tells where an ID first had a URL: 0 in the registry before both runs, else the number of the run.
    """
    base = run_dir(spark, "reruns")
    captured = _written(spark, enrich.developer_urls(attempts.resolve_with_fields(read_captures(spark, tables_dir), attempts.URL_FIELDS)),
                        f"{base}/captured")
    given = {name: read_table(spark, tables_dir, f"{name}_catalog") for name in CATALOG_STORES}
    first = continue_registry(spark, tables_dir, f"{base}/state", captured, given)
    second = continue_registry(spark, tables_dir, f"{base}/state", captured, built_catalogs(spark, tables_dir, f"{base}/catalogs"))
    with_url = [rows.where(F.col("developer_url") != "").select("bundle_id", F.lit(True).alias(name))
                for name, rows in (("before", read_table(spark, tables_dir, "registry_history")), ("in_first", first))]
    known = second.join(with_url[0], "bundle_id", "left").join(with_url[1], "bundle_id", "left")
    return known.select("bundle_id", blank_to_empty("developer_url").alias("developer_url"), "source_store",
                        F.when(F.col("before"), 0).when(F.col("in_first"), 1).when(F.col("developer_url") != "", 2).alias("url_run"))


def store_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a run gave, store by store: IDs routed, found, failed and waiting, and the URLs that only this store has.

    A store whose input table is missing or empty says so in ``status``; the others are not affected.
    """
    resolved = attempts.resolve_with_fields(read_captures(spark, tables_dir), attempts.URL_FIELDS)
    state = F.when(F.col("outcome") == "pending", "waiting").when((F.col("outcome") == "ok") & enrich.has_row(), "found").otherwise("failed")
    fetched = resolved.where(F.col("kind") == enrich.primary_kind()).select("bundle_id", "store", state.alias("state"), enrich.url_field().alias("url"))
    catalogs = {name: read_table(spark, tables_dir, f"{name}_catalog") for name in CATALOG_STORES}
    listed = lookups.developer_urls({name: lookups.KEYS[name](rows) for name, rows in catalogs.items()}).select(
        "bundle_id", F.col("source_store").alias("store"), F.lit("found").alias("state"), F.col("developer_url").alias("url"))
    pairs = routed_ids(spark, tables_dir).join(fetched.unionByName(listed), ["bundle_id", "store"], "left").select(
        "bundle_id", "store", F.coalesce("state", F.when(F.col("store").isin(*FETCHED_STORES), "waiting").otherwise("failed")).alias("state"),
        ((F.col("state") == "found") & (F.col("url") != "")).alias("has_url"))
    # An ID has a row for each of its stores at most, so these groups are small.
    counted = pairs.selectExpr("*", "count_if(has_url) over (partition by bundle_id) as urls").groupBy("store").agg(
        F.count("*").alias("routed"), F.count_if(F.col("state") == "found").alias("found"), F.count_if("has_url").alias("with_url"),
        F.count_if(F.col("has_url") & (F.col("urls") == 1)).alias("only_url"), F.count_if(F.col("state") == "waiting").alias("waiting"))

    inputs = {**{name: catalogs[name].isEmpty() for name in CATALOG_STORES},
              **dict.fromkeys(FETCHED_STORES, read_table(spark, tables_dir, "fetch_log").isEmpty())}
    stores = spark.createDataFrame([(s.name, s.name in inputs, inputs.get(s.name, True)) for s in STORES], "store string, has_source boolean, no_input boolean")
    names = ["routed", "found", "with_url", "only_url", "waiting"]
    rows = stores.join(counted, "store", "left").fillna(0, names)
    status = (F.when(~F.col("has_source"), "no source").when(F.col("routed") == 0, "no IDs").when(F.col("no_input"), "input missing")
              .otherwise("processed"))
    failed = F.when(F.col("has_source"), F.col("routed") - F.col("found") - F.col("waiting")).otherwise(F.lit(0)).cast("bigint")
    return rows.select("store", status.alias("status"), *names, failed.alias("failed"))


def compare_merge_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs whose developer URL depends on the merge policy, with the URL that each policy gives.

    A null means that the registry lacks the ID. ``stored_url`` is what the last registry has.
    """
    fresh = _written(spark, harmonize_urls(spark, tables_dir), run_dir(spark, "policies"))
    history = read_table(spark, tables_dir, "registry_history")
    columns = {"max_url": "max_url", "insert_only": "insert_only_url", "last": "last_url"}
    merged = [registry.merge_registry(fresh, history, policy).select("bundle_id", F.col("developer_url").alias(name)) for policy, name in columns.items()]
    rows = merged[1].join(merged[0], "bundle_id", "full_outer").join(merged[2], "bundle_id", "full_outer")
    stored = history.select("bundle_id", blank_to_empty("developer_url").alias("stored_url"))
    same = F.col("max_url").eqNullSafe(F.col("insert_only_url")) & F.col("insert_only_url").eqNullSafe(F.col("last_url"))
    return rows.where(~same).join(stored, "bundle_id", "left").select("bundle_id", *columns.values(), "stored_url")


def developer_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The developer sites behind the submitted IDs, with their apps, stores and input rows, to see whom to ask first."""
    fresh = _written(spark, harmonize_urls(spark, tables_dir), run_dir(spark, "portfolio"))
    merged = registry.merge_registry(fresh, read_table(spark, tables_dir, "registry_history"), "max_url")
    return registry.developer_sites(merged, fresh, read_table(spark, tables_dir, "app_ids").select(py_strip("bundle_id").alias("bundle_id")))
