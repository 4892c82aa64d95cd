"""Physical-plan checks over every job: no Cartesian products, Python only where intended,
filters reaching the scan, and results independent of how the input is partitioned."""

from __future__ import annotations

import inspect

import pytest

from table_checks import data_dir
from storetrace.operators import routing as routing_ops
from storetrace.plans import catalogs, crawl, enrichment, matching, registry, routing

MODULES = [routing, catalogs, enrichment, registry, matching, crawl]
# Jobs whose work needs Python on the executors: the tile tree walk and the similarity ratios.
PYTHON_JOBS = {"extract_app_tiles", "score_candidates", "accept_candidates", "pick_by_score",
               "backfill_urls", "build_roku_catalog", "compare_url_picks", "lookup_built_catalogs"}
# Jobs whose result is a table written earlier in the job and read back.
WRITTEN = {"write_routes", "route_and_cache", "upsert_route_cache", "write_snapshot", "export_csv",
           "write_failures", "store_failures", "append_batches", "merge_registry_max_url",
           "merge_registry_insert_only", "merge_registry_last", "resolve_developer_urls",
           "enrich_android", "enrich_amazon", "enrich_microsoft", "enrich_samsung", "enrich_zeasn",
           "enrich_galaxy", "enrich_apple", "backfill_urls", "build_vizio_catalog", "channel_crawl_status"}


def jobs():
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")):
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"]:
                yield name, fn


JOBS = dict(jobs())


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = executed_plan(JOBS[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_JOBS and name not in WRITTEN:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "MapInPandas" not in plan and "PythonUDF" not in plan


def test_store_filter_reaches_the_scan(spark):
    plan = executed_plan(enrichment.extract_seller_json(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(store), EqualTo(store,galaxy)]" in plan


def test_results_do_not_depend_on_partitioning(spark):
    from storetrace.sources.tables import read_table
    ids = read_table(spark, data_dir("odd"), "app_ids")
    one = sorted(routing_ops.route_ids(routing_ops.clean_ids(ids.coalesce(1))).collect())
    many = sorted(routing_ops.route_ids(routing_ops.clean_ids(ids.repartition(13))).collect())
    assert one == many


def test_page_requests_read_one_store_only(spark, capsys):
    enrichment.build_apple_page_requests(spark, data_dir("odd")).explain("formatted")
    assert "EqualTo(store,apple)" in capsys.readouterr().out


def test_concurrent_actions_keep_order_and_raise(spark):
    from storetrace.session import run_concurrently
    assert run_concurrently(lambda: spark.range(3).count(), lambda: spark.range(5).count()) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: spark.range(1).count(), lambda: 1 / 0)
