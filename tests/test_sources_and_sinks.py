"""Readers and sinks: round trips in a fresh folder under the session's shared folder."""

from __future__ import annotations

import pytest

from storetrace.operators.registry import merge_registry
from storetrace.session import run_dir
from storetrace.sources import sinks
from storetrace.sources.catalogs import read_catalog
from storetrace.sources.ids import read_ids
from storetrace.sources.state import read_state, state_versions, write_state
from storetrace.sources.store_outputs import damaged_files, scan_store_outputs
from storetrace.sources.tables import SCHEMAS


def test_read_ids_rejects_missing_column_and_keeps_text(spark):
    with pytest.raises(ValueError):
        read_ids(spark, spark.createDataFrame([("x",)], "other string"))
    base = run_dir(spark, "ids")
    spark.createDataFrame([("12.0", "a"), ("00123", "b")], "bundle_id string, note string") \
        .coalesce(1).write.option("header", True).csv(f"{base}/sheet")
    got = sorted(r.bundle_id for r in read_ids(spark, f"{base}/sheet", fmt="csv").collect())
    assert got == ["00123", "12.0"]


def test_write_routes_replaces_and_empty_store_reads_empty(spark):
    path = f"{run_dir(spark, 'routes')}/routes"
    first = spark.createDataFrame([("1", "roku"), ("2", "lg")], "bundle_id string, store string")
    sinks.write_routes(spark, first, path)
    second = spark.createDataFrame([("3", "roku")], "bundle_id string, store string")
    back = sinks.write_routes(spark, second, path)
    assert sorted(tuple(r) for r in back.collect()) == [("3", "roku")]
    assert sinks.read_routes(spark, path, "vizio").count() == 0


def test_snapshot_versions_and_empty_schema(spark):
    state = run_dir(spark, "registry")
    schema = "bundle_id string, developer_url string, source_store string"
    v1 = sinks.write_snapshot(spark, spark.createDataFrame([("a", "u", "lg")], schema), state)
    empty = sinks.write_snapshot(spark, spark.createDataFrame([], schema), state)
    assert v1.count() == 1 and empty.count() == 0
    assert empty.columns == ["bundle_id", "developer_url", "source_store"]
    assert sinks.versions(spark, state) == [1, 2]
    # An explicit version that already exists is kept as written (a replayed batch).
    again = sinks.write_version(spark, spark.createDataFrame([("z", "", "x")], schema), state, 1)
    assert [r.bundle_id for r in again.collect()] == ["a"]


def test_append_batches_keeps_earlier_batches(spark):
    path = f"{run_dir(spark, 'append')}/rows"
    for i in range(3):
        sinks.append_batches(spark, spark.createDataFrame([(i,)], "n int"), path)
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_export_csv_round_trip(spark):
    path = f"{run_dir(spark, 'csv')}/out.csv"
    rows = [("1", 'a, "quoted" value'), ("2", "line\nbreak"), ("3", ""), ("4", None)]
    sinks.export_csv(spark.createDataFrame(rows, "k string, v string"), path)
    back = {r.k: r.v for r in sinks.read_csv_text(spark, path).collect()}
    assert back["1"] == 'a, "quoted" value' and back["2"] == "line\nbreak"
    assert back["3"] in ("", None) and back["4"] in ("", None)


def test_failures_partitioned_by_store_keep_lists(spark):
    path = f"{run_dir(spark, 'failures')}/failures"
    df = spark.createDataFrame([("roku", "1", "", "", "not found in catalog", ["appstore_bundle_id"]),
                                ("apple", "2", "u", "N/A", "not found", None)],
                               "store string, bundle_id string, url string, status_code string, "
                               "error string, checked_columns array<string>")
    back = sinks.write_failures(spark, df, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_read_catalog_stacks_in_order_and_skips(spark):
    base = run_dir(spark, "catalogs")
    spark.createDataFrame([("10.0", "u1"), ("11", "u2")], "appstore_bundle_id string, url string") \
        .coalesce(1).write.option("header", True).csv(f"{base}/first.csv")
    spark.createDataFrame([("10", "u3")], "appstore_bundle_id string, url string") \
        .coalesce(1).write.option("header", True).csv(f"{base}/second.csv")
    spark.createDataFrame([("x",)], "other string").coalesce(1) \
        .write.option("header", True).csv(f"{base}/keyless.csv")
    stacked = read_catalog(spark, [f"{base}/first.csv", f"{base}/missing.csv", f"{base}/keyless.csv",
                                   f"{base}/second.csv"], "appstore_bundle_id")
    rows = [(r.file_rank, r.appstore_bundle_id) for r in stacked.orderBy("file_rank", "row_ord").collect()]
    assert rows == [(0, "10.0"), (0, "11"), (3, "10")]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_files_of_a_catalog_folder_keep_their_order(spark, tmp_path, fmt):
    # The second file is the larger one, which Spark reads first.
    for name, rows in (("a one", [("7", "first"), ("8", "x")]), ("b two", [("7", "second" * 50)] * 500)):
        made = spark.createDataFrame(rows, "appId string, url string").coalesce(1).write.option("header", True)
        getattr(made, fmt)(str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.name.startswith("part-"))
        (tmp_path / "catalog").mkdir(exist_ok=True)
        (tmp_path / "catalog" / f"{name}.{fmt}").write_bytes(part.read_bytes())
    stacked = read_catalog(spark, [str(tmp_path / "catalog")], "appId", fmt)
    assert [r["url"] for r in stacked.orderBy("row_ord").limit(3).collect()] == ["first", "x", "second" * 50]
    assert stacked.select("row_ord").distinct().count() == 502


def test_damaged_files_are_named(spark, tmp_path, caplog):
    for name, url in (("good", "https://a.example"), ("bad", "https://b.example")):
        spark.createDataFrame([(f"{name}{k}", url) for k in range(1000)], "bundle_id string, appstore_developer_url string").coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "stores" / "android"))
    damaged = sorted((tmp_path / "stores" / "android").glob("part-*"))[0]
    data = bytearray(damaged.read_bytes())
    data[4:200] = bytes(196)  # deliberately damaged pages; the footer stays
    (tmp_path / "stores" / "android" / "part-damaged.parquet").write_bytes(data)
    found = scan_store_outputs(spark, str(tmp_path / "stores"))
    assert found.where("source_store = 'android'").count() >= 2000
    assert "part-damaged.parquet" in caplog.text
    assert [f.rsplit("/", 1)[-1] for f in damaged_files(spark, str(tmp_path / "stores" / "android"))] == ["part-damaged.parquet"]


def test_state_is_merged_without_moving_its_rows(spark):
    folder = run_dir(spark, "state")
    schema = SCHEMAS["registry_history"]
    assert read_state(spark, folder, schema) is None
    first = write_state(spark, spark.createDataFrame([(str(k), "", "lg") for k in range(1000)], schema), folder)
    fresh = spark.createDataFrame([("5", "https://five.example", "roku"), ("new", "", "vizio")], schema)
    merged = merge_registry(fresh, read_state(spark, folder, schema), "last")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    stored = plan[plan.rindex("Join"):].split("\n")
    scan = next(k for k, line in enumerate(stored) if "Bucketed: true" in line)
    branch = max(k for k, line in enumerate(stored[:scan + 1]) if line.lstrip(" :").startswith("+-") and line.index("+-") <= 6)
    assert not any("Exchange" in line for line in stored[branch:scan + 1])
    second = write_state(spark, merged, folder)
    assert first.count() == 1000 and second.count() == 1001
    assert [v for v, _ in state_versions(spark, folder)] == [1, 2]
    assert read_state(spark, folder, schema).where("bundle_id = '5'").first()["developer_url"] == "https://five.example"
