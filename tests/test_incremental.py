"""Incremental loads: any split of the upload files, stopped runs and reruns give the full result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tillflow.plans import incremental, reports
from tillflow.plans import publish_sql
from tillflow.plans import reports_sql as sql
from tillflow.session import work_folder
from tillflow.sources.tables import UPLOAD_SCHEMA


def arrivals(raw, parts):
    """Landing zones that grow file by file, in order of each file's first arrival."""
    first = raw.groupBy("source_file").agg(F.min("received_at").alias("arrived"))
    cuts = first.agg(F.percentile_approx(F.col("arrived").cast("double"),
                                         [i / parts for i in range(1, parts)])).first()[0]
    staged = raw.join(first, "source_file")
    zones = [staged.where(F.col("arrived").cast("double") <= c).drop("arrived") for c in cuts]
    return zones + [raw]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_sales_load_in_runs_with_a_stop(spark, odd):
    raw = reports.raw_sales(spark, odd)
    state = work_folder(spark, "inc-test")
    zones = arrivals(raw, 3)
    assert incremental.load_uploads(spark, zones[0], state) == 0
    # A run that stops after writing its rows but before recording its files.
    staged = incremental.stage_sales_run(spark, zones[1], state)
    assert staged is not None and staged[0] == 1
    assert incremental.load_uploads(spark, zones[1], state) == 1
    assert incremental.load_uploads(spark, zones[2], state) == 2
    assert incremental.load_uploads(spark, zones[2], state) is None
    assert_matches(incremental.loaded_sales(spark, state), odd, sql.CLEAN_TRANSACTIONS)


def test_sales_load_in_one_run(spark, odd):
    state = work_folder(spark, "inc-test-one")
    incremental.load_uploads(spark, reports.raw_sales(spark, odd), state)
    assert_matches(incremental.loaded_sales(spark, state), odd, sql.CLEAN_TRANSACTIONS)


def test_later_runs_open_only_files_that_landed_since(spark):
    # Made-up lines; the second landing file repeats a line and brings one more part of an upload loaded before.
    landing, state = work_folder(spark, "new only"), work_folder(spark, "new-only-state")

    def land(*rows):
        lines = [(i, "s", "p", "1", "2024-03-01", "2", file, None) for i, file in rows]
        spark.createDataFrame(lines, UPLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def load():
        unread = incremental.unread_uploads(spark, landing, state)
        return len(unread.inputFiles()), incremental.load_uploads(spark, unread, state)

    land(("t1", "a.csv"), ("t2", "a.csv"))
    assert incremental.stage_sales_run(spark, incremental.unread_uploads(spark, landing, state), state)[0] == 0
    assert load() == (1, 0)
    assert load() == (0, None)
    land(("t3", "a.csv"), ("t2", "b.csv"), ("t4", "b.csv"))
    assert load() == (1, 1)
    land(("t5", "a.csv"))
    assert load() == (1, 2)
    assert load() == (0, None)
    sales = incremental.loaded_sales(spark, state).collect()
    assert sorted(r["transaction_id"] for r in sales) == ["t1", "t2", "t4"]


def _files_by_partition(path):
    local = path.replace("file:", "")
    out = {}
    for root, _, files in os.walk(local):
        data = sorted(f for f in files if f.endswith(".parquet"))
        if data:
            out[os.path.relpath(root, local)] = data
    return out


def test_partition_refresh_rewrites_only_affected_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw = reports.raw_sales(spark, folder)
    products, stores = reports.clean_products(spark, folder), reports.clean_stores(spark, folder)
    dataset, state = work_folder(spark, "refresh-data"), work_folder(spark, "refresh-state")
    zones = arrivals(raw, 2)
    assert incremental.refresh_enriched(spark, zones[0], products, stores, dataset, state) == 0
    before = _files_by_partition(dataset)
    # A refresh that commits but stops before rewriting the partitions.
    assert incremental.stage_refresh(spark, zones[1], products, stores, dataset, state) == 1
    assert incremental.refresh_enriched(spark, zones[1], products, stores, dataset, state) is None
    after = _files_by_partition(dataset)
    changed = {p for p in after if before.get(p) != after[p]}
    new_lines = zones[1].join(zones[0].select("source_file").distinct(), "source_file", "left_anti")
    assert changed, "the second refresh should touch some partitions"
    assert len(changed) < len(after)
    assert new_lines.count() > 0
    from tillflow.plans.publish import read_enriched
    assert_matches(read_enriched(spark, dataset), folder, publish_sql.PUBLISH_ENRICHED_PARTITIONED)


def test_repeat_check_reads_only_the_days_of_new_lines(spark):
    import datetime as dt
    from tillflow.sources.sinks import write_table
    seen_rows = [(b"k1", 0, dt.date(2024, 3, 1)), (b"k2", 0, dt.date(2024, 3, 2)), (b"k3", 0, None)]
    path = work_folder(spark, "seen-digests")
    write_table(spark.createDataFrame(seen_rows, "line_key binary, run int, transaction_date date"), path,
                partition_by=["transaction_date"])
    seen = spark.read.schema("line_key binary, run int, transaction_date date").parquet(path)
    new = spark.createDataFrame([(b"k1", dt.date(2024, 3, 1)), (b"k3", None), (b"k4", dt.date(2024, 3, 1))],
                                "line_key binary, transaction_date date")
    fresh = incremental._without_seen(new, seen)
    assert sorted(r["line_key"] for r in fresh.collect()) == [b"k4"]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "2024-03-01" in plan and "2024-03-02" not in plan


def test_refresh_keeps_stored_sales_when_a_category_is_empty_text(spark):
    # Made-up sales of one day: the first has no category, the second an empty one.
    dataset, state = work_folder(spark, "empty-category"), work_folder(spark, "empty-category-state")
    columns = "transaction_id string, store_id string, product_id string, quantity string, " \
              "transaction_date string, price string, source_file string"
    lines = [("t1", "s", "p1", "1", "2024-03-01", "2", "a.csv"), ("t2", "s", "p2", "1", "2024-03-01", "3", "b.csv")]
    products = spark.createDataFrame([("p1", "tea", None), ("p2", "jam", "")],
                                     "product_id string, product_name string, category string")
    stores = spark.createDataFrame([("s", "shop", "town")], "store_id string, store_name string, location string")
    for n in (1, 2):
        incremental.refresh_enriched(spark, spark.createDataFrame(lines[:n], columns), products, stores, dataset, state)
    assert {r["transaction_id"] for r in incremental.read_enriched(spark, dataset).collect()} == {"t1", "t2"}


def test_refresh_writes_new_lines_once_before_staging(spark, monkeypatch):
    # A made-up sale and its repeat.
    state, write, written = work_folder(spark, "lines-once"), incremental.write_table, []
    lines = spark.createDataFrame([("t1", "s", "p", "1", "2024-03-01", "2", "a.csv")] * 2, UPLOAD_SCHEMA.fieldNames()[:7])
    products = spark.createDataFrame([("p", "tea", "Drinks")], "product_id string, product_name string, category string")
    stores = spark.createDataFrame([("s", "shop", "town")], "store_id string, store_name string, location string")

    def record(rows, path, *args, **kwargs):
        written.append(path.removeprefix(f"{state}/"))
        write(rows, path, *args, **kwargs)

    monkeypatch.setattr(incremental, "write_table", record)
    assert incremental.stage_refresh(spark, lines, products, stores, f"{state}/dataset", state) == 0
    assert written == ["lines/run=0", "stage", "files/run=0"]
    assert spark.read.parquet(f"{state}/stage").count() == 1


@pytest.mark.parametrize("most_days", [10_000, 0])
def test_repeats_are_found_by_day_list_and_by_join(spark, monkeypatch, most_days):
    monkeypatch.setattr(incremental, "PRUNE_MAX_DAYS", most_days)
    schema = "line_key string, transaction_date date"
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    lines = spark.createDataFrame([("a", day), ("b", other), ("c", None), ("d", day)], schema)
    seen = spark.createDataFrame([("a", day), ("c", None), ("x", other)], schema)
    assert {r["line_key"] for r in incremental._without_seen(lines, seen).collect()} == {"b", "d"}


@pytest.mark.parametrize("day_lines", [1_000_000, 1])
def test_new_lines_are_shuffled_once(spark, monkeypatch, day_lines):
    monkeypatch.setattr(incremental, "DAY_LINES", day_lines)
    schema = "line_key string, transaction_date date"
    day = dt.date(2024, 3, 1)
    lines = spark.createDataFrame([("a", day), ("b", day), ("b", day), ("c", None), ("d", None), ("d", None)], schema)
    fresh = incremental._without_seen(lines, spark.createDataFrame([("a", day), ("c", None)], schema))
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r["line_key"] for r in fresh.collect()) == ["b", "d"]
