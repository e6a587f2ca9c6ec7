"""Sinks and published datasets: round trips, layout, save modes and the batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tests.oracle import assert_matches, rows_of, sql_rows
from tillflow.plans import publish, reports
from tillflow.plans import reports_sql as sql
from tillflow.session import work_folder
from tillflow.sources.csv import read_csv_table
from tillflow.sources.descriptor import PRODUCTS_SPEC, SALES_SPEC, STORES_SPEC
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_parquet_sink_round_trip(spark, odd):
    back = publish.parquet_sink(spark, odd)
    assert back.schema == reports.clean_transactions(spark, odd).schema
    assert_matches(back, odd, sql.CLEAN_TRANSACTIONS)


def test_csv_sink_both_halves_equal_stores(spark, odd):
    back = publish.csv_sink(spark, odd)
    want = sql_rows(odd, sql.CLEAN_STORES)
    for flag in (True, False):
        half = back.where(back.has_header == flag).drop("has_header")
        assert rows_of(half) == want


def test_partitioned_sink_lists_each_partition_once(spark, odd):
    parts = publish.partitioned_sink(spark, odd)
    keys = [(r["category"], r["transaction_date"]) for r in parts.collect()]
    assert len(keys) == len(set(keys))
    total = sum(r["rows"] for r in parts.collect())
    assert total == reports.enriched_sales(spark, odd).count()


def test_publish_enriched_partitioned_reads_back_enriched(spark, odd):
    back = publish.publish_enriched_partitioned(spark, odd)
    assert back.columns == publish.ENRICHED_STORED_COLUMNS
    want = ("SELECT transaction_id, store_name, location, product_name, quantity, price, "
            "NULLIF(category, '') AS category, transaction_date FROM (" + sql.ENRICHED_SALES + ")")
    assert_matches(back, odd, want)


def test_publish_monthly_and_revenue_round_trip(spark, odd):
    assert_matches(publish.publish_monthly_quantity(spark, odd), odd, sql.MONTHLY_QUANTITY_BY_CATEGORY)
    want = ("SELECT store_id, category, total_revenue FROM ("
            + sql.REVENUE_BY_STORE_CATEGORY + ")")
    assert_matches(publish.publish_revenue_csv(spark, odd), odd, want)


def test_publish_priced_round_trip(spark, odd):
    assert_matches(publish.publish_enriched_priced(spark, odd), odd, sql.ENRICHED_SALES_PRICED)


def test_slice_read_reads_only_matching_partitions(spark, odd):
    path = work_folder(spark, "slice-test")
    publish.write_enriched(reports.enriched_sales(spark, odd), path)
    sliced = publish.read_enriched_slice(spark, path, "Dairy", "2024-03-01", "2024-03-07")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Dairy" in plan
    want = ("SELECT transaction_id, store_name, location, product_name, quantity, price, category, "
            "transaction_date FROM (" + sql.ENRICHED_SALES + ") WHERE category = 'Dairy' AND "
            "transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'")
    assert_matches(sliced, odd, want)


def test_save_modes(spark, odd):
    n = reports.clean_stores(spark, odd).count()
    rows = [tuple(r) for r in publish.sink_save_modes(spark, odd).orderBy("step").collect()]
    assert rows == [(1, "overwrite", n, False), (2, "append", 2 * n, False),
                    (3, "ignore", 2 * n, False), (4, "error", 2 * n, True)]


def test_error_mode_raises_and_unknown_mode_rejected(spark):
    df = spark.createDataFrame([(1,)], "x int")
    path = work_folder(spark, "modes-test")
    write_table(df, path)
    with pytest.raises(AnalysisException):
        write_table(df, path, mode="error")
    with pytest.raises(ValueError):
        write_table(df, path, mode="upsert")
    with pytest.raises(ValueError):
        write_table(df, path, format="json")


def test_partition_values_round_trip(spark):
    # Partition values with a space, a slash, an empty string and NULL.
    df = spark.createDataFrame([("a b", 1), ("x/y", 2), ("", 3), (None, 4)], "k string, v int")
    path = work_folder(spark, "partition-values")
    write_table(df, path, partition_by=["k"])
    back = {r["v"]: r["k"] for r in spark.read.schema("v int, k string").parquet(path).collect()}
    assert back == {1: "a b", 2: "x/y", 3: None, 4: None}


def test_batch_job_publishes_four_outputs(spark, odd):
    counts = {r["output"]: r["rows"] for r in publish.retail_batch_job(spark, odd).collect()}
    enriched = reports.enriched_sales(spark, odd).count()
    assert counts == {
        "enriched_sales": enriched,
        "enriched_sales_priced": enriched,
        "monthly_quantity": reports.monthly_quantity_by_category(spark, odd).count(),
        "revenue": reports.revenue_by_store_category(spark, odd).count(),
    }


def test_partitioned_write_gives_one_file_per_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    path = work_folder(spark, "layout")
    publish.write_enriched(reports.enriched_sales(spark, folder), path)
    local = path.replace("file:", "")
    counts = {}
    for root, _, files in os.walk(local):
        data = [f for f in files if f.endswith(".parquet")]
        if data:
            counts[os.path.relpath(root, local)] = len(data)
    assert counts and all(n == 1 for n in counts.values())
    assert all(p.startswith("category=") and "/transaction_date=" in p for p in counts)


def test_batch_job_rerun_leaves_the_same_outputs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    base = work_folder(spark, "rerun")
    first = publish.run_retail_job(spark, folder, f"{base}/out", f"{base}/stage-1")
    before = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in first.items()}
    second = publish.run_retail_job(spark, folder, f"{base}/out", f"{base}/stage-2")
    after = {name: sorted(map(tuple, df.collect()), key=repr) for name, df in second.items()}
    assert before == after
    enriched = publish.read_enriched(spark, f"{base}/out/enriched_sales")
    assert enriched.count() == len(after["enriched_sales"])


def test_publishing_again_replaces_the_target(spark, odd):
    base = work_folder(spark, "publish-again")
    for publisher in (publish.publish_transactions, publish.publish_monthly_quantity, publish.publish_revenue_csv,
                      publish.publish_enriched_priced):
        path = f"{base}/{publisher.__name__}"
        assert publisher(spark, odd, path).count() == publisher(spark, odd, path).count() > 0


def test_batch_job_reads_csv_and_keeps_one_sale_per_declared_key(spark):
    # Made-up uploads: one sale sent twice with different quantities.
    base = work_folder(spark, "csv-job")
    tables = {
        "pos_transactions": (["t1,s1,p1,3,2024-03-01,2.50", "t1,s1,p1,2,2024-03-01,2.50"], SALES_SPEC),
        "products": (["p1,tea,Drinks"], PRODUCTS_SPEC), "stores": (["s1,North,Town"], STORES_SPEC)}
    declared = []
    for name, (lines, spec) in tables.items():
        rows = spark.createDataFrame([tuple(x.split(",")) for x in lines], spec.column_names)
        write_table(rows, f"{base}/in/{name}.csv", "csv")
        write_table(rows, f"{base}/in/{name}.parquet")
        declared += [(spec.name, name, i, c, t, str(i == 0)) for i, (c, t) in enumerate(spec.columns)]
    descriptor = spark.createDataFrame(declared, "dataset string, source_table string, position int, "
                                                 "column_name string, column_type string, is_unique string")
    found = [publish.run_retail_job(spark, f"{base}/in", f"{base}/out-{kind}", f"{base}/stage-{kind}", read, descriptor)
             for kind, read in (("csv", read_csv_table), ("parquet", read_table))]
    for name in publish.OUTPUTS:
        assert rows_of(found[0][name]) == rows_of(found[1][name])
    assert [tuple(r) for r in found[0]["revenue"].collect()] == [("s1", "Drinks", 5.0)]
