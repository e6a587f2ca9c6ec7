"""CSV sources and sinks on small files, and plan properties of the main reports."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, StructField, StructType

from tillflow.functions.numbers import is_iso_date_text, parse_decimal
from tillflow.plans import checks, profiles, reports
from tillflow.session import work_folder
from tillflow.sources.csv import read_csv_raw, read_csv_typed
from tillflow.sources.sinks import write_table


def write_text(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_raw_csv_pads_truncates_and_nulls(spark, tmp_path):
    folder = str(tmp_path / "raw")
    write_text(folder, 'a,b,c\n1,2\n1,2,3,4\n1,,3\n"x,y","say ""hi""","two\nlines"\n')
    rows = [tuple(r) for r in read_csv_raw(spark, folder).collect()]
    assert rows == [("1", "2", None), ("1", "2", "3"), ("1", None, "3"), ("x,y", 'say "hi"', "two\nlines")]


def test_typed_csv_keeps_rows_and_nulls_bad_cells(spark, tmp_path):
    folder = str(tmp_path / "typed")
    write_text(folder, "id,q,d,p\nA, 4 ,2024-03-05,1e2\nB,few,03/05/2024,1,5\nC,NaN,2024-02-30,$4.99\nD,,,\n")
    schema = StructType([StructField("id", StringType()), StructField("q", FloatType()),
                         StructField("d", DateType()), StructField("p", FloatType())])
    rows = {r["id"]: r for r in read_csv_typed(spark, folder, schema).collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    assert rows["A"]["q"] == 4.0 and rows["A"]["d"] == dt.date(2024, 3, 5) and rows["A"]["p"] == 100.0
    assert rows["B"]["q"] is None and rows["B"]["d"] is None
    assert math.isnan(rows["C"]["q"]) and rows["C"]["d"] is None and rows["C"]["p"] is None
    assert rows["D"]["q"] is None and rows["D"]["d"] is None


def test_csv_round_trip_keeps_spaces_quotes_and_nulls(spark):
    rows = [("1", "O'Brien's, Unit 5", " Town "), ("2", 'the "best"', None), ("3", "two\nlines", "x")]
    df = spark.createDataFrame(rows, "id string, name string, town string")
    path = work_folder(spark, "csv-round-trip")
    write_table(df, path, "csv", header=True)
    back = sorted(tuple(r) for r in read_csv_raw(spark, path).collect())
    assert back == sorted(rows)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [reports.revenue_by_store_category, reports.enriched_sales_priced,
                                   reports.monthly_quantity_by_category, checks.data_quality_report,
                                   profiles.load_audit_by_file, profiles.conflicting_transaction_ids])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "odd")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sales_scan_is_pruned_and_dimensions_broadcast(spark, data_dir):
    df = reports.revenue_by_store_category(spark, os.path.join(data_dir, "odd"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "source_file" not in plan and "received_at" not in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = sorted(reports.revenue_by_store_category(spark, folder).collect(), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(reports.revenue_by_store_category(spark, folder).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_extreme_and_unusual_number_texts(spark):
    texts = ["1e-100000000", "1e100000000", "0e5", "1e2", "2.345", "5d", "0x1p3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t", 14, 4)).collect()
    assert [None if r[0] is None else float(r[0]) for r in rows] == [0.0, None, 0.0, 100.0, 2.345, None, None]
    date = spark.createDataFrame([("2024-03-01 note\nmore",)], "t string").select(is_iso_date_text("t"))
    assert date.first()[0]


def test_typed_csv_takes_only_plain_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n5d\n0x1p3\n2f\n1e1\nNaN\n")
    got = read_csv_typed(spark, str(tmp_path), StructType([StructField("n", DoubleType())])).collect()
    assert [str(r["n"]) for r in got] == ["None", "None", "None", "10.0", "nan"]


def test_csv_keeps_empty_text_apart_from_null(spark):
    path = work_folder(spark, "csv-empty")
    rows = [("a", ""), ("b", None), ("", "x")]
    write_table(spark.createDataFrame(rows, "k string, v string"), path, "csv")
    assert {tuple(r) for r in read_csv_raw(spark, path).collect()} == set(rows)


def test_large_csv_file_is_split_unless_values_span_lines(spark):
    path = work_folder(spark, "csv-split")
    write_table(spark.range(20_000).selectExpr("cast(id as string) as id").coalesce(1), path, "csv")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "16k")
        assert read_csv_raw(spark, path, multiline=False).rdd.getNumPartitions() > 1
        assert read_csv_raw(spark, path, multiline=False).distinct().count() == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_typed_csv_takes_no_infinity_for_a_number(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("price\nInfinity\n-infinity\nNaN\n1e2\n")
    found = read_csv_typed(spark, str(path), StructType([StructField("price", DoubleType())])).collect()
    assert [str(r["price"]) for r in found] == ["None", "None", "nan", "100.0"]
