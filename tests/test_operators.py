"""Operator edge cases on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, StringType, StructField, StructType

from tillflow.functions.dates import parse_date, winning_pattern
from tillflow.functions.labels import is_canonical_id, price_band
from tillflow.functions.numbers import conforms_to
from tillflow.operators import cleaning, quality
from tillflow.sources.descriptor import declared_schemas, load_specs

D = dt.date


def one_col(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


@pytest.mark.parametrize("text,expected", [
    ("2021-03-09", D(2021, 3, 9)), ("03/09/2021", D(2021, 3, 9)), ("20210309", D(2021, 3, 9)),
    ("09 Mar 2021", D(2021, 3, 9)), ("March 09, 2021", D(2021, 3, 9)), ("2021/03/09", D(2021, 3, 9)),
    ("09 MAR 2021", D(2021, 3, 9)), ("march 09, 2021", D(2021, 3, 9)),
    ("03-09-2021", D(2021, 9, 3)), ("23/09/2021", D(2021, 9, 23)), ("2020-02-29", D(2020, 2, 29)),
    ("2021-02-29", None), ("02/30/2021", None), ("09-23-2021", None),
    ("2021-3-9", None), ("3/9/2021", None), ("March 9, 2021", None),
    ("Mar 09, 2021", None), ("09 March 2021", None),
    ("2021-03-09 10:00", None), (" 2021-03-09", None), ("2021-03-09 ", None),
    ("soon", None), ("", None), (None, None),
])
def test_parse_date(spark, text, expected):
    got = one_col(spark, [text]).select(parse_date("t").alias("d")).first()["d"]
    assert got == expected


def test_winning_pattern_classes(spark):
    rows = one_col(spark, ["2024-03-05", "03/04/2024", "23/04/2024", "soon", None]).select(
        "t", winning_pattern("t").alias("p")).collect()
    got = {r["t"]: r["p"] for r in rows}
    assert got == {"2024-03-05": "yyyy-MM-dd", "03/04/2024": "MM/dd/yyyy", "23/04/2024": "dd/MM/yyyy",
                   "soon": "unparsed", None: "missing"}


@pytest.mark.parametrize("price,band", [
    (0, "Low"), (19.99, "Low"), (19.9999, "Low"), (20, "Medium"), (100, "Medium"),
    (100.0001, "High"), (100.01, "High"), (float("inf"), "High"), (float("nan"), None),
])
def test_price_band_boundaries(spark, price, band):
    df = spark.createDataFrame([(float(price),)], "p double")
    assert df.select(price_band("p", "null").alias("b")).first()["b"] == band


def test_price_band_invalid_rows(spark):
    df = spark.createDataFrame([(None,), (-0.01,)], "p double")
    assert [r["b"] for r in df.select(price_band("p", "null").alias("b")).collect()] == [None, None]
    with pytest.raises(PySparkException):
        df.select(price_band("p", "error")).collect()
    with pytest.raises(ValueError):
        price_band("p", "ignore")


def test_enforce_schema_conversions(spark):
    texts = [" 4 ", "1e2", "abc", "1,5", "", "NaN", None, "1.00005", "-2.50"]
    df = spark.createDataFrame([(t, t) for t in texts], "q string, f string")
    schema = StructType([StructField("q", DecimalType(14, 4)), StructField("f", FloatType())])
    rows = cleaning.enforce_schema(df, schema).collect()
    assert [r["q"] for r in rows] == [Decimal("4.0000"), Decimal("100.0000"), None, None, None, None,
                                      None, Decimal("1.0001"), Decimal("-2.5000")]
    floats = [r["f"] for r in rows]
    assert floats[:5] == [4.0, 100.0, None, None, None]
    assert math.isnan(floats[5]) and floats[6] is None


def test_enforce_schema_columns(spark):
    df = spark.createDataFrame([("b", "a", "x")], "b string, a string, extra string")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    out = cleaning.enforce_schema(df, schema)
    assert out.columns == ["a", "b"]
    with pytest.raises(ValueError):
        cleaning.enforce_schema(df.drop("a"), schema)
    with pytest.raises(ValueError):
        cleaning.enforce_schema(df.withColumnRenamed("a", "A"), schema)


SIX_ROWS = [(1, "b"), (1, "a"), (None, "x"), (None, "y"), (2, None), (2, None)]


def test_duplicate_counts_and_key_dedup(spark):
    df = spark.createDataFrame(SIX_ROWS, "k int, v string")
    assert tuple(quality.duplicate_rows(df).first()) == (6, 1)
    assert tuple(quality.duplicate_keys(df, "k").first()) == (6, 3)
    kept = sorted(cleaning.dedup_by_key(df, "k").collect(), key=lambda r: (r["k"] is None, r["k"] or 0))
    assert [tuple(r) for r in kept] == [(1, "a"), (2, None), (None, "x")]
    counted = {r["k"]: r["duplicates_removed"] for r in cleaning.dedup_by_key_counted(df, "k").collect()}
    assert counted == {1: 1, 2: 1, None: 1}


def test_key_dedup_ignores_partitioning_and_is_idempotent(spark):
    rows = [(i % 7, f"v{(i * 37) % 11}", None if i % 5 == 0 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    once = cleaning.dedup_by_key(df, "k")
    spread = cleaning.dedup_by_key(df.repartition(13), "k")
    assert sorted(once.collect()) == sorted(spread.collect())
    assert sorted(cleaning.dedup_by_key(once, "k").collect()) == sorted(once.collect())
    assert df.count() - once.count() == quality.duplicate_keys(df, "k").first()["duplicate_keys"]


def test_empty_tables_count_zero(spark):
    df = spark.createDataFrame([], "k int, v string")
    assert tuple(quality.duplicate_rows(df).first()) == (0, 0)
    assert tuple(quality.duplicate_keys(df, "k").first()) == (0, 0)
    assert {r["null_count"] for r in quality.null_counts(df).collect()} == {0}


def test_null_and_violation_counts(spark):
    df = one_col(spark, ["1", "x", None], "v")
    assert quality.null_counts(df).first()["null_count"] == 1
    assert quality.format_violations(df, [("v", "float")]).first()["violation_count"] == 2


@pytest.mark.parametrize("text,kind,ok", [
    ("12", "float", True), (" 1e-3 ", "float", True), ("-Infinity", "float", True), ("nan", "float", True),
    ("1,5", "float", False), ("$4.99", "float", False), ("", "float", False), ("inf", "float", False),
    ("2024-03-05", "date", True), ("2024-3-5", "date", True), ("2024", "date", True),
    ("2024-03", "date", True), ("2024-03-05T10:00", "date", True), (" 2024-03-05 x", "date", True),
    ("2024-02-30", "date", False), ("03/05/2024", "date", False), ("20240305", "date", False),
    ("", "string", True), (None, "string", False),
])
def test_conforms_to(spark, text, kind, ok):
    assert one_col(spark, [text]).select(conforms_to("t", kind).alias("ok")).first()["ok"] == ok


def test_validate_table_is_strict(spark):
    df = spark.createDataFrame([("1", None)], "a string, B string")
    report = {r["column_name"]: r for r in quality.validate_table(df, [("a", "string"), ("b", "string")])
              .collect()}
    assert report["a"]["status"] == "ok" and report["b"]["status"] == "missing"
    assert report["B"]["status"] == "unexpected" and report["B"]["null_count"] == 1
    assert not report["a"]["schema_matches"]
    same = quality.validate_table(df, [("a", "string"), ("B", "string")]).collect()
    assert all(r["schema_matches"] for r in same)
    swapped = quality.validate_table(df, [("B", "string"), ("a", "string")]).collect()
    assert not any(r["schema_matches"] for r in swapped)


def test_canonical_ids(spark):
    good = "0f8fad5b-d9cb-469f-a165-70867728950e"
    texts = [good, good.upper(), f" {good}", good[:-1], good + "\n"]
    got = [r["ok"] for r in one_col(spark, texts).select(is_canonical_id("t").alias("ok")).collect()]
    assert got == [True, False, False, False, False]


def test_descriptor_flags(spark):
    rows = [("D", "t", 1, "a", "string", "TRUE", ""), ("D", "t", 2, "b", "float", None, ""),
            ("E", "u", 1, "c", "date", "false", "")]
    desc = spark.createDataFrame(rows, "dataset string, source_table string, position int, "
                                       "column_name string, column_type string, is_unique string, "
                                       "description string")
    specs = load_specs(desc)
    assert specs["D"].unique_keys == ("a",) and specs["E"].unique_keys == ()
    assert specs["D"].columns == (("a", "string"), ("b", "float"))
    bad = desc.withColumn("is_unique", F.lit("yes"))
    with pytest.raises(PySparkException):
        declared_schemas(bad).collect()


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from tillflow.operators.joins import fits_broadcast, join_dimension
    dim = spark.createDataFrame([("a", "x" * 100), ("b", None)], "k string, v string")
    assert fits_broadcast(dim)
    assert not fits_broadcast(dim, max_rows=1)
    assert not fits_broadcast(dim, max_bytes=50)
    fact = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    small = join_dimension(fact, dim, "k")
    large = join_dimension(fact, dim, "k", max_rows=1)
    assert sorted(small.collect()) == sorted(large.collect())
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
