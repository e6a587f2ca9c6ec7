"""Trading reports checked against independent SQL and against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_matches
from tillflow.plans import trading
from tillflow.plans import trading_sql as sql
from tillflow.session import work_folder
from tillflow.sources.sinks import write_table

CASES = [
    (trading.weekly_category_trend, sql.WEEKLY_CATEGORY_TREND),
    (trading.top_products_by_store, sql.TOP_PRODUCTS_BY_STORE),
    (trading.store_price_outliers, sql.STORE_PRICE_OUTLIERS),
    (trading.silent_store_days, sql.SILENT_STORE_DAYS),
    (trading.sales_reconciliation, sql.SALES_RECONCILIATION),
    (trading.recovered_sales, sql.RECOVERED_SALES),
    (trading.product_abc_classes, sql.PRODUCT_ABC_CLASSES),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_trading_report_matches_sql(spark, data_dir, scale, query, expected):
    folder = os.path.join(data_dir, scale)
    assert_matches(query(spark, folder), folder, expected)


@pytest.fixture(scope="module")
def shop(spark):
    """A folder with a few made-up sales of two stores and two products."""
    folder = work_folder(spark, "small-shop")
    sales = [("t1", "s1", "p1", "2", "2024-12-23", "10"), ("t1", "s1", "p1", "2", "2024-12-23", "10"),
             ("t2", "s1", "p1", "1", "2024-12-30", "10"), ("t3", "s2", "p1", "1", "2024-12-26", "50"),
             ("t4", " S2", "P2", "1", "2025-01-13", "4"), ("t5", "s9", "p2", "few", "2024-12-31", "4"),
             ("t6", None, "p9", "1", "unknown", "1")]
    tables = {
        "pos_transactions": (sales, "transaction_id string, store_id string, product_id string, quantity string, "
                                    "transaction_date string, price string"),
        "products": ([("p1", "tea", "Drinks"), ("p2", "jam", None)],
                     "product_id string, product_name string, category string"),
        "stores": ([("s1", "North", "A"), ("s2", "South", "B")],
                   "store_id string, store_name string, location string")}
    for name, (rows, columns) in tables.items():
        write_table(spark.createDataFrame(rows, columns), f"{folder}/{name}.parquet")
    return folder


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_weekly_trend_crosses_the_year_end(spark, shop):
    drinks = trading.weekly_category_trend(spark, shop).where("category = 'Drinks'")
    assert _rows(drinks, "week_start") == [
        ("Drinks", 2024, 52, dt.date(2024, 12, 23), 3.0, 70.0, None, None),
        ("Drinks", 2025, 1, dt.date(2024, 12, 30), 1.0, 10.0, -2.0, -60.0)]


def test_outlier_is_told_from_the_typical_price(spark, shop):
    found = trading.store_price_outliers(spark, shop).select("transaction_id", "price_ratio")
    assert _rows(found, "transaction_id") == [("t3", 5.0)]


def test_silent_days_end_with_the_latest_sale_of_known_stores(spark, shop):
    day = dt.date
    assert _rows(trading.silent_store_days(spark, shop), "store_id", "first_day") == [
        ("s1", "North", day(2024, 12, 24), day(2024, 12, 29), 6, False),
        ("s2", "South", day(2024, 12, 27), day(2024, 12, 30), 4, True)]


def test_every_line_has_one_outcome(spark, shop):
    assert _rows(trading.sales_reconciliation(spark, shop), "outcome") == [
        ("enriched", 3, 0, 4.0, 80.0), ("repeat", 1, 0, 2.0, 20.0),
        ("unknown_product", 2, 0, 2.0, 5.0), ("unknown_store", 1, 1, None, None)]


def test_sale_with_differently_written_ids_is_recovered(spark, shop):
    found = trading.recovered_sales(spark, shop).select("transaction_id", "store_id", "product_id")
    assert _rows(found, "transaction_id") == [("t4", "s2", "p2")]


def test_top_products_rank_by_revenue(spark, shop):
    found = trading.top_products_by_store(spark, shop).select("store_id", "rank", "product_id", "total_revenue")
    assert _rows(found, "store_id", "rank") == [("s1", 1, "p1", 30.0), ("s2", 1, "p1", 50.0)]


def test_classes_follow_the_revenue_ranked_before(spark):
    # Made-up products with 80, 10, 5, 5 and 0 of 100 in revenue.
    folder = work_folder(spark, "class-shop")
    sales = [(f"t{i}", "s1", f"p{i}", "1", "2024-12-23", price) for i, price in enumerate(["5", "80", "10", "5", "0"])]
    write_table(spark.createDataFrame(sales, "transaction_id string, store_id string, product_id string, "
                                             "quantity string, transaction_date string, price string"),
                f"{folder}/pos_transactions.parquet")
    write_table(spark.createDataFrame([(f"p{i}", "tea", None) for i in range(5)],
                                      "product_id string, product_name string, category string"),
                f"{folder}/products.parquet")
    found = trading.product_abc_classes(spark, folder).select("rank", "product_id", "cumulative_share", "abc_class")
    assert _rows(found, "rank") == [(1, "p1", 0.8, "A"), (2, "p2", 0.9, "B"), (3, "p0", 0.95, "B"), (4, "p3", 1.0, "C")]
