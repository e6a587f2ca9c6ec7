"""Price history, mistyped ids, product counts and subtotals, on made-up sales and against SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle import assert_matches, rows_of, sql_rows
from tillflow.operators.typos import one_edit_matches
from tillflow.plans import pricing, pricing_sql, reports, summaries, trading, trading_sql
from tillflow.plans.reports_sql import CLEAN_TRANSACTIONS
from tillflow.session import work_folder

SALES = "transaction_id string, store_id string, product_id string, day int, price double"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES).selectExpr(
        "transaction_id", "store_id", "product_id", "date_add(DATE '2024-02-27', day) AS transaction_date",
        "CAST(1 AS DECIMAL(12,3)) AS quantity", "CAST(price AS DECIMAL(14,4)) AS price")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,expected", [
    (pricing.sales_against_price_in_force, pricing_sql.SALES_AGAINST_PRICE_IN_FORCE),
    (trading.revenue_cube, trading_sql.REVENUE_CUBE),
    (trading.rolling_revenue_28_days, trading_sql.ROLLING_REVENUE_28_DAYS)])
def test_report_matches_sql(spark, data_dir, scale, query, expected):
    folder = os.path.join(data_dir, scale)
    assert_matches(query(spark, folder), folder, expected)


def test_price_in_force_is_that_of_the_latest_earlier_day(spark):
    rows = [("a", "s1", "p", 1, 5.0), ("b", "s2", "p", 1, 7.0), ("c", "s2", "p", 2, 5.0), ("d", "s1", "p", 3, -1.0),
            ("e", "s1", "p", 5, 6.0), ("f", "s1", "p", 6, 6.0), ("g", "s1", None, 6, 6.0), ("h", "s1", "p", None, 6.0)]
    found = {(r["transaction_date"].day if r["transaction_date"].month == 2 else 29 + r["transaction_date"].day):
             (r["price_in_force"], r["in_force_since"]) for r in pricing.prices_in_force(_sales(spark, rows)).collect()}
    first = dt.date(2024, 2, 28)
    assert found == {28: (None, None), 29: (5, first), 30: (5, first), 32: (5, first), 33: (6, dt.date(2024, 3, 3))}


def test_lasting_price_shifts_are_found_and_flat_prices_are_not(spark):
    rows = [(None, "s", "shifted", day, 10.0 + day % 3 + (10 if day >= 25 else 0)) for day in range(40)]
    rows += [(None, "s", "waves", day, 10.0 + day % 5) for day in range(40)]
    rows += [(None, "s", "flat", day, 10.0) for day in range(40)] + [(None, "s", "once", 3, 10.0)]
    found = [tuple(r) for r in pricing.price_change_points(_sales(spark, rows)).collect()]
    assert found == [("shifted", dt.date(2024, 3, 23), Decimal(11), Decimal(21))]


def test_price_shifts_equal_a_count_of_all_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sales = reports.clean_transactions(spark, folder)
    # Doubled prices in the first half of the year make shifts for most products.
    risen = "CASE WHEN transaction_date < DATE '2024-07-01' THEN price * 2 ELSE price END"
    found = pricing.price_change_points(sales.selectExpr("product_id", "transaction_date", f"{risen} AS price"))
    want = sql_rows(folder, pricing_sql.price_change_points_sql(
        f"SELECT product_id, transaction_date, {risen} AS price FROM ({CLEAN_TRANSACTIONS})"))
    assert rows_of(found) == want and want


def test_ids_with_one_typing_error(spark):
    known = spark.createDataFrame([("aab",), ("xyz",), ("xyw",), ("é",), (None,)], "catalogue_id string")
    written = ["ab", "aaab", "acb", "aba", "xy", "xyzz", "", "e", "éa", "q" * 500, None, "aabcc"]
    found = one_edit_matches(spark.createDataFrame([(w,) for w in written], "written_id string"), known)
    assert {tuple(r) for r in found.collect()} == {
        ("ab", "aab"), ("aaab", "aab"), ("acb", "aab"), ("xyzz", "xyz"), ("", "é"), ("e", "é"), ("éa", "é")}
    none = known.limit(0)
    assert one_edit_matches(spark.createDataFrame([("a",)], "written_id string"), none).count() == 0


def test_estimates_from_daily_summaries_are_close(spark, data_dir):
    rows = [(None, f"s{n}", f"p{i % n}", i % 60, 1.0) for n in (3, 500, 20_000) for i in range(2 * n)]
    path = work_folder(spark, "daily")
    summaries.write_daily_products(_sales(spark, [*rows, (None, "none", None, 1, 1.0)]), path)
    found = summaries.distinct_products(spark.read.parquet(path), [("2024-01-01", "2024-12-31")]).collect()
    assert {r["store_id"] for r in found} == {"s3", "s500", "s20000", "none"}
    for row in found:
        exact = int(row["store_id"].strip("s").replace("none", "0"))
        assert abs(row["distinct_products"] - exact) <= max(1, 0.04 * exact)
    folder = os.path.join(data_dir, "sf0.01")
    periods = " UNION ALL ".join(f"SELECT DATE '{a}' AS first_day, DATE '{b}' AS last_day" for a, b in summaries.PERIODS)
    exact = {r[:3]: r[3] for r in sql_rows(folder, f"""
        SELECT first_day, last_day, store_id, COUNT(DISTINCT product_id) FROM ({CLEAN_TRANSACTIONS}) JOIN ({periods})
        ON transaction_date BETWEEN first_day AND last_day GROUP BY 1, 2, 3""")}
    estimates = {tuple(r)[:3]: r[3] for r in summaries.distinct_products_any_period(spark, folder).collect()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[k] - n) <= max(1, 0.04 * n) for k, n in exact.items())
