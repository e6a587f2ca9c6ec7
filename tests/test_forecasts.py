"""Demand forecasts: what they may read, how good they are, and weekly patterns."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tillflow.plans import forecasts
from tillflow.plans.reports_sql import SALES_WITH_PRODUCTS

START = dt.date(2024, 1, 1)
FIRST_DAY = START + dt.timedelta(70)


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_last_four_weeks_are_forecast_about_as_well_as_by_their_average_or_better(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = forecasts.demand_forecast(spark, folder).collect()
    sold: dict = {}
    for category, day, quantity in duck(folder).execute(
            f"SELECT category, transaction_date, SUM(quantity) FROM ({SALES_WITH_PRODUCTS}) "
            "WHERE transaction_date IS NOT NULL GROUP BY ALL").fetchall():
        sold.setdefault(category, {})[day] = float(quantity or 0)
    latest = max(day for days in sold.values() for day in days)
    for period, first in (("test", latest - dt.timedelta(27)), ("future", latest + dt.timedelta(1))):
        wanted = {(c, first + dt.timedelta(n)) for c, days in sold.items() if min(days) < first for n in range(28)}
        found = [(r["category"], r["day"]) for r in rows if r["period"] == period]
        assert len(found) == len(wanted) and set(found) == wanted
    assert all(math.isfinite(r["forecast_quantity"]) for r in rows)
    error = flat_error = 0.0
    for r in rows:
        if r["period"] == "future":
            assert r["actual_quantity"] is None
            continue
        days = sold[r["category"]]
        assert r["actual_quantity"] == pytest.approx(days.get(r["day"], 0))
        before = [days.get(latest - dt.timedelta(n), 0) for n in range(28, 56)]
        error += abs(r["forecast_quantity"] - r["actual_quantity"])
        flat_error += abs(sum(before) / 28 - r["actual_quantity"])
    assert error <= 1.05 * flat_error


def _forecast(spark, rows):
    daily = spark.createDataFrame(rows, "category string, day date, quantity double")
    found = forecasts.forecast_quantities(daily, F.lit(FIRST_DAY)).collect()
    return {(r["category"], (r["day"] - FIRST_DAY).days): r["forecast_quantity"] for r in found}


def test_weekly_patterns_returns_and_categories_no_longer_sold(spark):
    days = [START + dt.timedelta(n) for n in range(100)]
    rows = [("weekend", d, 10.0) for d in days if d.weekday() >= 5]
    rows += [("flat", d, 4.0) for d in days] + [("returned", d, -1.0) for d in days] + [("gone", days[0], 9.0)]
    rows += [(None, days[69], 28.0), ("later", days[70], 1.0)]
    found = _forecast(spark, rows)
    assert {c for c, _ in found} == {"weekend", "flat", "returned", "gone", None} and len(found) == 5 * 28
    for (category, ahead), quantity in found.items():
        weekend = (FIRST_DAY + dt.timedelta(ahead)).weekday() >= 5
        wanted = {"weekend": 10.0 * weekend, "flat": 4.0, "returned": -1.0, "gone": 0.0, None: 1.0}[category]
        assert quantity == pytest.approx(wanted, abs=1e-9)


def test_no_sales_give_no_forecast(spark):
    assert _forecast(spark, []) == {}
