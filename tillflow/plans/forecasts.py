"""Forecasts of daily demand for ordering.

Sales are reduced to one row per category and day first; everything after
that reads those rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import reports
from tillflow.session import work_folder
from tillflow.sources.sinks import write_table

# Days that are forecast, and the days before them whose average sets the level.
HORIZON_DAYS = 28
# Weeks before the forecast that weekdays are compared over.
WEEKDAY_WEEKS = 8


def daily_quantities(sales: DataFrame) -> DataFrame:
    """Quantity sold per category and sale day, as ``category``, ``day`` and ``quantity``; NULLs add nothing."""
    return (sales.where(F.col("transaction_date").isNotNull())
            .groupBy("category", F.col("transaction_date").alias("day"))
            .agg(F.coalesce(F.sum("quantity").cast("double"), F.lit(0.0)).alias("quantity")))


def forecast_quantities(daily: DataFrame, first_day: F.Column) -> DataFrame:
    """Expected quantity of each category on the ``HORIZON_DAYS`` days from ``first_day`` on.

    Only days before ``first_day`` are read; days without a row count as 0. A
    day is expected to sell the average of the last ``HORIZON_DAYS`` days, plus
    what its weekday sold above average over the last ``WEEKDAY_WEEKS`` weeks.
    That part is scaled down by how much of the difference between weekdays
    ordinary ups and downs explain, so a category without a weekly pattern
    gets a flat forecast. Categories that sold nothing lately get 0.
    """
    age = F.datediff(first_day, "day")
    recent = F.when(age <= 7 * WEEKDAY_WEEKS, F.col("quantity"))

    def total(part: F.Column) -> F.Column:
        return F.coalesce(F.sum(part), F.lit(0.0))

    # Weekday n is that of the n-th forecast day, from 0 on.
    weekdays = F.array(*[total(F.when(F.pmod(-age, F.lit(7)) == n, recent)) / WEEKDAY_WEEKS for n in range(7)])
    found = daily.where(age > 0).groupBy("category").agg(
        (total(F.when(age <= HORIZON_DAYS, F.col("quantity"))) / HORIZON_DAYS).alias("level"),
        weekdays.alias("weekdays"), total(recent * recent).alias("squares"))

    def added(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)

    mean = added(F.col("weekdays")) / 7
    found = found.withColumn("effects", F.transform("weekdays", lambda weekday: weekday - mean))
    between = added(F.transform("effects", lambda effect: effect * effect)) / 6
    within = F.col("squares") - WEEKDAY_WEEKS * added(F.transform("weekdays", lambda weekday: weekday * weekday))
    chance = within / (7 * (WEEKDAY_WEEKS - 1)) / WEEKDAY_WEEKS
    found = found.withColumn("pattern", F.when(between > chance, 1 - chance / between).otherwise(0.0))

    ahead = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))).alias("ahead"))
    expected = F.col("level") + F.col("pattern") * F.get("effects", F.col("ahead") % 7)
    # Returns can outweigh the sales of a category; otherwise no day is expected to sell less than nothing.
    return ahead.select("category", F.date_add(first_day, F.col("ahead")).alias("day"),
                        F.greatest(expected, F.least("level", F.lit(0.0))).alias("forecast_quantity"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's expected daily quantity for the four weeks after the latest sale day, and for the last four.

    Period ``test`` covers the last four weeks, forecast from the sales before
    them, with what was really sold; ``future`` covers the next four. Only
    sales of known products count.
    """
    path = work_folder(spark, "daily-quantities")
    write_table(daily_quantities(reports.sales_with_products(spark, folder)), path)
    daily = spark.read.parquet(path)
    latest = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    test = forecast_quantities(daily, F.date_sub(latest, HORIZON_DAYS - 1)).alias("test")
    sold = daily.alias("sold")
    test = test.join(sold, F.col("test.category").eqNullSafe(F.col("sold.category"))
                     & (F.col("test.day") == F.col("sold.day")), "left")
    future = forecast_quantities(daily, F.date_add(latest, 1))
    return (test.select(F.lit("test").alias("period"), "test.category", "test.day", "forecast_quantity",
                        F.coalesce("quantity", F.lit(0.0)).alias("actual_quantity"))
            .union(future.select(F.lit("future"), "*", F.lit(None).cast("double"))))
