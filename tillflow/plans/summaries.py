"""Distinct products per store for any range of days, from small daily summaries.

A summary is a HyperLogLog sketch of the products that a store sold on a day.
Sketches of several days merge into the sketch of all of them, in which a
product sold on many days counts once. So the sales are read once, when their
days are summed up, and never again for a question about a range of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import reports
from tillflow.session import work_folder
from tillflow.sources.sinks import write_table

# 2^13 counters: estimates are off by 1.2% typically, and by over 4% hardly ever.
SKETCH_SIZE = 13

# The year, two weeks around the end of February, and the weeks before Christmas.
PERIODS = [("2024-01-01", "2024-12-31"), ("2024-02-26", "2024-03-10"), ("2024-11-29", "2024-12-24")]


def write_daily_products(sales: DataFrame, path: str) -> None:
    """Store a sketch of the products sold for each store and sale day; sales without a day are left out."""
    write_table(sales.where(F.col("transaction_date").isNotNull()).groupBy("store_id", "transaction_date")
                .agg(F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("products")), path)


def distinct_products(summaries: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """How many different products each store sold from the first to the last day of each period, about.

    One row per period and store with a sale in it; sales without a product
    count as a sale only. ``summaries`` are those of :func:`write_daily_products`.
    """
    wanted = F.array(*(F.struct(F.lit(first).cast("date").alias("first_day"), F.lit(last).cast("date").alias("last_day"))
                       for first, last in periods))
    matching = F.filter(wanted, lambda p: F.col("transaction_date").between(p["first_day"], p["last_day"]))
    return (summaries.select("store_id", "products", F.inline(matching)).groupBy("first_day", "last_day", "store_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("distinct_products")))


def distinct_products_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sum up the sales by day, then answer three periods from the stored summaries."""
    path = work_folder(spark, "daily-products")
    write_daily_products(reports.clean_transactions(spark, folder), path)
    return distinct_products(spark.read.parquet(path), PERIODS)
