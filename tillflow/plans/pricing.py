"""Price history: the price in force at each sale, and lasting shifts of a product's price level.

Sales are first reduced to one row per product, day and price. What runs over
the days of a product then never holds its sales, and a best seller is no
larger than any product that is sold daily.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import join_dimension
from tillflow.operators.medians import lower_median
from tillflow.plans import reports
from tillflow.session import work_folder
from tillflow.sources.descriptor import SALES_SPEC
from tillflow.sources.sinks import write_table

DAY = ["product_id", "transaction_date"]
# The square of a shift must exceed this part of n^3 + n^2, for n prices; chance does so for one product in 100.
SHIFT_STRENGTH = Decimal("0.9")


def prices_in_force(sales: DataFrame) -> DataFrame:
    """For each product and sale day, the median price of the latest earlier day that has one.

    Also gives ``in_force_since``, the first of the days on end with that
    price; days without a price don't end them. Only prices above 0 count.
    """
    dated = sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    prices = lower_median(dated.where(F.col("price") > 0), DAY, "price")
    by_day = Window.partitionBy("product_id").orderBy("transaction_date")
    new = ~F.lag("price").over(by_day).eqNullSafe(F.col("price"))
    prices = prices.withColumn("since", F.when(new, F.col("transaction_date"))).withColumn(
        "since", F.last("since", ignorenulls=True).over(by_day))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return dated.select(DAY).distinct().join(prices, DAY, "left").select(
        *DAY, F.last("price", ignorenulls=True).over(before).alias("price_in_force"),
        F.last("since", ignorenulls=True).over(before).alias("in_force_since"))


def sales_against_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the price at which its product last sold on an earlier day in any store, and the change.

    Sales meet the price of their product and day, so the sales of one product
    are spread over its days where the prices are too many to broadcast. The
    cleaned sales are written once and read twice.
    """
    path = work_folder(spark, "price-in-force")
    write_table(reports.clean_transactions(spark, folder), f"{path}/sales")
    sales = spark.read.parquet(f"{path}/sales")
    write_table(prices_in_force(sales), f"{path}/prices")
    compared = join_dimension(sales, spark.read.parquet(f"{path}/prices"), DAY, "left")
    return compared.select(*SALES_SPEC.column_names, "price_in_force", "in_force_since",
                           (F.col("price") - F.col("price_in_force")).alias("price_change"))


def price_change_points(sales: DataFrame) -> DataFrame:
    """The day from which a product sells at another price level, and the median price before and after.

    ``sales`` needs ``product_id``, ``transaction_date`` and ``price``; rows
    without one of them, or with a price of 0 or less, are left out. A day's
    shift is the number of pairs of an earlier and a later price of which the
    later is higher, minus those of which it is lower (Pettitt's test). The day
    with the largest shift counts, the earliest if tied, if that is more than
    chance would bring.

    No pairs are formed: pairs within the earlier prices cancel out, so the
    shift is the sum over them of how many of all prices are higher minus how
    many are lower. That is a running count over the product's prices, and
    then one over its days. The sales are read once: their counts per product,
    day and price are written, and so are the days found.
    """
    spark, path = sales.sparkSession, work_folder(sales.sparkSession, "price-changes")
    counted = (sales.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull()
                           & (F.col("price") > 0))
               .groupBy(*DAY, "price").agg(F.count(F.lit(1)).alias("n")))
    write_table(counted, f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    product = Window.partitionBy("product_id")
    levels = counted.groupBy("product_id", "price").agg(F.sum("n").alias("equal")).select(
        "product_id", "price", "equal", F.sum("equal").over(product).alias("all"),
        F.sum("equal").over(product.orderBy("price")).alias("up_to"))
    higher, lower = F.col("all") - F.col("up_to"), F.col("up_to") - F.col("equal")
    days = (counted.join(levels, ["product_id", "price"]).groupBy(*DAY)
            .agg(F.sum((higher - lower) * F.col("n")).alias("pull"), F.max("all").alias("all")))
    earlier = product.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    best = (days.select(*DAY, "all", F.abs(F.sum("pull").over(earlier)).alias("shift"))
            .where(F.col("shift").isNotNull()).groupBy("product_id")
            .agg(F.max("all").cast("decimal(12,0)").alias("n"),
                 F.min(F.struct((-F.col("shift")).alias("shift"), F.col("transaction_date").alias("day"))).alias("best")))
    shift, n = F.col("best.shift").cast("decimal(18,0)"), F.col("n")
    found = best.where(shift * shift > F.lit(SHIFT_STRENGTH) * (n * n * n + n * n)).select(
        "product_id", F.col("best.day").alias("change_day"))
    write_table(found, f"{path}/found")
    parts = join_dimension(counted, spark.read.parquet(f"{path}/found"), "product_id").withColumn(
        "later", F.col("transaction_date") >= F.col("change_day"))
    medians = lower_median(parts, ["product_id", "change_day", "later"], "price", "n")
    return medians.groupBy("product_id", "change_day").agg(
        F.max(F.when(~F.col("later"), F.col("price"))).alias("price_before"),
        F.max(F.when(F.col("later"), F.col("price"))).alias("price_after"))
