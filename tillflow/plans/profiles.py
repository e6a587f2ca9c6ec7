"""Profiles of the raw and cleaned retail data: lateness, spellings, conflicts, orphans.

These reports explain what cleaning does and where the data disagrees with
itself. Each pre-aggregates before any shuffle or join, so the data that
moves is one row per group per map task, not one row per sale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import all_readings, parse_date, utc_date, winning_pattern
from tillflow.operators.cleaning import enforce_schema
from tillflow.operators.joins import join_dimension
from tillflow.plans import reports
from tillflow.sources.descriptor import MONEY_TYPES, PRODUCTS_SPEC, SALES_SPEC, STORES_SPEC
from tillflow.sources.tables import PRODUCTS_TABLE, STORES_TABLE, read_table

SIX = SALES_SPEC.column_names

# Relative standard error of the distinct-product estimate (HyperLogLog++).
DISTINCT_RSD = 0.02
# Accuracy of the price quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late till lines arrive after their sale day, per sale month."""
    raw = reports.raw_sales(spark, folder)
    sale = parse_date("transaction_date")
    lines = (raw.select(sale.alias("sale_date"), utc_date("received_at").alias("received_date"))
             .where(F.col("sale_date").isNotNull()))
    delay = F.datediff("received_date", "sale_date")
    later_month = (F.year("received_date") * 12 + F.month("received_date")
                   > F.year("sale_date") * 12 + F.month("sale_date"))
    return (lines.groupBy(F.year("sale_date").cast("int").alias("year"),
                          F.month("sale_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(later_month).alias("after_month"),
                 F.max(delay).cast("int").alias("max_delay_days"),
                 F.avg(delay).cast("double").alias("mean_delay_days")))


def date_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Till lines counted by the date spelling that wins, with the date range it covers."""
    raw = reports.raw_sales(spark, folder)
    # Classify each distinct text once, after a map-side count per text.
    texts = raw.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("n"))
    classed = texts.select(winning_pattern("transaction_date").alias("pattern"),
                           parse_date("transaction_date").alias("day"), "n")
    return (classed.groupBy("pattern")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.min("day").alias("first_date"), F.max("day").alias("last_date")))


def ambiguous_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale-date texts that name different real days under different accepted spellings."""
    raw = reports.raw_sales(spark, folder)
    texts = (raw.where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows")))
    readings = all_readings("transaction_date")
    chosen = parse_date("transaction_date")
    others = F.array_sort(F.array_distinct(
        F.filter(readings, lambda d: d.isNotNull() & (d != chosen))))
    out = texts.select(F.col("transaction_date").alias("date_text"), chosen.alias("chosen_date"),
                       others.alias("other_dates"), "rows")
    return out.where(F.size("other_dates") > 0)


def conflicting_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids sent with differing content, and whether typing reconciles them."""
    raw = reports.raw_sales(spark, folder)
    versions = raw.groupBy(*SIX).agg(F.count(F.lit(1)).alias("n"))
    typed = enforce_schema(versions, SALES_SPEC.schema(MONEY_TYPES), keep=["n"])
    typed_row = F.struct(*[c for c in SIX if c != "transaction_id"])
    return (typed.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("n").cast("bigint").alias("rows"),
                 F.count_distinct(typed_row).alias("typed_versions"))
            .where(F.col("versions") >= 2))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product and store ids that occur with differing attributes in the raw dimensions."""
    frames = []
    for spec, table in ((PRODUCTS_SPEC, PRODUCTS_TABLE), (STORES_SPEC, STORES_TABLE)):
        key = spec.unique_keys[0]
        rows = read_table(spark, folder, table).select(*spec.column_names)
        distinct = rows.groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("n"))
        frames.append(distinct.groupBy(key)
                      .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
                      .where(F.col("versions") >= 2)
                      .select(F.lit(spec.name).alias("dataset"), F.col(key).alias("key_value"),
                              "versions", "rows"))
    return reduce(DataFrame.unionByName, frames)


def orphan_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store and product ids in cleaned sales that the dimensions do not know."""
    sales = reports.clean_transactions(spark, folder)
    frames = []
    for kind, key, dim in (("store", "store_id", reports.clean_stores(spark, folder)),
                           ("product", "product_id", reports.clean_products(spark, folder))):
        per_id = sales.groupBy(key).agg(F.count(F.lit(1)).alias("sale_rows"))
        missing = join_dimension(per_id, dim.select(key), key, "left_anti")
        frames.append(missing.select(F.lit(kind).alias("id_kind"), F.col(key).alias("missing_id"),
                                     "sale_rows"))
    return reduce(DataFrame.unionByName, frames)


def load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload file: lines received, repeats of earlier lines, and lines loaded.

    A line is loaded when it is the earliest arrival of its six declared
    values (by received_at, then source_file); every later copy is a repeat.
    """
    raw = reports.raw_sales(spark, folder)
    firsts = (raw.groupBy(*SIX)
              .agg(F.min(F.struct("received_at", "source_file")).alias("first"))
              .groupBy(F.col("first.source_file").alias("source_file"))
              .agg(F.count(F.lit(1)).alias("loaded")))
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    joined = per_file.join(firsts, "source_file", "left")
    loaded = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    return joined.select("source_file", "lines", (F.col("lines") - loaded).alias("repeats"),
                         loaded.alias("loaded"), "first_received", "last_received")


def approx_distinct_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct products each store sold (HyperLogLog++)."""
    sales = reports.clean_transactions(spark, folder)
    return (sales.groupBy("store_id")
            .agg(F.approx_count_distinct("product_id", rsd=DISTINCT_RSD).cast("double")
                 .alias("distinct_products")))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit price per category."""
    priced = reports.sales_with_products(spark, folder).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = priced.groupBy("category").agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
    price_type = MONEY_TYPES["price"]
    return out.select("category", "prices",
                      *[F.col("q")[i].cast(price_type).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])



def late_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month: revenue first received within the month and revenue received after it.

    Each distinct sale line counts once, at its earliest arrival. Revenue
    that arrives after its sale month changes a month already reported;
    ``late_share`` is that part of the month's revenue.
    """
    raw = reports.raw_sales(spark, folder)
    firsts = raw.groupBy(*SIX).agg(F.min("received_at").alias("first_received"))
    typed = enforce_schema(firsts, SALES_SPEC.schema(MONEY_TYPES), keep=["first_received"])
    matched = join_dimension(typed, reports.clean_products(spark, folder).select("product_id"), "product_id")
    received = utc_date("first_received")
    late = (F.year(received) * 12 + F.month(received)
            > F.year("transaction_date") * 12 + F.month("transaction_date"))
    revenue = F.col("quantity") * F.col("price")
    out = (matched.where(F.col("transaction_date").isNotNull())
           .groupBy(F.year("transaction_date").cast("int").alias("year"),
                    F.month("transaction_date").cast("int").alias("month"))
           .agg(F.sum(revenue).alias("_all"), F.sum(F.when(late, revenue)).alias("_late")))
    return out.select(
        "year", "month", F.col("_all").cast("double").alias("total_revenue"),
        F.coalesce(F.col("_late"), F.lit(0)).cast("double").alias("late_revenue"),
        F.when(F.col("_all") != 0,
               F.coalesce(F.col("_late"), F.lit(0)).cast("double") / F.col("_all").cast("double"))
        .alias("late_share"))
