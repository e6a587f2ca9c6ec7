"""Reports for trading and till operations: trends, best sellers, outliers, gaps and lost sales.

Each takes a Spark session and the folder holding the raw tables. Sales are
reduced to one row per group before any window runs, so a window holds the
products, weeks or days of one store or category, never its sales.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_date
from tillflow.functions.labels import calendar_parts
from tillflow.operators.cleaning import enforce_schema
from tillflow.operators.joins import join_dimension
from tillflow.operators.medians import lower_median
from tillflow.operators.typos import one_edit_matches
from tillflow.plans import reports
from tillflow.session import work_folder
from tillflow.sources.descriptor import MONEY_TYPES, SALES_SPEC
from tillflow.sources.sinks import write_table

SIX = SALES_SPEC.column_names

# Products listed per store.
TOP_PRODUCTS = 10
# Products ranked before an A product bring less than this share of the revenue, in percent; then the same for B.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# A price is an outlier from this many times the typical price, or at most that fraction of it.
OUTLIER_FACTOR = 5


def weekly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and revenue per category and ISO week, with the change from the week before.

    The change is NULL where the calendar week just before has no sales.
    """
    sales = reports.sales_with_products(spark, folder).where(F.col("transaction_date").isNotNull())
    weeks = (sales.groupBy("category", F.trunc("transaction_date", "week").alias("week_start"))
             .agg(F.sum("quantity").alias("quantity"),
                  F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    by_week = Window.partitionBy("category").orderBy("week_start")
    follows = F.date_add(F.lag("week_start").over(by_week), 7) == F.col("week_start")

    def change(total: str) -> Column:
        return F.when(follows, F.col(total) - F.lag(total).over(by_week)).cast("double")

    return weeks.select(
        "category",
        F.extract(F.lit("YEAROFWEEK"), "week_start").cast("int").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "week_start",
        F.col("quantity").cast("double").alias("total_quantity"),
        F.col("revenue").cast("double").alias("total_revenue"),
        change("quantity").alias("quantity_change"),
        change("revenue").alias("revenue_change"))


def top_products_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's ten products with the highest revenue; ties go to the smaller product id."""
    sold = (reports.clean_transactions(spark, folder).groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
            .where(F.col("revenue").isNotNull()))
    known = join_dimension(sold, reports.clean_products(spark, folder), "product_id")
    best = Window.partitionBy("store_id").orderBy(F.desc("revenue"), "product_id")
    return (known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_PRODUCTS)
            .select("store_id", "rank", "product_id", "product_name", "category",
                    F.col("quantity").cast("double").alias("total_quantity"),
                    F.col("revenue").cast("double").alias("total_revenue")))


def typical_prices(sales: DataFrame) -> DataFrame:
    """The exact lower median of each product's prices above zero, every sale counting.

    Equal prices are counted before the shuffle, so a best seller weighs as
    many rows as it has different prices.
    """
    priced = sales.where(F.col("product_id").isNotNull() & (F.col("price") > 0))
    return lower_median(priced, ["product_id"], "price").withColumnRenamed("price", "typical_price")


def store_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced at five times the product's typical price or more, or at a fifth of it or less.

    The cleaned sales are written once and read twice, for the typical
    prices and for the comparison with them.
    """
    base = work_folder(spark, "price-outliers")
    write_table(reports.clean_transactions(spark, folder), f"{base}/sales")
    sales = spark.read.parquet(f"{base}/sales")
    write_table(typical_prices(sales), f"{base}/typical")
    compared = join_dimension(sales, spark.read.parquet(f"{base}/typical"), "product_id")
    price, typical = F.col("price"), F.col("typical_price")
    return (compared.where((price >= typical * OUTLIER_FACTOR) | (price * OUTLIER_FACTOR <= typical))
            .select(*SIX, "typical_price", (price.cast("double") / typical.cast("double")).alias("price_ratio")))


def silent_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without a sale of a store, from its first sale to the latest sale of all stores."""
    stores = reports.clean_stores(spark, folder).select("store_id", "store_name")
    # Repeated lines change nothing here, so days are made distinct without cleaning the sales first.
    texts = reports.raw_sales(spark, folder).select("store_id", "transaction_date").distinct()
    days = (join_dimension(texts, stores, "store_id")
            .select("store_id", "store_name", parse_date("transaction_date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    end = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = days.select("store_id", "store_name", F.date_add("day", 1).alias("first_day"),
                       F.coalesce(F.date_sub(following, 1), F.lit(end).cast("date")).alias("last_day"),
                       following.isNull().alias("ongoing"))
    return (gaps.where(F.col("first_day") <= F.col("last_day"))
            .select("store_id", "store_name", "first_day", "last_day",
                    (F.datediff("last_day", "first_day") + 1).alias("days"), "ongoing"))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every till line under one outcome: repeat, unknown_product, unknown_store or enriched.

    Equal lines are counted once with their number of copies; a line with
    over ten billion copies stops the job with an overflow error.
    """
    lines = reports.raw_sales(spark, folder).groupBy(*SIX).agg(F.count(F.lit(1)).alias("n"))
    typed = enforce_schema(lines, SALES_SPEC.schema(MONEY_TYPES), keep=["n"])
    products = reports.clean_products(spark, folder).select("product_id", F.lit(True).alias("_product"))
    stores = reports.clean_stores(spark, folder).select("store_id", F.lit(True).alias("_store"))
    marked = join_dimension(join_dimension(typed, products, "product_id", "left"), stores, "store_id", "left")
    no_product, no_store = F.col("_product").isNull(), F.col("_store").isNull()
    quantity, revenue = F.col("quantity"), F.col("quantity") * F.col("price")
    one, others = F.lit(1), F.col("n") - 1
    parts = {"repeat": (others > 0, others), "unknown_product": (no_product, one),
             "unknown_store": (~no_product & no_store, one), "enriched": (~no_product & ~no_store, one)}
    totals = []
    for outcome, (chosen, copies) in parts.items():
        times = copies.cast("decimal(10,0)")
        totals.append(F.struct(
            F.lit(outcome).alias("outcome"),
            F.coalesce(F.sum(F.when(chosen, copies)), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(chosen & revenue.isNull(), copies)), F.lit(0)).cast("bigint")
            .alias("lines_without_amount"),
            F.sum(F.when(chosen, quantity * times)).cast("double").alias("total_quantity"),
            F.sum(F.when(chosen, revenue * times)).cast("double").alias("total_revenue")))
    return marked.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def _plain_id(column: str) -> Column:
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def _with_catalogue_id(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Sales with ``key`` as the dimension writes it, and whether that changed it."""
    plain, replaced = f"_plain_{key}", f"_replaced_{key}"
    known = dimension.select(key, F.lit(True).alias("_known"))
    alike = (dimension.where(F.col(key).isNotNull()).groupBy(_plain_id(key).alias(plain))
             .agg(F.count(F.lit(1)).alias("_ids"), F.min(key).alias("_alike"))
             .where(F.col("_ids") == 1).drop("_ids"))
    out = join_dimension(sales, known, key, "left").withColumn(plain, _plain_id(key))
    out = join_dimension(out, alike, plain, "left").withColumn(replaced, F.col("_known").isNull())
    return (out.withColumn(key, F.when(F.col(replaced), F.col("_alike")).otherwise(F.col(key)))
            .where(F.col(key).isNotNull()).drop("_known", "_alike", plain))


def recovered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose ids match the catalogue only after trimming spaces and ignoring the case of A to Z.

    An id that several catalogue ids are alike to stays unknown.
    """
    products, stores = reports.clean_products(spark, folder), reports.clean_stores(spark, folder)
    sales = _with_catalogue_id(reports.clean_transactions(spark, folder), products, "product_id")
    sales = _with_catalogue_id(sales, stores, "store_id")
    repaired = sales.where(F.col("_replaced_product_id") | F.col("_replaced_store_id"))
    named = join_dimension(join_dimension(repaired, products, "product_id"), stores, "store_id")
    return named.select("transaction_id", "store_id", "product_id", "store_name", "location", "product_name",
                        "category", "quantity", "transaction_date", "price")


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue by location, category and month, with every subtotal.

    A dimension that is totalled has its flag set and NULL in its columns, so
    it differs from sales without a value there. Sales are summed up to the
    finest groups first; only those are repeated for the eight levels.
    """
    sales = reports.enriched_sales(spark, folder).withColumns(calendar_parts("transaction_date"))
    groups = (sales.groupBy("location", "category", "year", "month")
              .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"),
                   F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    levels = groups.withColumn("period", F.struct("year", "month")).drop("year", "month")
    totalled = [(F.grouping(c) == 1).alias(name) for c, name in (
        ("location", "all_locations"), ("category", "all_categories"), ("period", "all_months"))]
    return (levels.cube("location", "category", "period")
            .agg(*totalled, F.sum("sales").alias("sales"), F.sum("quantity").cast("double").alias("total_quantity"),
                 F.sum("revenue").cast("double").alias("total_revenue"))
            .select("location", "category", "period.year", "period.month", "all_locations", "all_categories",
                    "all_months", "sales", "total_quantity", "total_revenue"))


def rolling_revenue_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue over the 28 days up to each of its sale days."""
    sales = reports.sales_with_products(spark, folder).where(F.col("transaction_date").isNotNull())
    days = (sales.groupBy("store_id", "transaction_date")
            .agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    window = Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-27, 0)
    return days.select("store_id", "transaction_date",
                       F.sum("revenue").over(window).cast("double").alias("revenue_28_days"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by revenue, in class A, B or C by the share that those ranked before them bring.

    Products are ranked within bands of nearly equal revenue, which start from
    the totals of the bands above them. So no task ranks the whole catalogue.
    """
    base = work_folder(spark, "abc-classes")
    revenue = F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,7)")
    sold = (reports.clean_transactions(spark, folder).groupBy("product_id").agg(revenue.alias("revenue"))
            .where(F.col("revenue") > 0))
    known = join_dimension(sold, reports.clean_products(spark, folder), "product_id")
    # Revenues of one band differ by one percent at most.
    write_table(known.withColumn("band", F.floor(F.log(F.col("revenue").cast("double")) * 100)), f"{base}/products")
    products = spark.read.parquet(f"{base}/products")

    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (products.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
             .select("band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("ranked_above"),
                     F.coalesce(F.sum("r").over(above), F.lit(0)).alias("revenue_above"),
                     F.sum("r").over(everything).cast("decimal(31,7)").alias("total")))
    within = Window.partitionBy("band").orderBy(F.desc("revenue"), "product_id")
    so_far = F.sum("revenue").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = (join_dimension(products, bands, "band")
              .withColumn("rank", F.col("ranked_above") + F.row_number().over(within))
              .withColumn("reached", (F.col("revenue_above") + so_far).cast("decimal(31,7)")))
    before = (F.col("reached") - F.col("revenue")) * 100
    return ranked.select(
        "rank", "product_id", "product_name", "category", F.col("revenue").cast("double").alias("total_revenue"),
        (F.col("reached").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(before < F.col("total") * CLASS_A_PERCENT, "A").when(before < F.col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C").alias("abc_class"))


def mistyped_ids(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Unknown product and store ids that are one typing error away from exactly one catalogue id.

    Equal ids are counted first, so each unknown one is looked up once, however
    many sales carry it. ``id_kind`` is product or store, ``sale_rows`` the
    number of sales with the id.
    """
    found = []
    for kind, dimension in (("product", products), ("store", stores)):
        key = f"{kind}_id"
        known = dimension.select(key).where(F.col(key).isNotNull())
        written = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("sale_rows"))
        unknown = join_dimension(written, known, key, "left_anti").withColumnRenamed(key, "written_id")
        matches = one_edit_matches(unknown, known.withColumnRenamed(key, "catalogue_id"))
        found.append(unknown.join(matches, "written_id").select(
            F.lit(kind).alias("id_kind"), "written_id", "catalogue_id", "sale_rows"))
    return found[0].union(found[1])
