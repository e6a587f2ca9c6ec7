"""The retail model: cleaned tables, the enriched dataset and its reports.

These are lazy ``DataFrame -> DataFrame`` functions. The fact table (sales)
is never shuffled to meet a dimension: products and stores are broadcast
after a size check. Reports aggregate with map-side partial sums, so the
shuffle carries one row per group and map task however skewed the stores
and products are.

Revenue and monthly quantities are computed from sales matched to products
only, never from the enriched dataset, so sales of stores missing from the
store list still count in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType

from tillflow.functions.labels import calendar_parts, price_band
from tillflow.operators.cleaning import dedup_by_key, dedup_dataset, dedup_rows, enforce_schema
from tillflow.operators.joins import join_dimension
from tillflow.sources.descriptor import MONEY_TYPES, PRODUCTS_SPEC, SALES_SPEC, STORES_SPEC, DatasetSpec

SALES_COLUMNS = SALES_SPEC.column_names
ENRICHED_COLUMNS = ["transaction_id", "store_name", "location", "product_name", "category",
                    "quantity", "transaction_date", "price"]

# 32-bit floats for quantity and price, as the sales columns are declared.
FLOAT_TYPES: dict[str, DataType] = {"quantity": FloatType(), "price": FloatType()}


def clean_sales(raw: DataFrame, spec: DatasetSpec = SALES_SPEC,
                types: dict[str, DataType] | None = None) -> DataFrame:
    """Typed sales: declared columns, identical raw rows kept once, then typed.

    Where the spec declares unique keys, one row per key value is kept too.
    Deduplication compares the raw text, so without a key one sale whose date
    was spelt two ways stays as two rows. Dates are parsed from their mixed spellings;
    quantity and price become exact decimals unless ``types`` says otherwise.
    """
    declared = dedup_dataset(raw.select(*spec.column_names), spec.unique_keys)
    return enforce_schema(declared, spec.schema(MONEY_TYPES if types is None else types))


def clean_dimension(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """A dimension with identical rows removed and one row per unique key.

    For each key, in declared order, the survivor is the first row ordered
    by the other declared columns, ascending by code point with NULLs last.
    Values are not trimmed or changed.
    """
    cols = spec.column_names
    out = dedup_rows(raw.select(*cols))
    for key in spec.unique_keys:
        out = dedup_by_key(out, key, order=[c for c in cols if c != key])
    return out


def clean_products(raw: DataFrame) -> DataFrame:
    return clean_dimension(raw, PRODUCTS_SPEC)


def clean_stores(raw: DataFrame) -> DataFrame:
    return clean_dimension(raw, STORES_SPEC)


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale whose product is known, with product name and category."""
    joined = join_dimension(sales, products.select("product_id", "product_name", "category"),
                            "product_id")
    return joined.select(*sales.columns, "product_name", "category")


def enriched_sales(sales_products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales known in both dimensions, as the eight enriched columns."""
    joined = join_dimension(sales_products, stores.select("store_id", "store_name", "location"),
                            "store_id")
    return joined.select(*ENRICHED_COLUMNS)


def with_price_band(df: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Add ``price_category`` (Low, Medium or High) from ``price``."""
    return df.withColumn("price_category", price_band("price", on_invalid))


def with_calendar_parts(df: DataFrame, date_column: str = "transaction_date") -> DataFrame:
    """Add integer ``year`` and ``month`` of a date column."""
    return df.withColumns(calendar_parts(date_column))


def _exact_total(expr) -> F.Column:
    # Sum exactly (decimals), then hand the total out as a double.
    return F.sum(expr).cast("double")


def revenue_by_store_category(sales_products: DataFrame) -> DataFrame:
    """Total of quantity times price per store and category."""
    return (sales_products.groupBy("store_id", "category")
            .agg(_exact_total(F.col("quantity") * F.col("price")).alias("total_revenue")))


def revenue_float_terms(sales_products: DataFrame) -> DataFrame:
    """Revenue per store and category with 32-bit float terms summed as doubles."""
    term = (F.col("quantity") * F.col("price")).cast("float").cast("double")
    return (sales_products.groupBy("store_id", "category")
            .agg(F.sum(term).alias("total_revenue")))


def monthly_quantity_by_category(sales_products: DataFrame) -> DataFrame:
    """Total quantity per calendar year, month and category."""
    return (with_calendar_parts(sales_products)
            .groupBy("year", "month", "category")
            .agg(_exact_total(F.col("quantity")).alias("total_quantity_sold")))


def price_band_mix(priced: DataFrame) -> DataFrame:
    """Sales, quantity and revenue per category and price band."""
    return (priced.groupBy("category", "price_category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 _exact_total(F.col("quantity")).alias("total_quantity"),
                 _exact_total(F.col("quantity") * F.col("price")).alias("total_revenue")))


def quarantine_reasons(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each sale with the sorted list of reasons it is held back, and a flag.

    Reasons: bad_date, bad_quantity, bad_price, negative_price,
    unknown_product and unknown_store. A row with no reason is usable.
    """
    known_products = products.select("product_id", F.lit(True).alias("_known_product"))
    known_stores = stores.select("store_id", F.lit(True).alias("_known_store"))
    marked = join_dimension(join_dimension(sales, known_products, "product_id", "left"),
                            known_stores, "store_id", "left")
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("transaction_date").isNull(), F.lit("bad_date")),
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity")),
        F.when(F.col("price").isNull(), F.lit("bad_price")),
        F.when(F.col("price") < 0, F.lit("negative_price")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("_known_store").isNull(), F.lit("unknown_store")),
    )))
    return (marked.select(*sales.columns, reasons.alias("reasons"))
            .withColumn("quarantined", F.size("reasons") > 0))


def one_sale_per_id(sales: DataFrame) -> DataFrame:
    """Typed sales reduced to one row per transaction id.

    The survivor is the first row ordered by the other columns, text by
    code point and numbers and dates by value, NULLs last.
    """
    return dedup_by_key(sales, "transaction_id")


def store_daily_sales(sales: DataFrame) -> DataFrame:
    """Sales lines, quantity and revenue per store and sale day."""
    return (sales.groupBy("store_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("sales"),
                 _exact_total(F.col("quantity")).alias("total_quantity"),
                 _exact_total(F.col("quantity") * F.col("price")).alias("total_revenue")))


def category_revenue_share(sales_products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the store's revenue.

    The store total is a window over the already aggregated rows, which hold
    one row per store and category, so no window ever spans raw sales.
    """
    exact = (sales_products.groupBy("store_id", "category")
             .agg(F.sum(F.col("quantity") * F.col("price")).alias("_revenue")))
    store_total = F.sum("_revenue").over(Window.partitionBy("store_id"))
    share = F.when(store_total != 0, F.col("_revenue").cast("double") / store_total.cast("double"))
    return exact.select("store_id", "category", F.col("_revenue").cast("double").alias("total_revenue"),
                        share.cast("double").alias("revenue_share"))
