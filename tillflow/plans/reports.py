"""Retail reports over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw tables
(``pos_transactions``, ``products``, ``stores``, ``dataset_columns``) and
returns a lazy DataFrame. Only the size check of a dimension before it is
broadcast runs a (small) job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.cleaning import dedup_by_key, dedup_by_key_counted, dedup_rows, enforce_schema
from tillflow.operators.cleaning import standardize_dates as standardize_dates_op
from tillflow.plans import retail
from tillflow.sources.descriptor import MONEY_TYPES, load_specs
from tillflow.sources.tables import (
    DESCRIPTOR_TABLE,
    PRODUCTS_TABLE,
    SALES_TABLE,
    STORES_TABLE,
    read_table,
)


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The till lines exactly as received: all eight columns, text not typed."""
    return read_table(spark, folder, SALES_TABLE)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, typed sales from the raw till lines."""
    return retail.clean_sales(raw_sales(spark, folder))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, one row per product id."""
    return retail.clean_products(read_table(spark, folder, PRODUCTS_TABLE))


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension, one row per store id."""
    return retail.clean_stores(read_table(spark, folder, STORES_TABLE))


def sales_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales whose product is known, with product name and category."""
    return retail.sales_with_products(clean_transactions(spark, folder), clean_products(spark, folder))


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales known in both dimensions, with store and product attributes."""
    return retail.enriched_sales(sales_with_products(spark, folder), clean_stores(spark, folder))


def enriched_sales_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales with the price band of each sale."""
    return retail.with_price_band(enriched_sales(spark, folder), on_invalid="null")


def revenue_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per store and product category."""
    return retail.revenue_by_store_category(sales_with_products(spark, folder))


def monthly_quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per calendar month and product category."""
    return retail.monthly_quantity_by_category(sales_with_products(spark, folder))


def revenue_float_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store and category with quantity and price as 32-bit floats."""
    sales = retail.clean_sales(raw_sales(spark, folder), types=retail.FLOAT_TYPES)
    return retail.revenue_float_terms(retail.sales_with_products(sales, clean_products(spark, folder)))


def price_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, quantity and revenue per category and price band."""
    return retail.price_band_mix(enriched_sales_priced(spark, folder))


def price_category(spark: SparkSession, folder: str, on_invalid: str = "null") -> DataFrame:
    """Cleaned sales with their price band.

    ``on_invalid="null"`` labels a NULL or negative price NULL;
    ``on_invalid="error"`` makes such a row fail the query.
    """
    return retail.with_price_band(clean_transactions(spark, folder), on_invalid=on_invalid)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with the calendar year and month of the sale."""
    return retail.with_calendar_parts(clean_transactions(spark, folder))


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw till lines with ``standardized_date`` parsed from the sale-date text."""
    return standardize_dates_op(raw_sales(spark, folder), "transaction_date")


def enforce_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Till lines projected onto the declared sales columns and types, every row kept."""
    spec = load_specs(read_table(spark, folder, DESCRIPTOR_TABLE))["SalesTransactions"]
    return enforce_schema(raw_sales(spark, folder), spec.schema(MONEY_TYPES))


def dedup_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Till lines with identical rows kept once."""
    return dedup_rows(raw_sales(spark, folder))


def dedup_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """One whole till line per transaction id, the survivor chosen deterministically."""
    return dedup_by_key(raw_sales(spark, folder), "transaction_id")


def dedup_by_key_counted_query(spark: SparkSession, folder: str) -> DataFrame:
    """One product row per product id, with how many rows each id lost."""
    products = read_table(spark, folder, PRODUCTS_TABLE).select("product_id", "product_name", "category")
    return dedup_by_key_counted(products, "product_id", order=["product_name", "category"])


def dedup_transactions_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales reduced to one row per transaction id."""
    return retail.one_sale_per_id(clean_transactions(spark, folder))


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with the reasons each row is held back, if any."""
    return retail.quarantine_reasons(clean_transactions(spark, folder), clean_products(spark, folder),
                                     clean_stores(spark, folder))


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines, quantity and revenue per store and sale day, from the cleaned sales."""
    return retail.store_daily_sales(clean_transactions(spark, folder))


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of a store's revenue, from sales matched to products."""
    return retail.category_revenue_share(sales_with_products(spark, folder))
