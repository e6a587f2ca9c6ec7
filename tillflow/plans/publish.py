"""Publishing the retail datasets, and the whole nightly batch job.

Outputs are written whole (overwrite), so rerunning a stopped job leaves
the same outputs. The job writes the cleaned dimensions and sales once to a
staging folder and builds every output from
those files: the deduplicating shuffle runs once, not once per output, and
losing an executor later costs a re-read rather than a recomputation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tillflow.plans import reports, retail
from tillflow.session import work_folder
from tillflow.sources.csv import read_csv_raw, read_csv_text, read_csv_typed
from tillflow.sources.descriptor import MONEY_TYPES, load_specs
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import DESCRIPTOR_TABLE, read_table

PARTITION_COLUMNS = ["category", "transaction_date"]

# Column order of the enriched dataset read back from its partitioned folder.
ENRICHED_STORED_COLUMNS = ["transaction_id", "store_name", "location", "product_name", "quantity",
                           "price", "category", "transaction_date"]


def enriched_schema() -> StructType:
    """Schema of the partitioned enriched dataset, partition columns last."""
    types = {"transaction_id": StringType(), "store_name": StringType(), "location": StringType(),
             "product_name": StringType(), "category": StringType(), "quantity": MONEY_TYPES["quantity"],
             "price": MONEY_TYPES["price"], "transaction_date": retail.SALES_SPEC.schema()["transaction_date"]
             .dataType}
    return StructType([StructField(c, types[c], True) for c in ENRICHED_STORED_COLUMNS])


MONTHLY_SCHEMA = StructType([StructField("year", IntegerType()), StructField("month", IntegerType()),
                             StructField("category", StringType()),
                             StructField("total_quantity_sold", DoubleType())])
REVENUE_SCHEMA = StructType([StructField("store_id", StringType()), StructField("category", StringType()),
                             StructField("total_revenue", DoubleType())])


def write_enriched(enriched: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write enriched sales as Parquet partitioned by category and sale day."""
    write_table(enriched.select(*ENRICHED_STORED_COLUMNS), path, "parquet", PARTITION_COLUMNS, mode)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned enriched dataset with partition columns typed, not inferred."""
    return spark.read.schema(enriched_schema()).parquet(path)


def read_enriched_slice(spark: SparkSession, path: str, category: str, first_day: str,
                        last_day: str) -> DataFrame:
    """Rows of one category and an inclusive range of sale days.

    The conditions are on partition columns only, so Spark lists and reads
    just the matching partition folders.
    """
    return read_enriched(spark, path).where(
        (F.col("category") == F.lit(category))
        & F.col("transaction_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def read_revenue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published revenue CSV with its three columns typed."""
    return read_csv_typed(spark, path, REVENUE_SCHEMA)


# ---------------------------------------------------------------------------
# Write-and-read-back queries over the retail tables.


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sales as Parquet and read them back."""
    path = work_folder(spark, "parquet-sink")
    write_table(reports.clean_transactions(spark, folder), path)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store dimension as CSV with and without a header, and read both back."""
    stores = reports.clean_stores(spark, folder)
    with_header, without = work_folder(spark, "csv-header"), work_folder(spark, "csv-plain")
    write_table(stores, with_header, "csv", header=True)
    write_table(stores, without, "csv", header=False)
    plain = read_csv_text(spark, without, stores.columns)
    return (read_csv_raw(spark, with_header).select(F.lit(True).alias("has_header"), *stores.columns)
            .unionByName(plain.select(F.lit(False).alias("has_header"), *stores.columns)))


def partitioned_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched sales partitioned by category and day; list the partitions and their rows."""
    path = work_folder(spark, "partitioned-sink")
    write_enriched(reports.enriched_sales(spark, folder), path)
    return read_enriched(spark, path).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def publish_enriched_partitioned(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish enriched sales partitioned by category and day, and read the folder back."""
    path = path or work_folder(spark, "enriched")
    write_enriched(reports.enriched_sales(spark, folder), path)
    return read_enriched(spark, path)


def publish_transactions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the cleaned, typed sales that the reports start from, and read them back."""
    path = path or work_folder(spark, "clean-transactions")
    write_table(reports.clean_transactions(spark, folder), path)
    return spark.read.parquet(path)


def publish_monthly_quantity(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish monthly quantities per category as Parquet and read them back."""
    path = path or work_folder(spark, "monthly-quantity")
    write_table(reports.monthly_quantity_by_category(spark, folder), path)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path)


def publish_revenue_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish revenue per store and category as CSV with a header and read it back."""
    path = path or work_folder(spark, "revenue-csv")
    write_table(reports.revenue_by_store_category(spark, folder), path, "csv", header=True)
    return read_revenue_csv(spark, path)


def publish_enriched_priced(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish enriched sales with their price band as Parquet and read them back."""
    path = path or work_folder(spark, "enriched-priced")
    write_table(reports.enriched_sales_priced(spark, folder), path)
    return spark.read.parquet(path)


# Default slice of the published enriched dataset: one category, one week.
SLICE_CATEGORY = "Dairy"
SLICE_FIRST_DAY = "2024-03-01"
SLICE_LAST_DAY = "2024-03-07"


def enriched_slice_read(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the enriched dataset, then read back one category and one week of it."""
    path = work_folder(spark, "enriched")
    write_enriched(reports.enriched_sales(spark, folder), path)
    return read_enriched_slice(spark, path, SLICE_CATEGORY, SLICE_FIRST_DAY, SLICE_LAST_DAY)


def sink_save_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store dimension four times into one folder, once per save mode.

    Records the rows the folder holds after each write and whether the
    write failed: overwrite, append and ignore succeed, and error fails
    because the target exists.
    """
    stores = reports.clean_stores(spark, folder)
    path = work_folder(spark, "save-modes")
    steps = []
    for step, mode in enumerate(("overwrite", "append", "ignore", "error"), start=1):
        failed = False
        try:
            write_table(stores, path, "parquet", mode=mode)
        except AnalysisException:
            failed = True
        steps.append((step, mode, spark.read.parquet(path).count(), failed))
    schema = StructType([StructField("step", IntegerType()), StructField("mode", StringType()),
                         StructField("rows_in_target", LongType()), StructField("failed", BooleanType())])
    return spark.createDataFrame(steps, schema)


# ---------------------------------------------------------------------------
# The nightly batch job.

OUTPUTS = ("enriched_sales", "monthly_quantity", "revenue", "enriched_sales_priced")


def run_retail_job(spark: SparkSession, folder: str, out_dir: str, stage_dir: str,
                   read: Callable[[SparkSession, str, str], DataFrame] = read_table,
                   descriptor: DataFrame | None = None) -> dict[str, DataFrame]:
    """Turn the raw tables in ``folder`` into the four published datasets under ``out_dir``.

    ``read`` reads a named table of the folder: Parquet by default, or header
    CSV exports with :func:`tillflow.sources.csv.read_csv_table`. Declared
    columns, types and unique keys come from ``descriptor``, by default the
    folder's descriptor table. The cleaned dimensions and sales are first
    written to ``stage_dir``; every output is built from those files, and the
    partitioned dataset from the one with price bands. Returns, per output,
    the rows written to it, read from the unpartitioned copies rather than by
    listing the partitioned folder. Any error stops the run and propagates.
    """
    found = load_specs(read_table(spark, folder, DESCRIPTOR_TABLE) if descriptor is None else descriptor)
    sales_spec, products_spec, stores_spec = (found["SalesTransactions"], found["Products"], found["Stores"])
    sales = retail.clean_sales(read(spark, folder, sales_spec.source_table), sales_spec)
    products = retail.clean_dimension(read(spark, folder, products_spec.source_table), products_spec)
    stores = retail.clean_dimension(read(spark, folder, stores_spec.source_table), stores_spec)

    def staged(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{stage_dir}/{name}")
        return spark.read.parquet(f"{stage_dir}/{name}")

    products = staged(products, "products")
    stores = staged(stores, "stores")
    matched = retail.sales_with_products(staged(sales, "sales"), products)

    paths = {name: f"{out_dir}/{name}" for name in OUTPUTS}
    write_table(retail.with_price_band(retail.enriched_sales(matched, stores), on_invalid="null"),
                paths["enriched_sales_priced"])
    priced = spark.read.parquet(paths["enriched_sales_priced"])
    write_enriched(priced, paths["enriched_sales"])
    write_table(retail.monthly_quantity_by_category(matched), paths["monthly_quantity"])
    write_table(retail.revenue_by_store_category(matched), paths["revenue"], "csv", header=True)
    return {
        "enriched_sales": priced.drop("price_category"),
        "monthly_quantity": spark.read.parquet(paths["monthly_quantity"]),
        "revenue": read_revenue_csv(spark, paths["revenue"]),
        "enriched_sales_priced": priced,
    }


def published_row_counts(written: dict[str, DataFrame]) -> DataFrame:
    """One row per published dataset with the rows written to it."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, frames)


def retail_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job into a new output folder; report the rows of each output."""
    base = work_folder(spark, "retail-job")
    return published_row_counts(run_retail_job(spark, folder, f"{base}/out", f"{base}/stage"))


def split_quarantine(spark: SparkSession, folder: str, clean_dir: str, quarantine_dir: str) -> None:
    """Write usable cleaned sales to ``clean_dir`` and held-back rows, with reasons, to ``quarantine_dir``.

    The split is computed once and staged next to the quarantine folder, so
    both outputs come from the same evaluation of the cleaning shuffle.
    """
    marked = reports.quarantine_split(spark, folder)
    staged = f"{quarantine_dir}/_staged"
    write_table(marked, staged)
    marked = spark.read.parquet(staged)
    write_table(marked.where(~F.col("quarantined")).select(*retail.SALES_COLUMNS), clean_dir)
    write_table(marked.where(F.col("quarantined")).drop("quarantined"), f"{quarantine_dir}/rows")


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Split cleaned sales into the clean sales table and a quarantine folder; read both back.

    Usable rows come back with an empty reason list, quarantined rows with
    their reasons; together they are exactly the cleaned sales.
    """
    base = work_folder(spark, "quarantine")
    split_quarantine(spark, folder, f"{base}/clean_sales", f"{base}/quarantine")
    usable = spark.read.parquet(f"{base}/clean_sales").select(
        *retail.SALES_COLUMNS, F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined"))
    held = spark.read.parquet(f"{base}/quarantine/rows").select(
        *retail.SALES_COLUMNS, "reasons", F.lit(True).alias("quarantined"))
    return usable.unionByName(held)
