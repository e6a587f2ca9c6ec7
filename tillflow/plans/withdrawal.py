"""Taking faulty upload files back out of the datasets that the nightly job published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.labels import row_key
from tillflow.operators.joins import join_dimension
from tillflow.plans import retail
from tillflow.plans.catalogue import replace_partitions, stored_category
from tillflow.plans.publish import PARTITION_COLUMNS
from tillflow.session import work_folder
from tillflow.sources.descriptor import SALES_SPEC
from tillflow.sources.sinks import write_table

SIX = SALES_SPEC.column_names


def lost_lines(lines: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Distinct lines that only ``withdrawn`` files hold, told by their six declared texts.

    Remaining lines are reduced to those that a withdrawn file holds too, and
    so are not shuffled as long as the withdrawn lines are few. The withdrawn
    lines are written once, as several steps read them.
    """
    spark, path = lines.sparkSession, work_folder(lines.sparkSession, "withdrawn-lines")
    keyed = lines.select("source_file", *SIX, row_key(*SIX).alias("line_key"))
    files = withdrawn.select("source_file").distinct()
    gone = join_dimension(keyed, files, "source_file", "left_semi").drop("source_file").distinct()
    write_table(gone, path)
    gone = spark.read.parquet(path)
    remaining = join_dimension(keyed, files, "source_file", "left_anti").select("line_key")
    held = join_dimension(remaining, gone.select("line_key"), "line_key", "left_semi").distinct()
    return gone.join(held, "line_key", "left_anti").select(*SIX)


def withdraw_uploads(lines: DataFrame, withdrawn: DataFrame, products: DataFrame, stores: DataFrame, out_dir: str,
                     work_dir: str) -> None:
    """Make the datasets below ``out_dir`` what they would be had the ``withdrawn`` files never arrived.

    ``lines`` holds the raw lines received, with their ``source_file``;
    ``withdrawn`` has one row per ``source_file`` to take out. The datasets
    are those of :func:`~tillflow.plans.publish.run_retail_job`. Of the one
    partitioned by category and day, only partitions that lose a sale are
    written again. What is written follows from the arguments alone, so a run
    that stopped can be run again, and a second run changes nothing.
    """
    spark = lines.sparkSession

    def staged(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    def enriched(sales: DataFrame) -> DataFrame:
        return retail.enriched_sales(retail.sales_with_products(sales, products), stores)

    products, stores = staged(products, "products"), staged(stores, "stores")
    withdrawn = staged(withdrawn.select("source_file").distinct(), "withdrawn")
    lost = enriched(retail.clean_sales(lost_lines(lines, withdrawn)))
    affected = staged(lost.select(stored_category(F.col("category")).alias("category"), "transaction_date").distinct(),
                      "partitions")
    remaining = join_dimension(lines, withdrawn, "source_file", "left_anti")
    sales = staged(retail.clean_sales(remaining), "sales")

    matched = retail.sales_with_products(sales, products)
    write_table(retail.with_price_band(enriched(sales), on_invalid="null"), f"{out_dir}/enriched_sales_priced")
    priced = spark.read.parquet(f"{out_dir}/enriched_sales_priced")
    replace_partitions(priced, affected.select(*PARTITION_COLUMNS), f"{out_dir}/enriched_sales")
    write_table(retail.monthly_quantity_by_category(matched), f"{out_dir}/monthly_quantity")
    write_table(retail.revenue_by_store_category(matched), f"{out_dir}/revenue", "csv", header=True)
