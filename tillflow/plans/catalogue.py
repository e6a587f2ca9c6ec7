"""Bringing the published enriched dataset up to date with a new product catalogue.

The dataset is partitioned by category and sale day. When a product is renamed
or moves to another category, only the partitions that hold or receive its
sales are written again, each with its complete content from the sales; all
other files stay as they are.

The catalogue that the dataset shows is kept in a state folder, one version
per refresh. A version is committed after the partitions were written. A run
that stops before that is done again from the same version, and writes the
same content.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import join_dimension
from tillflow.plans import retail
from tillflow.plans.incremental import in_partitions, last_committed_run
from tillflow.plans.publish import ENRICHED_STORED_COLUMNS, PARTITION_COLUMNS, enriched_schema, read_enriched
from tillflow.plans.publish import write_enriched
from tillflow.sources.sinks import write_table

# Emptied partitions that are written at the same time.
WRITERS = 8


def stored_category(category: F.Column) -> F.Column:
    """A category as partition folders hold it: they cannot tell empty text from NULL."""
    return F.when(category != "", category)


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products whose name or category differs between two catalogues, or that one of them lacks.

    Returns ``product_id`` and ``categories``, the ones it had and has.
    """
    entry = F.struct("product_name", "category")
    both = (old.select("product_id", entry.alias("before"))
            .join(new.select("product_id", entry.alias("after")), "product_id", "full"))
    sides = F.filter(F.array("before", "after"), lambda side: side.isNotNull())
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "product_id", F.transform(sides, lambda side: side["category"]).alias("categories"))


def _affected(sales: DataFrame, stores: DataFrame, changed: DataFrame) -> DataFrame:
    # The partitions that hold or receive sales of changed products.
    sold = join_dimension(sales.select("product_id", "store_id", "transaction_date"), changed, "product_id")
    known = join_dimension(sold, stores.select("store_id"), "store_id", "left_semi")
    return (known.select("categories", "transaction_date").distinct()
            .select(F.explode("categories").alias("category"), "transaction_date")
            .withColumn("category", stored_category(F.col("category"))).distinct())


def _empty(emptied: DataFrame, dataset_dir: str) -> None:
    # A partition without rows is not part of any write to the dataset, so its folder gets an empty file.
    spark = emptied.sparkSession
    partitions = {tuple(r) for r in emptied.select(*PARTITION_COLUMNS).collect()}
    if not partitions:
        return
    stored = read_enriched(spark, dataset_dir).select(*PARTITION_COLUMNS, "_metadata.file_path")
    for column, values in zip(PARTITION_COLUMNS, map(set, zip(*partitions))):  # conditions that select folders
        stored = stored.where(F.col(column).isin(values - {None}) | (F.col(column).isNull() & F.lit(None in values)))
    folders = {unquote(r["file_path"].rsplit("/", 1)[0]) for r in stored.distinct().toLocalIterator()
               if tuple(r)[:-1] in partitions}
    nothing = spark.createDataFrame([], enriched_schema()).drop(*PARTITION_COLUMNS)
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda folder: write_table(nothing, folder), folders))


def replace_partitions(enriched: DataFrame, affected: DataFrame, dataset_dir: str) -> None:
    """Give the ``affected`` partitions of the enriched dataset their rows of ``enriched``, and touch no others.

    ``enriched`` must not be read from the dataset itself, which loses its old
    files here. A partition left without rows becomes empty.
    """
    content = in_partitions(enriched.withColumn("category", stored_category(F.col("category"))), affected)
    filled = content.select(*PARTITION_COLUMNS).distinct()
    matches = [affected[c].eqNullSafe(filled[c]) for c in PARTITION_COLUMNS]
    _empty(affected.join(filled, matches, "left_anti"), dataset_dir)
    write_table(content.select(*ENRICHED_STORED_COLUMNS), dataset_dir, "parquet", PARTITION_COLUMNS,
                replace_partitions_only=True)


def refresh_catalogue(sales: DataFrame, products: DataFrame, stores: DataFrame, dataset_dir: str,
                      state_dir: str) -> int | None:
    """Make the enriched dataset show the catalogue ``products``; return the number of its version.

    ``sales`` and ``stores`` are those that the dataset was published from. The
    first run publishes the whole dataset. Later ones write only partitions
    that hold or receive sales of products that changed since. Returns None,
    changing nothing, when no product changed.
    """
    spark = sales.sparkSession
    last = last_committed_run(spark, state_dir)
    run = 0 if last is None else last + 1
    write_table(products.select("product_id", "product_name", "category"), f"{state_dir}/catalogue/run={run}")
    products = spark.read.parquet(f"{state_dir}/catalogue/run={run}")
    enriched = retail.enriched_sales(retail.sales_with_products(sales, products), stores)
    if last is None:
        write_enriched(enriched, dataset_dir)
    else:
        changed = changed_products(spark.read.parquet(f"{state_dir}/catalogue/run={last}"), products)
        if changed.isEmpty():
            return None
        write_table(_affected(sales, stores, changed), f"{state_dir}/partitions/run={run}")
        affected = spark.read.parquet(f"{state_dir}/partitions/run={run}")
        replace_partitions(enriched, affected, dataset_dir)
    write_table(spark.createDataFrame([(run,)], "version int"), f"{state_dir}/files/run={run}")
    return run
