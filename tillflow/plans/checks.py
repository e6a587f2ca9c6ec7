"""Data-quality reports and the descriptor-driven load of the retail tables.

The descriptor (``dataset_columns``) names each dataset's source table,
declared columns, type names and unique keys; these reports follow it, so a
change of declared columns needs no code change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import quality
from tillflow.operators.cleaning import dedup_by_key
from tillflow.session import work_folder
from tillflow.sources.descriptor import DatasetSpec, declared_schemas, load_specs
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import DESCRIPTOR_TABLE, PRODUCTS_TABLE, SALES_TABLE, STORES_TABLE, read_table

# Column of a stored dataset that counts how often each distinct row was received.
COPIES = "_copies"
# The same for the different rows of its unique keys that it was kept from, itself included.
VARIANTS = "_variants"

# The id columns checked for canonical UUID text, by table.
ID_COLUMNS = {
    SALES_TABLE: ("transaction_id", "store_id", "product_id"),
    PRODUCTS_TABLE: ("product_id",),
    STORES_TABLE: ("store_id",),
}

# The key column of each retail table.
TABLE_KEYS = ((SALES_TABLE, "transaction_id"), (PRODUCTS_TABLE, "product_id"), (STORES_TABLE, "store_id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def descriptor(spark: SparkSession, folder: str) -> DataFrame:
    """The column descriptor table."""
    return read_table(spark, folder, DESCRIPTOR_TABLE)


def specs(spark: SparkSession, folder: str) -> dict[str, DatasetSpec]:
    """The declared datasets, keyed by dataset name."""
    return load_specs(descriptor(spark, folder))


def declared_dataset(spark: SparkSession, folder: str, spec: DatasetSpec) -> DataFrame:
    """A dataset's source table restricted to its declared columns, as text."""
    raw = read_table(spark, folder, spec.source_table)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in spec.column_names])


def ingest_datasets(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Store each declared dataset without repeats; report what each step removed.

    Identical rows are kept once. Then, for each unique key in position
    order, one row per key value is kept, NULL being one value; the survivor
    is the first row ordered by the other declared columns in position order,
    NULLs last. :func:`ingested_dataset` reads a stored dataset from
    ``target_dir``, by default a new work folder. Each source is read and
    written once: a stored row carries how many rows it stands for.
    """
    base = target_dir or work_folder(spark, "ingested")
    parts = []
    for name, spec in specs(spark, folder).items():
        path = f"{base}/{name}"
        kept = (declared_dataset(spark, folder, spec).groupBy(*spec.column_names)
                .agg(F.count(F.lit(1)).alias(COPIES), F.lit(1).cast("long").alias(VARIANTS)))
        for key in spec.unique_keys:
            kept = dedup_by_key(kept, key, totals=[COPIES, VARIANTS])
        write_table(kept, path)
        total = [F.coalesce(F.sum(c), F.lit(0)).alias(m) for c, m in ((COPIES, "read"), (VARIANTS, "distinct"))]
        parts.append(spark.read.parquet(path).agg(*total, F.count(F.lit(1)).alias("kept"))
                     .select(F.lit(name).alias("dataset"), "*"))
    return _union(parts).select(
        "dataset",
        F.col("read").alias("rows_read"),
        (F.col("read") - F.col("distinct")).alias("exact_duplicates_removed"),
        (F.col("distinct") - F.col("kept")).alias("key_duplicates_removed"),
        F.col("kept").alias("rows_kept"),
    )


def ingested_dataset(spark: SparkSession, target_dir: str, spec: DatasetSpec) -> DataFrame:
    """The declared columns of a dataset that :func:`ingest_datasets` stored."""
    return spark.read.parquet(f"{target_dir}/{spec.name}").select(*spec.column_names)


def declared_schemas_query(spark: SparkSession, folder: str) -> DataFrame:
    """One declared schema per dataset: column names, type names and unique keys."""
    return declared_schemas(descriptor(spark, folder))


def null_count(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in each column of the till lines."""
    return quality.null_counts(read_table(spark, folder, SALES_TABLE))


def format_violation_count(spark: SparkSession, folder: str) -> DataFrame:
    """Values of each declared sales column that do not convert to the declared type."""
    spec = specs(spark, folder)["SalesTransactions"]
    raw = read_table(spark, folder, spec.source_table)
    return quality.format_violations(raw, spec.columns)


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus identical rows of each declared dataset."""
    frames = [quality.duplicate_rows(declared_dataset(spark, folder, spec))
              .select(F.lit(name).alias("dataset"), "rows", "duplicate_rows")
              for name, spec in specs(spark, folder).items()]
    return _union(frames)


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per key column of the retail tables."""
    frames = [quality.duplicate_keys(read_table(spark, folder, table), key)
              .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      "rows", "duplicate_keys")
              for table, key in TABLE_KEYS]
    return _union(frames)


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Conformance of the raw till lines to the declared sales schema, per column."""
    spec = specs(spark, folder)["SalesTransactions"]
    return quality.validate_table(read_table(spark, folder, spec.source_table), spec.columns)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, violations and duplicate values of every declared column of the retail datasets."""
    found = specs(spark, folder)
    cells = _union([quality.column_values(read_table(spark, folder, spec.source_table), spec.columns, name)
                    for name, spec in found.items()])
    return complete_profile(descriptor(spark, folder), quality.column_profile(quality.value_counts(cells)))


def complete_profile(desc: DataFrame, profile: DataFrame) -> DataFrame:
    """Profile rows for every declared column, zero where a table has no rows."""
    declared = desc.select("dataset", "column_name", F.col("column_type").alias("declared_type"))
    # The profile holds one row per declared column, so broadcasting it is bounded by the descriptor.
    joined = declared.join(F.broadcast(profile.drop("declared_type")), ["dataset", "column_name"], "left")
    return joined.select(
        "dataset", "column_name", "declared_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "null_count", "violation_count", "duplicate_values")])


def id_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that are NULL or not canonical lower-case UUID text, per id column."""
    return _union([quality.id_format(read_table(spark, folder, table), table, cols)
                   for table, cols in ID_COLUMNS.items()])
