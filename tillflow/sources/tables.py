"""Reading the retail tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillflow.sources.descriptor import SALES_SPEC

# The raw retail tables and the column descriptor, by table name.
SALES_TABLE = "pos_transactions"
PRODUCTS_TABLE = "products"
STORES_TABLE = "stores"
DESCRIPTOR_TABLE = "dataset_columns"

# Schema of the till upload files as they land.
UPLOAD_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SALES_SPEC.column_names]
    + [StructField("source_file", StringType()), StructField("received_at", TimestampType())])


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))
