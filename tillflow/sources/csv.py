"""CSV sources: header exports of a table, read as text or under a schema.

Both readers use Spark's permissive CSV mode: empty fields are NULL, short
lines are padded with NULL and extra cells are dropped. Quoted fields follow
RFC 4180: quotes inside a value are doubled, and quoted values may hold
commas and line breaks. Because a quoted value may span lines, a file is
read whole by one task. Where no value holds a line break, pass
``multiline=False``: large files are then split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tillflow.functions.numbers import parse_float

# An empty field is NULL and a quoted empty one is empty text; no value stands for NULL by its text.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "\0"}


def _options(multiline: bool) -> dict[str, str]:
    return CSV_OPTIONS | {"multiLine": str(multiline).lower()}


def read_csv_raw(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read header CSV files with every column as nullable text.

    Columns are named by the header line and nothing is inferred.
    """
    return spark.read.options(**_options(multiline)).option("header", "true").option(
        "inferSchema", "false").csv(path)


def read_csv_table(spark: SparkSession, folder: str, name: str, multiline: bool = True) -> DataFrame:
    """Read one named table from a folder of header CSV exports, ``<name>.csv`` each.

    Exports without line breaks in their values are read by several tasks per
    file if ``multiline`` is off.
    """
    return read_csv_raw(spark, f"{folder.rstrip('/')}/{name}.csv", multiline)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   date_format: str = "yyyy-MM-dd", multiline: bool = True) -> DataFrame:
    """Read header CSV files under a schema, binding columns by position.

    The header line is skipped, not matched against the schema's names. A
    cell that is not a valid value of its column's type becomes NULL and the
    rest of its row is kept.
    """
    # Spark's own reader takes texts such as 5d or 0x1p3 for numbers.
    numbers = (FloatType, DoubleType)
    as_text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, numbers) else f.dataType)
                          for f in schema])
    rows = (spark.read.options(**_options(multiline))
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("dateFormat", date_format)
            .schema(as_text)
            .csv(path))
    return rows.select(*[parse_float(f.name, f.dataType, infinity=False).alias(f.name)
                         if isinstance(f.dataType, numbers) else f.name for f in schema])


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Read headerless CSV files as text columns named, in order, by ``columns``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**_options(multiline)).option("header", "false").schema(schema).csv(path)
