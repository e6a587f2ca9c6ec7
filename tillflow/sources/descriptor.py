"""The column descriptor: which columns each retail dataset declares.

The descriptor is a small table with one row per declared column: dataset,
source table, 1-based position, column name, declared type name (string,
float or date) and whether the column is a unique key. It is metadata: its
size depends on the number of declared columns, never on the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, FloatType, StringType, StructField, StructType

# Declared type names and the Spark type each maps to unless a column overrides it.
DECLARED_TYPES: dict[str, DataType] = {"string": StringType(), "float": FloatType(), "date": DateType()}


@dataclass(frozen=True)
class DatasetSpec:
    """One declared dataset: where it lives, its columns and its unique keys."""

    name: str
    source_table: str
    columns: tuple[tuple[str, str], ...]
    unique_keys: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def declared_type(self, column: str) -> str:
        return dict(self.columns)[column]

    def schema(self, overrides: dict[str, DataType] | None = None) -> StructType:
        """Spark schema of the typed dataset; ``overrides`` pins types per column."""
        overrides = overrides or {}
        return StructType([
            StructField(c, overrides.get(c, DECLARED_TYPES[t.lower()]), True) for c, t in self.columns
        ])


def unique_flag(is_unique: F.Column) -> F.Column:
    """Boolean meaning of an ``is_unique`` text: true/false in any case, NULL as false.

    Any other text fails the query.
    """
    low = F.lower(is_unique)
    return (F.when(is_unique.isNull(), F.lit(False))
            .when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit("is_unique must be true or false, got: "),
                                              is_unique)).cast("boolean")))


def declared_schemas(descriptor: DataFrame) -> DataFrame:
    """One row per dataset with its column names, type names and unique keys.

    Columns and keys are listed in declared position order; a dataset with
    no key gets an empty list.
    """
    cols = descriptor.select(
        "dataset", "source_table", "position", "column_name", "column_type",
        unique_flag(F.col("is_unique")).alias("is_key"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("position", "column_name", "column_type", "is_key")))
    return (cols.groupBy("dataset", "source_table")
            .agg(ordered.alias("cols"))
            .select(
                "dataset", "source_table",
                F.transform("cols", lambda c: c["column_name"]).alias("column_names"),
                F.transform("cols", lambda c: c["column_type"]).alias("column_types"),
                F.transform(F.filter("cols", lambda c: c["is_key"]), lambda c: c["column_name"])
                .alias("unique_keys"),
            ))


def load_specs(descriptor: DataFrame) -> dict[str, DatasetSpec]:
    """Declared datasets as driver-side values, keyed by dataset name.

    This brings one row per dataset to the driver; the descriptor is
    metadata, so its size is bounded by the number of declared columns.
    """
    specs = {}
    for row in declared_schemas(descriptor).collect():
        specs[row["dataset"]] = DatasetSpec(
            name=row["dataset"],
            source_table=row["source_table"],
            columns=tuple(zip(row["column_names"], row["column_types"])),
            unique_keys=tuple(row["unique_keys"]),
        )
    return specs


# The retail datasets as the job declares them, for use without a descriptor.
SALES_SPEC = DatasetSpec(
    name="SalesTransactions",
    source_table="pos_transactions",
    columns=(
        ("transaction_id", "string"),
        ("store_id", "string"),
        ("product_id", "string"),
        ("quantity", "float"),
        ("transaction_date", "date"),
        ("price", "float"),
    ),
)
PRODUCTS_SPEC = DatasetSpec(
    name="Products",
    source_table="products",
    columns=(("product_id", "string"), ("product_name", "string"), ("category", "string")),
    unique_keys=("product_id",),
)
STORES_SPEC = DatasetSpec(
    name="Stores",
    source_table="stores",
    columns=(("store_id", "string"), ("store_name", "string"), ("location", "string")),
    unique_keys=("store_id",),
)
RETAIL_SPECS = {s.name: s for s in (SALES_SPEC, PRODUCTS_SPEC, STORES_SPEC)}

# Money is held exactly: quantity as DECIMAL(12,3) and unit price as DECIMAL(14,4).
MONEY_TYPES: dict[str, DataType] = {"quantity": DecimalType(12, 3), "price": DecimalType(14, 4)}
