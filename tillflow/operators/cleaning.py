"""Cleaning operators: schema enforcement, date normalisation and deduplication.

Every operator is a lazy ``DataFrame -> DataFrame`` function that composes
with ``DataFrame.transform``; none of them runs a Spark job.

Deduplication is expressed as grouping, so Spark combines rows on the map
side before the shuffle. A key that holds a large share of the rows is thus
reduced to one row per map task before it reaches a reducer, instead of
landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tillflow.functions.dates import DATE_PATTERNS, parse_date
from tillflow.functions.numbers import convert_text


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}; table has {df.columns}")


def enforce_schema(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Keep exactly the schema's columns, in schema order, converted to its types.

    Column names match case-sensitively and a missing column raises
    ``ValueError``. Extra columns are dropped, except those named in
    ``keep``, which follow unchanged. Text converts by the tolerant rules of
    :func:`tillflow.functions.numbers.convert_text`, so a failed conversion
    gives NULL and no row is ever removed.
    """
    _require_columns(df, list(schema.fieldNames()) + list(keep))
    types = dict(df.dtypes)
    out = []
    for f in schema.fields:
        src = F.col(f.name)
        if df.schema[f.name].dataType == f.dataType:
            out.append(src.alias(f.name))
        elif types[f.name] == "string" and isinstance(f.dataType, DateType):
            out.append(parse_date(src).alias(f.name))
        elif types[f.name] == "string":
            out.append(convert_text(src, f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            out.append(src.cast("string").alias(f.name))
        else:
            out.append(src.try_cast(f.dataType).alias(f.name))
    return df.select(*out, *[F.col(c) for c in keep])


def standardize_dates(
    df: DataFrame,
    column: str,
    output_column: str = "standardized_date",
    patterns: Sequence[str] = DATE_PATTERNS,
    replace: bool = False,
) -> DataFrame:
    """Add a date column parsed from mixed-format text; the first fitting pattern wins.

    With ``replace=True`` the parsed date takes the place of the source
    column instead, keeping its name and position.
    """
    _require_columns(df, [column])
    parsed = parse_date(F.col(column), patterns)
    if replace:
        return df.withColumn(column, parsed)
    return df.withColumn(output_column, parsed)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each identical row; NULL equals NULL."""
    return df.distinct()


def first_by(order: Sequence[str]) -> list[Column]:
    """Sort fields that order rows ascending by ``order`` with NULLs last.

    Each column contributes a NULL flag and then its value, so that a struct
    of these fields compares as the ordering requires.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def _survivors(df: DataFrame, key: str, order: Sequence[str] | None, count: bool,
               totals: Sequence[str] = ()) -> DataFrame:
    _require_columns(df, [key, *totals])
    others = [c for c in df.columns if c != key and c not in totals]
    order = list(order) if order is not None else others
    _require_columns(df, order)
    # Ordering columns already travel in the struct as sort fields; only the
    # remaining columns ride along as payload, so no value is shuffled twice.
    payload = [F.col(c).alias(f"_p_{c}") for c in others if c not in order]
    best = F.min(F.struct(*first_by(order), *payload)).alias("_best")
    aggs = [best, *(F.sum(c).alias(c) for c in totals)] + ([F.count(F.lit(1)).alias("_rows")] if count else [])
    grouped = df.groupBy(key).agg(*aggs)
    position = {c: i for i, c in enumerate(order)}
    cols = []
    for c in df.columns:
        if c == key or c in totals:
            cols.append(F.col(c))
        elif c in position:
            cols.append(F.col(f"_best._v{position[c]}").alias(c))
        else:
            cols.append(F.col(f"_best._p_{c}").alias(c))
    if count:
        cols.append((F.col("_rows") - 1).alias("duplicates_removed"))
    return grouped.select(*cols)


def dedup_by_key(df: DataFrame, key: str, order: Sequence[str] | None = None,
                 totals: Sequence[str] = ()) -> DataFrame:
    """Keep one whole row per key value; NULL keys count as one value.

    The survivor is the first row ordered by ``order`` (default: all other
    columns in table order), each ascending with NULLs last. Strings compare
    by code point. The result does not depend on row order or partitioning.
    Columns named in ``totals`` are summed over all rows of the key instead.
    """
    return _survivors(df, key, order, count=False, totals=totals)


def dedup_by_key_counted(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """:func:`dedup_by_key`, plus ``duplicates_removed``: rows with the key minus one."""
    return _survivors(df, key, order, count=True)


def dedup_dataset(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove identical rows, then keep one row per value of each key in turn.

    Keys apply one after another, not as one composite key; for each, the
    survivor is the first row ordered by the other columns in table order.
    The first key leaves one of identical rows too, as they share its value.
    """
    out = df if keys else dedup_rows(df)
    for k in keys:
        out = dedup_by_key(out, k)
    return out
