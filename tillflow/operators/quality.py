"""Data-quality checks, each returning a lazy report DataFrame.

Checks over many columns run as one aggregation, not one scan per column.
Checks that count distinct values first turn the table into (column, value)
pairs and group them, so a value repeated in a third of the rows is
combined on the map side and never gathered on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.labels import is_canonical_id
from tillflow.functions.numbers import conforms_to, is_float_text, is_iso_date_text


def _rows(df: DataFrame, items: list[dict[str, Column]]) -> DataFrame:
    """Turn one aggregated row into several report rows."""
    return df.select(F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in it.items()]) for it in items])))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name`` and ``null_count`` for each column; blank text is not NULL."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    return _rows(agg, [{"column_name": F.lit(c), "null_count": F.coalesce(F.col(f"_c{i}"), F.lit(0))}
                       for i, c in enumerate(cols)])


def format_violations(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows per declared column whose value is NULL or does not convert to its type.

    ``declared`` lists ``(column, type name)`` pairs; type names are string,
    float or date (see :func:`tillflow.functions.numbers.conforms_to`).
    """
    agg = df.agg(*[F.count_if(~conforms_to(F.col(c), t)).alias(f"_v{i}")
                   for i, (c, t) in enumerate(declared)])
    return _rows(agg, [{"column_name": F.lit(c), "expected_type": F.lit(t),
                        "violation_count": F.coalesce(F.col(f"_v{i}"), F.lit(0))}
                       for i, (c, t) in enumerate(declared)])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``rows`` and ``duplicate_rows`` (rows minus distinct rows); NULL equals NULL."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
                      .alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``rows`` and ``duplicate_keys`` (rows minus distinct keys); NULL is one key."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
                      .alias("duplicate_keys"))


def column_values(df: DataFrame, declared: Sequence[tuple[str, str]], dataset: str) -> DataFrame:
    """Long form of a table: one ``(dataset, column_name, declared_type, value)`` row per cell."""
    cells = [F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                      F.lit(t).alias("declared_type"), F.col(c).cast("string").alias("value"))
             for c, t in declared]
    return df.select(F.inline(F.array(*cells)))


def value_counts(cells: DataFrame) -> DataFrame:
    """Count the cells per distinct value of each column."""
    return (cells.groupBy("dataset", "column_name", "declared_type", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def conforms_by_name(value: Column, declared_type: Column) -> Column:
    """:func:`conforms_to` where the declared type comes from a column."""
    t = F.lower(declared_type)
    return (F.when(t == "string", value.isNotNull())
            .when(t.isin("float", "double", "decimal"), is_float_text(value))
            .when(t == "date", is_iso_date_text(value))
            .otherwise(F.raise_error(F.concat(F.lit("unknown declared type: "), declared_type))
                       .cast("boolean")))


def column_profile(counts: DataFrame) -> DataFrame:
    """Per column: rows, null_count, violation_count and duplicate_values.

    Takes the output of :func:`value_counts`. A value's conformance is
    evaluated once per distinct value, not once per row.
    """
    n = F.col("n")
    ok = conforms_by_name(F.col("value"), F.col("declared_type"))
    return (counts.groupBy("dataset", "column_name", "declared_type")
            .agg(F.sum(n).cast("bigint").alias("rows"),
                 F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).cast("bigint").alias("null_count"),
                 F.sum(F.when(~ok, n).otherwise(0)).cast("bigint").alias("violation_count"),
                 (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("duplicate_values")))


def id_format(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per id column: rows, NULL ids and non-NULL ids that are not canonical UUID text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~is_canonical_id(F.col(c))).alias(f"_b{i}"))
    agg = df.agg(*aggs)
    return _rows(agg, [{"table_name": F.lit(table), "column_name": F.lit(c), "rows": F.col("_rows"),
                        "null_ids": F.col(f"_n{i}"), "non_canonical": F.col(f"_b{i}")}
                       for i, c in enumerate(columns)])


def validate_table(df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Per-column conformance of a table to an expected schema.

    ``expected`` lists ``(column, type name)`` pairs in declared order. One
    row per column that is expected, present or both: expected and actual
    type names, status (ok, type_mismatch, missing or unexpected), NULL
    count of a present column, violation count of an expected column that is
    present, and ``schema_matches``: true only if the actual columns equal
    the expected ones in names, order, letter case and type names.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_types = dict(actual)
    expected_types = dict(expected)
    matches = [(c, t.lower()) for c, t in actual] == [(c, t.lower()) for c, t in expected]
    names = [c for c, _ in expected] + [c for c, _ in actual if c not in expected_types]

    aggs = []
    for i, c in enumerate(names):
        if c in actual_types:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            if c in expected_types:
                aggs.append(F.count_if(~conforms_to(F.col(c), expected_types[c])).alias(f"_v{i}"))
    agg = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_rows"))

    items = []
    for i, c in enumerate(names):
        exp, act = expected_types.get(c), actual_types.get(c)
        if exp is None:
            status = "unexpected"
        elif act is None:
            status = "missing"
        else:
            status = "ok" if exp.lower() == act.lower() else "type_mismatch"
        items.append({
            "column_name": F.lit(c),
            "expected_type": F.lit(exp).cast("string"),
            "actual_type": F.lit(act).cast("string"),
            "status": F.lit(status),
            "null_count": F.col(f"_n{i}") if act is not None else F.lit(None).cast("bigint"),
            "violation_count": (F.col(f"_v{i}") if act is not None and exp is not None
                                else F.lit(None).cast("bigint")),
            "schema_matches": F.lit(matches),
        })
    return _rows(agg, items)
