"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(rows: DataFrame, keys: Sequence[str], value: str, copies: str | None = None) -> DataFrame:
    """The value at rank ceil(n/2) of the n rows of each group, in ascending order, under its own name.

    Equal values are counted before the shuffle, so a group weighs as many
    rows as it has different values. ``value`` must not be NULL. A row counts
    as many times as its column ``copies`` says, if one is named.
    """
    counted = rows.groupBy(*keys, value).agg(F.sum(copies or F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    return (counted.select(*keys, value, F.sum("_n").over(group.orderBy(value)).alias("_up_to"),
                           F.sum("_n").over(group).alias("_all"))
            .where(F.col("_up_to") * 2 >= F.col("_all")).groupBy(*keys).agg(F.min(value).alias(value)))
