"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that ``new`` holds more or less often than ``old``.

    Both need the same columns; text compares exactly, numbers and dates by
    value, and NULL equals NULL. Returns one row per distinct content that one
    version holds more often, with ``change`` (added or removed) and ``copies``,
    by how many. Taking the removed copies out of the old version and putting
    the added ones in gives the new version.

    Both versions are counted in one grouping, so equal rows meet before the
    shuffle and a row with many copies stays one row per task.
    """
    counted = (old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)))
               .groupBy(*old.columns).agg(F.sum("_copies").alias("copies")))
    return (counted.where(F.col("copies") != 0)
            .select(*old.columns, F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("copies").alias("copies")))
