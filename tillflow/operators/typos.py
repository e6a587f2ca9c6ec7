"""Matching mistyped ids to the ids they were meant to be.

Two texts are one edit apart when one of them has an extra character, or when
they are equal but for the character at one place. Both cases show without
comparing all pairs: leave out each character of every id in turn, and join on
what remains. The edit distance itself is never computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column) -> Column:
    # The text without its first, second, ... character, with the place of that character.
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    return F.transform(places, lambda i: F.struct(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("text"),
        i.alias("place")))


def one_edit_matches(written: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The only catalogue id that is one edit away from each unknown id.

    ``written`` holds the unknown ids once each as ``written_id`` and
    ``catalogue`` the known ones as ``catalogue_id``; an edit inserts, removes
    or replaces one character. Returns ``written_id`` and ``catalogue_id``; ids
    with no such catalogue id, or with several, are left out, and so are NULLs.

    Ids that are two or more characters longer than every catalogue id cannot
    match and are not shortened, however long they are.
    """
    longest = catalogue.agg(F.max(F.length("catalogue_id"))).first()[0] or 0
    written = written.where(F.length("written_id") <= longest + 1).select("written_id")
    catalogue = catalogue.where(F.col("catalogue_id").isNotNull()).select("catalogue_id")
    short = {name: ids.select(name, F.inline(_shortened(F.col(name))))
             for name, ids in (("written_id", written), ("catalogue_id", catalogue))}
    extra = short["written_id"].join(catalogue.select("catalogue_id", F.col("catalogue_id").alias("text")), "text")
    missing = short["catalogue_id"].join(written.select("written_id", F.col("written_id").alias("text")), "text")
    replaced = short["written_id"].join(short["catalogue_id"], ["text", "place"])
    columns = ["written_id", "catalogue_id"]
    pairs = extra.select(columns).union(missing.select(columns)).union(
        replaced.where("written_id <> catalogue_id").select(columns))
    return (pairs.groupBy("written_id")
            .agg(F.min("catalogue_id").alias("catalogue_id"), F.max("catalogue_id").alias("_last"))
            .where(F.col("catalogue_id") == F.col("_last")).drop("_last"))
