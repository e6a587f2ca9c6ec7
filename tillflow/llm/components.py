"""Connected components of links between documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the links ``a`` to ``b`` join.

    Each goes from the smallest id of a component to another one of it. Tasks
    use this on the links they hold, so that a large group leaves them with
    one link per member instead of one per pair found.
    """
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(at, 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, root[left], low)
        np.minimum.at(lower, root[right], low)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        root = lower[root]
    linked = root != np.arange(len(ids))
    return ids[root[linked]], ids[linked]


def _hand_over(links: DataFrame) -> DataFrame:
    # Every id keeps the link to its smallest neighbour, and its other smaller neighbours are linked to that one.
    least = links.groupBy("id").agg(F.min("low").alias("least"))
    pairs = F.array(F.struct("id", F.col("least").alias("low")),
                    F.struct(F.col("low").alias("id"), F.col("least").alias("low")))
    return (links.join(least, "id").select(F.explode(pairs).alias("pair")).select("pair.*")
            .where("id <> low").distinct())


def _lift(links: DataFrame) -> DataFrame:
    # What is linked to an id is linked to the smallest neighbour of that id instead.
    least = links.groupBy(F.col("id").alias("low")).agg(F.min("low").alias("least"))
    return links.join(least, "low", "left").select("id", F.coalesce("least", "low").alias("low")).distinct()


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest id that can be reached from every linked id: ``id`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``, in any order and with any
    repeats. Every round replaces links by ones to smaller ids, and never
    leaves more than there were: all but one link of an id go to the id it
    keeps, and then the links of an id move on to its own smallest neighbour.
    It ends when every id is linked to the smallest of its component alone.
    Each round is written below ``work_dir`` and read again.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    turn, before = 0, None
    while True:
        links.write.parquet(f"{work_dir}/{turn}")
        links = spark.read.parquet(f"{work_dir}/{turn}")
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(id, low))")).first()
        if state == before:
            heads = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            return links.toDF("id", "component").union(heads)
        before = state
        links = _lift(_hand_over(links))
        turn += 1
