"""Grouping near copies of documents by min-max hashing.

Every permutation orders the n-grams of a document anew. Two documents have
the same smallest n-gram with a chance that equals their similarity, and the
same largest one likewise. So each permutation gives two values of a
signature instead of one, for a single hash evaluation per n-gram.

A signature is cut into bands of a few values, either smallest or largest ones
of different permutations. Documents that agree in a band are compared on
their full sets, so no link rests on the signatures alone. There are so many
bands that a pair that is only just similar agrees in none of them with a
chance of less than one in ten million.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import words as W
from tillflow.llm.linking import link_documents

BAND_VALUES = 5
MISSED = 1e-7


def band_count(percent: int) -> int:
    """Bands that it takes to miss a just similar pair with a chance of at most ``MISSED``; an even number."""
    agree = (percent / 100) ** BAND_VALUES
    return 2 * math.ceil(math.log(MISSED) / math.log1p(-agree) / 2) if agree < 1 else 2


def signatures(members: np.ndarray, first: np.ndarray, permutations: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest n-gram of each set that is not empty, under each permutation."""
    starts = first[:-1][np.diff(first) > 0]
    low, high = (np.empty((permutations, len(starts)), np.uint64) for _ in range(2))
    numbers = W.scramble(np.arange(1, 2 * permutations + 1, dtype=np.uint64))
    for i in range(permutations if len(starts) else 0):
        order = (members ^ numbers[2 * i]) * (numbers[2 * i + 1] | np.uint64(1))
        low[i], high[i] = np.minimum.reduceat(order, starts), np.maximum.reduceat(order, starts)
    return low, high


def band_keys(members: np.ndarray, first: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each band of each set, and the set it is of."""
    filled = np.flatnonzero(np.diff(first))
    keys = []
    for side, values in enumerate(signatures(members, first, bands // 2 * BAND_VALUES)):
        for band, part in enumerate(np.split(values, bands // 2)):
            key = np.full(len(filled), 2 * band + side + 1, np.uint64)
            for value in part:
                key = W.scramble(key) ^ value
            keys.append(W.scramble(key))
    return np.concatenate(keys), np.tile(filled, bands)


def group_near_copies(docs: DataFrame, work_dir: str, grams: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets overlap in ``percent`` of their union or more, and keep one of each group.

    ``docs``, ``work_dir`` and the result are those of
    :func:`~tillflow.llm.linking.link_documents`; ``kept`` is true for the
    document with the smallest id of its component. A document without a word
    is a component alone, and kept.
    """
    found = link_documents(docs, work_dir, grams, percent, partial(band_keys, bands=band_count(percent)))
    return found.withColumn("kept", F.col("doc_id") == F.col("component"))
