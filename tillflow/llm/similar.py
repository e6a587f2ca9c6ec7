"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Documents are compared in tiles: small groups within a band of set sizes. Two
kinds of keys find the tiles, so that similar sets always have one in common:

- Small sets are known by their first members in the order of the hashes.
  How many that takes follows from the size: of two similar sets, one of
  these members is in both.
- The members of larger sets are dealt to parts by a hash, so many that a good
  number of parts stay equal in a pair that is only just similar. The chance
  that none does is below one in ten billion, like that of equal hashes.

Tiles are then compared with bitmaps and exact intersections, as described in
``linking``.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillflow.llm import words as W
from tillflow.llm.linking import link_documents

BAND_RATIO = 1.5
# Pairs with a set below this size are found by first members.
SMALL = 40
# Parts beyond the fewest that are needed: a part that is empty in both sets says nothing.
SPARE_PARTS = 8
# Parts expected to stay equal in a just similar pair of large sets; none does with chance exp(-24).
EQUAL_PARTS = 24


class Bands:
    """Bands of set sizes, and the parts that sets of a band are dealt to."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        edges = [1]
        while edges[-1] < 2 ** 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
        self.edges = np.array(edges)
        # A set of the band and a similar one, of any size, differ in so many members at most.
        largest = self.edges[1:] - 1
        self.differ = largest * (100 - percent) // percent
        self.parts = np.array([self._parts(int(d)) for d in self.differ])

    @staticmethod
    def _parts(differ: int) -> int:
        low, high = 1, differ + 1 + SPARE_PARTS
        while low < high:
            middle = (low + high) // 2
            enough = middle * math.exp(-differ / middle) >= EQUAL_PARTS
            low, high = (low, middle) if enough else (middle + 1, high)
        return low

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The band of each size, and the lowest band that a similar set can be in."""
        smallest = -(-sizes * self.percent // 100)
        return (np.searchsorted(self.edges, sizes, "right") - 1,
                np.searchsorted(self.edges, np.maximum(smallest, 1), "right") - 1)


def part_keys(members: np.ndarray, first: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """A key for each part of each larger set, and the set it is of; equal keys mean equal parts."""
    sizes = np.diff(first)
    own, lowest = bands.of(sizes)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    step = 0
    while (own - step >= lowest).any():
        band = own - step
        wanted = (band >= lowest) & (sizes >= SMALL) & (bands.differ[np.maximum(band, 0)] > 0)
        parts = np.where(wanted, bands.parts[np.maximum(band, 0)], 0)
        before = np.cumsum(parts) - parts
        member_set = np.repeat(np.arange(len(sizes)), sizes)
        used = wanted[member_set]
        member, member_set = members[used], member_set[used]
        part = (member % parts[member_set].astype(np.uint64)).astype(np.int64)
        place = before[member_set] + part
        order = np.argsort(place, kind="stable")
        heads = np.flatnonzero(np.diff(place[order], prepend=-1))
        if len(heads):
            content = np.add.reduceat(W.scramble(member[order] + np.uint64(1)), heads)
            owner, part = member_set[order][heads], part[order][heads]
            keys.append(W.scramble(content ^ W.scramble((band[owner] << 40 | part).astype(np.uint64))))
            owners.append(owner)
        step += 1
    return np.concatenate(keys), np.concatenate(owners)


def first_member_keys(members: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first members of small sets, as many as it takes to share one with every similar set."""
    sizes = np.diff(first)
    shared = -(-sizes * percent // 100)  # members that a similar set has too, at least
    wanted = (sizes > 0) & (sizes <= SMALL * 100 // percent) & ((shared < sizes) | (sizes * 100 // percent > sizes))
    count = np.where(wanted, sizes - shared + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(count) - count, count)
    return W.scramble(members[first[owners] + place] + np.uint64(5)), owners


def tile_keys(members: np.ndarray, first: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each set, and the set each is of."""
    return tuple(np.concatenate(x) for x in zip(part_keys(members, first, bands),
                                                first_member_keys(members, first, bands.percent)))


def similar_documents(docs: DataFrame, work_dir: str, grams: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets overlap in ``percent`` of their union or more.

    ``docs``, ``work_dir`` and the result are those of
    :func:`~tillflow.llm.linking.link_documents`.
    """
    return link_documents(docs, work_dir, grams, percent, partial(tile_keys, bands=Bands(percent)))
