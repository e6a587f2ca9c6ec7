"""Token counts under a unigram vocabulary, without making the tokens.

The distinct units of a chunk of texts are put into a trie, one byte per
level. The best score of a prefix depends on nothing that follows, so it is
worked out once for all units that share the prefix. Every node keeps its
best score and the tokens it takes; the count of a unit stands at its last
node. A level of the trie is handled at once, with arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.llm import words as W
from tillflow.llm.vocabulary import Units, Vocabulary, char_lengths, load_vocabulary, units

CHUNK_BYTES = 4 << 20

# Hashes of byte strings are polynomials, so that of a suffix follows from those of two prefixes.
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Scores of pieces by length and hash."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.longest = max(map(len, vocabulary.pieces))
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, _BASE)]))
        self.unknown = vocabulary.unknown_score
        by_length: dict[int, list[tuple[int, float]]] = {}
        for piece, score in zip(vocabulary.pieces, vocabulary.scores):
            value = 0
            for byte in piece:
                value = (value * int(_BASE) + byte + 1) % 2 ** 64
            by_length.setdefault(len(piece), []).append((value, score))
        self.tables = {}
        for length, entries in by_length.items():
            entries.sort()
            self.tables[length] = (np.array([h for h, _ in entries], np.uint64), np.array([s for _, s in entries]))

    def scores(self, length: int, values: np.ndarray) -> np.ndarray:
        """Scores of the pieces with these hashes; minus infinity where there is none."""
        if length not in self.tables:
            return np.full(len(values), -np.inf)
        hashes, scores = self.tables[length]
        at = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
        return np.where(hashes[at] == values, scores[at], -np.inf)


def unit_counts(found: Units, pieces: Pieces) -> np.ndarray:
    """Tokens of each distinct unit."""
    sizes = found.ends - found.starts
    tokens = np.zeros(len(sizes), np.int64)
    # By level of the trie: parent of each node, hash and best score of its prefix, and tokens of that.
    parent, value = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)]
    best, count = [np.zeros(1)], [np.zeros(1, np.int64)]
    # Of the last character up to each node: bytes that it has, and bytes that are there.
    char, part = np.zeros(1, np.int64), np.zeros(1, np.int64)
    units_left, node = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    level = 0
    while len(units_left):
        byte = found.data[found.starts[units_left] + level].astype(np.int64)
        children, node = np.unique(node << 8 | byte, return_inverse=True)
        above, byte = children >> 8, (children & 255).astype(np.uint8)
        level += 1
        length = char_lengths(byte)
        char, part = np.where(length, length, char[above]), np.where(length, 1, part[above] + 1)
        parent.append(above)
        value.append(value[-1][above] * _BASE + byte + np.uint64(1))
        top, taken = np.full(len(children), -np.inf), np.zeros(len(children), np.int64)
        from_node = np.arange(len(children))
        for size in range(1, min(level, pieces.longest) + 1):
            from_node = parent[-size][from_node]
            start = len(best) - size
            score = pieces.scores(size, value[-1] - value[start][from_node] * pieces.power[size])
            if size <= 4:  # a whole character without a piece of its own
                score = np.where((part == char) & (char == size) & np.isneginf(score), pieces.unknown, score)
                used = np.where(score == pieces.unknown, size, 1)
            else:
                used = 1
            score = score + best[start][from_node]
            better = (score >= top) & ~np.isneginf(score)
            top = np.where(better, score, top)
            taken = np.where(better, count[start][from_node] + used, taken)
        best.append(top)
        count.append(taken)
        ended = sizes[units_left] == level
        tokens[units_left[ended]] = taken[node[ended]]
        units_left, node = units_left[~ended], node[~ended]
        if level >= pieces.longest:  # no piece reaches back further
            oldest = level - pieces.longest
            parent[oldest] = value[oldest] = best[oldest] = count[oldest] = None
    return tokens


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Replace the column ``text`` by ``n_tokens``; a NULL or empty text has none.

    ``vocabulary`` is the path of a SentencePiece model file, which is read
    in the driver.
    """
    loaded = load_vocabulary(vocabulary)
    pieces = Pieces(loaded)
    rest = [f for f in docs.schema.fields if f.name not in ("text", "n_tokens")]
    names = [f.name for f in rest]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in W.chunks(batch["text"], CHUNK_BYTES):
                found = units(chunk, loaded)
                total = np.concatenate([[0], np.cumsum(unit_counts(found, pieces)[found.which])])[found.first]
                part = batch.slice(chunk.start, len(chunk))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(np.diff(total), pa.int64())],
                                                 [*names, "n_tokens"])

    return docs.select(*names, "text").mapInArrow(count, StructType([*rest, StructField("n_tokens", LongType())]))
