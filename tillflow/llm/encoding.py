"""SentencePiece encoding and decoding of many texts at once, through a suffix array.

The distinct units of a chunk of texts are laid out one after the other, and
all positions are sorted by the bytes that follow them. A binary search then
finds every occurrence of a piece as one range of that order. Occurrences are
edges from their first byte to the byte after their last. Sorted by where
they end, the edges are relaxed position by position, for all units at once:
each position keeps its best score and the edge that reached it. Walking
back from the end of a unit gives its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillflow.llm import words as W
from tillflow.llm.vocabulary import Units, Vocabulary, char_lengths, load_vocabulary, units

CHUNK_BYTES = 1 << 20


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    # All indexes of ranges that begin at ``starts``, one range after the other.
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _following(data: np.ndarray, count: int) -> list[np.ndarray]:
    # The bytes from each position on, as ``count`` numbers of eight bytes each, zeros after the end.
    padded = np.concatenate([data, np.zeros(8 * count, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i:len(padded) - 7 + i]
    return [eight[8 * i:8 * i + len(data)] for i in range(count)]


def suffix_order(following: list[np.ndarray]) -> np.ndarray:
    """All positions sorted by the bytes from there on, as far as ``following`` goes at least.

    Sorted by eight bytes at first; the rank of a position and the rank of
    the one eight bytes on then give the order by sixteen, and so on.
    """
    key, width = following[0], 8
    while True:
        order = np.argsort(key)
        if width >= 8 * len(following):
            return order
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        after = np.zeros(len(key), np.uint64)
        after[:-width] = rank[width:]
        key, width = rank << np.uint64(32) | after, 2 * width


class Pieces:
    """Pieces as numbers of eight bytes, to be compared with the text at a position."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.sizes = np.array([len(p) for p in vocabulary.pieces])
        self.words = -(-int(self.sizes.max()) // 8)

        def numbers(fill: bytes) -> np.ndarray:
            return np.array([np.frombuffer(p.ljust(8 * self.words, fill), ">u8") for p in vocabulary.pieces], np.uint64)

        self.low, self.high = numbers(b"\0"), numbers(b"\xff")

    def ranges(self, following: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the occurrences of each piece begin and end in the sorted positions."""
        def search(keys: np.ndarray, right: bool) -> np.ndarray:
            low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = order[np.minimum(middle, len(order) - 1)]
                before, equal = np.zeros(len(keys), bool), np.ones(len(keys), bool)
                for i, follow in enumerate(following):
                    before |= equal & (follow[at] < keys[:, i])
                    equal &= follow[at] == keys[:, i]
                if right:
                    before |= equal
                low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
            return low

        return search(self.low, False), search(self.high, True)


def encode_units(found: Units, vocabulary: Vocabulary, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the distinct units, one unit after the other, and where each unit begins in them."""
    sizes = found.ends - found.starts
    if not len(sizes):
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    data = found.data[_spread(found.starts, sizes)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(data)) - np.repeat(first[:-1], sizes)
    left = np.repeat(sizes, sizes) - place

    following = _following(data, pieces.words)
    order = suffix_order(following)
    low, high = pieces.ranges(following, order)
    times = high - low
    piece = np.repeat(np.arange(len(times)), times)
    start, size = order[_spread(low, times)], pieces.sizes[piece]
    inside = size <= left[start]
    start, size, piece = start[inside], size[inside], piece[inside]

    # Characters without a piece: an edge with the number -1.
    length = char_lengths(data)
    known = np.zeros(len(data), bool)
    known[start[size == length[start]]] = True
    unknown = np.flatnonzero((length > 0) & ~known)
    start, size = np.concatenate([start, unknown]), np.concatenate([size, length[unknown]])
    piece = np.concatenate([piece, np.full(len(unknown), -1)])
    score = np.append(vocabulary.scores, vocabulary.unknown_score)[piece]

    # Edges by place in the unit where they end, then by that position, longest first.
    end = start + size
    level = place[end - 1]
    in_order = np.argsort(level << 40 | end << 8 | 255 - size)
    start, end, piece, score, level = (x[in_order] for x in (start, end, piece, score, level))
    best = np.full(len(data) + 1, -np.inf)  # of what ends before a position; a unit's own start is free
    came_by = np.zeros(len(data) + 1, np.int64)
    levels = np.concatenate([[0], np.flatnonzero(np.diff(level)) + 1, [len(level)]])
    for a, b in zip(levels[:-1], levels[1:]):
        total = np.where(place[start[a:b]] == 0, 0.0, best[start[a:b]]) + score[a:b]
        heads = np.concatenate([[0], np.flatnonzero(np.diff(end[a:b])) + 1])
        top = np.maximum.reduceat(total, heads)
        wins = np.flatnonzero(total == np.repeat(top, np.diff(np.append(heads, b - a))))
        winner = wins[np.searchsorted(wins, heads)]
        best[end[a:b][heads]], came_by[end[a:b][heads]] = top, a + winner

    # Walk back from the end of every unit; each step gives one edge of each unit that is left.
    unit, at = np.arange(len(sizes)), first[1:].copy()
    edges, owners = [], []
    while len(unit):
        edge = came_by[at]
        edges.append(edge)
        owners.append(unit)
        at = start[edge]
        more = at > first[unit]
        unit, at = unit[more], at[more]
    edge, owner = np.concatenate(edges[::-1]), np.concatenate(owners[::-1])
    edge = edge[np.argsort(owner, kind="stable")]
    owner = np.sort(owner)

    # A character without a piece becomes a token for each of its bytes.
    as_bytes = piece[edge] < 0
    count = np.where(as_bytes, end[edge] - start[edge], 1)
    tokens = np.repeat(vocabulary.ids[piece[edge]], count)
    tokens[np.repeat(as_bytes, count)] = vocabulary.byte_ids[data[_spread(start[edge][as_bytes], count[as_bytes])]]
    return tokens, np.concatenate([[0], np.cumsum(np.bincount(owner, count, len(sizes)).astype(np.int64))])


def encode_chunk(chunk: W.Chunk, vocabulary: Vocabulary, pieces: Pieces) -> pa.ListArray:
    """The token ids of each text of a chunk."""
    found = units(chunk, vocabulary)
    tokens, first = encode_units(found, vocabulary, pieces)
    sizes = np.diff(first)[found.which]
    ends = np.concatenate([[0], np.cumsum(sizes)])[found.first]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[_spread(first[found.which], sizes)]))


class Decoder:
    """Token ids back to texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        strings = [b""] * (int(max(vocabulary.ids.max(), vocabulary.byte_ids.max())) + 1)
        for i, piece in zip(vocabulary.ids, vocabulary.pieces):
            strings[i] = piece
        for byte, i in enumerate(vocabulary.byte_ids):
            strings[i] = bytes([byte])
        self.sizes = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The text of each list; bytes that are no valid UTF-8 raise an error."""
        ids = tokens.flatten().to_numpy()
        sizes = self.sizes[ids]
        data = self.data[_spread(self.starts[ids], sizes)]
        offsets = tokens.offsets.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets - offsets[0]]
        # Each text was given a space in front.
        filled = np.diff(ends) > 0
        data = np.delete(data, ends[:-1][filled])
        ends = ends - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(pa.large_binary(), len(tokens), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.large_string()).cast(pa.string())


def encode(docs: DataFrame, vocabulary: str, decoded: str | None = None) -> DataFrame:
    """Add the column ``tokens`` with the token ids of ``text``; a NULL or empty text has none.

    ``vocabulary`` is the path of a SentencePiece model file, which is read
    in the driver. Any column ``tokens`` is replaced. If ``decoded`` names a
    column, it gets the text that the tokens stand for, from the same task.
    """
    loaded = load_vocabulary(vocabulary)
    pieces, decoder = Pieces(loaded), Decoder(loaded) if decoded else None
    texts = [StructField(decoded, StringType())] if decoded else []
    kept = docs.drop("tokens", *(field.name for field in texts))
    schema = StructType([*kept.schema.fields, StructField("tokens", ArrayType(IntegerType())), *texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in W.chunks(batch["text"], CHUNK_BYTES):
                tokens = encode_chunk(chunk, loaded, pieces)
                found = [tokens, decoder.decode(tokens)] if decoder else [tokens]
                yield pa.RecordBatch.from_arrays([*batch.slice(chunk.start, len(chunk)).columns, *found], schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, column: str = "decoded") -> DataFrame:
    """Add the texts that ``tokens`` stand for; a NULL list gives an empty text."""
    decoder = Decoder(load_vocabulary(vocabulary))
    kept = encoded.drop(column)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            if lists.null_count:
                lists = pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder.decode(lists)], [*names, column])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(column, StringType())]))
