"""Words and lines of many texts at once, as numpy arrays.

Python stages receive texts in Arrow batches. These helpers cut a batch into
chunks of a few megabytes and find the words and lines of a whole chunk with
array operations, so that no Python code runs per word. A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return; all six are single bytes in UTF-8, so bytes are enough.

Words are compared by 64-bit hashes. A hash sums, over the bytes of a word,
a number for the byte times a number for its place in the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[ord("\n")] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, each to a different one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _numbers(n: int, seed: int) -> np.ndarray:
    return scramble(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)


_BYTE = _numbers(256, 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _numbers(4096, 2)
_WINDOW = _numbers(64, 3)


def _places(n: int) -> np.ndarray:
    return _PLACE if n <= len(_PLACE) else _numbers(n, 2)


@dataclass
class Spans:
    """Runs of bytes, in text order: their ends, and which belong to which text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first run; one more entry closes the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass
class Chunk:
    """Consecutive texts of a batch: one byte array and where each text begins and ends."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.stop - self.start


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``max_bytes``; a longer text is a chunk alone.

    NULL texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        part = offsets[start:stop + 1]
        yield Chunk(start, stop, data[part[0]:part[-1]], part - part[0])
        start = stop


def _runs(chunk: Chunk, is_gap: np.ndarray) -> Spans:
    # Runs of bytes that are no gap, cut where a text ends.
    n = len(chunk.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~is_gap[chunk.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = np.zeros(n + 1, bool)
    finishes[1:] = inside[:-1] & ~inside[1:]
    edges = chunk.offsets[1:-1]
    joined = edges[(edges > 0) & (edges < n)]
    joined = joined[inside[joined] & inside[joined - 1]]
    begins[joined] = finishes[joined] = True
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(finishes), np.searchsorted(starts, chunk.offsets))


def words(chunk: Chunk) -> Spans:
    """The words of a chunk."""
    return _runs(chunk, _IS_SPACE)


def lines(chunk: Chunk) -> Spans:
    """The lines of a chunk that hold at least one byte."""
    return _runs(chunk, _IS_BREAK)


def hashes(chunk: Chunk, spans: Spans, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each run; with ``lower``, A-Z count as a-z."""
    sizes = spans.ends - spans.starts
    if not len(sizes):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()), dtype=np.int64)
    place -= np.repeat(firsts, sizes)
    value = (_BYTE_LOWER if lower else _BYTE)[chunk.data[place + np.repeat(spans.starts, sizes)]]
    value *= _places(int(sizes.max()))[place]
    return scramble(np.add.reduceat(value, firsts))


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` words have none."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = word_hashes[:n] * _WINDOW[0]
    for i in range(1, size):
        total += word_hashes[i:i + n] * _WINDOW[i]
    return scramble(total)


def whole_windows(spans: Spans, size: int) -> np.ndarray:
    """Index of the first word of every window that lies within one text."""
    counts = np.maximum(spans.counts - size + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(spans.first[:-1] - before, counts)


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    step = np.zeros(n + 1, np.int32)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + size, -1)
    return np.cumsum(step[:n]) > 0


def per_text(values: np.ndarray, spans: Spans) -> np.ndarray:
    """Sum of one value per run, for each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[spans.first[1:]] - total[spans.first[:-1]]
