"""Grouping the spelling variants of words: each rare word with the common word it is one letter away from.

Every word is changed by one letter in all ways, and the changed words are
looked up in Bloom filters of the vocabulary: one filter for each word length,
made of 64-bit blocks so that a lookup reads one number. Hashes are sums over
the letters, so the hash of a changed word follows from that of the word, and
only changed words that a filter lets through are ever spelt out. These are
joined to the vocabulary, which leaves the ones that exist.

Two words of different lengths are found from the longer one, and two of equal
length from the one with the lower letter, so each pair is found once.

The filters are sent to every task. They hold ``FILTER_BYTES`` at most; a
larger vocabulary is looked up in several slices, cut by hash, one after the
other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import words as W

LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
WORD_BITS = 24
BLOCK_BITS = 5
FILTER_BYTES = 32 << 20
PART_BLOCKS = 1 << 16
# Distinct words that a task counts before it passes them on, and letters that are changed at once.
COUNTED = 200_000
CHANGED = 20_000


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of letters of at least ``min_length`` in ``text``.

    Only A-Z are lower-cased. A missing text has no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch["text"]):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The letters of many words one after the other, and sums over them that give hashes."""

    def __init__(self, words: list[str]) -> None:
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.code)) - np.repeat(self.first, self.sizes)
        self.factor = W.scramble(np.arange(int(self.sizes.max(initial=0)) + 1, dtype=np.uint64)) | np.uint64(1)
        self.value = letter_values(self.code)

    def sums(self, shift: int) -> np.ndarray:
        """Sums of the letters before each one, with the factors of the place ``shift`` letters before their own."""
        return np.concatenate([[np.uint64(0)], np.cumsum(self.value * self.factor[self.place - shift])])

    def hashes(self) -> np.ndarray:
        """The sum of each word; scrambled, it is the word's hash."""
        sums = self.sums(0)
        return sums[self.first + self.sizes] - sums[self.first]


def letter_values(code: np.ndarray) -> np.ndarray:
    """A number for each letter."""
    return W.scramble(code.astype(np.uint64) + np.uint64(1 << 32))


def _bits(hashes: np.ndarray) -> np.ndarray:
    # The bits of a block that a hash sets, from its lower half; the upper half chooses the block.
    found = np.zeros(len(hashes), np.uint64)
    for i in range(BLOCK_BITS):
        found |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return found


def _blocks(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def build_filters(vocabulary: DataFrame, sizes: dict[int, int], part: int, parts: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length, over the words whose hash belongs to one of ``parts`` slices."""
    blocks = {size: max(1, -(-n * WORD_BITS // 64 // parts)) for size, n in sizes.items()}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = Letters(batch["word"].to_pylist())
            hashes = W.scramble(letters.hashes())
            own = hashes % np.uint64(parts) == part
            hashes, size = hashes[own], letters.sizes[own]
            count = np.array([blocks[s] for s in size.tolist()], np.uint64)
            block = _blocks(hashes, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(size), pa.array(block // PART_BLOCKS), pa.array(block % PART_BLOCKS),
                 pa.array(_bits(hashes).view(np.int64))], ["size", "part", "block", "bits"])

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(PART_BLOCKS, np.uint64)
        np.bitwise_or.at(bits, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        used = min(PART_BLOCKS, blocks[key[0].as_py()] - key[1].as_py() * PART_BLOCKS)
        return pa.table({"size": [key[0].as_py()], "part": [key[1].as_py()], "bits": [bits[:used].tobytes()]})

    filters = {size: np.zeros(count, np.uint64) for size, count in blocks.items()}
    for row in (vocabulary.select("word").mapInArrow(hashed, "size long, part long, block long, bits long")
                .groupBy("size", "part").applyInArrow(merged, "size long, part long, bits binary").toLocalIterator()):
        bits = np.frombuffer(row["bits"], np.uint64)
        filters[row["size"]][row["part"] * PART_BLOCKS:][:len(bits)] = bits
    return filters


def changed_words(words: list[str], filters: dict[int, np.ndarray], part: int, parts: int) -> Iterator[tuple[int, str]]:
    """The words one letter away that the filters let through, each with the index of the word it came from."""
    letters = Letters(words)
    total = letters.hashes()
    alphabet = np.frombuffer(ALPHABET.encode("utf-32-le"), np.uint32)
    values = letter_values(alphabet)

    def passed(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
        hashes = W.scramble(hashes)
        found = np.zeros(len(hashes), bool)
        for length in np.unique(size):
            bits = filters.get(int(length))
            if bits is not None:
                own = np.flatnonzero((size == length) & (hashes % np.uint64(parts) == part))
                wanted = _bits(hashes[own])
                found[own] = bits[_blocks(hashes[own], len(bits))] & wanted == wanted
        return np.flatnonzero(found)

    # Without one letter: those after it move up by a place. Of equal neighbours, only the first is left out.
    before, moved = letters.sums(0), letters.sums(1)
    at = np.arange(len(letters.code))
    start, end = letters.first[letters.word], (letters.first + letters.sizes)[letters.word]
    shorter = before[at] - before[start] + moved[end] - moved[at + 1]
    new = np.ones(len(at), bool)
    new[1:] = (letters.code[1:] != letters.code[:-1]) | (letters.place[1:] == 0)
    at = np.flatnonzero(new)
    for i in at[passed(shorter[at], letters.sizes[letters.word[at]] - 1)].tolist():
        word, place = int(letters.word[i]), int(letters.place[i])
        yield word, words[word][:place] + words[word][place + 1:]

    # With a later letter of the alphabet in the place of one.
    for begin in range(0, len(letters.code), CHANGED):
        at, letter = np.nonzero(alphabet > letters.code[begin:begin + CHANGED, None])
        at += begin
        hashes = total[letters.word[at]] + (values[letter] - letters.value[at]) * letters.factor[letters.place[at]]
        for i in passed(hashes, letters.sizes[letters.word[at]]).tolist():
            word, place = int(letters.word[at[i]]), int(letters.place[at[i]])
            yield word, words[word][:place] + ALPHABET[letter[i]] + words[word][place + 1:]


def near_words(vocabulary: DataFrame, work_dir: str) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: ``word``, ``near`` and ``near_n``.

    ``vocabulary`` has each ``word``, made of lower-case letters, once, and its count ``n``.
    """
    spark = vocabulary.sparkSession
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    parts = max(1, -(-sum(sizes.values()) * WORD_BITS // 8 // FILTER_BYTES))
    for part in range(parts):
        sent = spark.sparkContext.broadcast(build_filters(vocabulary, sizes, part, parts))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(changed_words(batch["word"].to_pylist(), sent.value, part, parts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array([i for i, _ in found], pa.int64())) for c in ("word", "n")),
                     pa.array([word for _, word in found], pa.string())], ["word", "n", "near"])

        changed = vocabulary.select("word", "n").mapInArrow(run, "word string, n long, near string")
        known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        changed.join(known, "near").write.parquet(f"{work_dir}/near/part={part}")
        sent.unpersist()
    pairs = spark.read.parquet(f"{work_dir}/near")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def group_variants(docs: DataFrame, work_dir: str, min_length: int = 7, min_count: int = 2,
                   times: int = 10) -> DataFrame:
    """The words of ``text`` with their spelling variants.

    Words are runs of letters with A-Z as a-z, of at least ``min_length``
    letters, that occur ``min_count`` times or more. Returns one row for each
    ``word``: ``form``, the most frequent word one letter away (the first of
    equally frequent ones) if it is at least ``times`` as frequent, else NULL;
    ``root``, where following the forms ends, or the word itself; ``n``, how
    often it occurs; ``n_near``, how many words are one letter away; ``form_n``,
    how often the form occurs. Missing texts have no words. ``work_dir`` is a
    new folder for what the steps find.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    vocabulary = stored(count_words(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary, work_dir).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.col1")).alias("form_n")), "words")
    common = F.col("form_n") >= times * F.col("n")
    near = near.select("word", "n", "n_near", *(F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")))

    # A form is at least ``times`` as frequent as its word, so few steps lead to the last one.
    roots, step = stored(near.where("form is not null").select("word", F.col("form").alias("root")), "roots/0"), 0
    while not (further := roots.select(F.col("word").alias("root"), F.col("root").alias("next"))).join(
            roots, "root", "left_semi").isEmpty():
        step += 1
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), f"roots/{step}")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
