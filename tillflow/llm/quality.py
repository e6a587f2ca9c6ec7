"""Quality rules for documents, with line frequencies across documents.

Two kinds of rules decide about a document. The first look at it alone: how
many words it has and how much of it repeats itself. The second compare it
with the other documents of its source: a line found in many of them, such
as a menu or a licence note, says nothing about this one. Such lines are
removed, and a document of which too little is left is rejected.

Copies of a document count once in these line counts. Otherwise every line of
a much copied document would look like a menu. Only documents with the same
text are copies: those that share a menu of several lines and have little else
are alike as well, and each of them has to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillflow.llm import words as W
from tillflow.operators.joins import join_dimension

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A line is common when it is in over this share of a source's documents, and in this many at least.
COMMON_SHARE = 0.01
COMMON_DOCUMENTS = 10
# A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
# For comparing lines: A-Z as a-z; digits, punctuation and spaces do not count.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_COMPARED = (_LETTER >= 128) | ((_LETTER >= 97) & (_LETTER < 123)) | (_LETTER == ord("\n"))

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = ("line_at", "line_words", "line_key")


def _counts(chunk: W.Chunk, words: W.Spans, lines: W.Spans, with_word: np.ndarray) -> dict[str, np.ndarray]:
    data = chunk.data
    text = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    # A character is a byte that does not continue another; spaces are not part of words.
    letters = ((data & 0xC0) != 0x80) & ~np.isin(data, list(W.SPACES))

    line_text, line_hash = lines.text_of[with_word], W.hashes(chunk, lines)[with_word]
    in_order = np.lexsort((line_hash, line_text))
    line_text, line_hash = line_text[in_order], line_hash[in_order]
    again = (line_text[1:] == line_text[:-1]) & (line_hash[1:] == line_hash[:-1])

    starts = W.whole_windows(words, REPEAT_WINDOW)
    found = W.windows(W.hashes(chunk, words), REPEAT_WINDOW)[starts]
    found ^= W.scramble(words.text_of[starts] + 1)  # windows of different texts never count as equal
    in_order = np.argsort(found)
    same = found[in_order][1:] == found[in_order][:-1]
    twice = np.zeros(len(found), bool)
    twice[in_order[1:][same]] = twice[in_order[:-1][same]] = True

    n = len(chunk)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(text[letters], minlength=n),
        "n_symbols": np.bincount(text[_SYMBOLS[data]], minlength=n),
        "n_dup_lines": np.bincount(line_text[1:][again], minlength=n),
        "n_repeat_words": W.per_text(W.covered(int(words.first[-1]), starts[twice], REPEAT_WINDOW), words),
    }


def _line_keys(chunk: W.Chunk, lines: W.Spans) -> np.ndarray:
    # The hash of what is compared of each line; a line without a letter is compared as it stands.
    compared = _COMPARED[chunk.data]
    left = np.concatenate([[0], np.cumsum(compared)])
    starts, ends = left[lines.starts], left[lines.ends]
    keys = W.hashes(chunk, lines)
    some = ends > starts
    letters = W.Chunk(0, 0, _LETTER[chunk.data[compared]], chunk.offsets)
    keys[some] = W.hashes(letters, W.Spans(starts[some], ends[some], lines.first))
    return keys


def profile_chunk(chunk: W.Chunk) -> dict[str, pa.Array]:
    """The columns that :func:`text_profiles` adds, for the texts of a chunk."""
    words, lines = W.words(chunk), W.lines(chunk)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    with_word = line_words > 0
    breaks = np.concatenate([[0], np.cumsum(chunk.data == ord("\n"))])
    at = breaks[lines.starts] - breaks[chunk.offsets[:-1]][lines.text_of]
    ends = np.concatenate([[0], np.cumsum(with_word)])[lines.first]
    lists = {"line_at": at, "line_words": line_words, "line_key": _line_keys(chunk, lines).view(np.int64)}
    return {k: pa.array(v, pa.int64()) for k, v in _counts(chunk, words, lines, with_word).items()} | {
        k: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v[with_word], pa.int64()))
        for k, v in lists.items()}


def text_profiles(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by counts of what the whole text holds, and by its lines.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how
    many of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in windows of five that occur
    twice or more in the text. Three lists have an entry for every line with
    a word: its number from 0 on, its words, and a key that it shares with
    lines of the same letters, or without letters with equal lines. A NULL text counts as empty.
    """
    rest = [f for f in docs.schema.fields if f.name not in ("text", *_COUNTS, *_LINES)]
    names = [f.name for f in rest]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in W.chunks(batch["text"]):
                part, found = batch.slice(chunk.start, len(chunk)), profile_chunk(chunk)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *found.values()], [*names, *found])

    return docs.select(*names, "text").mapInArrow(profile, StructType([
        *rest, *(StructField(c, LongType()) for c in _COUNTS), *(StructField(c, ArrayType(LongType())) for c in _LINES)]))


def common_lines(profiles: DataFrame, share: float = COMMON_SHARE, documents: int = COMMON_DOCUMENTS) -> DataFrame:
    """For every row that has common lines: ``row``, their numbers ``lost_lines`` and their ``lost_words``.

    Rows with the same ``_text`` are copies and count once, as documents that
    hold a line and as documents of the source.
    """
    lines = (profiles.select("row", "source", "_text", F.inline(F.arrays_zip(*_LINES)))
             .withColumn("line", F.xxhash64("source", "line_key")))
    sizes = profiles.groupBy("source").agg(F.count_distinct("_text").alias("total"))
    common = (lines.groupBy("source", "line", "_text").agg(F.lit(1).alias("one"))
              .groupBy("source", "line").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= documents)
              .join(sizes, "source").where(F.col("n") > share * F.col("total")).select("line"))
    return (join_dimension(lines, common, "line").groupBy("row")
            .agg(F.sum("line_words").alias("lost_words"), F.collect_list("line_at").alias("lost_lines")))


def judge(docs: DataFrame, work_dir: str, min_left: float = MIN_LEFT) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` needs the columns ``source`` and ``text``. The result has a row
    for each row of ``docs``, with all columns but ``text`` and those of the
    same names as: the counts of :func:`text_profiles`; ``lost_words`` and
    ``lost_lines``, the words and numbers of its common lines;
    ``base_failed``, too short or too repetitive by itself; ``kept``. A NULL
    or empty text fails. A NULL source is a source like any other. ``source``
    and any columns ``row`` and ``_text`` are not returned.
    ``work_dir`` is a new folder for the text profiles.
    """
    others = [c for c in docs.columns if c not in ("source", "text", "row", "_text")]
    hashed = F.xxhash64("source").alias("source"), F.xxhash64("text").alias("_text")
    text_profiles(docs.select(*others, *hashed, "text")).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(work_dir)
    profiles = docs.sparkSession.read.parquet(work_dir)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("lost_words")
    return (profiles.drop(*_LINES, "source", "_text").join(common_lines(profiles), "row", "left").drop("row")
            .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words"))))


def clean(docs: DataFrame, work_dir: str) -> DataFrame:
    """The documents that :func:`judge` keeps, without their common lines.

    All columns are kept; ``n_chars``, if there is one, follows the text.
    """
    # Equal texts of one source get the same verdict, so a key of both finds it, whatever the ids hold.
    key = F.xxhash64("source", "text").alias("text_key")
    verdicts = (judge(docs.select("source", "text", key), work_dir).where("kept")
                .groupBy("text_key").agg(F.first("lost_lines").alias("lost_lines")))
    text = F.col("row.text")

    def rest(lines: F.Column) -> F.Column:
        places = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines) - F.lit(1).cast("long")), "lost_lines")
        return F.array_join(F.transform(places, lambda at: F.get(lines, at.cast("int"))), "\n")

    # The outer array splits the text once, not once for every line.
    shorter = F.transform(F.array(F.split(text, "\n")), rest)[0]
    text = F.when(F.col("lost_lines").isNull(), text).otherwise(shorter)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    # All columns travel as one, so that none can be mistaken for another.
    return (docs.select(F.struct(*docs.columns).alias("row"), key).join(verdicts, "text_key")
            .select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns)))
