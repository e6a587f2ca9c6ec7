"""Removing passages that repeat, word for word, across or within documents.

A passage repeats when ``WINDOW`` words in a row occur again. Every such run
holds a whole block of ``BLOCK`` words that begins at a multiple of ``BLOCK``
in the document where the run was first. So the search goes in two steps:

1. Index the blocks of all documents and probe them with the ``BLOCK`` words
   from every word on. A hit is a place where a repeat can be.
2. Extend the hits: all runs of ``WINDOW`` words around them are compared over
   all documents. Each run that also begins earlier is a repeat, and runs that
   overlap add up to the longest repeated passage.

In both steps, hashes are dealt to buckets, packed into one row per bucket and
chunk of texts. What a chunk can settle by itself leaves one entry per
hash, so a passage in a large share of all documents reaches its bucket as one
entry per chunk, not one per document. Settled places are dealt by document
instead, which spreads those of a common passage over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.llm import words as W
from tillflow.llm.packing import pack, unpack

WINDOW = 20
BLOCK = 10
CHUNK_BYTES = 4 << 20
# Text whose hashes share a bucket; a bucket is held by one task.
BUCKET_BYTES = 12 << 20

_PACKED = "bucket int, size int, places binary, keys binary, settled boolean"
_PARTS = "part int, size int, places binary"
_PLACES = "doc_id long, places array<int>"


def _groups(key: np.ndarray, doc: np.ndarray, place: np.ndarray,
            blocks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order entries by key; which are first of their key, and which share it with others.

    The first entry is one of an indexed block, if there is any (``blocks``),
    or else the one that comes first in the corpus.
    """
    order = np.lexsort((place % BLOCK != 0, key) if blocks else (place, doc, key))
    changes = np.flatnonzero(np.diff(key[order])) + 1
    first = np.zeros(len(key), bool)
    first[:1] = first[changes] = True
    sizes = np.diff(np.concatenate([[0], changes, [len(key)]])) if len(key) else np.zeros(0, int)
    return order, first, np.repeat(sizes > 1, sizes)


def _scatter(key: np.ndarray, doc: np.ndarray, place: np.ndarray, buckets: int, blocks: bool) -> pa.RecordBatch:
    """Pack the entries of one chunk: settled places, and one entry per key for each bucket."""
    order, first, shared = _groups(key, doc, place, blocks)
    settled = np.sort(order[shared if blocks else ~first])
    sent = np.sort(order[first])
    by_hash = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    rows = []
    for entries, done, bucket in ((settled, True, doc % buckets), (sent, False, by_hash)):
        entries = entries[np.argsort(bucket[entries], kind="stable")]
        ends = np.searchsorted(bucket[entries], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(ends)):
            part = entries[ends[b]:ends[b + 1]]
            # Bucket and half of the hash tell blocks apart well enough: a false hit is only looked at in vain.
            keys = None if done else key[part].astype(np.uint32 if blocks else np.uint64).tobytes()
            rows.append((int(b), len(part), pack(doc[part].astype(np.int64), place[part].astype(np.int32)), keys, done))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows) if rows else [[]] * 5, (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.bool_()))],
        ["bucket", "size", "places", "keys", "settled"])


def _gather(bucket: pa.Table, buckets: int, blocks: bool) -> pa.Table:
    """The places found in one bucket, packed for each part of the documents."""
    settled, entries, keys = [], [], []
    for size, places, key, done in zip(*(bucket[c].to_pylist() for c in ("size", "places", "keys", "settled"))):
        (settled if done else entries).append(unpack(places, size, np.int64, np.int32))
        if not done:
            keys.append(np.frombuffer(key, np.uint32 if blocks else np.uint64))
    if entries:
        doc, place = (np.concatenate(x) for x in zip(*entries))
        order, first, shared = _groups(np.concatenate(keys), doc, place, blocks)
        if blocks:
            # A key counts when one of its entries is an indexed block, which then is the first.
            heads = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            found = order[shared & (place[order[heads]] % BLOCK == 0)]
        else:
            found = order[~first]
        settled.append((doc[found], place[found]))
    doc, place = (np.concatenate(x) for x in zip(*settled))
    part = doc % buckets
    order = np.lexsort((place, doc, part))
    ends = np.searchsorted(part[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    groups = [order[ends[p]:ends[p + 1]] for p in filled]
    return pa.table({"part": pa.array(filled, pa.int32()), "size": pa.array([len(g) for g in groups], pa.int32()),
                     "places": pa.array([pack(doc[g], place[g]) for g in groups], pa.binary())})


def _by_document(part: pa.Table) -> pa.Table:
    """All places found in the documents of one part."""
    doc, place = (np.concatenate(x) for x in zip(*(
        unpack(places, size, np.int64, np.int32) for places, size in zip(
            part["places"].to_pylist(), part["size"].to_pylist()))))
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    starts = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
    return pa.table({"doc_id": doc[starts], "places": pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(doc)), pa.int32()), pa.array(place, pa.int32()))})


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, W.Chunk, W.Spans]]:
    for chunk in W.chunks(batch["text"], CHUNK_BYTES):
        yield batch.slice(chunk.start, len(chunk)), chunk, W.words(chunk)


def _probe(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, chunk, words in _chunks(batch):
            starts = W.whole_windows(words, BLOCK)
            text = words.text_of[starts]
            long = words.counts[text] >= WINDOW
            starts, text = starts[long], text[long]
            key = W.windows(W.hashes(chunk, words), BLOCK)[starts]
            yield _scatter(key, part["doc_id"].to_numpy()[text], starts - words.first[text], buckets, True)


def _extend(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, chunk, words in _chunks(batch):
            hits = part["places"]
            hit = hits.flatten().to_numpy() + np.repeat(words.first[:-1], hits.value_lengths().to_numpy())
            # Runs that hold the block of a hit begin up to WINDOW - BLOCK words before it.
            near = W.covered(int(words.first[-1]) + WINDOW, hit + BLOCK, WINDOW - BLOCK + 1)[WINDOW:]
            starts = W.whole_windows(words, WINDOW)
            starts = starts[near[starts]]
            text = words.text_of[starts]
            key = W.windows(W.hashes(chunk, words), WINDOW)[starts]
            yield _scatter(key, part["doc_id"].to_numpy()[text], starts - words.first[text], buckets, False)


def _find(texts: DataFrame, scatter, buckets: int, blocks: bool, path: str) -> DataFrame:
    # Places by document, written so that later steps read them instead of searching again.
    (texts.mapInArrow(partial(scatter, buckets=buckets), _PACKED)
     .groupBy("bucket").applyInArrow(lambda bucket: _gather(bucket, buckets, blocks), _PARTS)
     .groupBy("part").applyInArrow(_by_document, _PLACES).write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def repeated_runs(docs: DataFrame, work_dir: str) -> DataFrame:
    """Where runs of ``WINDOW`` words begin that also begin earlier: ``doc_id`` and ``places``.

    Earlier is in a document with a smaller ``doc_id``, or before in the same
    document. Places count words from 0 on.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    hits = _find(texts, _probe, buckets, True, f"{work_dir}/hits")
    return _find(texts.join(hits, "doc_id"), _extend, buckets, False, f"{work_dir}/repeats")


def _cut(batches: Iterator[pa.RecordBatch], names: list[str], places: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, chunk, words in _chunks(batch):
            runs = part[places].fill_null([])
            begins = runs.flatten().to_numpy() + np.repeat(words.first[:-1], runs.value_lengths().to_numpy())
            removed = W.covered(int(words.first[-1]) + WINDOW, begins, WINDOW)[:int(words.first[-1])]
            # A removed word goes with the space after it.
            ends = np.append(words.starts[1:], len(chunk.data))
            last = words.first[1:][words.counts > 0] - 1
            ends[last] = chunk.offsets[1:][words.counts > 0]
            change = np.zeros(len(chunk.data) + 1, np.int32)
            np.add.at(change, words.starts[removed], 1)
            np.add.at(change, ends[removed], -1)
            kept = np.cumsum(change[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[chunk.offsets]
            text = pa.Array.from_buffers(pa.large_binary(), len(chunk), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[kept])])
            found = {"text": text.cast(pa.large_string()).cast(pa.string()), "n_words": pa.array(words.counts, pa.int64()),
                     "n_removed": pa.array(W.per_text(removed, words), pa.int64())}
            yield pa.RecordBatch.from_arrays([found[c] if c in found else part[c] for c in names], names)


def remove_repeats(docs: DataFrame, work_dir: str) -> DataFrame:
    """Take out of every text the words of runs that also begin earlier.

    ``docs`` needs ``doc_id``, which tells its rows apart, and ``text``. All
    rows and columns are kept; ``n_words``, the words there were, and
    ``n_removed`` are added or replaced. What is repeated is judged on the
    texts as they come in, so the first copy always stays whole. Texts of
    fewer than ``WINDOW`` words and rows without an id stay as they are. A NULL
    text becomes an empty one. ``work_dir`` is a new folder for what the steps find.
    """
    kept = docs.drop("n_words", "n_removed")
    places = "places"
    while places in kept.columns:
        places += "_"
    schema = StructType([*kept.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    runs = repeated_runs(docs, work_dir).withColumnRenamed("places", places)
    return kept.join(runs, "doc_id", "left").mapInArrow(partial(_cut, names=schema.names, places=places), schema)
