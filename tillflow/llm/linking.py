"""Finding the similar documents among those that share a key.

A method that looks for similar texts gives every text some keys, chosen so
that similar texts have one in common. What follows is the same for all
methods:

- Of texts with equal sets of word n-grams, only the first takes part.
- Documents that share a key, over any number of steps, form a tile.
- In a large corpus, keys that unrelated texts happen to share join ever more of
  them to one tile. Of a tile with many documents, only those stay together that
  share a key and whose bitmaps allow them to be similar.
- A tile with too many n-grams for one task is cut into blocks.
- Each set has a bitmap with a bit for each hashed member.
  The bits in which two bitmaps differ are no more than the members in which
  the sets differ, so a bit count gives an upper bound of the overlap. Only
  pairs that pass it are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import words as W
from tillflow.llm.components import components, stars
from tillflow.llm.packing import pack, unpack
from tillflow.operators.joins import join_dimension

BUCKET_KEYS = 1_000_000
BITMAP_WORDS = 16
TILE_GRAMS = 1_000_000
# Documents from which on a tile is split by bitmaps before texts are compared.
LOOSE_TILE = 1_000
# Sets of one key that a group holds, and entries of keys that a task does, at most about twice as many.
KEY_SETS = 4_096
TASK_ENTRIES = 50_000
CHUNK_BYTES = 2 << 20

# The keys of sets: from their sorted members, and where each set begins in them, to keys and the set each is of.
Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_SETS = "doc_id long, size long, print_a long, print_b long, keys array<long>, map binary"


def gram_sets(chunk: W.Chunk, grams: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, sorted, and where each text begins in them.

    A text with fewer words than ``grams`` has all of them as its one n-gram.
    """
    words = W.words(chunk)
    hashes = W.hashes(chunk, words, lower=True)
    starts = W.whole_windows(words, grams)
    text, found = words.text_of[starts], W.windows(hashes, grams)[starts]
    for size in range(1, grams):
        short = np.flatnonzero(words.counts == size)
        text = np.append(text, short)
        found = np.append(found, W.scramble(W.windows(hashes, size)[words.first[short]] + np.uint64(size))
                          if len(short) else np.zeros(0, np.uint64))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(chunk) + 1))


def bitmaps(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A bitmap for each set, with a bit for each hashed member."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bit = W.scramble(members) % np.uint64(64 * BITMAP_WORDS)
    maps = np.zeros((len(first) - 1, BITMAP_WORDS), np.uint64)
    np.bitwise_or.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return maps


def _may_be_similar(size: int, bitmap: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    # Which sets can overlap enough with one: members differ in at least as many places as bits do.
    both = size + sizes
    most = (both - np.bitwise_count(bitmap ^ maps).sum(1, dtype=np.int64)) // 2
    return (100 + percent) * most >= percent * both


def _describe(batches: Iterator[pa.RecordBatch], grams: int, keys_of: Keys) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in W.chunks(batch["text"], CHUNK_BYTES):
            members, first = gram_sets(chunk, grams)
            sums = (np.concatenate([[np.uint64(0)], np.cumsum(W.scramble(members + np.uint64(salt)))])[first]
                    for salt in (2, 3))
            keys, owners = keys_of(members, first)
            keys = keys[np.argsort(owners, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(chunk)))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.start, len(chunk)), pa.array(np.diff(first), pa.int64()),
                 *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
                 pa.array([m.tobytes() for m in bitmaps(members, first)], pa.binary())],
                ["doc_id", "size", "print_a", "print_b", "keys", "map"])


def _stars(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Entries in order of key and document, which are first of their key, and the document that is.
    order = np.lexsort((doc, key))
    first = np.ones(len(key), bool)
    first[1:] = key[order][1:] != key[order][:-1]
    return order, first, doc[order][np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]


def _scatter(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    # Links within a batch, and the first document of every key for the bucket of the key.
    for batch in batches:
        key = batch["keys"].flatten().to_numpy().view(np.uint64)
        doc = np.repeat(batch["doc_id"].to_numpy(), batch["keys"].value_lengths().to_numpy())
        order, first, head = _stars(key, doc)
        a, b = stars(head[~first], doc[order][~first])
        rows = [(int(batch["doc_id"][0].as_py() % buckets), len(a), pack(a, b), None)] if len(a) else []
        sent = order[first]
        bucket = (key[sent] >> np.uint64(32)) % np.uint64(buckets)
        sent = sent[np.argsort(bucket, kind="stable")]
        ends = np.searchsorted(np.sort(bucket), np.arange(buckets + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(ends)):
            part = np.sort(sent[ends[b]:ends[b + 1]])
            rows.append((int(b), len(part), pack(doc[part]), key[part].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["bucket", "size", "docs", "keys"])


def _gather(bucket: pa.Table, buckets: int) -> pa.Table:
    # The links of one bucket, packed for each part of the documents: most come from many buckets.
    links, keys, docs = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size, packed, key in zip(*(bucket[c].to_pylist() for c in ("size", "docs", "keys"))):
        if key is None:
            links.append(unpack(packed, size, np.int64, np.int64))
        else:
            docs += unpack(packed, size, np.int64)
            keys.append(np.frombuffer(key, np.uint64))
    doc = np.concatenate(docs)
    order, first, head = _stars(np.concatenate(keys), doc)
    links.append((head[~first], doc[order][~first]))
    a, b = stars(*(np.concatenate(x) for x in zip(*links)))
    part = a % buckets
    groups = [(p, np.flatnonzero(part == p)) for p in np.unique(part)]
    return pa.table({"part": pa.array([p for p, _ in groups], pa.int32()),
                     "size": pa.array([len(g) for _, g in groups], pa.int32()),
                     "links": pa.array([pack(a[g], b[g]) for _, g in groups], pa.binary())})


def _join(part: pa.Table) -> pa.Table:
    # What is left of the links of one part of the documents, from all buckets.
    links = [unpack(packed, size, np.int64, np.int64) for packed, size in zip(
        part["links"].to_pylist(), part["size"].to_pylist())]
    a, b = stars(*(np.concatenate(x) for x in zip(*links)))
    return pa.table({"a": a, "b": b})


def possible_links(doc: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> list[np.ndarray]:
    """Links that join the sets whose bitmaps allow them to be similar, over any number of steps.

    Sets come in order of their sizes. A set that was reached is not compared
    again with others that were.
    """
    links, left = [], np.arange(len(doc))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            low, high = np.searchsorted(sizes[left], [-(-sizes[i] * percent // 100), sizes[i] * 100 // percent + 1])
            near = left[low:high]
            similar = _may_be_similar(sizes[i], maps[i], sizes[near], maps[near], percent)
            if similar.any():
                found = near[similar]
                links.append(np.stack([np.full(len(found), doc[i]), doc[found]]))
                reached.extend(found)
                left = np.concatenate([left[:low], near[~similar], left[high:]])
    return links


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    # All keys of the documents, packed for the bucket of each key.
    for batch in batches:
        key = batch["keys"].flatten().to_numpy().view(np.uint64)
        doc = np.repeat(batch["doc_id"].to_numpy(), batch["keys"].value_lengths().to_numpy())
        bucket = (key >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        parts = [(int(b), order[ends[b]:ends[b + 1]]) for b in np.flatnonzero(np.diff(ends))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in parts], pa.int32()), pa.array([doc[p].tobytes() for _, p in parts], pa.binary()),
             pa.array([key[p].tobytes() for _, p in parts], pa.binary())], ["bucket", "docs", "keys"])


def _shared(bucket: pa.Table) -> pa.Table:
    # The documents of each key that several have. Of keys that the same documents have, one is enough.
    doc, key = (np.frombuffer(b"".join(bucket[c].to_pylist()), np.int64) for c in ("docs", "keys"))
    order, first, _ = _stars(key, doc)
    doc, key, heads = doc[order], key[order], np.flatnonzero(first)
    sets = np.diff(heads, append=len(key))
    kept = np.zeros(len(heads), bool)
    kept[np.unique(np.add.reduceat(W.scramble(doc.view(np.uint64)), heads), return_index=True)[1]] = True
    rows = np.repeat(kept & (sets > 1), sets)
    return pa.table({"doc_id": doc[rows], "key": key[rows], "sets": np.repeat(sets, sets)[rows]})


def _split_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of ``tiles`` that share a key and may be similar."""
    inside = join_dimension(sets, tiles.select("doc_id"), "doc_id", "left_semi")
    count = inside.agg(F.sum(F.size("keys"))).first()[0] or 0
    buckets = max(1, -(-count // BUCKET_KEYS))
    entries = (inside.select("doc_id", "keys").mapInArrow(partial(_deal, buckets=buckets), "bucket int, docs binary, keys binary")
               .groupBy("bucket").applyInArrow(_shared, "doc_id long, key long, sets long")
               .withColumn("parts", F.ceil(F.col("sets") / KEY_SETS).cast("int")))
    # The sets of a common key are dealt to parts, and any two parts meet in a group.
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    meets = F.transform(others, lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    groups = (entries.select(
        "doc_id", "key", F.explode(F.when(F.col("parts") > 1, meets).otherwise(F.array(F.lit(0)))).alias("meet")))
    tasks = max(1, -(-groups.count() // TASK_ENTRIES))

    def run(task: pa.Table) -> pa.Table:
        doc, sizes, key, meet = (task[c].to_numpy() for c in ("doc_id", "size", "key", "meet"))
        maps = np.frombuffer(b"".join(task["map"].to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)
        order = np.lexsort((sizes, meet, key))
        heads = np.flatnonzero((np.diff(key[order]) != 0) | (np.diff(meet[order]) != 0)) + 1
        links = [np.zeros((2, 0), np.int64)]
        for group in np.split(order, heads):
            links += possible_links(doc[group], sizes[group], maps[group], percent)
        a, b = stars(*np.concatenate(links, axis=1))
        return pa.table({"a": a, "b": b})

    return (groups.join(inside.select("doc_id", "size", "map"), "doc_id")
            .withColumn("task", F.pmod(F.xxhash64("key", "meet"), F.lit(tasks)))
            .groupBy("task").applyInArrow(run, "a long, b long"))


def compare(doc: np.ndarray, members: np.ndarray, first: np.ndarray, percent: int,
            joined: np.ndarray | None = None) -> np.ndarray:
    """Links between similar sets of a tile, as many as join all that belong together.

    Sets with an equal number in ``joined`` belong together already.
    """
    sizes = np.diff(first)
    by_size = np.argsort(sizes, kind="stable")
    doc, sizes = doc[by_size], sizes[by_size]
    members = np.unique(members, return_inverse=True)[1][
        np.arange(len(members)) + np.repeat(first[by_size] - (np.cumsum(sizes) - sizes), sizes)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    maps = bitmaps(members.astype(np.uint64), first)

    group = np.arange(len(doc)) if joined is None else np.unique(joined, return_inverse=True)[1][by_size]
    links = []
    has = np.zeros(int(members.max(initial=-1)) + 1, bool)
    for i in range(len(doc)):
        # Sets from here on that are not too large, and not joined to this one yet.
        stop = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        other = np.arange(i + 1, stop)
        other = other[group[other] != group[i]]
        other = other[_may_be_similar(sizes[i], maps[i], sizes[other], maps[other], percent)]
        if not len(other):
            continue
        has[members[first[i]:first[i + 1]]] = True
        starts = np.cumsum(sizes[other]) - sizes[other]
        shared = np.add.reduceat(has[members[np.arange(int(sizes[other].sum())) + np.repeat(
            first[other] - starts, sizes[other])]].astype(np.int64), starts)
        has[members[first[i]:first[i + 1]]] = False
        for j in other[(100 + percent) * shared >= percent * (sizes[i] + sizes[other])]:
            if group[j] != group[i]:
                links.append((doc[i], doc[j]))
                group[group == group[j]] = group[i]
    return np.array(links, np.int64).reshape(-1, 2)


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    def run(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(m, np.uint64) for m in tile["members"].to_pylist()]
        links = compare(tile["doc_id"].to_numpy(), np.concatenate(sets),
                        np.concatenate([[0], np.cumsum([len(s) for s in sets])]), percent,
                        tile["joined"].to_numpy())
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return tiles.groupBy("tile", "i", "j").applyInArrow(run, "a long, b long")


def _blocks(tiles: DataFrame, by: list[str]) -> DataFrame:
    # How many blocks the sets of each tile need, by their n-grams.
    return tiles.groupBy(*by).agg(F.ceil(F.sum("size") / TILE_GRAMS).cast("int").alias("blocks"))


def link_documents(docs: DataFrame, work_dir: str, grams: int, percent: int, keys_of: Keys) -> DataFrame:
    """Group documents whose n-gram sets overlap in ``percent`` of their union or more.

    Only documents that share one of the keys from ``keys_of`` are compared,
    or are joined by others that do. ``docs`` needs ``doc_id``, which tells
    its rows apart, and ``text``; other columns are not read. Returns for each
    row ``doc_id``, ``size`` (of its set of distinct n-grams of words, with
    A-Z as a-z) and ``component``, the smallest ``doc_id`` that can be reached
    over similar documents. Documents without a word are similar to nothing,
    and rows without an id are left out. ``work_dir`` is a new folder for what
    the steps find.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(partial(_describe, grams=grams, keys_of=keys_of), _SETS), "sets")
    prints = ["size", "print_a", "print_b"]
    equal = stored(sets.where("size > 0").groupBy(prints).agg(F.min("doc_id").alias("doc_id")), "equal")

    # Documents that share a key, and the tiles they form.
    keyed = join_dimension(sets.select("doc_id", "keys"), equal.select("doc_id"), "doc_id", "left_semi")
    count = keyed.agg(F.sum(F.size("keys"))).first()[0] or 0
    buckets = max(1, -(-count // BUCKET_KEYS))
    near = (keyed.mapInArrow(
        partial(_scatter, buckets=buckets), "bucket int, size int, docs binary, keys binary")
        .groupBy("bucket").applyInArrow(lambda bucket: _gather(bucket, buckets), "part int, size int, links binary")
        .groupBy("part").applyInArrow(_join, "a long, b long"))
    tiles = stored(components(near, f"{work_dir}/near").toDF("doc_id", "tile")
                   .join(equal.select("doc_id", "size"), "doc_id"), "tiles")
    loose = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > LOOSE_TILE)
    if not loose.isEmpty():
        split = components(_split_tiles(tiles.join(loose, "tile"), sets, percent), f"{work_dir}/split")
        tiles = stored(tiles.join(loose, "tile", "left_anti").select("doc_id", "tile", "size").union(
            split.toDF("doc_id", "tile").join(equal.select("doc_id", "size"), "doc_id")), "split_tiles")
    tiles = tiles.join(_blocks(tiles, ["tile"]), "tile").select("doc_id", "tile", "blocks")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in W.chunks(batch["text"], CHUNK_BYTES):
                part = batch.slice(chunk.start, len(chunk))
                found, first = gram_sets(chunk, grams)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["tile"], part["blocks"], pa.array(np.diff(first), pa.int64()),
                     pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["doc_id", "tile", "blocks", "size", "members"])

    compared = stored(join_dimension(texts, tiles, "doc_id").select("doc_id", "tile", "blocks", "text").mapInArrow(
        members, "doc_id long, tile long, blocks int, size long, members binary"), "members").withColumn(
        "i", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))

    # Each block by itself, with the first document of its tile as a guest. Mostly that joins the tile.
    guest = F.when(F.col("doc_id") == F.col("tile"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("i"))
    links = stored(_tile_links(compared.withColumn("i", F.explode(guest)).withColumn("j", F.lit(0))
                               .withColumn("joined", F.col("doc_id")), percent), "links")
    found = components(links, f"{work_dir}/similar").toDF("doc_id", "joined")
    large = compared.where("blocks > 1")
    if not large.isEmpty():
        # What the guest did not join is compared with all blocks of the tile as well.
        large = stored(large.join(found, "doc_id", "left").withColumn("joined", F.coalesce("joined", "doc_id")), "large")
        apart = large.where("joined <> tile")
        parts = _blocks(apart, ["tile"]).withColumnRenamed("blocks", "parts")
        columns = ["doc_id", "tile", "members", "joined", "i", "j"]
        every = large.join(parts, "tile").withColumn("j", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rest = (apart.join(parts, "tile").withColumn("j", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
                .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        more = stored(_tile_links(every.select(columns).union(rest.select(columns)), percent), "more_links")
        found = components(links.union(more), f"{work_dir}/all").toDF("doc_id", "joined")

    joined = equal.join(found, "doc_id", "left").select(*prints, F.coalesce("joined", "doc_id").alias("component"))
    return sets.select("doc_id", *prints).join(joined, prints, "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
