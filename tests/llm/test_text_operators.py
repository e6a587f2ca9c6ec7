"""Text operators against plain versions of what they promise, on small made-up texts."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import ODD, SCHEMA, corpus, words
from tillflow.llm.components import components, stars
from tillflow.llm.encoding import decode, encode
from tillflow.llm.linking import _shared, link_documents
from tillflow.llm.minhash import group_near_copies
from tillflow.llm.mixing import mix_sources, timetable, whole_parts
from tillflow.llm.passages import remove_repeats
from tillflow.llm.quality import clean, judge
from tillflow.llm.sharding import shuffle_to_shards
from tillflow.llm.similar import similar_documents
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.vocabulary import load_vocabulary


@pytest.fixture()
def work(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus() + ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def in_windows(found: list[str], size: int, starts) -> set[int]:
    return {i for s in starts for i in range(s, s + size)}


def test_quality_counts(docs, work):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in judge(docs, work()).collect():
        text = texts[row["doc_id"]] or ""
        found = words(text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if words(x)]
        repeated = in_windows(found, 5, [i for i, w in enumerate(windows) if often[w] > 1])
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(found) < 10 or 5 * len(repeated) > len(found))


def test_common_lines_are_removed_and_depleted_documents_rejected(spark, work):
    def line(n: int, size: int) -> str:
        return " ".join(chr(97 + n) + chr(97 + k) for k in range(size))

    menu = "Home and news and weather and sport and contact"
    rows = [(i, f"{menu}\n{line(i, 26)}", "a", None) for i in range(20)]
    rows.append((50, f"{menu}\nonly {menu[:4]} here\n{menu}", "a", None))
    # Copies of one text count once, so its lines are not common.
    copied = "\n".join(line(20 + n, 12) for n in range(3))
    rows += [(100 + i, copied, "a", None) for i in range(30)]
    kept = {r["doc_id"]: r["text"] for r in clean(spark.createDataFrame(rows, SCHEMA), work()).collect()}
    assert set(kept) == {r[0] for r in rows} - {50}
    assert kept[3] == rows[3][1].split("\n")[1]
    assert kept[100] == copied


def test_documents_that_share_many_lines_count_one_by_one(spark, work):
    menu = "\n".join(f"menu entry {chr(97 + k) * 3}" for k in range(12))
    rows = [(i, f"{menu}\nown {chr(97 + i) * 4} line", "a", None) for i in range(20)]
    assert {r["lost_words"] for r in judge(spark.createDataFrame(rows, SCHEMA), work()).collect()} == {36}
    assert clean(spark.createDataFrame(rows, SCHEMA), work()).count() == 0


def test_copies_do_not_change_which_lines_are_common(spark, work):
    menu = "Home and news and weather and sport and contact"
    rows = [(i, f"{menu}\nown {chr(97 + i) * 4} line", "a", None) for i in range(20)]
    rows += [(100 + i, "a text with many copies", "a", None) for i in range(3000)]
    lost = {r["doc_id"]: r["lost_words"] for r in judge(spark.createDataFrame(rows, SCHEMA), work()).collect()}
    assert all(lost[i] == (9 if i < 100 else 0) for i in lost)


def test_lines_without_letters_are_common_only_when_equal(spark, work):
    numbers = [" ".join(str(100 * i + k) for k in range(12)) for i in range(20)]
    rows = [(i, f"{line}\n--- 1 ---", "a", None) for i, line in enumerate(numbers)]
    kept = {r["doc_id"]: r["text"] for r in clean(spark.createDataFrame(rows, SCHEMA), work()).collect()}
    assert kept == dict(enumerate(numbers))


@pytest.mark.parametrize("join,grams,percent", [(similar_documents, 3, 90), (similar_documents, 5, 80),
                                                (similar_documents, 1, 60), (group_near_copies, 2, 80)])
def test_similar_documents(docs, work, join, grams, percent):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(r["text"])]
        size = min(grams, len(found))
        sets[r["doc_id"]] = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set()
    component = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["size"], r["component"])
           for r in join(docs, work(), grams, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(set(component.values())) < len(sets)


@pytest.mark.parametrize("join", [similar_documents, group_near_copies])
def test_pairs_at_the_threshold_are_found(spark, work, join):
    # Both have the same k words and one each or two more words, so that they are just similar.
    rng, rows = random.Random(4), []
    for pair in range(1500):
        size = rng.choice([4, 8, 12, 16, 20, 28, 40, 48, 80, 200])
        shared = [f"p{pair}w{k}" for k in range(size)]
        for doc in range(2):
            rest = size // 4 if doc else 0
            found = shared + [f"p{pair}d{k}" for k in range(rest)]
            rows.append((2 * pair + doc, " ".join(rng.sample(found, len(found))), "a", None))
    found = {r["doc_id"]: r["component"] for r in join(spark.createDataFrame(rows, SCHEMA), work(), 1, 80).collect()}
    assert found == {i: i // 2 * 2 for i in range(3000)}


def test_components_of_long_chains_and_stars(spark, work):
    chain = [(i, i + 1) for i in range(0, 200)]
    hubs = [(1000 + i % 3, 1003 + i) for i in range(90)] + [(1000, 1001), (1002, 1001), (7000, 7000)]
    links = spark.createDataFrame(chain[::-1] + hubs + hubs, "a long, b long")
    found = {r["id"]: r["component"] for r in components(links, work()).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1093)}


def test_large_tiles_are_compared_block_by_block(spark, work, monkeypatch):
    # Neighbours in this chain are similar, its ends are not.
    rows = [(i, " ".join(f"w{k}" for k in range(i, i + 40)), "a", None) for i in range(30)]
    monkeypatch.setattr("tillflow.llm.linking.TILE_GRAMS", 300)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), work(), 1, 90).collect()
    assert {r["component"] for r in found} == {0}


def test_only_documents_that_may_be_similar_are_compared(spark, work, monkeypatch):
    monkeypatch.setattr("tillflow.llm.linking.LOOSE_TILE", 10)
    monkeypatch.setattr("tillflow.llm.linking.KEY_SETS", 7)
    texts = [" ".join(f"t{i}w{k}" for k in range(30)) for i in range(40)]
    rows = [(i, text, "a", None) for i, text in enumerate(texts + [f"{text} more" for text in texts[:5]])]

    def one_key(members, first):
        return np.full(len(first) - 1, 3, np.uint64), np.arange(len(first) - 1)

    folder = work()
    found = link_documents(spark.createDataFrame(rows, SCHEMA), folder, 1, 90, one_key)
    assert {r["doc_id"]: r["component"] for r in found.collect()} == {i: i % 40 for i in range(45)}
    assert {r["doc_id"] for r in spark.read.parquet(f"{folder}/members").collect()} == {*range(5), *range(40, 45)}


def test_keys_that_the_same_documents_share_are_compared_once():
    docs, keys = np.array([1, 2, 1, 2, 2, 3, 4]), np.array([7, 7, 8, 8, 9, 9, 10])
    found = _shared(pa.table({"docs": [docs[:3].tobytes(), docs[3:].tobytes()],
                              "keys": [keys[:3].tobytes(), keys[3:].tobytes()]}))
    assert found.to_pydict() == {"doc_id": [1, 2, 2, 3], "key": [7, 7, 9, 9], "sets": [2, 2, 2, 2]}


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 2000])
def test_repeated_passages(docs, work, monkeypatch, bucket_bytes):
    monkeypatch.setattr("tillflow.llm.passages.BUCKET_BYTES", bucket_bytes)
    seen, want = set(), {}
    for r in sorted(docs.where("doc_id is not null").collect()):
        found = words(r["text"])
        starts = []
        for i in range(len(found) - 19):
            run = tuple(found[i:i + 20])
            starts += [i] if run in seen else []
            seen.add(run)
        gone = in_windows(found, 20, starts)
        want[r["doc_id"]] = (len(found), len(gone), [w for i, w in enumerate(found) if i not in gone])
    cut = remove_repeats(docs, work())
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    rows = cut.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], words(r["text"]))
            for r in rows if r["doc_id"] is not None} == want
    assert [r["text"] for r in rows if r["doc_id"] is None] == ["a row without an id"]
    assert sum(n for _, n, _ in want.values()) > 500


def test_timetable_stays_within_a_block_of_every_share():
    parts = whole_parts({0: 5.0, 1: 2.5, 2: 0.3, 3: 0.01}, 97)
    slots = timetable(parts)
    assert sorted(s for x in slots.values() for s in x) == list(range(97))
    for source, own in slots.items():
        for slot in range(98):
            assert abs(sum(s < slot for s in own) - slot * parts[source] / 97) < 1


def test_mix_keeps_every_row_and_the_shares(spark, docs):
    assert mix_sources(docs).count() == docs.count()
    even = spark.createDataFrame([(i, "a" if i % 4 else "b", 10) for i in range(4000)],
                                 "doc_id long, source string, size int")
    mixed = mix_sources(even, {"a": 1, "b": 1}, size="size", block_bytes=100)
    # Up to the end of the smaller source, half of every stretch is from either one.
    part = {r["source"]: r["count"] for r in mixed.where("slot < 100").groupBy("source").count().collect()}
    assert part == {"a": 500, "b": 500}


def test_every_source_of_many_has_its_own_share(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.mixing.NAMED_SOURCES", 3)
    rows = [(100 * s + i, f"s{s}", 10) for s in range(12) for i in range(100)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size int"), size="size", block_bytes=10)
    found = mixed.select("source", "slot").collect()
    assert len({r["slot"] for r in found}) == len(found) == 1200
    for stop in range(0, 1201, 60):
        before = Counter(r["source"] for r in found if r["slot"] < stop)
        assert all(abs(before[f"s{s}"] - stop / 12) < 2 for s in range(12))


def test_blocks_grow_so_that_their_number_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.mixing.MOST_BLOCKS", 20)
    rows = [(i, "a" if i % 4 else "b", 10) for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size int"), {"a": 3, "b": 1},
                        size="size", block_bytes=100)
    counts = {(r["slot"], r["source"]): r["count"] for r in mixed.groupBy("slot", "source").count().collect()}
    assert len(counts) == 20 and set(counts.values()) == {200}
    assert all(abs(sum(s == "b" for t, s in counts if t < stop) - stop / 4) < 1 for stop in range(21))


def test_shares_do_not_drift_from_the_weights():
    slots = timetable(whole_parts({0: 0.9, 1: 0.1}), {0: 90_000, 1: 10_000})
    assert max(slots[0]) < 100_000 and max(slots[1]) < 100_000


def test_shards_hold_all_rows_in_gapless_slots(docs, work):
    path = work()
    found = shuffle_to_shards(docs, path, 7, bucket_bytes=3000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r[0], r[1]) for r in docs.collect())
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert [r["doc_id"] for r in found] != sorted(r["doc_id"] or 0 for r in found)


def plain_tokens(text: str, pieces: dict, unknown: float) -> int:
    text = f" {text}" if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        top = (float("-inf"), 0)
        for size in range(1, min(end, 48) + 1):
            piece = text[end - size:end].encode()
            score, count = pieces.get(piece), 1
            if score is None and size == 1:
                score, count = unknown, len(piece)
            if score is not None and best[end - size][0] + score >= top[0]:
                top = best[end - size][0] + score, best[end - size][1] + count
        best.append(top)
    return best[-1][1]


def test_tokens_are_counted_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(path)
    pieces = dict(zip(vocabulary.pieces, vocabulary.scores))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    assert counts == {i: plain_tokens(t, pieces, vocabulary.unknown_score) for i, t in texts.items()}
    back = decode(encode(docs, path), path).select("doc_id", "decoded", F.size("tokens").alias("n")).collect()
    assert {r["doc_id"]: r["decoded"] for r in back} == texts
    assert {r["doc_id"]: r["n"] for r in back} == counts
    both = encode(docs, path, decoded="extra").select("doc_id", "extra").collect()
    assert {r["doc_id"]: r["extra"] for r in both} == texts


def test_texts_without_spaces_are_cut_only_where_no_piece_goes_on(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(path)
    pieces = dict(zip(vocabulary.pieces, vocabulary.scores))
    rng = random.Random(6)
    texts = ["".join(rng.choices("日本語中国的是人, a1/é", k=3000)), "".join(rng.choices("theanrqxz_", k=2000)),
             "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(300_000))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    assert [counts[0], counts[1]] == [plain_tokens(t, pieces, vocabulary.unknown_score) for t in texts[:2]]
    found = encode(docs, path, decoded="decoded").select("doc_id", "decoded", F.size("tokens").alias("n")).collect()
    assert {r["doc_id"]: (r["decoded"], r["n"]) for r in found} == {i: (t, counts[i]) for i, t in enumerate(texts)}


def test_columns_with_any_names_are_kept(docs, work):
    names = ["name", "pool", "row", "lost_lines", "text_key", "places", "_size", "line"]
    more = docs.select("*", *(F.lit(n).alias(n) for n in names))
    results = {"mixed": mix_sources(more), "clean": clean(more, work()), "cut": remove_repeats(more, work())}
    for result in results.values():
        assert result.columns[:len(more.columns)] == more.columns
        assert {tuple(r) for r in result.select(names).distinct().collect()} == {tuple(names)}


def test_empty_tables(nothing, work):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (judge(nothing, work()), clean(nothing, work()), similar_documents(nothing, work()),
                   group_near_copies(nothing, work()),
                   remove_repeats(nothing, work()), mix_sources(nothing), shuffle_to_shards(nothing, work(), 3),
                   count_tokens(nothing, path), encode(nothing, path)):
        assert result.count() == 0


def test_stars_join_what_the_links_join():
    rng = np.random.default_rng(2)
    for n, links in ((1, 0), (10, 4), (300, 150), (300, 900)):
        a, b = rng.integers(0, n, (2, links)) * 7
        smallest = {int(i): int(i) for i in (*a, *b)}
        for _ in range(len(smallest)):
            for x, y in zip(a.tolist(), b.tolist()):
                smallest[x] = smallest[y] = min(smallest[x], smallest[y])
        heads, members = stars(a, b)
        assert dict(zip(members.tolist(), heads.tolist())) == {i: low for i, low in smallest.items() if i != low}
        assert len(set(members.tolist())) == len(members)
    chain = np.arange(5000)
    assert not stars(chain[:-1], chain[1:])[0].any()
