"""Spelling variants against a comparison of all pairs of words. Words are made up."""

from __future__ import annotations

import random
import re
import uuid
from collections import Counter

import pytest

from tests.llm.samples import ODD, SCHEMA
from tillflow.llm import spelling


@pytest.fixture()
def work(tmp_path):
    return lambda: str(tmp_path / uuid.uuid4().hex)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower))
                     if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts() -> list[str]:
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdéÀß", k=rng.randint(6, 10))) for _ in range(60)]
    texts = []
    for stem in stems:
        variants = [stem, stem[1:], stem + "z", stem[:3] + "ÿ" + stem[4:], stem[:4] + stem[3:], stem.upper(), stem[1:] + "q"]
        for variant, times in zip(variants, (300, 25, 2, 3, 1, 4, 2)):
            texts.append(" ".join([variant] * times))
    return texts + ["aaaaaaaa " * 300, "aaaaaaa-" * 30, "aaaaaaaaa " * 3, "ab" * 4000 + " " + "ab" * 4000 + "a"]


@pytest.mark.parametrize("slices", [1, 3])
def test_variants_are_those_of_all_pairs(spark, work, monkeypatch, slices):
    if slices > 1:
        monkeypatch.setattr(spelling, "FILTER_BYTES", 200)
    rows = [(i, t, None, None) for i, t in enumerate(made_up_texts())] + ODD
    found = spelling.group_variants(spark.createDataFrame(rows, SCHEMA).repartition(3), work()).collect()
    want = expected([r[1] for r in rows])
    assert {r["word"]: tuple(r)[1:] for r in found} == want
    assert len(found) == len(want) and any(root not in (w, form) for w, (form, root, *_) in want.items())


def test_no_words(spark, work):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA), work()).count() == 0
    assert spelling.group_variants(spark.createDataFrame(ODD[:3], SCHEMA), work()).count() == 0
