"""Small made-up texts for the tests: random words with copies, near copies and shared passages."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, extra string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Documents of 1 to 200 words; every third is a copy, a near copy or holds a shared passage."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    rows = []
    for i in range(n):
        found = rng.choices(vocabulary, k=rng.randint(1, 200))
        if i % 9 == 3:
            found = words(rows[i - 3][1])
        elif i % 9 == 6:
            found = words(rows[i - 6][1])
            found[rng.randrange(len(found))] = "Changed"
        elif i % 9 == 8:
            found[3:3] = words(passage)
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "  \t"]) for w in found)
        rows.append((i, text, f"s{i % 3}", "x"))
    return rows


# Texts that are missing, empty, without words, repeated within, or without spaces.
ODD = [(1000, None, None, None), (1001, "", "s0", None), (1002, " \n\t ", "s0", "x"), (1003, "Ab Ab", "s1", "x"),
       (1004, "ab ab", None, "x"), (1005, "same words again " * 40, "s1", "x"), (1006, "日本語" * 3000, "s2", "😀"),
       (1007, "one\x0btwo\x0cthree four", "s2", "x"), (None, "a row without an id", "s0", "x")]
