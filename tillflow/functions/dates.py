"""Parsing of sale dates written in several spellings.

Till uploads spell the day of a sale in many ways. A spelling is accepted only
when the whole text fits one of the accepted patterns and names a real
calendar day. Patterns are tried in a fixed priority and the first one that
fits wins, so ``03/04/2024`` reads month-first (4 March) while ``03-04-2024``
reads day-first (3 April).

Every pattern is guarded by a regular expression for its exact shape before
Spark's parser runs. The guard makes the "whole text, zero-padded, no
trimming" rule explicit, and it spares the parser the failed attempts that
would otherwise dominate the cost of a column where most rows fit an early
pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted sale-date spellings, in priority order.
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "yyyyMMdd",
    "dd MMM yyyy",
    "MMMM dd, yyyy",
    "yyyy/MM/dd",
)

# English month names and abbreviations, matched in any letter case.
_MONTH_ABBREVIATIONS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_MONTH_NAMES = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
)


def pattern_shape(pattern: str) -> str:
    """Regular expression for the exact shape of a date pattern.

    Each numeric letter becomes one digit, ``MMM`` a three-letter English
    month abbreviation and ``MMMM`` a full English month name, both in any
    letter case. Literal characters stand for themselves and the expression
    is anchored at both ends of the text.
    """
    out: list[str] = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        run = 1
        while i + run < len(pattern) and pattern[i + run] == ch:
            run += 1
        if ch == "M" and run == 4:
            out.append(f"(?i:{_MONTH_NAMES})")
        elif ch == "M" and run == 3:
            out.append(f"(?i:{_MONTH_ABBREVIATIONS})")
        elif ch in "yMd":
            out.append(r"\d" * run)
        else:
            out.append("\\" + ch if not ch.isalnum() and ch != " " else ch)
            if run > 1:
                out.append("{%d}" % run)
        i += run
    return r"\A" + "".join(out) + r"\z"


def parse_with(text: Column, pattern: str, guarded: bool = True) -> Column:
    """The date that ``text`` names under one pattern, or NULL."""
    parsed = F.try_to_date(text, pattern)
    if not guarded:
        return parsed
    return F.when(text.rlike(pattern_shape(pattern)), parsed)


def parse_date(text: Column | str, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """First real date that ``text`` names under ``patterns``, in order, else NULL.

    The default patterns are guarded by their shapes. Caller-supplied
    patterns are passed to Spark's parser as they are.
    """
    col = F.col(text) if isinstance(text, str) else text
    guarded = tuple(patterns) == DATE_PATTERNS
    return F.coalesce(*[parse_with(col, p, guarded) for p in patterns])


def winning_pattern(text: Column | str, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Name of the pattern that wins for ``text``.

    Gives ``'missing'`` for NULL text and ``'unparsed'`` for text that no
    pattern reads as a real day.
    """
    col = F.col(text) if isinstance(text, str) else text
    guarded = tuple(patterns) == DATE_PATTERNS
    expr = F.when(col.isNull(), F.lit("missing"))
    for p in patterns:
        expr = expr.when(parse_with(col, p, guarded).isNotNull(), F.lit(p))
    return expr.otherwise(F.lit("unparsed"))


def all_readings(text: Column | str, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Array of the date ``text`` names under each pattern, NULL where it does not fit."""
    col = F.col(text) if isinstance(text, str) else text
    guarded = tuple(patterns) == DATE_PATTERNS
    return F.array(*[parse_with(col, p, guarded) for p in patterns])


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
