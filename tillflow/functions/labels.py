"""Row labels: price bands, identifier format and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band bounds: below LOW_BELOW is Low, up to MEDIUM_UPTO inclusive is Medium.
LOW_BELOW = 20
MEDIUM_UPTO = 100

# Canonical identifier text: lower-case UUID groups of 8, 4, 4, 4 and 12 hex digits.
CANONICAL_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band(price: Column | str, on_invalid: str = "error") -> Column:
    """Label a unit price Low, Medium or High.

    ``0 <= p < 20`` is Low, ``20 <= p <= 100`` Medium and ``p > 100``
    (infinity included) High; NaN has no band. A NULL or negative price is
    invalid: ``on_invalid="error"`` fails the query with a runtime error and
    ``on_invalid="null"`` labels it NULL.
    """
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    p = _col(price)
    invalid = p.isNull() | (p < 0)
    if on_invalid == "error":
        fallback = F.raise_error(F.concat(F.lit("invalid price for a price band: "),
                                          F.coalesce(p.cast("string"), F.lit("NULL"))))
    else:
        fallback = F.lit(None)
    nan = F.isnan(p.cast("double"))
    return (
        F.when(invalid, fallback.cast("string"))
        .when(nan, F.lit(None).cast("string"))
        .when(p < LOW_BELOW, F.lit("Low"))
        .when(p <= MEDIUM_UPTO, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def is_canonical_id(text: Column | str) -> Column:
    """True where the text is canonical lower-case UUID text."""
    return _col(text).rlike(CANONICAL_UUID)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Integer ``year`` and ``month`` (1 to 12) of a date column."""
    d = _col(date)
    return {"year": F.year(d).cast("int"), "month": F.month(d).cast("int")}


def row_key(*cols: str) -> Column:
    """A SHA-256 digest that identifies a row by the exact values of ``cols``.

    The values are encoded as JSON with their column names, NULLs left
    out, so distinct rows (NULL included) give distinct encodings. The
    32-byte digest keeps deduplication state small however long the text.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))
