"""Tolerant conversion of numeric text, and the text-format checks.

Till uploads send quantities and prices as text. The rules here decide which
texts count as numbers. Every conversion is NULL-safe: a text that is not a
number gives NULL, never an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# A plain or exponent number with an optional sign, inside optional white space.
NUMBER_TEXT = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# The same, or NaN or Infinity in any letter case with an optional sign.
FLOAT_TEXT = r"\A\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|infinity))\s*\z"

# A plain ISO date as a cast reads it: four-digit year, optionally followed by
# dash and a one- or two-digit month, optionally followed by dash and a one- or
# two-digit day, optionally followed by a space or 'T' and anything.
ISO_DATE_TEXT = r"\A\s*\d{4}(-\d{1,2}(-\d{1,2}([ T](?s:.*))?)?)?\s*\z"
_ISO_DATE_HEAD = r"^\s*(\d{4}(-\d{1,2}(-\d{1,2})?)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Decimal value of numeric text, rounded half up to ``scale``.

    Surrounding white space is ignored and plain or exponent notation with an
    optional sign is accepted. Any other text (commas, currency signs, words,
    NaN, empty text), NULL, or a value too large for the type gives NULL.
    """
    col = _col(text)
    kind = DecimalType(precision, scale)
    # A decimal writes out every zero of an exponent, so extreme ones are settled by their size first.
    exponent = col.contains("e") | col.contains("E")
    size = F.abs(F.trim(col).try_cast("double"))
    value = (F.when(exponent & (size < 10.0 ** -(scale + 2)), F.lit(0).cast(kind))
             .when(~exponent | (size < 10.0 ** (precision + 1)), F.trim(col).try_cast(kind)))
    return F.when(col.rlike(NUMBER_TEXT), value)


def parse_float(text: Column | str, data_type: DataType | None = None, infinity: bool = True) -> Column:
    """Floating-point value of numeric text or NaN, and of Infinity if ``infinity`` is set; otherwise NULL."""
    col = _col(text)
    value = F.trim(col).try_cast(data_type or FloatType())
    accepted = col.rlike(FLOAT_TEXT)
    return F.when(accepted if infinity else accepted & ~F.lower(col).contains("infinity"), value)


def is_float_text(text: Column | str) -> Column:
    """True where the text converts to a float, false otherwise (NULL included)."""
    col = _col(text)
    return F.coalesce(col.rlike(FLOAT_TEXT), F.lit(False))


def is_iso_date_text(text: Column | str) -> Column:
    """True where a plain ISO date conversion of the text gives a real day."""
    col = _col(text)
    head = F.regexp_extract(col, _ISO_DATE_HEAD, 1)
    return F.coalesce(col.rlike(ISO_DATE_TEXT) & head.try_cast("date").isNotNull(), F.lit(False))


def convert_text(text: Column | str, data_type: DataType) -> Column:
    """Convert text to a Spark type by the tolerant rules above.

    Decimals and floats use :func:`parse_decimal` and :func:`parse_float`;
    any other type falls back to Spark's ``try_cast``.
    """
    col = _col(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(col, data_type.precision, data_type.scale)
    if isinstance(data_type, (FloatType, DoubleType)):
        return parse_float(col, data_type)
    return col.try_cast(data_type)


def conforms_to(text: Column | str, declared_type: str) -> Column:
    """True where a text value converts to a declared type name.

    ``string`` accepts any non-NULL text, ``float`` accepts :data:`FLOAT_TEXT`
    and ``date`` accepts a plain ISO date. NULL never conforms.
    """
    col = _col(text)
    kind = declared_type.strip().lower()
    if kind == "string":
        return col.isNotNull()
    if kind in ("float", "double", "decimal"):
        return is_float_text(col)
    if kind == "date":
        return is_iso_date_text(col)
    raise ValueError(f"unknown declared type {declared_type!r}")
