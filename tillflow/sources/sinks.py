"""Table sinks: Parquet or CSV, optionally partitioned, with a save mode.

A partitioned write is rebalanced by its partition columns first. Each task
then writes into few partition folders, so the write does not scatter small
files across every folder, and adaptive execution splits a partition that
holds a large share of the rows over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SAVE_MODES = ("overwrite", "append", "ignore", "error")
FORMATS = ("parquet", "csv")

# CSV as written here: RFC 4180 quoting, values written verbatim including
# surrounding spaces, NULL as an empty field and empty text as a quoted one.
CSV_WRITE_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    header: bool = True,
    replace_partitions_only: bool = False,
    blank_empty_text: bool = False,
    rebalance: bool = True,
) -> None:
    """Write a table to ``path``.

    ``mode`` is one of overwrite (replace the whole target), append, ignore
    (leave an existing target as it is) or error (fail if the target
    exists). ``format`` is parquet or csv; ``header`` applies to csv only, as
    does ``blank_empty_text``, which writes empty text like NULL for readers
    that know no quoted empty field.
    With ``replace_partitions_only``, an overwrite of a partitioned target
    replaces just the partitions present in ``df`` and leaves the others.
    ``rebalance`` is false for rows that are already dealt to tasks by the
    partition columns, which then are not shuffled again.
    """
    if format not in FORMATS:
        raise ValueError(f"unsupported format {format!r}; expected one of {FORMATS}")
    if mode not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; expected one of {SAVE_MODES}")
    cols = list(partition_by or [])
    if cols and rebalance:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode(mode)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    if format == "csv":
        options = CSV_WRITE_OPTIONS | ({"emptyValue": ""} if blank_empty_text else {})
        writer.options(**options).option("header", str(bool(header)).lower()).csv(path)
    else:
        writer.parquet(path)
