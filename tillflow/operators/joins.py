"""Joining facts to dimensions.

A dimension table (products, stores) is broadcast to every task only after
its size has been checked: at most ``max_rows`` rows and ``max_bytes`` of
column data. Beyond either bound the join falls back to a shuffle join,
where adaptive execution can still split skewed keys. A broadcast join never
shuffles the fact table, so a hot store or product cannot concentrate sales
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest dimension that is broadcast to every task, in rows and in bytes of column data.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(dim: DataFrame) -> F.Column:
    # Text and binary columns count their length; every other column counts 8 bytes.
    parts = []
    for f in dim.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and ``max_bytes`` of column data.

    Runs one job that reads at most ``max_rows + 1`` rows of the dimension,
    so the check stays cheap even when the answer is no.
    """
    head = dim.limit(max_rows + 1)
    rows, size = head.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(dim)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on the same-named ``key``, or on several.

    ``dim`` should hold one row per key, so each fact row matches at most
    once. NULL keys never match.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, key, how)
