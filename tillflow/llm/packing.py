"""Many small values in one row: integer columns as compressed bytes.

A shuffle row costs far more than the few bytes of an id or a place. Python
stages that exchange hundreds of such values with one bucket pack them into
one binary value instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(*columns: np.ndarray) -> bytes:
    """Pack integer arrays of equal length; slowly growing values take least."""
    # Differences of neighbours, split into their first bytes, second bytes and so on.
    planes = (np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(-1, x.itemsize).T for x in columns)
    return pa.compress(b"".join(p.tobytes() for p in planes), codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int, *kinds: type) -> tuple[np.ndarray, ...]:
    """The arrays of ``size`` values each that :func:`pack` was given, by their types."""
    widths = [np.dtype(k).itemsize for k in kinds]
    raw = np.frombuffer(pa.decompress(packed, sum(widths) * size, codec="zstd", asbytes=True), np.uint8)
    parts = np.split(raw, np.cumsum(widths)[:-1] * size)
    return tuple(np.cumsum(np.ascontiguousarray(p.reshape(-1, size).T).view(k)[:, 0], dtype=k)
                 for p, k in zip(parts, kinds))
