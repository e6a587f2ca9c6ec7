"""Mixing sources to target weights, block by block.

Every source is cut into blocks of equal size. Time runs in slots of one
block. A source with weight ``w`` may begin its block ``i`` no earlier than
slot ``floor(i / w)`` and must finish it by slot ``ceil((i + 1) / w)``. Each
slot goes to the source whose next block may begin and is due first. At any
time every source is then less than one block away from its share.

The largest sources are planned by themselves. The others are dealt to groups,
which take part like sources with the weight of all their members. A Spark task
plans the sources of a group in the same way within the group's blocks, so each
of them is less than two blocks away from its share.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
# Blocks grow with a corpus that would have more than this, so that the plan of all blocks stays small.
MOST_BLOCKS = 1_000_000
# Weights are rounded to whole parts of this, which moves no source by a block in any run.
CYCLE = 1 << 50
NAMED_SOURCES = 1_000
RUN_ROWS = 10_000


def timetable(parts: dict[int, int], blocks: dict[int, int] | None = None) -> dict[int, list[int]]:
    """The slots of each source's ``blocks``; without them, of one cycle of ``sum(parts.values())`` slots."""
    cycle, blocks = sum(parts.values()), blocks or parts
    slots: dict[int, list[int]] = {s: [] for s in parts}
    waiting = [(0, s) for s in sorted(parts)]  # by first slot allowed
    ready: list[tuple[int, int]] = []  # by slot due
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * cycle // parts[source]), source))
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        if len(slots[source]) < blocks[source]:
            heapq.heappush(waiting, (len(slots[source]) * cycle // parts[source], source))
        slot += 1
    return slots


def whole_parts(weights: dict[int, float], cycle: int = CYCLE) -> dict[int, int]:
    """Weights as whole parts of a cycle, at least one each; the largest remainders round up."""
    total = sum(weights.values())
    spare = cycle - len(weights)
    if spare < 0:
        raise ValueError(f"a cycle of {cycle} slots cannot hold {len(weights)} sources")
    exact = {s: w / total * spare for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:cycle - sum(parts.values())]:
        parts[s] += 1
    return parts


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                size: str | None = None, block_bytes: int = BLOCK_BYTES, seed: int = 17) -> DataFrame:
    """Give every document its place in a mix of the sources.

    ``docs`` needs the columns ``doc_id`` and ``source``, and ``text`` unless
    ``size`` names a column with the documents' sizes. Every row is kept and
    gets the columns ``slot`` and ``place`` (any of these names are
    replaced): the mix is the order by ``slot``, ``source``, ``place``.

    ``weights`` maps sources to target weights. Sources that it leaves out
    form one further source, with the smallest weight given. Without
    ``weights``, the weight of a source is its size to the power ``power``,
    which favours small sources. A NULL source is a source like any other. The documents of a
    source come in random order by ``seed``. When a source ends, its slots
    stay empty and the others go on in their proportions. Blocks hold
    ``block_bytes``, or a part in ``MOST_BLOCKS`` of the corpus if that is
    more. The last block of a source can be smaller, so there is at most one
    more block for each source.
    """
    docs = docs.drop("slot", "place")
    bytes_ = F.col(size) if size else F.octet_length("text")
    key = F.xxhash64(F.lit(seed), "doc_id", *(["text"] if "text" in docs.columns else []))
    # All columns travel as one, so that none can be mistaken for another.
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", key.alias("_key"),
                        F.greatest(F.coalesce(bytes_.cast("long"), F.lit(0)), F.lit(1)).alias("_size"))
    by_source = sized.groupBy("source").agg(F.sum("_size").alias("size"))
    groups = 0
    if weights is None:
        largest = by_source.orderBy(F.desc("size"), "source").limit(NAMED_SOURCES).collect()
        named = {r["source"]: float(r["size"]) ** power for r in largest}
        if len(named) == NAMED_SOURCES:
            groups = -(-(by_source.count() - NAMED_SOURCES) // NAMED_SOURCES)
    else:
        named = dict(weights)
    names = sorted(named, key=lambda s: (s is None, s))
    rest = len(names)
    pools = {i: named[s] for i, s in enumerate(names)} | {rest: min(named.values(), default=1.0)}

    # A pool is a named source, a group of others, or all that ``weights`` leaves out. Sources keep apart in groups.
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([(s, i) for i, s in enumerate(names)], "name string, pool int"))
    unit = F.xxhash64("source")

    def pooled(table: DataFrame) -> DataFrame:
        other = F.lit(rest) + (F.pmod(unit, F.lit(groups)).cast("int") if groups else F.lit(0))
        return (table.join(known, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                .withColumn("_unit", F.when(F.col("pool").isNull() & F.lit(groups > 0), unit).otherwise(F.lit(0)))
                .withColumn("pool", F.coalesce("pool", other)))

    def plan_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_unit")
        blocks = {u: (n - 1) // block_bytes + 1 for u, n in zip(rows["_unit"].tolist(), rows["size"].tolist())}
        parts = whole_parts({u: float(n) ** power for u, n in zip(rows["_unit"].tolist(), rows["size"].tolist())})
        found = [(u, i, slot) for u, own in timetable(parts, blocks).items() for i, slot in enumerate(own)]
        return pd.DataFrame(found, columns=["_unit", "_block", "_inner"]).assign(pool=rows["pool"].iloc[0])

    sizes = pooled(by_source)
    pool_sizes = {r["pool"]: r["n"] for r in sizes.groupBy("pool").agg(F.sum("size").alias("n")).collect()}
    block_bytes = max(block_bytes, -(-sum(pool_sizes.values()) // MOST_BLOCKS))
    blocks = {pool: (n - 1) // block_bytes + 1 for pool, n in pool_sizes.items()}
    if groups:
        others = sizes.where(F.col("pool") >= rest).groupBy("pool", "_unit").agg(F.sum("size").alias("size"))
        inner = others.groupBy("pool").applyInPandas(plan_group, "_unit long, _block long, _inner long, pool int")
        pools |= {r["pool"]: r["w"] for r in others.groupBy("pool").agg(
            F.sum(F.pow(F.col("size").cast("double"), F.lit(power))).alias("w")).collect()}
        blocks |= {r["pool"]: r["n"] + 1 for r in inner.groupBy("pool").agg(F.max("_inner").alias("n")).collect()}
    parts = whole_parts({p: pools[p] for p in blocks}) if blocks else {}
    slots = timetable(parts, blocks).items()
    plan = F.broadcast(spark.createDataFrame(pa.table({
        "pool": pa.array(np.repeat([p for p, _ in slots], [len(own) for _, own in slots]), pa.int32()),
        "_inner": pa.array([i for _, own in slots for i in range(len(own))], pa.int64()),
        "slot": pa.array([slot for _, own in slots for slot in own], pa.int64())})))

    # Documents before each one in its source: counted within runs of bounded length, then over the runs.
    dealt = pooled(sized)
    rows = dealt.groupBy("pool").agg(F.ceil(F.count(F.lit(1)) / RUN_ROWS).alias("_runs"))
    dealt = dealt.join(F.broadcast(rows), "pool").withColumn("_run", F.pmod("_key", "_runs"))
    up_to = Window.unboundedPreceding, Window.currentRow
    own = ["pool", "_unit"]
    runs = (dealt.groupBy(*own, "_run").agg(F.sum("_size").alias("n"))
            .withColumn("_before", F.sum("n").over(Window.partitionBy(*own).orderBy("_run").rowsBetween(*up_to))
                        - F.col("n")).drop("n"))
    in_run = Window.partitionBy(*own, "_run").orderBy("_key", "doc_id").rowsBetween(*up_to)
    placed = (dealt.withColumn("_within", F.sum("_size").over(in_run) - F.col("_size"))
              .join(runs, [*own, "_run"])
              .withColumn("place", F.col("_before") + F.col("_within"))
              .withColumn("_block", F.expr(f"place div {block_bytes}")))
    if groups:
        placed = placed.join(inner, [*own, "_block"], "left").withColumn("_inner", F.coalesce("_inner", "_block"))
    else:
        placed = placed.withColumn("_inner", F.col("_block"))
    return placed.join(plan, ["pool", "_inner"]).select("row.*", "slot", "place")
