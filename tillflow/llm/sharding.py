"""Shuffling a corpus into shards in two passes.

The first pass scatters the records over buckets by a seeded hash; a bucket
is small enough for one task's memory. The second pass shuffles each bucket
with the Fisher-Yates method (Spark's ``shuffle`` function) and writes it.
Buckets follow one another, so the whole is one random order, cut into
shards whose record counts differ by at most one.

Everything runs as DataFrame functions. A stopped or lost task rewrites only
its own buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BUCKET_BYTES = 16 << 20


def record_bytes() -> F.Column:
    """Size of a record: the bytes of its text (none, if NULL) and 8 for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def shuffle_to_shards(docs: DataFrame, path: str, shards: int, seed: int = 17,
                      bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders ``shard=N`` under ``path``.

    Returns the written records with their ``shard`` and their ``slot``, the
    place in the shard from 0 on. ``docs`` needs the columns ``doc_id`` and
    ``text``; every other column is kept, but for any named ``shard`` or
    ``slot``. The order depends on ``seed``. Records with a NULL id or text
    take part like all others. Records that agree in both share a bucket. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    records = docs.drop("shard", "slot").select("doc_id", *[c for c in docs.columns if c not in (
        "doc_id", "shard", "slot")])
    rows, size = records.agg(F.count(F.lit(1)), F.coalesce(F.sum(record_bytes()), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    scattered = records.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket"),
        F.struct("*").alias("record"))

    # Records in the buckets before each one: a row per bucket, far fewer than records.
    up_to = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("bucket", (F.sum("n").over(up_to) - F.col("n")).alias("before")))

    shuffled = (scattered.repartition(int(buckets), "bucket")
                .groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .join(starts, "bucket")
                .select("before", F.posexplode(F.shuffle(F.array_sort("records"), seed)).alias("at", "record"))
                .select("record.*", (F.col("before") + F.col("at")).alias("place")))
    (shuffled
     .withColumn("shard", F.expr(f"int(place * {shards} div {max(rows, 1)})"))
     .withColumn("slot", F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}"))
     .drop("place").write.partitionBy("shard").parquet(path))
    schema = StructType([*records.schema.fields, StructField("slot", LongType()), StructField("shard", IntegerType())])
    return spark.read.schema(schema).parquet(path)
