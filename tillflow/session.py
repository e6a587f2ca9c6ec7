"""Session settings the jobs are designed for, and the shared work folder.

Jobs that write intermediate or published tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never in a
machine-local temporary folder, so that any executor can read them back
after another one is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the retail jobs are designed for on a large cluster:
# - adaptive execution sizes shuffles at run time: start with many partitions and let it
#   merge them towards 256 MB each, and split skewed join partitions;
# - scans read 256 MB splits, so a day of uploads does not become millions of tiny tasks;
# - streaming state is split into as many parts as there are shuffle partitions when a job first
#   starts, up to a limit (see tillflow.streaming.sales.STATE_PARTS), and keeps that number;
# - UTC session time, so calendar days and months mean the same on every machine;
# - a RocksDB state store with changelog checkpoints for streaming deduplication, whose
#   state (one digest per distinct line) does not fit in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2048",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` and any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tillflow/{name}-{uuid.uuid4().hex}"
