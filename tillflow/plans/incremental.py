"""Incremental loads: take only upload files not loaded before, and survive stopped runs.

State lives in plain Parquet folders under a state folder:

* ``files/run=N`` lists the upload files run N loaded, and the landing files
  it read them from. Writing it is the commit point of run N; a run whose
  file list is absent never happened.
* ``sales/run=N`` holds the typed sales run N added (sales load), or
  ``lines/run=N`` the same with the keys that tell repeats (partition refresh).
* ``stage`` and ``applied/run=N`` (partition refresh) hold the new content of
  the partitions that the latest run changes, and mark that it was applied.

The next run number is one above the last committed run, so a run that
stopped before its commit is redone under the same number and overwrites
whatever it had written: nothing is lost and nothing is added twice.

Repeats are recognised by a digest of a line's six declared values. A
repeat has the same sale-date text as the line it repeats, so both parse to
the same sale day; the stored digests are therefore partitioned by sale day,
and a run compares its new lines only with the digests of the days those
lines fall on, not with every digest ever loaded. Lines and digests are
shuffled once, by sale day: that brings repeats together, and is also how the
lines are stored.

The landing folder keeps every file ever received. :func:`unread_uploads`
lists it and opens only the files that no committed run has read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, StructField, StructType

from tillflow.functions.labels import row_key
from tillflow.operators.cleaning import enforce_schema
from tillflow.operators.joins import fits_broadcast, join_dimension
from tillflow.plans import retail
from tillflow.plans.publish import ENRICHED_STORED_COLUMNS, PARTITION_COLUMNS, read_enriched
from tillflow.sources.descriptor import MONEY_TYPES, SALES_SPEC
from tillflow.sources.sinks import write_table
from tillflow.sources.tables import UPLOAD_SCHEMA

SIX = SALES_SPEC.column_names


# Largest number of distinct sale days whose digests a run selects by partition listing.
PRUNE_MAX_DAYS = 10_000
# Lines of a sale day that one task takes, about; busier days are shared by several.
DAY_LINES = 1_000_000
# Which upload files a run loaded, and from which landing files if it knows them.
FILES_SCHEMA = "source_file string, landing_file string, run int"


def _read_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def last_committed_run(spark: SparkSession, state_dir: str) -> int | None:
    """Number of the last committed run, or None before the first one."""
    files = _read_or_none(spark, f"{state_dir}/files")
    if files is None:
        return None
    return files.agg(F.max("run")).first()[0]


def _committed(df: DataFrame | None, last: int | None) -> DataFrame | None:
    if df is None or last is None:
        return None
    return df.where(F.col("run") <= last)


def _loaded_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    last = last_committed_run(spark, state_dir)
    return _committed(_read_or_none(spark, f"{state_dir}/files", FILES_SCHEMA), last)


def unread_uploads(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Till lines of the Parquet files in ``landing_dir`` that no committed run has read.

    Files already read are listed but not opened, so a run costs what is new.
    ``landing_file`` names the file each line is from; the loads below record
    it. A file must not change once it has landed.
    """
    # Only the names are asked for, so no content is read here.
    landed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(landing_dir)
              .select("path", F.col("_metadata.file_path").alias("landing_file")))
    loaded = _loaded_files(spark, state_dir)
    if loaded is not None:
        landed = join_dimension(landed, loaded.select("landing_file").distinct(), "landing_file", "left_anti")
    paths = [r["path"] for r in landed.select("path").toLocalIterator()]
    lines = spark.read.schema(UPLOAD_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], UPLOAD_SCHEMA)
    return lines.withColumn("landing_file", F.col("_metadata.file_path") if paths else F.lit(None).cast("string"))


def _files_to_record(landing: DataFrame, new_lines: DataFrame) -> DataFrame:
    # A landing file counts as read even if all its upload files were loaded before.
    if "landing_file" in landing.columns:
        return landing.select("source_file", "landing_file").distinct()
    return new_lines.select("source_file", F.lit(None).cast("string").alias("landing_file")).distinct()


def unloaded_lines(spark: SparkSession, landing: DataFrame, state_dir: str) -> DataFrame:
    """Lines of ``landing`` whose upload file no committed run has loaded."""
    files = _loaded_files(spark, state_dir)
    if files is None:
        return landing
    # One row per loaded upload file: bounded by the number of files, not lines.
    return join_dimension(landing, files.select("source_file").distinct(), "source_file", "left_anti")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the digest of their six values, typed as in the clean sales table; repeats stay."""
    raw = lines.select(*SIX).withColumn("line_key", row_key(*SIX))
    return enforce_schema(raw, SALES_SPEC.schema(MONEY_TYPES), keep=["line_key"])


def _digest_schema(with_sales: bool) -> StructType:
    fields = [StructField("line_key", BinaryType())]
    if with_sales:
        typed = SALES_SPEC.schema(MONEY_TYPES)
        fields += [f for f in typed.fields if f.name != "transaction_date"]
    fields += [StructField("run", IntegerType()), StructField("transaction_date", DateType())]
    return StructType(fields)


def _without_seen(lines: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One of each of the lines whose digest is not among the ``seen`` digests of the same sale day.

    The result is dealt to tasks by sale day.
    """
    days = lines.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("lines"))
    day = F.coalesce(F.col("transaction_date").cast("string"), F.lit(""))
    busy = {r["day"]: r["lines"] for r in days.where(F.col("lines") > DAY_LINES).select(day.alias("day"), "lines").collect()}
    tagged = lines.withColumn("is_seen", F.lit(False))
    if seen is not None:
        dates = days.where(F.col("transaction_date").isNotNull()).select("transaction_date")
        wanted = [r[0] for r in dates.limit(PRUNE_MAX_DAYS + 1).collect()]
        if len(wanted) > PRUNE_MAX_DAYS:
            relevant = seen.join(dates, "transaction_date", "left_semi")
        else:
            relevant = seen.where(F.col("transaction_date").isin(wanted))
        relevant = relevant.unionByName(seen.where(F.col("transaction_date").isNull()))
        tagged = tagged.unionByName(relevant.select("line_key", "transaction_date", F.lit(True).alias("is_seen")),
                                    allowMissingColumns=True)
    dealt_by = ["transaction_date"]
    if busy:
        tasks = -(-max(busy.values()) // DAY_LINES)
        share = F.when(day.isin(list(busy)), F.pmod(F.xxhash64("line_key"), F.lit(tasks))).otherwise(0)
        tagged, dealt_by = tagged.withColumn("share", share), ["transaction_date", "share"]
    keys = [*dealt_by, "line_key"]
    # Lines with equal digests are equal, so any value of theirs will do.
    values = [F.max(c).alias(c) for c in lines.columns if c not in keys]
    return (tagged.repartition(*dealt_by).groupBy(*keys)
            .agg(F.max("is_seen").alias("is_seen"), *values).where(~F.col("is_seen")).select(*lines.columns))


def stage_sales_run(spark: SparkSession, landing: DataFrame, state_dir: str) -> tuple[int, DataFrame] | None:
    """Write the new typed sales of the next run; return its number and new files.

    This is the first half of :func:`load_uploads`; on its own it leaves an
    uncommitted run, as a run that stops before its commit does.
    """
    last = last_committed_run(spark, state_dir)
    run = 0 if last is None else last + 1
    new_lines = unloaded_lines(spark, landing, state_dir)
    new_files = _files_to_record(landing, new_lines)
    if new_files.isEmpty():
        return None
    seen = _committed(_read_or_none(spark, f"{state_dir}/sales", _digest_schema(True)), last)
    fresh = _without_seen(keyed_lines(new_lines), seen)
    write_table(fresh, f"{state_dir}/sales/run={run}", partition_by=["transaction_date"], rebalance=False)
    return run, new_files


def load_uploads(spark: SparkSession, landing: DataFrame, state_dir: str) -> int | None:
    """Load the upload files of ``landing`` not loaded before; return the run number.

    Each new line is cleaned as in the clean sales table and appended unless
    its six declared values were loaded before or repeat within the run.
    Returns None, changing nothing, when no file is new.
    """
    staged = stage_sales_run(spark, landing, state_dir)
    if staged is None:
        return None
    run, new_files = staged
    write_table(new_files, f"{state_dir}/files/run={run}")
    return run


def loaded_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The sales table: typed sales of every committed run."""
    last = last_committed_run(spark, state_dir)
    sales = _committed(_read_or_none(spark, f"{state_dir}/sales", _digest_schema(True)), last)
    if sales is None:
        return spark.createDataFrame([], SALES_SPEC.schema(MONEY_TYPES))
    return sales.select(*SIX)


# ---------------------------------------------------------------------------
# Refresh of the partitioned enriched dataset.


def in_partitions(existing: DataFrame, affected: DataFrame) -> DataFrame:
    """Rows of ``existing`` in the partitions listed by ``affected``; NULL matches NULL."""
    side = F.broadcast(affected) if fits_broadcast(affected) else affected
    cond = [existing[c].eqNullSafe(side[c]) for c in PARTITION_COLUMNS]
    return existing.join(side, cond, "left_semi")


def _apply_run(spark: SparkSession, dataset_dir: str, state_dir: str, run: int) -> None:
    content = spark.read.parquet(f"{state_dir}/stage")
    write_table(content.select(*ENRICHED_STORED_COLUMNS), dataset_dir, "parquet", PARTITION_COLUMNS,
                replace_partitions_only=True)
    write_table(spark.createDataFrame([(run,)], "applied int"), f"{state_dir}/applied/run={run}")


def recover(spark: SparkSession, dataset_dir: str, state_dir: str) -> None:
    """Finish a committed refresh whose partitions were not yet rewritten."""
    last = last_committed_run(spark, state_dir)
    if last is None:
        return
    applied = _read_or_none(spark, f"{state_dir}/applied")
    done = None if applied is None else applied.agg(F.max("run")).first()[0]
    if done is None or done < last:
        _apply_run(spark, dataset_dir, state_dir, last)


def stage_refresh(spark: SparkSession, landing: DataFrame, products: DataFrame, stores: DataFrame,
                  dataset_dir: str, state_dir: str) -> int | None:
    """Compute and commit the next refresh without rewriting the dataset yet."""
    recover(spark, dataset_dir, state_dir)
    last = last_committed_run(spark, state_dir)
    run = 0 if last is None else last + 1
    new_lines = unloaded_lines(spark, landing, state_dir)
    new_files = _files_to_record(landing, new_lines)
    if new_files.isEmpty():
        return None
    seen = _committed(_read_or_none(spark, f"{state_dir}/lines", _digest_schema(False)), last)
    # Written once: later runs look for repeats in the same files that the dataset's new rows are from.
    added = f"{state_dir}/lines/run={run}"
    write_table(_without_seen(keyed_lines(new_lines), seen), added, partition_by=["transaction_date"], rebalance=False)
    fresh = spark.read.schema(_digest_schema(True)).parquet(added).select(*SIX)

    new_rows = retail.enriched_sales(retail.sales_with_products(fresh, products), stores)
    # Stored partitions cannot tell empty text from NULL, so both are one category here too.
    new_rows = new_rows.select(*ENRICHED_STORED_COLUMNS).withColumn(
        "category", F.when(F.col("category") != "", F.col("category")))
    existing = _read_or_none(spark, dataset_dir)
    if existing is not None:
        existing = read_enriched(spark, dataset_dir)
        affected = new_rows.select(*PARTITION_COLUMNS).distinct()
        content = in_partitions(existing, affected).unionByName(new_rows)
    else:
        content = new_rows
    # Any earlier content was applied by the recovery above.
    write_table(content, f"{state_dir}/stage")
    write_table(new_files, f"{state_dir}/files/run={run}")
    return run


def refresh_enriched(spark: SparkSession, landing: DataFrame, products: DataFrame, stores: DataFrame,
                     dataset_dir: str, state_dir: str) -> int | None:
    """Bring the partitioned enriched dataset up to date with new upload files.

    Exactly the (category, transaction_date) partitions that gain rows are
    rewritten, each with its complete new content; all other partitions are
    left untouched. Lines already taken in are not added again. Returns the
    run number, or None when no file is new.
    """
    run = stage_refresh(spark, landing, products, stores, dataset_dir, state_dir)
    if run is not None:
        _apply_run(spark, dataset_dir, state_dir, run)
    return run
