"""From raw documents to training tokens, in stages that can be run and checked one by one.

Each stage takes the documents that the one before it wrote and returns a
DataFrame, which is written before the next stage reads it. A failed run can
therefore go on from the last stage that was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.encoding import encode
from tillflow.llm.mixing import mix_sources
from tillflow.llm.passages import remove_repeats
from tillflow.llm.quality import clean
from tillflow.llm.queries import vocabulary_path
from tillflow.llm.similar import similar_documents
from tillflow.operators.joins import join_dimension
from tillflow.session import work_folder
from tillflow.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, and lines common to many documents."""
    return clean(docs, work_folder(spark, "quality"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    groups = similar_documents(docs, work_folder(spark, "similar"), grams=5, percent=80)
    copies = groups.where("doc_id <> component").select("doc_id")
    return join_dimension(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first copy of passages of 20 words and more; drop documents that held nothing else."""
    cut = remove_repeats(docs, work_folder(spark, "passages"))
    return (cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents in the order of the mix, so that every stretch of files holds the sources' shares."""
    mixed = mix_sources(docs)
    order = ["slot", "source", "place"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids."""
    return encode(docs, vocabulary_path()).drop("text", "n_chars").withColumn("n_tokens", F.size("tokens"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    base = work_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
