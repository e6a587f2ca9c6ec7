"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import toxicity
from tillflow.llm.encoding import encode
from tillflow.llm.html import extract_text
from tillflow.llm.minhash import group_near_copies
from tillflow.llm.mixing import mix_sources
from tillflow.llm.neighbours import nearest_neighbours
from tillflow.llm.passages import remove_repeats
from tillflow.llm.quality import judge
from tillflow.llm.sharding import record_bytes, shuffle_to_shards
from tillflow.llm.similar import similar_documents
from tillflow.llm.token_counts import count_tokens
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

SHARDS = 24


def vocabulary_path() -> str:
    """The SentencePiece model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix of the sources, weighted by the square root of their sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("size"))
    return mix_sources(docs, size="size")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after the corpus was shuffled into 24 shards of equal row counts."""
    docs = read_table(spark, folder, "documents")
    written = shuffle_to_shards(docs, work_folder(spark, "shards"), SHARDS)
    return written.select(
        "doc_id", record_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what each document holds, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge(docs, work_folder(spark, "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels, chosen by id, is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, work_folder(spark, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has under the unigram reading of the vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return count_tokens(docs, vocabulary_path())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to exactly its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, vocabulary_path(), decoded="decoded").select(
        "doc_id", F.size("tokens").alias("n_tokens"), "tokens",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_exactly"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, work_folder(spark, "passages"))
    words = F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 0.9 or more between their sets of three-word sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_documents(docs, work_folder(spark, "similar"), grams=3, percent=90).toDF(
        "doc_id", "n_shingles", "component_id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_copies(docs, work_folder(spark, "minhash"), grams=2, percent=80).toDF(
        "doc_id", "n_shingles", "component_id", "kept")
