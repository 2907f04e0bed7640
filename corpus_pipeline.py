"""Prepare a text corpus for training: filter, deduplicate, mask, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table, which is stored and read again
as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import mixing, ngram_join, packing, personal_data, quality
from shelfline.llm.queries import tokenizer_path
from shelfline.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their language and source."""
    counted = quality.text_counts(docs)
    stored = f"{new_run_dir(spark, 'quality')}/counted"
    counted.write.parquet(stored)
    return quality.judge(spark.read.schema(counted.schema).parquet(stored)).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents count as such when they share four fifths of their five-word sequences."""
    groups = ngram_join.similar_groups(docs, words=5, percent=80)
    # Ids in a struct are equal when both are null. Texts are dealt by them once, for both steps.
    key = F.struct("doc_id").alias("_id")
    leads = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key).distinct()
    return docs.select("*", key).join(leads, "_id", "left_semi").dropDuplicates(["_id", "text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in <email>."""
    found = personal_data.personal_data(docs)
    text = personal_data.masked(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its target weight."""
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place every piece in a training sequence, with its token ids."""
    pieces = packing.tokenized(docs, tokenizer_path(), with_ids=True)
    stored = f"{new_run_dir(spark, 'packing')}/pieces"
    pieces.write.parquet(stored)
    return packing.packed(spark.read.schema(pieces.schema).parquet(stored))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("PII", mask_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, sf_dir)
        done.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{number}")
    return docs
