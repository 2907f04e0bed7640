"""The corpus operators applied to whole tables, one function of (spark, data_dir) each.

A data folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``benchmark`` (item_id, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    byte_pairs,
    fill_in_middle,
    html_text,
    importance,
    mixing,
    ngram_join,
    packing,
    personal_data,
    quality,
    repeated_passages,
    toxicity,
    vector_search,
)
from shelfline.llm.columns import word_count

#: Name of the tokenizers file that packing uses, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Name of the file of byte-pair ranks in the same folder.
RANKS = "byte_bpe_50k.tiktoken"
#: Scores from here on count as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that other documents hold word for word."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return toxicity.learned_and_scored(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extracted(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.col("base.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes in the training sequences."""
    pieces = packing.tokenized(_table(spark, data_dir, "documents"), tokenizer_path()).drop("ids")
    return packing.packed(pieces.checkpoint())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    return mixing.mix(docs.checkpoint()).select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether its group's adaptive rules keep it."""
    docs = _table(spark, data_dir, "documents")
    counted = quality.text_counts(docs.select("doc_id", "lang", "source", "text")).drop("text").checkpoint()
    return quality.judge(counted).drop("lang", "source")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged for filling in the middle, with digests of the
    result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of byte-pair tokens of every document, with digests of its ids and of the bytes they decode to."""
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    ids = F.col("ids")
    return byte_pairs.encoded(_table(spark, data_dir, "documents"), pairs).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(pairs.pack(ids), 256).alias("ids_sha256"),
        F.sha2(pairs.decode(ids), 256).alias("decoded_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that a draw by importance takes for their likeness to the benchmark."""
    return importance.importance_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
