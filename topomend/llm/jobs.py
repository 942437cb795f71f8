"""Named jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.llm import (bit_slices, byte_pairs, class_model, exact_copies, language, near_copies, personal_data, ranked_search,
                          repeated_text, secrets, source_mix, web_archive)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of six sevenths of them, to tell fluent text from noise."""
    held_out = F.coalesce(language.id_remainder("doc_id", 7) == 2, F.lit(False))
    scores = class_model.score_texts(_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "perplexity")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return bit_slices.nearest_by_product(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in a training order that evens out large and small sources."""
    return source_mix.mixing_plan(_table(spark, root, "documents"))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_copies.near_copies_report(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records as they read back."""
    return web_archive.archive_round_trip(_table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.secret_report(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from its text alone."""
    return language.language_report(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``ranks_path`` defaults to a file in $TOKENIZER_DIR."""
    return byte_pairs.token_digests(_table(spark, root, "documents"), ranks_path or default_ranks())


def default_ranks() -> str:
    return f"file://{os.path.join(os.environ['TOKENIZER_DIR'], RANKS)}"


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.copies_report(_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark question best, to find texts that give answers away."""
    return ranked_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes and more that occur elsewhere too."""
    return repeated_text.repeated_text_report(_table(spark, root, "documents"))
