"""Queries over the text, page, chat and embedding tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from editlake.llm.centroids import cluster_vectors
from editlake.llm.decontamination import find_leaks
from editlake.llm.filter_audit import audit_filters
from editlake.llm.html_text import extract_text
from editlake.llm.language_model import score_texts
from editlake.llm.near_duplicates import join_similar
from editlake.llm.packing import pack_documents, piece_digests
from editlake.llm.private_data import find_private_data, span_digests
from editlake.llm.quality import score_quality
from editlake.llm.repeats import remove_repeats, text_digests
from editlake.llm.token_counts import count_tokens
from editlake.llm.vectors import link_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shared five-word shingles."""
    return join_similar(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to plan training runs and find texts over the context length."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def leaked_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where documents contain benchmark passages."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the long passages that earlier documents have."""
    return text_digests(remove_repeats(_table(spark, tables_dir, "documents")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return piece_digests(pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings with the same label."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a language model of the corpus."""
    return score_texts(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings assigned to 16 centroids, to balance a training mix by topic."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers, keys and passwords."""
    return span_digests(find_private_data(_table(spark, tables_dir, "documents")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each order, by language, to choose and drop filters on evidence."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
