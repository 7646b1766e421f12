"""Whole jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wikipulse.llm import bpe, centroids, divergence, fingerprints, language, leaks, likelihood, lines, near_copies, passages, personal_data, token_counts
from wikipulse.llm.personal_examples import labelled_examples
from wikipulse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents with each line kept only where it, or a nearly equal one, occurs first."""
    return lines.remove_repeated_lines(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", language.held_out().alias("held_out"))
    model = language.train(docs.where("NOT held_out"))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that stay in each document once passages of earlier documents are removed."""
    return passages.remove_repeated_passages(read_table(spark, root, "documents"), 13, digest=True)


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens that fit each context limit, exactly."""
    docs = read_table(spark, root, "documents")
    return token_counts.context_table(token_counts.token_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    docs = read_table(spark, root, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(labelled_examples()))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more over three-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents"), 3, 90).drop("text_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document, with digests of its token ids and decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), digests=True).drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document."""
    found = leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, compared with that of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster after five rounds, with a digest of the cluster's centroid."""
    found = centroids.cluster_vectors(read_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of each source lie from those of the other sources of its language."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability; a tenth of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    return likelihood.log_likelihoods(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
