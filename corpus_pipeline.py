"""From raw documents to an encoded training corpus, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes each
stage's result to the shared folder and reads it back as the next one's ``docs``, so a lost
executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.llm import bpe, language, leaks, lines, near_copies
from wikipulse.llm.jobs import tokenizer_file
from wikipulse.llm.storage import stored
from wikipulse.sources.tables import read_table


def in_some_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus' languages: other languages, junk and texts without letters go."""
    found = language.predict(docs, language.train(docs.where(~language.held_out())))
    return found.where(found.familiar).select(*docs.columns)


def with_unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; ``n_chars`` follows the text."""
    return lines.remove_repeated_lines(docs).selectExpr(*["CAST(char_length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; its items of a few words don't count."""
    return leaks.without_leaks(docs, leaks.whole_windows(read_table(spark, sf_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids: ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded text."""
    return bpe.encode_documents(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")).drop("text")


STAGES = [
    ("language", in_some_language),
    ("lines", with_unique_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
