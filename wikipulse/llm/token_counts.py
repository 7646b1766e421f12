"""Exact token-length histogram of a corpus, and what it tells about every context limit."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wikipulse.llm.storage import stored

#: The split pattern that belongs to byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths in a block of the running sums.
_RANGE = 1024


def token_lengths(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row (``n_tokens``) per document: the length of its whole encoded text.

    ``ranks_path`` is a tiktoken rank file of a few megabytes, sent to the tasks. A null
    text has length 0, and strings that look like special tokens are ordinary text.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(encode(t.as_py() or "")) for t in batch.column(0)], pa.int64())],
                                             names=["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")


def context_table(lengths: DataFrame) -> DataFrame:
    """For every occurring document length, taken as a context limit, exact corpus totals.

    Columns: ``n_tokens`` (the limit), ``documents`` of that length, ``documents_within``
    and ``share_within`` (documents no longer than it), ``documents_over``,
    ``tokens_truncated_to`` (tokens left when every document is cut to the limit) and
    ``tokens_lost``. A quantile q is the first limit whose ``share_within`` reaches q.

    Totals between two rows follow from the lower row: each further token of the limit
    keeps one more token of each longer document. An empty corpus has no rows.

    The suffix sums run in blocks of 1,024 lengths, joined by the blocks' own totals, so no
    task holds the whole histogram.
    """
    # Stored, since it is read twice and the lengths take far longer to find than to keep.
    histogram = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
                       .withColumn("block", F.floor(F.col("n_tokens") / _RANGE)), "lengths")
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    later = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
        F.sum("d").over(everything).alias("all_d"), F.sum("t").over(everything).alias("all_t"))
    longer = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    over = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_d")
    tokens_over = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("later_t")
    return (histogram.join(blocks, "block")
            .select("n_tokens", "documents", "all_d", "all_t", over.alias("documents_over"), tokens_over.alias("tokens_over"))
            .withColumn("tokens_lost", F.col("tokens_over") - F.col("n_tokens") * F.col("documents_over"))
            .select("n_tokens", "documents", (F.col("all_d") - F.col("documents_over")).alias("documents_within"),
                    (1 - F.col("documents_over") / F.col("all_d")).alias("share_within"), "documents_over",
                    (F.col("all_t") - F.col("tokens_lost")).alias("tokens_truncated_to"), "tokens_lost"))
