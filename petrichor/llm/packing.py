"""Packing documents into batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.mixing import word_count
from petrichor.llm.permute import with_running_totals
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Longest sequence, number of length buckets, and tokens in a batch, padding included.
LONGEST, BUCKETS, BATCH_TOKENS = 2048, 16, 65_536


def bucket_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths for at most ``buckets`` buckets that make the total padding smallest.

    ``counts[n]`` is the number of sequences with n tokens. Dynamic programming over the lengths that
    occur: the best cut for k buckets up to a length extends the best one for k - 1 up to a shorter length.
    """
    lengths = np.flatnonzero(counts)
    if not lengths.size:
        return []
    before = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(float)
    # padded[i, j]: tokens of the sequences with lengths i to j - 1, all padded to the last one
    padded = np.where(np.tri(len(before), k=-1).T > 0, (before[None, :] - before[:, None]) * np.concatenate([[0], lengths])[None, :], np.inf)
    best, cuts = padded[0].copy(), []
    best[0] = 0
    for _ in range(min(buckets, len(lengths)) - 1):
        total = best[:, None] + padded
        np.fill_diagonal(total, best)
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    end, ends = len(lengths), []
    for cut in [*reversed(cuts), np.zeros(len(before), dtype=int)]:
        if end and cut[end] < end:
            ends.append(int(lengths[end - 1]))
            end = cut[end]
    return sorted(ends)


def pack(rows: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 0) -> DataFrame:
    """Assign the sequences of ``rows`` (``doc_id``, ``size`` in tokens) to batches of similar lengths.

    A document over ``longest`` tokens is cut into consecutive sequences, so that no token is lost. The lengths
    of all sequences are counted, and dynamic programming picks the bucket lengths with the least padding.
    Within a bucket, sequences in random order fill batches of ``batch_tokens`` padded tokens.

    Returns a row per sequence: ``doc_id``, ``first_token``, ``length``, ``padded_length`` (the bucket), ``batch`` (from 0 in
    each bucket) and ``place`` in the batch. Rows of size 0 or null have no sequence. Repeated rows are packed
    once each, null ids like others, and further columns are not read.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long"))
    cut = rows.where("size > 0").select("doc_id", "size", F.explode(starts).alias("first_token"))
    cut = stored(cut.select("doc_id", "first_token", F.least(F.col("size") - F.col("first_token"), F.lit(longest)).cast("int").alias("length"))
                 .withColumn("id", F.monotonically_increasing_id()), "sequences")
    counts = np.zeros(longest + 1, dtype=np.int64)
    for length, count in cut.groupBy("length").count().collect():
        counts[length] = count
    padded = F.array(*[F.lit(n) for n in bucket_lengths(counts, buckets)]).cast("array<int>")
    bucketed = cut.withColumns({
        "padded_length": F.array_min(F.filter(padded, lambda n: n >= F.col("length"))), "order": F.xxhash64(F.lit(seed), "id")})
    placed = with_running_totals(bucketed, "padded_length", "order", {"place": F.lit(1).cast("long")}, ties=["id"])
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length"))).cast("long")
    return placed.select(
        "doc_id", "first_token", "length", "padded_length", F.floor(F.col("place") / per_batch).alias("batch"), (F.col("place") % per_batch).cast("int").alias("place"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Batches for whole documents, their words counted as tokens."""
    return pack(docs.select("doc_id", word_count().alias("size")))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sequences with their length bucket, batch and place."""
    return packed_documents(read_table(spark, data_dir, "documents"))
