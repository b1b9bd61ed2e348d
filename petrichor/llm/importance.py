"""Drawing documents so that their word sequences come near those of a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.rows import keep_where, text_key
from petrichor.operators.ordering import global_rank
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Longest run of words that is a feature, and hash buckets of the features.
LONGEST_RUN, BUCKETS = 3, 10_000
#: Documents with fewer words are not drawn; share of the others that is, in percent.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
SEED = 42
#: What lies between lower-cased words: ASCII other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text whose features are held at once; a longer text is treated alone.
TEXT_BYTES = 4_000_000


def shifted_crc(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRC-32 values contribute once so many bytes follow: ``crc(a + b) = shifted_crc(crc(a), len(b)) ^ crc(b)``.

    The shift is linear in the bits, so a table per length and byte of the value gives it for all values.
    """
    shifted = np.empty_like(crcs)
    for length in np.unique(lengths):
        zeros, chosen = bytes(int(length)), np.flatnonzero(lengths == length)
        bits = np.array([zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)], dtype=np.uint32).reshape(4, 8)
        table = np.bitwise_xor.reduce(np.where(np.arange(256)[:, None] >> np.arange(8) & 1, bits[:, None, :], 0), axis=2).astype(np.uint32)
        values = crcs[chosen]
        shifted[chosen] = table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]
    return shifted


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the text that each run of the texts belongs to, and its bucket.

    The runs of a text stand in order. Words are dictionary-encoded; a run is the pair of the run before its last word and that
    word, and every distinct pair is hashed once. A missing text has no words.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAPS)
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    present = pc.greater(pc.binary_length(words), 0)
    words, owner = pc.dictionary_encode(words.filter(present)), owners.filter(present).to_numpy()
    spaced = [b" " + word.encode() for word in words.dictionary.to_pylist()]
    lengths = np.fromiter(map(len, spaced), np.int64, len(spaced))
    spaced_crcs = np.fromiter(map(zlib.crc32, spaced), np.uint32, len(spaced))
    last = words.indices.to_numpy()
    runs, crcs = last, np.fromiter((zlib.crc32(word[1:]) for word in spaced), np.uint32, len(spaced))
    for length in range(1, LONGEST_RUN + 1):
        yield owner[:len(runs)][runs >= 0], (crcs % BUCKETS)[runs[runs >= 0]]
        # The next word must belong to the same text; -1 marks runs that end before it.
        goes_on = (runs[:-1] >= 0) & (owner[:len(runs) - 1] == owner[length:len(runs) + length - 1])
        pairs = runs[:-1][goes_on].astype(np.int64) * len(spaced) + last[length:][goes_on]
        coded = pc.dictionary_encode(pa.array(pairs))
        before, word = np.divmod(coded.dictionary.to_numpy(), max(1, len(spaced)))
        crcs = shifted_crc(crcs[before], lengths[word]) ^ spaced_crcs[word]
        runs = np.full(len(goes_on), -1, dtype=np.int64)
        runs[goes_on] = coded.indices.to_numpy()


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TEXT_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket; every task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch):
                for _, buckets in word_runs(piece["text"]):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((float(t) + 1) * s_all / ((float(s) + 1) * t_all) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains, for every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                columns = np.zeros((3, len(piece)), dtype=np.int64)
                for length, (owner, buckets) in enumerate(word_runs(piece["text"])):
                    edges = np.searchsorted(owner, np.arange(len(piece) + 1))
                    sums = np.concatenate([[0], np.cumsum(gain[buckets])])
                    columns[0] += np.diff(edges) if length == 0 else 0
                    columns[1:] += np.diff(edges), np.diff(sums[edges])
                yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["text_key"], *map(pa.array, columns)], ["doc_id", "text_key", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        measure, f"doc_id {kind}, text_key bigint, n_words bigint, n_features bigint, weight bigint")


def importance(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """A row per document of ``docs`` (``doc_id``, ``text``) with its weight towards the texts of ``target``, and its place in the draw.

    Features are all runs of one to ``LONGEST_RUN`` words. ``score`` is the weight plus Gumbel noise from a hash of the id, so the
    ``percent`` of the documents with the highest scores are a draw without replacement by weight. They get a ``rank`` from 1;
    it is null for the others and for documents of fewer than ``LEAST_WORDS`` words.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Missing texts have no features, a missing id is
    hashed as an empty one, and repeated rows stand next to each other in the draw. Other columns are not read.
    """
    weighed = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    rows = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance")
    long_enough = F.col("n_words") >= LEAST_WORDS
    ranked = global_rank(rows.where(long_enough).withColumn("least_first", -F.col("score")), ["least_first", "doc_id"], rank_col="place", size_col="size")
    drawn = ranked.withColumn("rank", F.expr(f"if(place <= {percent} * size div 100, place, NULL)")).select(*rows.columns, "rank")
    return drawn.unionByName(rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat a drawn one are drawn with it."""
    ranks = importance(docs, target, percent, seed).groupBy("doc_id", "text_key").agg(F.min("rank").alias("rank"))
    return keep_where(docs, ranks, "rank IS NOT NULL")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution, and which ones a draw by importance takes."""
    found = importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
