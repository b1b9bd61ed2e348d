"""Applying a decision per document without shuffling texts where that can be avoided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.session import stored


def text_key(text: str = "text") -> Column:
    """A 64-bit hash of the text, which together with the id tells documents apart."""
    return F.xxhash64(text)


def keep_where(docs: DataFrame, decisions: DataFrame, condition: str | Column) -> DataFrame:
    """The documents whose row in ``decisions`` (``doc_id``, ``text_key``, ...) meets the condition.

    The shorter one of the two lists, documents to keep or to drop, is written. Spark then knows its size: it
    broadcasts a short list and sorts both sides otherwise. Missing ids match missing ids. Every
    document must have a decision.
    """
    decided = stored(decisions.select("doc_id", "text_key", (condition if isinstance(condition, Column) else F.expr(condition)).alias("keep")), "decisions")
    kept, dropped = decided.agg(F.count_if("keep"), F.count_if(~F.col("keep"))).first()
    by_kept = kept < dropped
    listed = stored(decided.where(F.col("keep") == by_kept).select(F.col("doc_id").alias("listed_id"), F.col("text_key").alias("listed_key")), "listed")
    same = docs["doc_id"].eqNullSafe(listed["listed_id"]) & (text_key(docs["text"]) == listed["listed_key"])
    return docs.join(listed, same, "left_semi" if by_kept else "left_anti")


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of the rows, those with the smallest hashes of ``key``.

    A bound on the hash, taken from the number of rows, holds back all but a few more than that, so what reaches the
    driver does not grow with the number of partitions.
    """
    order, whole = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**40)), 2**40
    bound = int(whole * min(1.0, (1.1 * most + 100) / max(1, rows.count())))
    return rows.where(order < bound).orderBy(order, key).limit(most)


#: Longs in the bitmap of a key filter: 2 MB, a few false hits in a thousand for some ten thousand keys.
FILTER_WORDS = 2**18


def _filter_bit(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))


def listed_in(key: str | Column, keys: DataFrame) -> Column:
    """A condition that holds for every value in the one column of ``keys`` and for few others.

    It comes from a bitmap of fixed size over the values' hashes. Used before a join with ``keys``, it keeps rows from being shuffled
    that have no partner there. With very many keys it lets all rows through, and the join stays right.
    """
    bit = keys.select(_filter_bit(keys.columns[0]).alias("bit"))
    words = bit.groupBy(F.expr("bit div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    every = keys.sparkSession.range(FILTER_WORDS).join(words, F.col("id") == F.col("at"), "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    bitmap = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits"))).alias("words")).select("words.bits").scalar()
    return F.getbit(F.get(bitmap, F.floor(_filter_bit(key) / 64).cast("int")), (_filter_bit(key) % 64).cast("int")) == 1
