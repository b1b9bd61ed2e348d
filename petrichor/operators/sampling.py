"""Repeatable splits, folds, epoch shuffles and batches.

All of them are functions of key values alone (a seeded hash or the key's own
order), so the result is the same for any partitioning or row order. Ordered
work uses ``global_rank``, never a single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.functions.hashing import HASH_SPACE, seeded_hash
from petrichor.functions.missing import quoted
from petrichor.operators.ordering import global_rank

#: The upper bits of a hash, by which rows are counted to find where a holdout ends.
UPPER_BITS = 16


def _holdout_end(hashed: DataFrame, test_size: float):
    """The last row (``_h``, ``_k``) of a holdout, with the number of its equals that are test rows (``taken``) and that exist (``rows``).

    Rows are counted by the upper bits of their hash, then one by one where the holdout ends, so they are not sorted.
    """
    upper = F.shiftright("_h", 32 - UPPER_BITS)
    counts = hashed.groupBy(upper.alias("upper")).agg(F.count("*").alias("rows")).collect()
    wanted = math.ceil(float(test_size) * sum(r["rows"] for r in counts))
    for part in sorted(counts, key=lambda r: r["upper"]) if wanted > 0 else ():
        if wanted <= part["rows"]:
            near = hashed.where(upper == part["upper"]).groupBy("_h", "_k").agg(F.count("*").alias("rows"))
            for row in near.orderBy("_h", "_k").collect():
                if wanted <= row["rows"]:
                    return row["_h"], row["_k"], wanted, row["rows"]
                wanted -= row["rows"]
        wanted -= part["rows"]
    return None


def train_test_split(df: DataFrame, key: str, test_size: float = 0.3, seed=0,
                     exact: bool = True, split_col: str = "split") -> DataFrame:
    """Mark each row 'test' or 'train' by a seeded hash of its key.

    With ``exact`` the ``ceil(test_size * n)`` rows with the smallest
    (hash, key) are 'test', like a seeded shuffle-and-cut; otherwise a row is
    'test' when its hash falls below ``test_size`` of the hash range, which
    needs no count and no rank.
    """
    h = seeded_hash(seed, quoted(key))
    if not exact:
        return df.withColumn(split_col, F.when(h < int(test_size * HASH_SPACE), "test").otherwise("train"))
    end = _holdout_end(df.select(h.alias("_h"), quoted(key).alias("_k")), test_size)
    if end is None:
        return df.withColumn(split_col, F.lit("train"))
    last_hash, last_key, taken, equals = end
    here = F.struct(h.alias("_h"), quoted(key).alias("_k"))
    last = F.struct(F.lit(last_hash).cast("bigint").alias("_h"), F.lit(last_key).cast(df.schema[key].dataType).alias("_k"))
    split = df.withColumn(split_col, F.when(here <= last, "test").otherwise("train"))
    if taken == equals:
        return split
    # The holdout ends among rows with the same key, so these are numbered.
    tied = global_rank(df.where(here == last), key, rank_col="_r")
    tied = tied.withColumn(split_col, F.when(F.col("_r") <= taken, "test").otherwise("train")).drop("_r")
    return split.where(here != last).unionByName(tied)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, fold_col: str = "fold") -> DataFrame:
    """Cut each label's rows, in key order, into ``k`` contiguous near-equal folds.

    Fold ``i`` of a class with ``m`` rows holds ranks ``i*m//k + 1`` to
    ``(i+1)*m//k``, so sizes differ by at most one within a class.
    """
    ranked = global_rank(df.where(F.col(label).isNotNull()), key, by=[label], rank_col="_r", size_col="_m")
    fold = F.floor((F.col("_r") - 1) * F.lit(k) / F.col("_m")).cast("int")
    return ranked.withColumn(fold_col, fold).drop("_r", "_m")


def shuffle_epoch(df: DataFrame, key: str, epoch: int, seed=0, position_col: str = "position") -> DataFrame:
    """A seeded permutation 1..n of the rows for one epoch."""
    h = seeded_hash(f"{seed}:{epoch}", quoted(key))
    ranked = global_rank(df.withColumn("_h", h), ["_h", key], rank_col=position_col)
    return ranked.drop("_h")


def assign_batches(df: DataFrame, order: str, batch_size: int = 32, by=(), batch_col: str = "batch") -> DataFrame:
    """Consecutive batches of ``batch_size`` rows in ``order`` order; the last may be short."""
    ranked = global_rank(df, order, by=by, rank_col="_r")
    return ranked.withColumn(batch_col, F.floor((F.col("_r") - 1) / F.lit(batch_size)).cast("bigint")).drop("_r")
