"""Global ranks and running totals without a single-task window.

A bare ``Window.orderBy`` moves a whole table into one task. Ranks come from one
range exchange and the row numbers within its tasks. For running totals the order
column is cut into buckets by fixed boundaries (quantiles of the data, or an
even split of a known range such as a 32-bit hash), each bucket is totalled,
the small bucket table gets its own running sum, and a window inside each
``(group, bucket)`` finishes the job.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from petrichor.session import stored

ROWS_PER_BUCKET = 2_000_000
# Largest bucket-offset table that is collected and broadcast; beyond it the
# offsets are joined with a shuffle instead.
MAX_BROADCAST_OFFSETS = 200_000

_BUCKET = "_order_bucket"
_OFFSET = "_offset_"


def _bucketed(df: DataFrame, order: str, buckets: int, value_range) -> DataFrame:
    if buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    if value_range is not None:
        lo, hi = value_range
        width = (hi - lo) / buckets
        b = F.floor((F.col(order).cast("double") - F.lit(float(lo))) / F.lit(width))
        b = F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")
        return df.withColumn(_BUCKET, b)
    probs = [i / buckets for i in range(1, buckets)]
    tmp = "_order_as_double"
    with_num = df.withColumn(tmp, _as_number(df, order))
    bounds = with_num.approxQuantile(tmp, probs, 1.0 / (4 * buckets))
    splits = [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=_BUCKET, handleInvalid="keep")
    out = bucketizer.transform(with_num)
    return out.withColumn(_BUCKET, F.col(_BUCKET).cast("int")).drop(tmp)


def _as_number(df: DataFrame, name: str) -> Column:
    """An order-preserving double for numeric, date and timestamp columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def _order_exprs(order_cols, descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]


def running_totals(
    df: DataFrame,
    order,
    sums: dict[str, str],
    by=(),
    descending: bool = False,
    inclusive: bool = True,
    value_range=None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add, per ``by`` group, running totals of columns in ``order`` order.

    ``order`` is a column name or a list of names; together they must order
    each group's rows totally (ties are not split evenly). ``sums`` maps an
    input column to the name of its running total. ``value_range=(lo, hi)``
    says the first order column is spread evenly over that range, which saves
    the quantile pass. With ``inclusive=False`` a row's own value is left out.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    by = list(by)
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if not by and n > 1:
        # Without groups the window would otherwise run in one task; give every core a bucket.
        buckets = max(buckets, min(n, df.sparkSession.sparkContext.defaultParallelism))
    data = _bucketed(df, order_cols[0], buckets, value_range)

    within = Window.partitionBy(*by, _BUCKET).orderBy(*_order_exprs(order_cols, descending))
    frame = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = data
    for src, dst in sums.items():
        total = F.sum(F.col(src)).over(frame)
        if not inclusive:
            total = total - F.col(src)
        out = out.withColumn(dst, total)

    if buckets > 1:
        sizes = data.groupBy(*by, _BUCKET).agg(*[F.sum(F.col(s)).alias(s) for s in sums])
        ob = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
        before = Window.partitionBy(*by).orderBy(ob).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(
            *by, _BUCKET,
            *[F.coalesce(F.sum(F.col(s)).over(before), F.lit(0)).alias(_OFFSET + s) for s in sums],
        )
        rows = offsets.limit(MAX_BROADCAST_OFFSETS + 1).collect()
        if len(rows) <= MAX_BROADCAST_OFFSETS:
            offsets = F.broadcast(df.sparkSession.createDataFrame(rows, offsets.schema))
        out = out.join(offsets, [*by, _BUCKET], "inner")
        for src, dst in sums.items():
            out = out.withColumn(dst, F.col(dst) + F.col(_OFFSET + src)).drop(_OFFSET + src)
    return out.drop(_BUCKET)


def global_rank(df: DataFrame, order, by=(), rank_col: str = "rank", descending: bool = False, size_col: str | None = None) -> DataFrame:
    """Add a 1-based row number per ``by`` group in ``order`` order, and with ``size_col`` the group's number of rows.

    The input is computed once and stored, and one range exchange sorts it across tasks. Row numbers within a task plus
    the rows that earlier tasks hold of the group give the rank. Equal rows are dealt out like others, so neither one
    large group nor one very common value fills a task; their order among each other follows the stored table.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    names, by = df.columns, list(by)
    given = stored(df.withColumn("_tie", F.monotonically_increasing_id()), "unranked")
    keys = [*[F.col(c).asc() for c in by], *_order_exprs(order_cols, descending), F.col("_tie").asc()]
    # The ids ascend over the sorted tasks: the upper bits number the task, the lower 33 the row in it.
    ranged = given.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("_task", F.shiftright("_at", 33)), "ranked")

    held = ranged.groupBy(*by, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    earlier = F.sum("_rows").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    # One row per task and group; stored, so that Spark knows its size and broadcasts it only while it is small.
    starts = stored(held.select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_task").alias("_held_by"),
        (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(group).alias("_size")), "rank-starts")
    same = ranged["_task"] == starts["_held_by"]
    for i, c in enumerate(by):
        same = same & ranged[c].eqNullSafe(starts[f"_by{i}"])
    sizes = [F.col("_size").alias(size_col)] if size_col else []
    return ranged.join(starts, same).select(*names, (F.col("_at") + F.col("_shift")).alias(rank_col), *sizes)
