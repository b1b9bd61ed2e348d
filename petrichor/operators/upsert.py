"""Keeping one current row per key from a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key, order) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, kept whole.

    ``max_by`` over a struct is an ordinary aggregate with a map-side partial
    step, so a key with many deliveries costs no more shuffle than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [order] if isinstance(order, str) else list(order)
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order_cols])
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def merge_latest(current: DataFrame, deliveries: DataFrame, key, order) -> DataFrame:
    """Merge deliveries into a current table: per key the latest ``order`` wins, row replaced whole.

    The result depends only on the set of rows seen, so re-applying a batch,
    applying batches in another order or split differently gives the same table,
    and a delivery older than the current row changes nothing.
    """
    return latest_per_key(current.unionByName(deliveries), key, order)


def month_of(day: str) -> Column:
    """The month a row is stored under; rows without a day have one of their own."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


def _month_folders(spark, root: str) -> tuple[int, dict[str, str]]:
    """The last version under ``root``, and for each month the folder of the newest complete version that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(int(f.getPath().getName()[2:]) for f in fs.listStatus(base) if f.getPath().getName().startswith("v=")) if fs.exists(base) else []
    months = {}
    for version in versions:
        folder = f"{root}/v={version:06d}"
        if fs.exists(path(folder, "_SUCCESS")):
            names = [f.getPath().getName() for f in fs.listStatus(path(folder))]
            months |= {name.removeprefix("month="): f"{folder}/{name}" for name in names if name.startswith("month=")}
    return max(versions, default=0), months


def read_current(spark, root: str, schema, months=None) -> DataFrame:
    """The current rows under ``root``, of the given months or of all."""
    folders = [folder for month, folder in _month_folders(spark, root)[1].items() if months is None or month in months]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_months(spark, rows: DataFrame, root: str, day: str) -> None:
    """Write ``rows`` as the new content of their months; the other months stay as they are.

    The months form a new version, which counts once it is complete. A run that dies part-way therefore
    leaves the current table untouched and can simply be repeated.
    """
    target = f"{root}/v={_month_folders(spark, root)[0] + 1:06d}"
    rows.withColumn("month", month_of(day)).hint("rebalance", "month").write.partitionBy("month").parquet(target)


def upsert_by_month(spark, deliveries: DataFrame, root: str, key, order, day: str = "Date") -> list[str]:
    """Merge deliveries into the current table kept under ``root`` and return the months they touch.

    Only those months are read and rewritten. ``day`` must be part of the key, so that a row never changes its month.
    """
    months = [r.month for r in deliveries.select(month_of(day).alias("month")).distinct().collect()]
    if months:
        current = read_current(spark, root, deliveries.schema, months)
        replace_months(spark, merge_latest(current, deliveries, key, order), root, day)
    return months
