"""Tables kept as numbered versions in the shared folder.

Every write makes a new folder ``v=<number>-<id>`` under the table's own. It counts once Spark has
marked it complete, so the newest complete folder is the current table, a run that dies part-way
changes nothing, and whoever reads an earlier version keeps it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Versions that this application has written; only these may be deleted.
_written: list[str] = []


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete versions of a table, oldest first."""
    path, fs = _file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    return [f"{root}/{name}" for name in sorted(names) if name.startswith("v=") and fs.exists(path(f"{root}/{name}/_SUCCESS"))]


def write_version(df: DataFrame, root: str, partition_by=(), keep: int | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table under ``root`` and return that version.

    With ``keep`` only so many versions stay of those that this application has written for the table; their readers
    must have finished. Versions of other applications are never touched. Partition columns come last.
    """
    spark = df.sparkSession
    number = max((int(v.rsplit("/v=", 1)[1].split("-")[0]) for v in versions(spark, root)), default=0) + 1
    folder = f"{root}/v={number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(folder)
    _written.append(folder)
    if keep is not None:
        path, fs = _file_system(spark, root)
        own = [v for v in _written if v.startswith(f"{root}/v=")]
        for old in own[:max(0, len(own) - keep)]:
            fs.delete(path(old), True)
            _written.remove(old)
    return spark.read.schema(df.schema).parquet(folder)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """The current table under ``root``."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(found[-1])
