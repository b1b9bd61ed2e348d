"""Session settings and the shared work folder.

Jobs that write tables, models or streaming checkpoints place them under the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: The longest method, in bytes, that the JVM compiles. It interprets longer ones, which takes several times as long.
LONGEST_COMPILED = 8000
_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_wide_jobs, _lock = {"running": 0, "limit": None}, threading.Lock()


@contextmanager
def wide_rows(spark: SparkSession):
    """Have jobs over tables with many columns run as methods that the JVM compiles; the session's own limit returns with the last such job."""
    with _lock:
        if not _wide_jobs["running"]:
            _wide_jobs["limit"] = spark.conf.get(_LIMIT)
            spark.conf.set(_LIMIT, LONGEST_COMPILED)
        _wide_jobs["running"] += 1
    try:
        yield
    finally:
        with _lock:
            _wide_jobs["running"] -= 1
            if not _wide_jobs["running"]:
                spark.conf.set(_LIMIT, _wide_jobs["limit"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder ``spark.checkpoint.dir`` names, so a later application
    finds what an earlier one stored; where it is unset, the session's warehouse
    folder is used.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "models", "forest")``."""
    return "/".join([checkpoint_root(spark), "petrichor", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def stored(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared one and return the table read back.

    Later passes read only the columns they need, survive lost executors and know the table's size. The folder
    is deleted when the application ends.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    _delete_at_end(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_at_end(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder that this run has made once the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
