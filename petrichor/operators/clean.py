"""Row and column cleaning: de-duplication, pruning, filtering and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrichor.functions.missing import is_missing, quoted
from petrichor.operators.profile import sparse_columns
from petrichor.session import stored

#: Cells that the keys of a group are dealt into when the smallest are sought.
KEY_CELLS = 256


def once_per_key(df: DataFrame, key, columns=None) -> DataFrame:
    """Keep one row per key value, for tables whose rows equal in key are exact copies.

    The wanted columns are projected first, and copies collapse within each task
    before the shuffle, so a record that was sent very often does not fill one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else df.columns
    for k in keys:
        if k not in cols:
            cols = [k] + cols
    return df.select(*[quoted(c) for c in cols]).distinct()


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.15) -> DataFrame:
    """Drop columns whose missing fraction is strictly above ``max_missing``; keep every row."""
    return df.drop(*sparse_columns(df, max_missing))


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop named columns; a name the table lacks is an error, not a silent no-op."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise KeyError(f"columns not found: {absent}")
    return df.drop(*columns)


def drop_incomplete_rows(df: DataFrame, columns=None) -> DataFrame:
    """Keep rows with a value (not null, not NaN) in every listed column (default all)."""
    names = set(df.columns if columns is None else columns)
    cond = F.lit(True)
    for f in df.schema.fields:
        if f.name in names:
            cond = cond & ~is_missing(f)
    return df.where(cond)


def _smallest(keys: DataFrame, key: str, n: int, by: list[str]) -> DataFrame:
    """The rows with the ``n`` smallest keys, per group if there are groups."""
    if not by:
        return keys.orderBy(quoted(key)).limit(n)
    nth = F.row_number().over(Window.partitionBy(*map(quoted, by)).orderBy(quoted(key)))
    return keys.withColumn("_nth", nth).where(F.col("_nth") <= n).drop("_nth")


def first_rows(df: DataFrame, key: str, n: int = 5, by=()) -> DataFrame:
    """The rows holding the ``n`` smallest distinct key values (per ``by`` group), copies once.

    Keys are dealt into ``KEY_CELLS`` cells by their hash, and each task sends on the smallest key of each cell. The ``n``-th smallest of
    these bounds the wanted keys from above, so a second scan passes on few rows, however often a record was sent. Rows
    without a key or group are left out.
    """
    groups = list(by)
    rows = df.select(*[quoted(c) for c in df.columns]).dropna(subset=[*groups, key])
    cells = rows.groupBy(*map(quoted, groups), F.pmod(F.hash(quoted(key)), F.lit(KEY_CELLS)).alias("_cell")).agg(F.min(quoted(key)).alias("_key"))
    lowest = _smallest(cells.drop("_cell"), "_key", n, groups)
    if groups:
        bounds = stored(lowest.groupBy(*map(quoted, groups)).agg(F.max("_key").alias("_bound")), "key-bounds")
        near = rows.join(bounds, groups).where(quoted(key) <= F.col("_bound"))
    else:
        near = rows.where(quoted(key) <= F.lit(lowest.agg(F.max("_key")).first()[0]))
    near = stored(near.select(*[quoted(c) for c in df.columns]).distinct(), "near-rows")
    wanted = _smallest(near.select(*map(quoted, [*groups, key])).distinct(), key, n, groups)
    return near.join(wanted, [*groups, key], "left_semi").select(*[quoted(c) for c in df.columns])


def lookup_rows(df: DataFrame, key: str, ids) -> DataFrame:
    """Rows whose key is among ``ids`` (a DataFrame with a ``key`` column, or a list)."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(quoted(key).alias(key)).where(F.col(key).isNotNull()).distinct()
        return df.join(wanted, key, "left_semi")
    return df.where(quoted(key).isin(list(ids)))


def align_by_key(frames, key) -> DataFrame:
    """Place keyed results side by side: a full outer join of every frame on ``key``."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, key, "full")
    return out


def attach_columns(df: DataFrame, other: DataFrame, key, columns) -> DataFrame:
    """Replace ``columns`` of ``df`` by those of ``other`` matched on ``key`` (a name or a list); null without a match.

    A key should occur once in ``other``, as each of its rows gives a row of the result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.drop(*columns).join(other.select(*keys, *columns), keys, "left").select(*df.columns)
