"""Compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import timezone

import duckdb


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(_norm(x)) for x in v) + "]"
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Means of short decimals may lie midway between two rounded values, where the order of a sum decides; the shift keeps them off it.
        r = round(v + 1e-10, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def duck_rows(sql: str, data_dir: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(cols, rows, order=None):
    idx = [cols.index(c) for c in (order or cols)]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(df, sql: str, data_dir: str, tables):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir, tables)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = as_multiset(scols, srows)
    b = as_multiset(dcols, drows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(f"{len(srows)} spark rows vs {len(drows)} duckdb rows; only spark: {only_s}; only duckdb: {only_d}")
