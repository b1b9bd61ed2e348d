"""Small builders for the cross-check SQL kept beside each job (DuckDB dialect)."""

from __future__ import annotations


def missing_sql(name: str, dtype: str) -> str:
    if dtype == "double":
        return f'("{name}" IS NULL OR isnan("{name}"))'
    return f'("{name}" IS NULL)'


def present_sql(name: str) -> str:
    return f'CASE WHEN NOT isnan("{name}") THEN "{name}" END'


def flag_sql(name: str) -> str:
    t = f'lower(trim("{name}"))'
    return f"CASE WHEN {t} = 'yes' THEN 1 WHEN {t} = 'no' THEN 0 END"


def hash_sql(seed_text: str, key: str) -> str:
    return f"('0x' || substr(md5('{seed_text}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"
