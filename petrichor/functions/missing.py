"""Missing-value tests that treat NaN in float columns as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField


def quoted(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """True when the value is null or, in a float column, NaN."""
    c = quoted(field.name)
    if is_float_type(field.dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(field: StructField) -> Column:
    """The value, with NaN in float columns turned into null."""
    c = quoted(field.name)
    if is_float_type(field.dataType):
        return F.when(~F.isnan(c), c)
    return c


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def float_fields(df: DataFrame, names=None) -> list[StructField]:
    fields = [f for f in df.schema.fields if is_float_type(f.dataType)]
    if names is not None:
        by_name = {f.name: f for f in fields}
        fields = [by_name[n] for n in names if n in by_name]
    return fields


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def missing_sql(field: StructField) -> str:
    """SQL text of ``is_missing``: null, or NaN in a float column."""
    c = sql_name(field.name)
    return f"({c} IS NULL OR isnan({c}))" if is_float_type(field.dataType) else f"({c} IS NULL)"


def present_sql(field: StructField) -> str:
    """SQL text of ``present``: the value with NaN as null in float columns."""
    c = sql_name(field.name)
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if is_float_type(field.dataType) else c


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
