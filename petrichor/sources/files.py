"""Reading weather exports and sentence files straight from CSV / TSV files.

Headers name the columns, double quotes protect commas and a doubled quote is
one quote. Cells holding a missing-value marker become null
and numeric columns are cast only when the whole cell is a decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.sources.csv_records import csv_records, file_lines
from petrichor.sources.landed import csv_fields, parse_csv_lines
from petrichor.sources.weather import EXPORT_COLUMNS, NUMERIC_COLUMNS


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed weather observations from headed CSV files; a column absent from a file is null.

    Files may have different headers: each record is read by its own file's, which is the one that names ``Date``.
    A cell that cannot be read as its column's type is null.
    """
    records = csv_records(file_lines(spark, path)).select("path", F.col("record").alias("line"))
    header = F.exists(csv_fields(F.col("line")), lambda f: F.trim(F.replace(f, F.lit('"'), F.lit(""))) == "Date")
    numbered = records.withColumn("line_no", F.when(header, 1).otherwise(2))
    return parse_csv_lines(numbered, EXPORT_COLUMNS, NUMERIC_COLUMNS, ["Date"]).select(*EXPORT_COLUMNS)


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """``sentence`` and ``label`` from headed tab-separated files (one file or folder per split)."""
    raw = (spark.read.option("header", True).option("sep", "\t").option("quote", '"').option("escape", '"')
           .option("inferSchema", False).csv(path))
    label = F.trim(F.col("label"))
    return raw.select(F.col("sentence"), F.when(label.isin("0", "1"), label.cast("int")).alias("label"))
