"""Reading headed CSV files of any layout: records over several lines, and column types found in the data.

A line may start inside a quoted field that an earlier line has opened. Whether it does depends on all lines before it,
but each line only opens, closes or keeps the quoting. Lines are therefore judged in chunks, the chunks of a file are
chained, and so a file can be read by many tasks wherever it is cut. Files without such fields are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petrichor.session import stored
from petrichor.sources.landed import NULL_MARKERS, csv_fields, unquoted

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
#: A text that ends within a quoted field: complete fields, then a quote that is not closed.
ENDS_QUOTED = rf'^(?:(?:{_OPEN_FIELD}"[^,]*+|[^",][^,]*+)?,)*+{_OPEN_FIELD}\z'
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their file (``path``), the piece of it they were read from (``part``) and their ``place`` in that."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def _with_quoting(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``if_out`` and ``if_in``: whether a row starts quoted if its group starts outside or inside quotes.

    ``from_out`` and ``from_in`` say whether a row ends quoted for either start. The last earlier row for which they agree
    settles the quoting; after it only the rows that turn it over count.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.sum((F.col("from_out") & ~F.col("from_in")).cast("int")).over(before)
    rows = rows.withColumn("_turns", F.coalesce(turns, F.lit(0)))
    settles = F.when(F.col("from_out") == F.col("from_in"), F.struct(F.col("from_out").alias("quoted"), "_turns"))
    rows = rows.withColumn("_last", F.last(settles, ignorenulls=True).over(before))
    turned = (F.col("_turns") - F.coalesce("_last._turns", F.lit(0))) % 2 == 1
    starts = {name: F.coalesce("_last.quoted", F.lit(quoted)) != turned for name, quoted in (("if_out", False), ("if_in", True))}
    return rows.withColumns(starts).drop("_turns", "_last")


def csv_records(lines: DataFrame) -> DataFrame:
    """The records of CSV files given as lines (``path``, ``part``, ``place``, ``line``).

    ``part`` and, within it, ``place`` order the lines of a file. Returns ``path``, the ``part`` and ``place`` of the record's first line,
    ``record`` and ``closed``. A record whose last quote is never closed runs to the end of its file; only its first
    line is returned. Empty lines between records are left out.
    """
    judged = lines.withColumns({
        "from_out": F.col("line").rlike(ENDS_QUOTED), "from_in": F.concat(F.lit('"'), "line").rlike(ENDS_QUOTED)})
    open_files = stored(judged.where("from_out").select("path").distinct(), "multi-line-files")
    plain = lines.join(open_files, "path", "left_anti").select("path", "part", "place", F.col("line").alias("record"), F.lit(True).alias("closed"))

    spread = _with_quoting(judged.join(open_files, "path", "left_semi"), ["path", "part"], "place")
    upto = Window.partitionBy("path", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = {f"first_{start}": F.last(F.when(~F.col(start), F.struct("part", "place")), ignorenulls=True).over(upto) for start in ("if_out", "if_in")}
    spread = stored(spread.withColumns(first), "multi-line-rows")

    def given(start: str, inside: str, outside: str) -> Column:
        return F.when(F.col(start), F.col(inside)).otherwise(F.col(outside))

    ends = F.struct(given("if_out", "from_in", "from_out").alias("from_out"), given("if_in", "from_in", "from_out").alias("from_in"),
                    "first_if_out", "first_if_in")
    chunks = spread.groupBy("path", "part").agg(F.max_by(ends, "place").alias("end")).select("path", "part", "end.*")
    chunks = _with_quoting(chunks, ["path"], "part")
    last_first = given("if_out", "first_if_in", "first_if_out")
    chain = Window.partitionBy("path").orderBy("part")
    known = F.last(last_first, ignorenulls=True).over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    unclosed = F.when(F.lead("part").over(chain).isNull() & given("if_out", "from_in", "from_out"), F.col("_known"))
    chunks = chunks.withColumn("_known", known).select(
        "path", "part", F.col("if_out").alias("starts_quoted"), F.lag("_known").over(chain).alias("carried"), unclosed.alias("_unclosed"))
    chunks = stored(chunks.withColumn("unclosed", F.max("_unclosed").over(Window.partitionBy("path"))).drop("_unclosed"), "multi-line-chunks")

    placed = spread.join(chunks, ["path", "part"]).select(
        "path", F.struct("part", "place").alias("at"), "line", "unclosed",
        F.coalesce(given("starts_quoted", "first_if_in", "first_if_out"), "carried").alias("first"),
        (~given("starts_quoted", "if_in", "if_out") & ~F.col("from_out")).alias("single"))
    ended = F.col("unclosed").isNull() | (F.col("first") != F.col("unclosed"))
    single = placed.where(ended & F.col("single")).select("path", "first", F.col("line").alias("record"), F.lit(True).alias("closed"))
    broken = placed.where(~ended & (F.col("at") == F.col("first"))).select("path", "first", F.col("line").alias("record"), F.lit(False).alias("closed"))
    several = placed.where(ended & ~F.col("single")).groupBy("path", "first").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"))
    several = several.select("path", "first", F.array_join("lines.line", "\n").alias("record"), F.lit(True).alias("closed"))
    joined = single.unionByName(broken).unionByName(several).select("path", "first.part", "first.place", "record", "closed")
    return plain.unionByName(joined).where("record <> ''")


def csv_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into ``fields``, and take the first record of each file as its header.

    Returns the headers (``path``, ``names``) and the other records with ``fields`` and ``reason``, which is null for a good one.
    """
    records = stored(records.withColumn("fields", F.transform(csv_fields(F.col("record")), unquoted)), "csv-records")
    # One row per file; stored, so that Spark knows its size and leaves the records where they are.
    opening = stored(records.groupBy("path").agg(F.min("part").alias("part")), "csv-openings")
    headers = records.join(opening, ["path", "part"]).groupBy("path").agg(F.min_by(F.struct("part", "place", "fields"), "place").alias("h"))
    headers = stored(headers.select("path", F.struct("h.part", "h.place").alias("header_at"), F.col("h.fields").alias("names")), "csv-headers")
    reason = F.when(~F.col("closed"), F.lit("unclosed_quote")).when(F.size("fields") != F.size("names"), F.lit("field_count"))
    rows = records.join(headers, "path").where(F.struct("part", "place") != F.col("header_at")).withColumn("reason", reason)
    return headers.select("path", "names"), rows.drop("header_at", "closed")


def present(cell: Column) -> Column:
    """The trimmed cell, or null where it holds a missing-value marker."""
    return F.when(~F.trim(cell).isin(*NULL_MARKERS), F.trim(cell))


def column_types(cells: DataFrame, by: list[str]) -> DataFrame:
    """The narrowest type that holds every ``cell`` of a column, from one aggregate over all cells.

    Columns are told apart by ``by``. ``type`` is bigint, double, date or string, and double for a column without values. ``rows``, ``missing`` and the
    ``mean`` of numeric columns come from the same pass.
    """
    value, number = F.col("value"), F.when(F.col("value").rlike(DECIMAL), F.col("value").try_cast("double"))
    found = cells.select(*by, present(F.col("cell")).alias("value")).groupBy(*by).agg(
        F.count("*").alias("rows"), F.count_if(value.isNull()).alias("missing"), F.avg(number).alias("_mean"),
        F.bool_and(F.when(value.rlike(WHOLE), value.try_cast("bigint").isNotNull()).otherwise(value.isNull())).alias("_whole"), F.bool_and(value.rlike(DECIMAL)).alias("_decimal"),
        F.bool_and(F.when(value.rlike(DAY), F.try_to_date(value, "yyyy-MM-dd").isNotNull()).otherwise(value.isNull())).alias("_day"))
    # Missing cells fit every type, and double is the type of a column that has no others.
    kind = (F.when(F.col("_decimal").isNull(), "double").when(F.col("_whole"), "bigint").when(F.col("_decimal"), "double")
            .when(F.col("_day"), "date").otherwise("string"))
    return found.select(*by, kind.alias("type"), "rows", "missing", F.when(kind.isin("bigint", "double"), F.col("_mean")).alias("mean"))


def typed(cell: Column, kind: str) -> Column:
    """A cell as a value of the type; text stays as written, and a cell that does not fit is null."""
    value = present(cell)
    return F.when(value.isNotNull(), cell) if kind == "string" else value.try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The records of headed CSV files (a file, folder or pattern) with typed columns; missing-value markers become null.

    Without a schema every column gets the narrowest type that holds all its cells. Files may name different columns or order
    them differently; a column that a file lacks is null there. Records with another number of fields than their header, or
    with an unclosed quote, are left out.
    """
    headers, rows = csv_rows(csv_records(file_lines(spark, path)))
    good = rows.where("reason IS NULL")
    if schema is None:
        cells = good.select(F.explode(F.arrays_zip("names", "fields")).alias("c")).select("c.names", F.col("c.fields").alias("cell"))
        types = {r.names: r.type for r in column_types(cells, ["names"]).collect()}
        named = headers.select(F.posexplode("names").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()
        columns = [(r.name, types.get(r.name, "double")) for r in named]
    else:
        wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        columns = [(f.name, f.dataType.simpleString()) for f in wanted]
    cell = lambda name: F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)
    return good.select(*[typed(cell(name), kind).alias(name) for name, kind in columns])
