"""Landing jobs: typed tables from landed CSV and TSV exports, and the current observation table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions.flags import yes_no_flag
from petrichor.operators import profile
from petrichor.operators.clean import align_by_key, attach_columns
from petrichor.operators.upsert import latest_per_key, read_current, upsert_by_month
from petrichor.session import fresh_work_path, stored, work_path
from petrichor.sources import csv_records, landed
from petrichor.sources.store import write_version
from petrichor.sources.tables import read_table
from petrichor.sources.weather import EXPORT_COLUMNS, KEY, NUMERIC_COLUMNS, STATION_DAY


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def weather_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows from the landed weather CSVs; bad lines go to quarantine."""
    lines = landed_lines(spark, data_dir).where(F.col("path").endswith(".csv"))
    parsed = landed.parse_csv_lines(lines, EXPORT_COLUMNS, NUMERIC_COLUMNS, ["Date"])
    good, _ = landed.write_outcomes(parsed, work_path(spark, "tables", "weather_csv_ingest"))
    return good.select("path", "line_no", *EXPORT_COLUMNS)


def sentence_tsv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sentences from the landed TSVs with their split; bad lines go to quarantine."""
    lines = landed_lines(spark, data_dir).where(F.col("path").endswith(".tsv"))
    parsed = landed.parse_tsv_lines(lines, r"landing/sentences/([^/]+)/")
    good, _ = landed.write_outcomes(parsed, work_path(spark, "tables", "sentence_tsv_ingest"))
    return good.select("path", "line_no", "split", "sentence", "label")


def any_csv_ingest(spark: SparkSession, data_dir: str, lines_per_part: int = 100_000) -> DataFrame:
    """Read the landed CSV files without a given layout and profile each column of each file.

    The good records of all files with the same columns and types become one typed table, partitioned by file; bad records go
    to quarantine with a reason.
    """
    lines = landed_lines(spark, data_dir).where(F.col("path").endswith(".csv"))
    order = F.struct("line_no", "line_id")
    headers, rows = csv_records.csv_rows(csv_records.csv_records(
        lines.select("path", F.floor(F.col("line_no") / lines_per_part).alias("part"), order.alias("place"), "line")))
    tables = fresh_work_path(spark, "tables", "any_csv_ingest")
    bad = rows.where("reason IS NOT NULL")
    write_version(bad.select("path", F.col("place.line_no").alias("line_no"), "reason", "record"), f"{tables}/quarantine")

    good = rows.where("reason IS NULL")
    cells = good.select("path", F.posexplode("fields").alias("at", "cell"))
    columns = headers.select("path", F.posexplode("names").alias("at", "column"))
    found = columns.join(csv_records.column_types(cells, ["path", "at"]), ["path", "at"], "left")
    profile = stored(found.select(
        "path", (F.col("at") + 1).alias("position"), "column", F.coalesce("type", F.lit("double")).alias("type"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("missing", F.lit(0)).alias("missing"), "mean"), "csv-profile")

    layouts = profile.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("position", "column", "type"))).alias("layout"))
    _write_layouts(good, stored(layouts.withColumn("table", F.hex(F.xxhash64("layout"))), "csv-layouts"), tables)
    return profile


def _write_layouts(rows: DataFrame, layouts: DataFrame, root: str) -> None:
    """Write CSV rows as one typed table per distinct layout, under a name derived from the layout.

    A task sorts its rows by table before it writes them, so they are first dealt into tasks of limited size.
    """
    named = rows.join(layouts.select("path", "table"), "path").select("path", "part", "fields", "table")
    rows = write_version(named.hint("rebalance", "path", "part").drop("part"), f"{root}/rows", ["table"])
    layouts = layouts.join(rows.select("table").distinct(), "table", "left_semi").groupBy("table").agg(F.any_value("layout").alias("layout")).collect()

    def write(row) -> None:
        taken, columns = {"path"}, []
        for field in row.layout:
            # A missing or repeated name gets its position, since a table needs distinct ones.
            name = field.column if field.column and field.column.lower() not in taken else f"{field.column}_{field.position}"
            taken.add(name.lower())
            columns.append(csv_records.typed(F.get("fields", F.lit(field.position - 1)), field.type).alias(name))
        write_version(rows.where(F.col("table") == row.table).select("path", *columns), f"{root}/{row.table}", ["path"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, layouts))


def weather_observation_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the deliveries into the current observation table (one row per station and day, latest wins).

    ``table`` is the folder that holds the current table by month of the observed day; merging the
    same deliveries again gives the same table. Without it the deliveries start a new table.
    """
    deliveries = read_table(spark, data_dir, "weather_obs")
    root = table or fresh_work_path(spark, "tables", "current_observations")
    upsert_by_month(spark, deliveries, root, STATION_DAY, ["ingested_at", KEY])
    return read_current(spark, root, deliveries.schema)


CURRENT_OBSERVATIONS_SQL = """
SELECT * FROM weather_obs
QUALIFY row_number() OVER (PARTITION BY station_id, Date ORDER BY ingested_at DESC, obs_id DESC) = 1
"""


def rain_target_from_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether it rained on the day after each station's day, from that day's own record or else as reported."""
    current = latest_per_key(read_table(spark, data_dir, "weather_obs").select(
        *STATION_DAY, "RainToday", "RainTomorrow", "ingested_at", KEY), STATION_DAY, ["ingested_at", KEY])
    next_day = current.select("station_id", F.date_sub("Date", 1).alias("Date"), yes_no_flag(F.col("RainToday")).alias("observed"))
    reported = current.select(*STATION_DAY, yes_no_flag(F.col("RainTomorrow")).alias("reported"))
    return reported.join(next_day, STATION_DAY, "left").select(
        *STATION_DAY, "reported", "observed", F.coalesce("observed", "reported").alias("rain_tomorrow"))


NEXT_DAY_TARGET_SQL = """
WITH c AS (SELECT * FROM weather_obs QUALIFY row_number() OVER (PARTITION BY station_id, Date ORDER BY ingested_at DESC, obs_id DESC) = 1),
 f AS (SELECT station_id, Date, CASE lower(trim(RainToday)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS today,
              CASE lower(trim(RainTomorrow)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS reported FROM c)
SELECT f.station_id, f.Date, f.reported, n.today AS observed, coalesce(n.today, f.reported) AS rain_tomorrow
FROM f LEFT JOIN f n ON n.station_id = f.station_id AND n.Date = f.Date + 1
"""


def observations_with_observed_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current observations, their reported rain-tomorrow flag replaced by what the next day's record says."""
    current = latest_per_key(read_table(spark, data_dir, "weather_obs"), STATION_DAY, ["ingested_at", KEY])
    target = rain_target_from_next_day(spark, data_dir).select(*STATION_DAY, F.col("rain_tomorrow").alias("RainTomorrow"))
    return attach_columns(current, target, STATION_DAY, ["RainTomorrow"])


OBSERVED_TARGET_SQL = f"""
WITH target AS ({NEXT_DAY_TARGET_SQL}), c AS ({CURRENT_OBSERVATIONS_SQL})
SELECT c.* REPLACE (target.rain_tomorrow AS RainTomorrow) FROM c LEFT JOIN target USING (station_id, Date)
"""


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column in the landed exports beside those in the observation history."""
    landed_rows = weather_csv_ingest(spark, data_dir).select(*EXPORT_COLUMNS)
    sides = {"landed": landed_rows, "history": read_table(spark, data_dir, "weather_obs")}
    reports = [
        profile.missing_report(rows).select("column", F.col("missing").alias(f"{side}_missing"), F.col("fraction").alias(f"{side}_fraction"),
                                            (F.col("fraction") > 0.15).alias(f"{side}_dropped"))
        for side, rows in sides.items()]
    return align_by_key(reports, "column")
