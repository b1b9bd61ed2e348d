"""Profiling and cleaning jobs over the weather observation table.

These are the look-before-you-model steps: missing-value reports, summaries,
distinct places, schema, histograms for a pair plot, and the column and row
pruning that precede feature encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions.flags import text_or_missing, yes_no_flag
from petrichor.operators import clean, features, profile
from petrichor.plans.sqltext import flag_sql, missing_sql, present_sql
from petrichor.session import work_path
from petrichor.sources.store import write_version
from petrichor.sources.tables import read_table
from petrichor.sources.weather import (
    COMPASS_POINTS, IDENTIFIER_COLUMNS, KEY, MEASUREMENT_COLUMNS, NUMERIC_COLUMNS,
    PAIR_PLOT_COLUMNS, RAIN_FLAG_COLUMNS, TABLE_COLUMNS, TARGET, WIND_COLUMNS,
)

_TYPES = dict(TABLE_COLUMNS)
_ALL = [c for c, _ in TABLE_COLUMNS]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def distinct_observations(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per obs_id (re-sent records are exact copies), with the given columns."""
    return clean.once_per_key(observations(spark, data_dir), KEY, columns)


# --- first rows -------------------------------------------------------------

def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five records with the smallest obs_id, re-sends counted once."""
    return clean.first_rows(observations(spark, data_dir), KEY, 5)


FIRST_ROWS_SQL = """
SELECT DISTINCT * FROM weather_obs
WHERE obs_id IN (SELECT DISTINCT obs_id FROM weather_obs ORDER BY obs_id LIMIT 5)
"""


# --- column and row pruning -------------------------------------------------

def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, without the columns missing in more than 15% of them."""
    return clean.drop_sparse_columns(observations(spark, data_dir), 0.15)


_SPARSE_ON_SAMPLE = {"Evaporation", "Sunshine", "Cloud9am", "Cloud3pm", "Pressure3pm"}
KEPT_COLUMNS_SQL = "SELECT " + ", ".join(f'"{c}"' for c in _ALL if c not in _SPARSE_ON_SAMPLE) + " FROM weather_obs"


def drop_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows without Date and Location; fails if either is absent."""
    return clean.drop_columns(observations(spark, data_dir), IDENTIFIER_COLUMNS)


WITHOUT_IDENTIFIERS_SQL = "SELECT * EXCLUDE (Date, Location) FROM weather_obs"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a value in every column."""
    return clean.drop_incomplete_rows(observations(spark, data_dir))


COMPLETE_ROWS_SQL = "SELECT * FROM weather_obs WHERE " + " AND ".join(
    f"NOT {missing_sql(c, t)}" for c, t in TABLE_COLUMNS)


# --- encodings --------------------------------------------------------------

def _labelled_complete(df: DataFrame) -> DataFrame:
    target = yes_no_flag(F.col(TARGET))
    cond = target.isNotNull()
    for c in NUMERIC_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond).withColumn("label", target)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """obs_id, the 16 readings as one array, and the 0/1 rain-tomorrow label."""
    df = _labelled_complete(distinct_observations(spark, data_dir, [KEY, *NUMERIC_COLUMNS, TARGET]))
    return features.assemble_array(df, NUMERIC_COLUMNS).select(KEY, "features", "label")


FEATURE_ARRAYS_SQL = f"""
SELECT DISTINCT obs_id, [{", ".join(f'"{c}"' for c in NUMERIC_COLUMNS)}]::DOUBLE[] AS features,
       {flag_sql(TARGET)} AS label
FROM weather_obs
WHERE {flag_sql(TARGET)} IS NOT NULL AND {" AND ".join(f"NOT {missing_sql(c, 'double')}" for c in NUMERIC_COLUMNS)}
"""


def one_hot_wind_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """obs_id and one 0/1 column per wind-direction value present."""
    df = distinct_observations(spark, data_dir, [KEY, *WIND_COLUMNS])
    return features.one_hot(df, WIND_COLUMNS)


WIND_INDICATORS_SQL = "SELECT DISTINCT obs_id, " + ", ".join(
    f"CAST(coalesce(\"{c}\" = '{v}', false) AS INTEGER) AS \"{c}_{v}\"" for c in WIND_COLUMNS for v in COMPASS_POINTS
) + " FROM weather_obs"


def stringify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain flags as text, null written as 'nan'."""
    df = distinct_observations(spark, data_dir, [KEY, *RAIN_FLAG_COLUMNS])
    return df.select(KEY, *[text_or_missing(F.col(c)).alias(c) for c in RAIN_FLAG_COLUMNS])


FLAGS_AS_TEXT_SQL = """
SELECT DISTINCT obs_id, coalesce(RainToday, 'nan') AS RainToday, coalesce(RainTomorrow, 'nan') AS RainTomorrow
FROM weather_obs
"""


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain flags as 1 (yes), 0 (no) or null."""
    df = distinct_observations(spark, data_dir, [KEY, *RAIN_FLAG_COLUMNS])
    return features.binarize_flags(df, RAIN_FLAG_COLUMNS)


FLAGS_AS_BITS_SQL = f"""
SELECT DISTINCT obs_id, {flag_sql("RainToday")} AS RainToday, {flag_sql("RainTomorrow")} AS RainTomorrow
FROM weather_obs
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading centred and scaled by its mean and population deviation."""
    df = distinct_observations(spark, data_dir, [KEY, *NUMERIC_COLUMNS])
    return features.standardize(df, NUMERIC_COLUMNS)


STANDARDIZED_SQL = "WITH d AS (SELECT DISTINCT * FROM weather_obs), s AS (SELECT " + ", ".join(
    f"avg({present_sql(c)}) AS m{i}, stddev_pop({present_sql(c)}) AS s{i}" for i, c in enumerate(NUMERIC_COLUMNS)
) + " FROM d) SELECT obs_id, " + ", ".join(
    f"({present_sql(c)} - m{i}) / (CASE WHEN s{i} = 0 OR s{i} IS NULL THEN 1 ELSE s{i} END) AS \"{c}\""
    for i, c in enumerate(NUMERIC_COLUMNS)
) + " FROM d, s"


# --- profiles ---------------------------------------------------------------

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of every reading."""
    return profile.describe(observations(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric, with sketch quartiles (rank error under 0.1% of count)."""
    return profile.describe(observations(spark, data_dir), NUMERIC_COLUMNS, exact=False, accuracy=10000)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {present_sql(c)} AS v FROM weather_obs)"""
    for c in NUMERIC_COLUMNS
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column."""
    return profile.null_counts(observations(spark, data_dir))


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {missing_sql(c, t)}) AS missing FROM weather_obs"""
    for c, t in TABLE_COLUMNS
)


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of all rows per column."""
    return profile.null_fractions(observations(spark, data_dir))


MISSING_FRACTIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", (count(*) FILTER (WHERE {missing_sql(c, t)}))::DOUBLE / count(*) AS fraction
FROM weather_obs"""
    for c, t in TABLE_COLUMNS
)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count, fraction, the 0.15 drop decision and rank per column."""
    return profile.missing_report(observations(spark, data_dir), 0.15)


MISSING_REPORT_SQL = f"""
WITH m AS ({" UNION ALL ".join(
    f'''SELECT '{c}' AS "column", count(*) FILTER (WHERE {missing_sql(c, t)}) AS missing,
       (count(*) FILTER (WHERE {missing_sql(c, t)}))::DOUBLE / count(*) AS fraction FROM weather_obs'''
    for c, t in TABLE_COLUMNS)})
SELECT "column", missing, fraction, fraction > 0.15 AS dropped,
       CAST(row_number() OVER (ORDER BY fraction DESC, "column") AS INTEGER) AS rank
FROM m
"""


def location_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places, exact text."""
    return profile.distinct_values(observations(spark, data_dir), "Location")


PLACES_SQL = "SELECT DISTINCT Location FROM weather_obs"


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count per column."""
    return profile.table_info(observations(spark, data_dir))


SCHEMA_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT {i + 1} AS position, '{c}' AS "column", '{t}' AS type,
       count(*) FILTER (WHERE NOT {missing_sql(c, t)}) AS non_null FROM weather_obs"""
    for i, (c, t) in enumerate(TABLE_COLUMNS)
)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of every reading."""
    return profile.histograms(observations(spark, data_dir), NUMERIC_COLUMNS, 10)


def _bin_sql(v: str, m: str, mx: str) -> str:
    return f"CASE WHEN {mx} = {m} THEN 1 ELSE least(10, 1 + CAST(floor(10 * ({v} - {m}) / ({mx} - {m})) AS INTEGER)) END"


HISTOGRAMS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH v AS (SELECT {present_sql(c)} AS x FROM weather_obs),
       r AS (SELECT min(x) AS m, max(x) AS mx FROM v),
       b AS (SELECT {_bin_sql("x", "m", "mx")} AS bin FROM v, r WHERE x IS NOT NULL),
       g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i))
  SELECT '{c}' AS "column", g.bin, m + (g.bin - 1) * (mx - m) / 10 AS lower, m + g.bin * (mx - m) / 10 AS upper,
         (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
  FROM g, r WHERE m IS NOT NULL)"""
    for c in NUMERIC_COLUMNS
)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten binned counts for each pair of the pair-plot columns."""
    return profile.pair_density(observations(spark, data_dir), PAIR_PLOT_COLUMNS, 10)


def _pair_sql(x: str, y: str) -> str:
    return f"""SELECT * FROM (
  WITH r AS (SELECT min({present_sql(x)}) AS x_lo, max({present_sql(x)}) AS x_hi,
                    min({present_sql(y)}) AS y_lo, max({present_sql(y)}) AS y_hi FROM weather_obs),
       v AS (SELECT {present_sql(x)} AS xv, {present_sql(y)} AS yv FROM weather_obs)
  SELECT '{x}' AS x_col, '{y}' AS y_col, {_bin_sql("xv", "x_lo", "x_hi")} AS x_bin, {_bin_sql("yv", "y_lo", "y_hi")} AS y_bin,
         count(*) AS count
  FROM v, r WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY ALL)"""


PAIR_DENSITY_SQL = " UNION ALL ".join(
    _pair_sql(x, y) for i, x in enumerate(PAIR_PLOT_COLUMNS) for y in PAIR_PLOT_COLUMNS[i + 1:]
)


def missing_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction per place and measurement column."""
    return profile.missing_by_group(observations(spark, data_dir), "Location", MEASUREMENT_COLUMNS)


MISSING_BY_PLACE_SQL = " UNION ALL ".join(
    f"""SELECT Location, '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {missing_sql(c, _TYPES[c])}) AS missing,
       (count(*) FILTER (WHERE {missing_sql(c, _TYPES[c])}))::DOUBLE / count(*) AS fraction
FROM weather_obs GROUP BY Location"""
    for c in MEASUREMENT_COLUMNS
)


def label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain-tomorrow flag and the location of every record as class indicators; the classes found are saved per column."""
    parts = []
    for name in (TARGET, "Location"):
        text = F.lower(F.trim(F.col(name)))
        rows = distinct_observations(spark, data_dir, [KEY, name]).select(KEY, F.when(~text.isin("", "na"), text).alias("label"))
        classes = write_version(features.value_index(rows, "label"), work_path(spark, "tables", "label_classes", name))
        parts.append(features.label_indicators(rows, "label", classes).select(KEY, F.lit(name).alias("column"), "indicators"))
    return parts[0].unionByName(parts[1])


LABEL_INDICATORS_SQL = """
WITH t AS (SELECT DISTINCT obs_id, 'RainTomorrow' AS col, lower(trim(RainTomorrow)) AS label FROM weather_obs
           UNION ALL SELECT DISTINCT obs_id, 'Location', lower(trim(Location)) FROM weather_obs),
 v AS (SELECT obs_id, col, CASE WHEN label NOT IN ('', 'na') THEN label END AS label FROM t),
 c AS (SELECT col, list(DISTINCT label ORDER BY label) AS classes FROM v WHERE label IS NOT NULL GROUP BY col)
SELECT obs_id, col AS "column", CASE WHEN label IS NULL THEN NULL WHEN len(classes) > 2 THEN list_transform(classes, lambda x: CAST(x = label AS INTEGER))
       ELSE [CAST(list_position(classes, label) - 1 AS INTEGER)] END AS indicators
FROM v LEFT JOIN c USING (col)
"""
