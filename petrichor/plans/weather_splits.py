"""Holdout and fold assignment for the rain-tomorrow model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions.flags import yes_no_flag
from petrichor.operators import sampling
from petrichor.plans.sqltext import flag_sql, hash_sql
from petrichor.plans.weather_profile import distinct_observations
from petrichor.sources.weather import KEY, TARGET


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 70/30 holdout with exactly ceil(0.3 n) test rows."""
    df = distinct_observations(spark, data_dir, [KEY])
    return sampling.train_test_split(df, KEY, test_size=0.3, seed=0, exact=True)


HOLDOUT_SQL = f"""
WITH d AS (SELECT DISTINCT obs_id FROM weather_obs),
 r AS (SELECT obs_id, row_number() OVER (ORDER BY {hash_sql("0", "obs_id")}, obs_id) AS r, count(*) OVER () AS n FROM d)
SELECT obs_id, CASE WHEN r <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous folds per rain-tomorrow class, in obs_id order."""
    df = distinct_observations(spark, data_dir, [KEY, TARGET]).select(KEY, yes_no_flag(F.col(TARGET)).alias("label"))
    df = df.where(F.col("label").isNotNull())
    return sampling.stratified_folds(df, KEY, "label", 3).select(KEY, "label", "fold")


FOLDS_SQL = f"""
WITH d AS (SELECT DISTINCT obs_id, {flag_sql(TARGET)} AS label FROM weather_obs),
 r AS (SELECT obs_id, label, row_number() OVER (PARTITION BY label ORDER BY obs_id) AS r,
              count(*) OVER (PARTITION BY label) AS m FROM d WHERE label IS NOT NULL)
SELECT obs_id, label, CAST(floor((r - 1) * 3 / m) AS INTEGER) AS fold FROM r
"""
