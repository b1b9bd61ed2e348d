"""Plan shape: no row-at-a-time Python, no window without partitioning over data rows, pruned scans."""

from __future__ import annotations

import re

import pytest

from petrichor.plans import  weather_profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    plan = _plan(spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    specs = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    assert specs and re.search(r" (ASC|DESC)\b", specs[0])


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(weather_profile.stringify_labels(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"obs_id", "RainToday", "RainTomorrow"}
