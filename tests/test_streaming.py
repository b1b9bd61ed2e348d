"""Streaming jobs over made-up arriving files: re-sends dropped, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from petrichor.session import fresh_work_path, work_path
from petrichor.streaming import jobs

SCHEMA = ("obs_id long, station_id long, Date date, Location string, Rainfall double, RainToday string, "
          "ingested_at timestamp")


def _obs(i, station, day, rain, flag, ingested):
    return (i, station, dt.date(2020, 1, day), "P" if station < 3 else "Q", rain, flag,
            dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=ingested))


# Deliveries made up for the test: a re-send of 1, a correction of 2 and a row 20 days late.
BATCHES = [
    [_obs(1, 1, 1, 1.0, "Yes", 1), _obs(2, 2, 1, 3.0, "No", 1), _obs(3, 3, 2, float("nan"), " yes", 2)],
    [_obs(1, 1, 1, 1.0, "Yes", 1), _obs(4, 2, 1, 5.0, "yes", 4), _obs(5, 4, 2, 2.0, "NA", 3)],
    [_obs(6, 1, 1, 9.0, "No", 21), _obs(7, 5, 3, 0.0, "no", 4), _obs(1, 1, 1, 1.0, "Yes", 1)],
]


def _land(spark, folder, batch, i):
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival_{i:03d}")


def _run_in_two_parts(spark, start):
    base = work_path(spark, "tests", uuid.uuid4().hex)
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in ([0, 1], [2]):
        for i in part:
            _land(spark, f"{base}/landing", BATCHES[i], i)
        q = start(jobs.file_stream(spark, f"{base}/landing", schema, 1), base, f"{base}/checkpoint")
        q.awaitTermination()
    return base


def test_ingest_keeps_each_record_once(spark):
    base = _run_in_two_parts(spark, lambda s, b, c: jobs.ingest_observations(s, f"{b}/table", c))
    ids = sorted(r[0] for r in spark.read.parquet(f"{base}/table").select("obs_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_missing_report_counts_distinct_records(spark):
    base = _run_in_two_parts(spark, lambda s, b, c: jobs.missing_report_stream(s, f"{b}/report", c))
    rep = {r["column"]: r for r in spark.read.parquet(f"{base}/report").collect()}
    assert rep["obs_id"]["rows"] == 7 and rep["Rainfall"]["missing"] == 1
    assert rep["Rainfall"]["fraction"] == pytest.approx(1 / 7)


def test_daily_rain_applies_corrections_and_lateness(spark):
    base = _run_in_two_parts(spark, lambda s, b, c: jobs.daily_rain_stream(s, f"{b}/rain", c))
    out = {(r["Location"], r["Date"].day): r for r in jobs.daily_rain(spark, f"{base}/rain").collect()}
    day1 = out[("P", 1)]
    assert day1["stations"] == 2 and day1["rainfall_mean"] == pytest.approx(3.0) and day1["rain_share"] == 1.0
    day2 = out[("Q", 2)]
    assert day2["stations"] == 2 and day2["rainfall_mean"] == pytest.approx(2.0) and day2["rain_share"] == 1.0
    assert out[("Q", 3)]["rain_share"] == 0.0 and set(out) == {("P", 1), ("Q", 2), ("Q", 3)}


def test_daily_rain_keeps_days_after_a_record_from_the_future(spark):
    # Made-up deliveries, the first one dated years ahead of the others.
    base = fresh_work_path(spark, "tests")
    future = (1, 1, dt.date(2029, 1, 1), "P", 1.0, "Yes", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    for i, batch in enumerate([[future], [_obs(2, 1, 1, 2.0, "No", 2)], [_obs(3, 2, 2, 3.0, "No", 3)], [_obs(3, 2, 2, 3.0, "No", 3)]]):
        _land(spark, f"{base}/landing", batch, i)
        stream = jobs.file_stream(spark, f"{base}/landing", spark.createDataFrame([], SCHEMA).schema)
        jobs.daily_rain_stream(stream, f"{base}/rain", f"{base}/checkpoint").awaitTermination()
    found = {r["Date"]: r["stations"] for r in jobs.daily_rain(spark, f"{base}/rain").collect()}
    assert found == {dt.date(2029, 1, 1): 1, dt.date(2020, 1, 1): 1, dt.date(2020, 1, 2): 1}


def test_run_metrics_stream(spark):
    base = work_path(spark, "tests", uuid.uuid4().hex)
    schema = "score_id long, run_id string, split string, label int, score double, logit double"
    # Scored rows made up for the test, with a repeated score_id arriving later.
    parts = [[(1, "rfc-a", "test", 1, 0.9, None), (2, "rfc-a", "test", 0, 0.6, None), (3, "head-b", "val", 1, None, -0.2)],
             [(1, "rfc-a", "test", 1, 0.9, None), (4, "head-b", "val", 0, None, -1.0), (5, "rfc-a", "test", 0, float("nan"), None)]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/landing/a{i}")
        q = jobs.run_metrics_stream(jobs.file_stream(spark, f"{base}/landing", spark.createDataFrame([], schema).schema, 1),
                                    f"{base}/metrics", f"{base}/checkpoint")
        q.awaitTermination()
    got = {(r["run_id"], r["split"]): (r["n"], r["tp"], r["fp"], r["fn"], r["tn"]) for r in spark.read.parquet(f"{base}/metrics").collect()}
    assert got == {("rfc-a", "test"): (2, 1, 1, 0, 0), ("head-b", "val"): (2, 0, 0, 1, 1)}
