"""Landed-file parsing against a plain Python reading of the same lines, and the upsert laws."""

from __future__ import annotations

import csv
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from petrichor.operators.clean import attach_columns
from petrichor.operators.upsert import merge_latest, read_current, upsert_by_month
from petrichor.plans import ingest, sentences, text_encoding
from petrichor.session import fresh_work_path
from petrichor.sources import landed
from petrichor.sources.files import read_weather_csv
from petrichor.sources.store import read_newest, versions, write_version
from petrichor.sources.tables import read_table
from petrichor.sources.weather import EXPORT_COLUMNS, NUMERIC_COLUMNS
from tests.conftest import data_root

MARKERS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL"}
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _split_csv(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            if '"' in line[i:j]:
                return None
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _expected_csv(rows):
    files = {}
    for r in rows:
        files.setdefault(r["path"], []).append(r)
    good = {}
    for path, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = [h.strip() for h in _split_csv(lines[0]["line"])]
        for r in lines[1:]:
            if r["line"].strip() == "":
                continue
            cells = _split_csv(r["line"])
            if cells is None or len(cells) != len(header):
                continue
            vals, ok = {}, True
            for c in EXPORT_COLUMNS:
                raw = cells[header.index(c)] if c in header else None
                if raw is not None and raw.strip() in MARKERS:
                    raw = None
                if c in NUMERIC_COLUMNS:
                    if raw is not None and not DECIMAL.match(raw.strip()):
                        ok = False
                    vals[c] = None if raw is None or not ok else float(raw.strip())
                elif c == "Date":
                    ok = ok and raw is not None and re.match(r"^\d{4}-\d{2}-\d{2}$", raw.strip()) is not None
                    vals[c] = raw.strip() if raw is not None else None
                else:
                    vals[c] = raw
            if ok:
                good[(path, r["line_no"])] = vals
    return good


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_ingest_matches_plain_reading(spark, folder):
    lines = read_table(spark, os.path.join(data_root(), folder), "landed_lines").where(F.col("path").endswith(".csv"))
    want = _expected_csv([r.asDict() for r in lines.collect()])
    parsed = landed.parse_csv_lines(lines, EXPORT_COLUMNS, NUMERIC_COLUMNS, ["Date"]).where("reason IS NULL")
    got = {(r["path"], r["line_no"]): r for r in parsed.collect()}
    assert set(got) == set(want)
    for k, vals in want.items():
        for c, v in vals.items():
            g = got[k][c]
            assert (str(g) if c == "Date" and g is not None else g) == v, (k, c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tsv_ingest_matches_plain_reading(spark, folder):
    lines = read_table(spark, os.path.join(data_root(), folder), "landed_lines").where(F.col("path").endswith(".tsv"))
    want = {}
    for r in lines.collect():
        line = r["line"]
        if r["line_no"] == 1 or line.strip() == "" or "\t" not in line:
            continue
        sentence, label = line.rsplit("\t", 1)
        if label.strip() not in ("0", "1"):
            continue
        if len(sentence) >= 2 and sentence.startswith('"') and sentence.endswith('"'):
            sentence = sentence[1:-1].replace('""', '"')
        split = re.search(r"landing/sentences/([^/]+)/", r["path"]).group(1)
        want[(r["path"], r["line_no"])] = (split, sentence, int(label.strip()))
    got = landed.parse_tsv_lines(lines, r"landing/sentences/([^/]+)/").where("reason IS NULL").collect()
    assert {(r["path"], r["line_no"]): (r["split"], r["sentence"], r["label"]) for r in got} == want


def test_upsert_laws(spark, sf001):
    obs = read_table(spark, sf001, "weather_obs")
    key, order = ["station_id", "Date"], ["ingested_at", "obs_id"]
    once = merge_latest(obs.limit(0), obs, key, order)
    halves = obs.randomSplit([0.5, 0.5], seed=4)
    stepwise = merge_latest(merge_latest(obs.limit(0), halves[1], key, order), halves[0], key, order)
    again = merge_latest(once, obs, key, order)

    def rows(df):
        return sorted(map(repr, map(tuple, df.select(*obs.columns).collect())))

    assert rows(once) == rows(stepwise) == rows(again)
    assert once.count() == obs.select(*key).distinct().count()


def test_upsert_by_month_repeats_and_batches(spark, sf001):
    obs = read_table(spark, sf001, "weather_obs")
    key, order = ["station_id", "Date"], ["ingested_at", "obs_id"]

    def merged(root, *batches):
        for batch in batches:
            upsert_by_month(spark, batch, root, key, order)
        return sorted(map(repr, map(tuple, read_current(spark, root, obs.schema).collect())))

    first, second = fresh_work_path(spark, "tests"), fresh_work_path(spark, "tests")
    whole = merged(first, obs)
    late, early = obs.randomSplit([0.5, 0.5], seed=9)
    assert whole == merged(first, obs) == merged(second, late, early)


def test_upsert_rewrites_only_the_months_it_touches(spark):
    # Deliveries made up for this test; one has no day.
    rows = [(1, "2020-01-05", 1), (1, "2020-02-05", 1), (2, None, 1)]
    def frame(rows):
        return spark.createDataFrame(rows, "s int, d string, n int").selectExpr("s", "date(d) AS Date", "n")
    root = fresh_work_path(spark, "tests")
    assert sorted(upsert_by_month(spark, frame(rows), root, ["s", "Date"], "n")) == ["2020-01", "2020-02", "none"]
    assert upsert_by_month(spark, frame([(1, "2020-02-05", 2)]), root, ["s", "Date"], "n") == ["2020-02"]
    assert [r.n for r in read_current(spark, root, frame(rows).schema).orderBy("Date").collect()] == [1, 1, 2]
    versions = read_current(spark, root, frame(rows).schema).select(F.regexp_extract(F.input_file_name(), "v=0*([0-9]+)/month=(.*)/", 0)).distinct().count()
    assert versions == 3


def test_attached_columns_with_unmatched_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    assert sorted(map(tuple, attach_columns(left, right, "k", ["v"]).collect()), key=repr) == [(1, "x"), (1, "x"), (2, None), (None, None)]


def test_csv_cells_of_any_length_and_files_without_header(spark):
    # Lines made up for this test.
    long = '"' + 'a""b,' * 20_000 + '"'
    lines = [("f", 1, "Date,Location,Rainfall"), ("f", 2, f"2020-01-01,{long},1"), ("f", 3, '2020-01-02,Mt "G" View,2'), ("g", 2, "2020-01-03,X,3")]
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    rows = {(r.path, r.line_no): r for r in landed.parse_csv_lines(df, ["Date", "Location", "Rainfall"], ["Rainfall"], ["Date"]).collect()}
    assert rows["f", 2].reason is None and rows["f", 2].Location == 'a"b,' * 20_000
    assert rows["f", 3].reason is None and rows["f", 3].Location == 'Mt "G" View'
    assert rows["g", 2].reason == "no_header"


def test_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "old.csv").write_text("Date,Location,Rainfall\n2020-01-01,A,30\n")
    (tmp_path / "new.csv").write_text('Date,Location,Evaporation,Rainfall\n2020-01-02,B,5,7\n2020-01-03,"C\nNorth",1,2\n')
    rows = {r.Location: (r.Rainfall, r.Evaporation) for r in read_weather_csv(spark, str(tmp_path)).collect()}
    assert rows == {"A": (30.0, None), "B": (7.0, 5.0), "C\nNorth": (2.0, 1.0)}


def test_each_write_leaves_earlier_versions_to_their_readers(spark):
    root = fresh_work_path(spark, "tests")
    first = write_version(spark.range(3).withColumn("s", F.lit("7")), root, ["s"])
    second = write_version(spark.range(5), root)
    assert (first.count(), second.count(), read_newest(spark, root).count()) == (3, 5, 5) and first.first().s == "7"
    spark.range(9).write.parquet(f"{root}/v=00000003-broken")
    (success,) = [f for f in os.listdir(f"{root}/v=00000003-broken") if f == "_SUCCESS"]
    os.rename(f"{root}/v=00000003-broken/{success}", f"{root}/v=00000003-broken/_lost")
    assert read_newest(spark, root).count() == 5
    last = write_version(spark.range(1), root, keep=2)
    assert last.count() == 1 and second.count() == 5 and len(versions(spark, root)) == 2
    assert os.path.exists(f"{root}/v=00000003-broken")


@pytest.mark.parametrize("job", [
    ingest.weather_csv_ingest, ingest.sentence_tsv_ingest, sentences.materialize_splits, text_encoding.sentence_encoding])
def test_a_later_run_leaves_earlier_results_alone(spark, sf001, sf0001, job):
    earlier = job(spark, sf001)
    count = earlier.count()
    assert job(spark, sf0001).count() < count == earlier.count()
