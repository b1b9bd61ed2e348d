"""The general CSV reader against Python's csv module, on files made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from petrichor.plans import ingest
from petrichor.session import fresh_work_path
from petrichor.sources import csv_records, store


def _random_file(rnd, records, width):
    """Records with commas, quotes and line ends in quoted cells, and quotes as plain text in others."""
    def cell():
        if rnd.random() < 0.3:
            text = "".join(rnd.choice(['a', ',', '"', '\n', 'é', ' ']) for _ in range(rnd.randint(0, 9)))
            return '"' + text.replace('"', '""') + '"'
        return rnd.choice(["1", "x\"y", "5.5", "NA", "b", "z\""])
    return "\n".join(",".join(cell() for _ in range(width)) + ("\n" if rnd.random() < 0.1 else "") for _ in range(records))


@pytest.mark.parametrize("part", [1, 3, 1000])
def test_records_equal_the_csv_module(spark, part):
    rnd, rows, want = random.Random(part), [], set()
    for i in range(12):
        text = _random_file(rnd, 40, 4)
        rows += [(f"f{i}", n // part, n, line) for n, line in enumerate(text.split("\n"))]
        want |= {(f"f{i}", n, tuple(r)) for n, r in enumerate(r for r in csv.reader(io.StringIO(text, newline="")) if r)}
    lines = spark.createDataFrame(rows, "path string, part long, place long, line string").repartition(5)
    found = {}
    for r in csv_records.csv_records(lines).withColumn("fields", F.transform(csv_records.csv_fields(F.col("record")), csv_records.unquoted)).collect():
        assert r.closed
        found.setdefault(r.path, []).append((r.part, r.place, tuple(r.fields)))
    assert {(path, n, fields) for path, rs in found.items() for n, (_, _, fields) in enumerate(sorted(rs))} == want


@pytest.mark.parametrize("part", [2, 100])
def test_an_unclosed_quote_spoils_only_its_own_record(spark, part):
    text = 'a,b\n1,"x\ny"\n\n2,"open\n3,z\n4,w'
    lines = spark.createDataFrame([("f", n // part, n, line) for n, line in enumerate(text.split("\n"))], "path string, part long, place long, line string")
    found = {(r.place, r.record, r.closed) for r in csv_records.csv_records(lines).collect()}
    assert found == {(0, "a,b", True), (1, '1,"x\ny"', True), (4, '2,"open', False)}


def test_types_hold_every_cell(spark, tmp_path):
    rows = [(i, i * 0.5, f"2020-01-{1 + i % 28:02d}", i, f"2020-02-{1 + i % 28:02d}", "NA", 2**62 + i) for i in range(500)]
    lines = [",".join(map(str, r)) for r in rows]
    lines[321] = "NA,1e3,null,x,2020-02-30,,99999999999999999999"
    (tmp_path / "a.csv").write_text('whole,number,day,mixed,"no day",empty,large\n' + "\n".join(lines) + '\n1,2\n')
    (tmp_path / "b.csv").write_text('day,extra\n2021-01-01,"two\nlines"\n')
    table = csv_records.read_csv(spark, str(tmp_path))
    assert dict(table.dtypes) == {"whole": "bigint", "number": "double", "day": "date", "mixed": "string", "no day": "string", "empty": "double",
                                  "large": "double", "extra": "string"}
    assert table.count() == 501 and table.where("whole IS NULL").count() == 2
    assert table.where("extra IS NOT NULL").first()["extra"] == "two\nlines"
    given = csv_records.read_csv(spark, str(tmp_path / "a.csv"), "day string, whole double")
    assert given.dtypes == [("day", "string"), ("whole", "double")] and given.where("day IS NULL").count() == 1


def test_a_file_read_in_many_pieces(spark, tmp_path):
    text = "id,note\n" + "\n".join(f'{i},"line one of {i}\nline, two ""{i}"""' for i in range(3000))
    (tmp_path / "long.csv").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        table = csv_records.read_csv(spark, str(tmp_path / "long.csv"))
        assert table.dtypes == [("id", "bigint"), ("note", "string")]
        assert {(r.id, r.note) for r in table.collect()} == {(i, f'line one of {i}\nline, two "{i}"') for i in range(3000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_landed_files_of_any_layout(spark, tmp_path, monkeypatch):
    files = {"one.csv": 'n,n,"a, b",\n1,2.5,"x\ny",\n3,NA,z,\nbad', "two.csv": "only\n", "three.csv": 'd,s\n2020-01-01,"never closed\n2,3', "x.tsv": "a\tb"}
    rows = [(100 * i + n, path, n + 1, line) for i, (path, text) in enumerate(files.items()) for n, line in enumerate(text.split("\n"))]
    spark.createDataFrame(rows, "line_id long, path string, line_no int, line string").write.parquet(str(tmp_path / "landed_lines.parquet"))
    root = fresh_work_path(spark, "tests")
    monkeypatch.setattr(ingest, "fresh_work_path", lambda *_: root)
    profile = {(r.path, r.position): (r.column, r.type, r.rows, r.missing, r["mean"]) for r in ingest.any_csv_ingest(spark, str(tmp_path), 2).collect()}
    assert profile == {
        ("one.csv", 1): ("n", "bigint", 2, 0, 2.0), ("one.csv", 2): ("n", "double", 2, 1, 2.5), ("one.csv", 3): ("a, b", "string", 2, 0, None),
        ("one.csv", 4): ("", "double", 2, 2, None), ("two.csv", 1): ("only", "double", 0, 0, None),
        ("three.csv", 1): ("d", "double", 0, 0, None), ("three.csv", 2): ("s", "double", 0, 0, None)}
    bad = {(r.path, r.line_no, r.reason) for r in store.read_newest(spark, f"{root}/quarantine").collect()}
    assert bad == {("one.csv", 5, "field_count"), ("three.csv", 2, "unclosed_quote")}
    table = store.read_newest(spark, f"{root}/rows").select("table").distinct().collect()
    typed = store.read_newest(spark, f"{root}/{table[0].table}")
    assert typed.columns == ["n", "n_2", "a, b", "_4", "path"] and typed.where("n = 1").first()["a, b"] == "x\ny"


def test_rows_of_one_large_file_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    lines = ["a,b", *(f"{i},text {i * 7919 % 10007}" for i in range(20_000))]
    rows = spark.createDataFrame([(i, "x/large.csv", i + 1, line) for i, line in enumerate(lines)], "line_id bigint, path string, line_no int, line string")
    rows.coalesce(1).write.parquet(str(tmp_path / "landed_lines.parquet"))
    written, write = {}, ingest.write_version

    def recorded(df, path, *by):
        written[path.rsplit("/", 1)[1]] = table = write(df, path, *by)
        return table

    monkeypatch.setattr(ingest, "write_version", recorded)
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "50k")
    try:
        profile = ingest.any_csv_ingest(spark, str(tmp_path), lines_per_part=1000).collect()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert [(r.column, r.type, r.rows) for r in sorted(profile)] == [("a", "bigint", 20_000), ("b", "string", 20_000)]
    assert written["rows"].count() == 20_000 and len(written["rows"].inputFiles()) > 2
