"""Small hand-checked cases for each operator's trickiest rule."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from petrichor.functions import text as T
from petrichor.operators import clean, features, metrics, profile
from petrichor.session import stored
from petrichor.sources import landed

NAN = float("nan")


def test_describe_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (NAN,), (None,)], "x double")
    for exact in (True, False):
        r = profile.describe(df, ["x"], exact=exact).collect()[0]
        assert r["count"] == 4 and r["mean"] == pytest.approx(2.5)
        assert r["std"] == pytest.approx(1.290994, abs=1e-6)
        if exact:
            assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((1.75, 2.5, 3.25))
        assert r["min"] == 1.0 and r["max"] == 4.0


def test_describe_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (NAN, None)], "a double, b double")
    rows = {r["column"]: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["q50"] is None
    assert rows["b"]["count"] == 1 and rows["b"]["std"] is None and rows["b"]["q25"] == 5.0


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0), (4, 4.0, None)], "k int, x double, c double")
    out = {r["k"]: r for r in features.standardize(df, ["x", "c"]).collect()}
    assert [out[k]["x"] for k in (1, 2, 3, 4)] == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert [out[k]["c"] for k in (1, 2, 3)] == [0.0, 0.0, 0.0] and out[4]["c"] is None


def test_nan_and_null_are_missing_text_is_not(spark):
    df = spark.createDataFrame([(NAN, "NA"), (None, ""), (1.0, None)], "x double, s string")
    counts = {r["column"]: r["missing"] for r in profile.null_counts(df).collect()}
    assert counts == {"x": 2, "s": 1}


def test_missing_report_boundary_is_kept(spark):
    rows = [(None if i < 15 else 1.0, None if i < 16 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "at_limit double, over double")
    rep = {r["column"]: r for r in profile.missing_report(df, 0.15).collect()}
    assert rep["at_limit"]["dropped"] is False and rep["over"]["dropped"] is True
    assert rep["over"]["rank"] == 1 and rep["at_limit"]["rank"] == 2
    assert clean.drop_sparse_columns(df, 0.15).columns == ["at_limit"]


def test_one_hot_nulls_are_all_zero(spark):
    df = spark.createDataFrame([(1, "N"), (2, None), (3, "E"), (4, "N")], "k int, b string")
    out = features.one_hot(df, ["b"]).orderBy("k").collect()
    assert [r["b_E"] for r in out] == [0, 0, 1, 0] and [r["b_N"] for r in out] == [1, 0, 0, 1]
    assert features.one_hot(df, ["b"]).columns == ["k", "b_E", "b_N"]


def test_a_column_with_very_many_values(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 10 = 0, NULL, concat('v', lpad(id % 25000, 6, '0'))) AS c")
    index = stored(features.value_index(df, "c"), "tests")
    assert index.count() == 22_500
    found = features.indicator_vectors(df, "c", index)
    ones = found.select("id", "c", vector_to_array("indicators").alias("v")).where("id IN (0, 1, 24999, 25001)")
    assert {r.id: (len(r.v), r.v.index(1.0) if any(r.v) else None, sum(r.v)) for r in ones.collect()} == {
        0: (22_500, None, 0.0), 1: (22_500, 0, 1.0), 24_999: (22_500, 22_499, 1.0), 25_001: (22_500, 0, 1.0)}
    with pytest.raises(ValueError):
        features.one_hot(df, ["c"])


@pytest.mark.parametrize("labels, want", [
    (["b", "a", None, "b"], [[1], [0], None, [1]]), (["x", None], [[0], None]), ([None, None], [None, None]),
    (["c", "a", "b", None], [[0, 0, 1], [1, 0, 0], [0, 1, 0], None])])
def test_label_indicators_follow_the_classes_found(spark, labels, want):
    df = spark.createDataFrame(list(enumerate(labels)), "k int, c string")
    index = stored(features.value_index(df, "c"), "tests")
    assert [r.indicators for r in features.label_indicators(df, "c", index).orderBy("k").collect()] == want


def test_first_rows_of_often_sent_records(spark):
    sent = spark.range(40_000).selectExpr("CASE WHEN id % 2 = 0 THEN 3 WHEN id % 1001 = 0 THEN NULL ELSE id + 10 END AS k", "'g' || id % 2 AS g")
    assert [r.k for r in clean.first_rows(sent, "k", 4).orderBy("k").collect()] == [3, 11, 13, 15]
    assert {(r.g, r.k) for r in clean.first_rows(sent, "k", 2, by=["g"]).collect()} == {("g0", 3), ("g1", 11), ("g1", 13)}
    assert clean.first_rows(sent.limit(0), "k").count() == 0


def test_stringify_and_binarize(spark):
    df = spark.createDataFrame([("Yes",), (None,), ("No",), (" Yes",), ("NA",), ("yes",)], "f string")
    assert [r[0] for r in features.stringify(df, ["f"]).collect()] == ["Yes", "nan", "No", " Yes", "NA", "yes"]
    assert [r[0] for r in features.binarize_flags(df, ["f"]).collect()] == [1, None, 0, 1, None, 1]


def test_drop_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(KeyError):
        clean.drop_columns(df, ["a", "missing"])
    assert clean.drop_columns(df, ["a"]).columns == ["b"]


def test_first_rows_counts_copies_once(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (1, "a"), (2, "b"), (5, "e"), (4, "d")], "k int, v string")
    assert sorted(r["k"] for r in clean.first_rows(df, "k", 3).collect()) == [1, 2, 3]


def test_csv_markers_and_quotes(spark):
    # A two-line file made up for the test.
    lines = spark.createDataFrame([
        (1, "f.csv", 1, "Date,Name,X"),
        (2, "f.csv", 2, '2020-01-02,"a, ""b""",NA'),
        (3, "f.csv", 3, "2020-01-03,plain,3"),
        (4, "f.csv", 4, "2020-01-04,short"),
        (5, "f.csv", 5, "2020-01-05,junk,12.3.4"),
        (6, "f.csv", 6, "   "),
        (7, "f.csv", 7, "2020-13-01,bad date,1"),
    ], "line_id long, path string, line_no int, line string")
    out = landed.parse_csv_lines(lines, ["Date", "Name", "X", "Y"], ["X", "Y"], ["Date"])
    rows = {r["line_no"]: r for r in out.collect()}
    assert set(rows) == {2, 3, 4, 5, 7}
    assert rows[2]["reason"] is None and rows[2]["Name"] == 'a, "b"' and rows[2]["X"] is None and rows[2]["Y"] is None
    assert rows[3]["X"] == 3.0
    assert rows[4]["reason"] == "field_count" and rows[5]["reason"] == "number:X" and rows[7]["reason"] == "date:Date"


def test_tsv_quotes_and_labels(spark):
    # Sentence lines made up for the test.
    lines = spark.createDataFrame([
        (1, "landing/sentences/train/a.tsv", 1, "sentence\tlabel"),
        (2, "landing/sentences/train/a.tsv", 2, '"a ""b"" c"\t1'),
        (3, "landing/sentences/train/a.tsv", 3, " spaced \t 0 "),
        (4, "landing/sentences/train/a.tsv", 4, "no tab here"),
        (5, "landing/sentences/train/a.tsv", 5, "bad label\tpos"),
        (6, "landing/sentences/train/a.tsv", 6, "tab\tinside\t1"),
    ], "line_id long, path string, line_no int, line string")
    rows = {r["line_no"]: r for r in landed.parse_tsv_lines(lines, r"landing/sentences/([^/]+)/").collect()}
    assert rows[2]["sentence"] == 'a "b" c' and rows[2]["label"] == 1 and rows[2]["split"] == "train"
    assert rows[3]["sentence"] == " spaced " and rows[3]["label"] == 0
    assert rows[4]["reason"] == "no_tab" and rows[5]["reason"] == "label"
    assert rows[6]["sentence"] == "tab\tinside"


def test_best_so_far_strict_improvement(spark):
    df = spark.createDataFrame([("r", e, a) for e, a in enumerate([0.0, 0.7, 0.7, 0.6, 0.8])], "run string, epoch int, acc double")
    out = metrics.best_so_far(df, "acc", "epoch", by=["run"]).orderBy("epoch").collect()
    assert [r["improved"] for r in out] == [False, True, False, False, True]
    assert [r["best_before"] for r in out] == [0.0, 0.0, 0.7, 0.7, 0.7]


def test_word_tokens(spark):
    df = spark.createDataFrame([("Héllo, World!! 42x",), ("",), ("   ",)], "s string")
    out = [list(r[0]) for r in df.select(T.word_tokens(F.col("s"))).collect()]
    assert out == [["héllo", ",", "world", "!", "!", "42x"], [], []]


CURVE = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, 0.8), (1, 0.9)]


def _curve_df(spark, rows=CURVE):
    return spark.createDataFrame([("g", y, s) for y, s in rows], "g string, label int, score double")


def test_auc_with_ties_and_constant(spark):
    auc = metrics.roc_auc(_curve_df(spark), "label", "score", ["g"]).collect()[0]
    assert auc["roc_auc"] == pytest.approx(7 / 9) and auc["positives"] == 3 and auc["negatives"] == 3
    flat = metrics.roc_auc(_curve_df(spark, [(y, 0.5) for y, _ in CURVE]), "label", "score", ["g"]).collect()[0]
    assert flat["roc_auc"] == pytest.approx(0.5)
    one = metrics.roc_auc(_curve_df(spark, [(1, 0.2), (1, 0.3)]), "label", "score", ["g"]).collect()[0]
    assert one["roc_auc"] is None


def test_roc_thinning_and_pr_points(spark):
    roc = metrics.roc_curve(_curve_df(spark), "label", "score", ["g"]).collect()
    assert sorted((r["threshold"] is None, r["threshold"]) for r in roc) == [
        (False, 0.1), (False, 0.4), (False, 0.9), (True, None)]
    pr = {r["threshold"]: r for r in metrics.pr_curve(_curve_df(spark), "label", "score", ["g"]).collect()}
    assert set(pr) == {0.9, 0.8, 0.4, None}
    assert (pr[0.8]["precision"], pr[0.8]["recall"]) == pytest.approx((2 / 3, 2 / 3))
    assert (pr[0.4]["precision"], pr[0.4]["recall"]) == pytest.approx((3 / 5, 1.0))
    assert (pr[None]["precision"], pr[None]["recall"]) == (1.0, 0.0)


def test_threshold_precision_inclusive(spark):
    df = _curve_df(spark)
    p = metrics.precision(df, "label", metrics.apply_threshold(F.col("score"), 0.8), ["g"]).collect()[0]
    assert p["precision"] == pytest.approx(2 / 3)
    nan = spark.createDataFrame([(NAN,), (0.8,), (0.79,)], "s double")
    assert [r[0] for r in nan.select(metrics.apply_threshold(F.col("s"), 0.8)).collect()] == [None, 1, 0]
    none = metrics.precision(df, "label", F.lit(0), ["g"]).collect()[0]
    assert none["precision"] == 0.0


def test_batch_figures_as_reported_and_weighted(spark):
    rows = [(1, 2.0, 1), (2, -1.0, 0), (3, 0.0, 1), (4, -3.0, 0), (5, 1.0, 0)]
    df = spark.createDataFrame([("g",) + r for r in rows], "g string, k int, z double, y int")
    batches = {r["batch"]: r for r in metrics.batch_accuracy(df, "z", "y", "k", ["g"], batch_size=2).collect()}
    assert [batches[b]["accuracy"] for b in (0, 1, 2)] == [1.0, 0.5, 0.0]
    s = metrics.validation_summary(df, "z", "y", "k", ["g"], batch_size=2).collect()[0]
    assert s["batches"] == 3
    assert (s["mean_batch_accuracy"], s["sum_batch_loss"]) == pytest.approx((0.5, 1.904224), abs=1e-6)
    assert (s["row_accuracy"], s["row_loss"]) == pytest.approx((0.6, 0.499037), abs=1e-6)
    loss = metrics.mean_bce(df.where("k <= 2"), "z", "y", ["g"]).collect()[0]["loss"]
    assert loss == pytest.approx(0.220095, abs=1e-6)


def test_cross_entropy_stays_finite(spark):
    df = spark.createDataFrame([("g", 800.0, 0), ("g", -800.0, 1)], "g string, z double, y int")
    loss = metrics.mean_bce(df, "z", "y", ["g"]).collect()[0]["loss"]
    assert math.isfinite(loss) and loss == pytest.approx(800.0)


def test_align_by_key_keeps_every_key(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k int, a int")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "k int, b double")
    rows = sorted(tuple(r) for r in clean.align_by_key([a, b], "k").collect())
    assert rows == [(1, 10, None), (2, 20, 5.0), (3, None, 6.0)]


def test_read_csv_and_tsv_files(spark, tmp_path):
    from petrichor.sources.files import read_labelled_text, read_weather_csv
    # A tiny export and sentence file made up for the test.
    (tmp_path / "w.csv").write_text('Date,Location,MinTemp,RainToday\n2020-01-02,"Port, North",1,Yes\n2020-01-03,Inland,NA,No\n2020-01-04,Inland,3,NA\n')
    rows = read_weather_csv(spark, str(tmp_path / "w.csv")).orderBy("Date").collect()
    assert [r["MinTemp"] for r in rows] == [1.0, None, 3.0]
    assert rows[0]["Location"] == "Port, North" and rows[2]["RainToday"] is None and rows[0]["Sunshine"] is None
    (tmp_path / "s.tsv").write_text('sentence\tlabel\n"a ""b"" c"\t1\nplain words\t0\n')
    got = sorted(tuple(r) for r in read_labelled_text(spark, str(tmp_path / "s.tsv")).collect())
    assert got == [('a "b" c', 1), ("plain words", 0)]
