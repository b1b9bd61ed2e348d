"""Laws that must hold for any input: ordering helpers, splits, curves and encodings."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql import functions as F

from petrichor.operators import metrics, profile, sampling
from petrichor.operators.ordering import global_rank, running_totals
from petrichor.plans import text_encoding


def _random_rows(n=600, seed=3):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["a", "b", "c"]), rnd.randint(0, 40), rnd.random()) for i in range(n)]


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles apart, so that ranks have to be carried from task to task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("descending", [False, True])
def test_global_rank_matches_window(spark, many_tasks, descending):
    rows = [(i, None if g == "c" else g, v, x) for i, g, v, x in _random_rows()]
    df = spark.createDataFrame(rows, "id long, g string, v int, x double")
    got = global_rank(df, ["v", "id"], by=["g"], descending=descending, size_col="n").select("id", "rank", "n")
    group = Window.partitionBy("g")
    order = [F.col(c).desc() if descending else F.col(c) for c in ("v", "id")]
    want = df.select("id", F.row_number().over(group.orderBy(*order)).alias("rank"), F.count("*").over(group).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ranking_computes_its_input_once_and_spreads_ties(spark, many_tasks):
    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    df = spark.range(20_000).selectExpr("if(id % 10 < 9, 7, id) AS v", "'x' AS g").mapInPandas(counted, "v long, g string")
    ranked = global_rank(df, "v", by=["g"])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (20_000, 1, 20_000)
    assert ranked.where("v > 7").agg(F.min("rank")).first()[0] == 18_001
    assert seen.value == 20_000


def test_ranking_an_empty_table(spark):
    assert global_rank(spark.range(0), "id", size_col="n").collect() == []


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_across_buckets(spark, descending):
    df = spark.createDataFrame(_random_rows(), "id long, g string, v int, x double")
    got = running_totals(df, "id", {"v": "cum"}, by=["g"], descending=descending, rows_per_bucket=41)
    order = F.col("id").desc() if descending else F.col("id")
    w = Window.partitionBy("g").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("cum"))
    assert sorted(map(tuple, got.select("id", "cum").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("selected", [100_000, 40])
def test_exact_quantiles_match_numpy(spark, monkeypatch, selected):
    monkeypatch.setattr(profile, "VALUES_SELECTED", selected)
    monkeypatch.setattr(profile, "SKETCH_ACCURACY", 400)
    rnd = random.Random(5)
    columns = {"a": [rnd.gauss(0, 9) for _ in range(6001)], "b": [float(rnd.randint(0, 6)) if i % 3 else None for i in range(6001)],
               "c": [1e9 * rnd.random() ** 9 if i % 10 else 7.0 for i in range(6001)], "d": [None] * 6000 + [2.5]}
    df = spark.createDataFrame(list(zip(*columns.values())), "a double, b double, c double, d double")
    rows = {r["column"]: r for r in profile.describe(df, list(columns), exact=True).collect()}
    for name, values in columns.items():
        want = np.quantile([v for v in values if v is not None], [0.25, 0.5, 0.75])
        assert [rows[name][q] for q in ("q25", "q50", "q75")] == pytest.approx(list(want), rel=1e-12)


def test_infinite_readings(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(10)] + [(float("inf"), 1.0), (float("-inf"), 1.0), (float("nan"), 1.0)], "a double, b double")
    assert [r["count"] for r in profile.histograms(df, ["a"], bins=9).orderBy("bin").collect()] == [1] * 8 + [2]
    assert profile.pair_density(df, ["a", "b"]).agg(F.sum("count")).first()[0] == 10
    described = profile.describe(df, ["a"]).first()
    assert (described["min"], described["q50"], described["max"]) == (float("-inf"), 4.5, float("inf"))


def test_holdout_is_exact_and_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "k long")
    a = sampling.train_test_split(df, "k", 0.3, seed=0, exact=True)
    b = sampling.train_test_split(df.repartition(7).orderBy(F.rand(1)), "k", 0.3, seed=0, exact=True)
    c = sampling.train_test_split(df, "k", 0.3, seed=1, exact=True)
    sa = {r["k"]: r["split"] for r in a.collect()}
    assert sum(v == "test" for v in sa.values()) == 300 and len(sa) == 1000
    assert sa == {r["k"]: r["split"] for r in b.collect()}
    assert sa != {r["k"]: r["split"] for r in c.collect()}


def test_folds_are_contiguous_and_balanced(spark):
    rows = [(i, int(i % 5 == 0)) for i in range(1, 302)]
    out = sampling.stratified_folds(spark.createDataFrame(rows, "k long, y int"), "k", "y", 3).collect()
    for label in (0, 1):
        folds = [r["fold"] for r in sorted(out, key=lambda r: r["k"]) if r["y"] == label]
        assert folds == sorted(folds)
        sizes = [folds.count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_epoch_shuffle_is_a_permutation(spark):
    df = spark.createDataFrame([(i,) for i in range(200)], "k long")
    e0 = {r["k"]: r["position"] for r in sampling.shuffle_epoch(df, "k", 0).collect()}
    e1 = {r["k"]: r["position"] for r in sampling.shuffle_epoch(df.repartition(5), "k", 1).collect()}
    assert sorted(e0.values()) == list(range(1, 201)) and sorted(e1.values()) == list(range(1, 201))
    assert e0 != e1
    again = {r["k"]: r["position"] for r in sampling.shuffle_epoch(df.repartition(3), "k", 0).collect()}
    assert again == e0


def _scores(spark, n=2000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = int(rnd.random() < 0.4)
        s = round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * y, 0.2))), 2)
        rows.append(("run", y, s))
    return spark.createDataFrame(rows, "g string, label int, score double")


def test_exact_auc_matches_mllib_without_bins(spark):
    df = _scores(spark)
    ours = metrics.roc_auc(df, "label", "score", ["g"]).collect()[0]["roc_auc"]
    vec = df.select(F.col("label").cast("double").alias("label"),
                    array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("raw"))
    theirs = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(vec)
    assert ours == pytest.approx(theirs, abs=1e-12)
    approx = metrics.roc_auc_binned(df, "label", "score", ["g"]).collect()[0]["roc_auc"]
    assert abs(approx - ours) <= 0.002


def test_curves_are_monotone(spark):
    df = _scores(spark)
    pts = sorted(metrics.threshold_table(df, "label", "score", ["g"]).collect(), key=lambda r: -r["threshold"])
    recalls = [r["recall"] for r in pts]
    assert recalls == sorted(recalls) and recalls[-1] == 1.0
    roc = sorted(metrics.roc_curve(df, "label", "score", ["g"]).collect(), key=lambda r: (r["fpr"], r["tpr"]))
    assert roc[0]["fpr"] == 0.0 and roc[0]["tpr"] == 0.0 and roc[-1]["fpr"] == 1.0 and roc[-1]["tpr"] == 1.0
    tprs = [r["tpr"] for r in roc]
    assert tprs == sorted(tprs)


def test_encoded_arrays_have_fixed_length(spark, odd):
    out = text_encoding.sentence_encoding(spark, odd)
    bad = out.where((F.size("input_ids") != text_encoding.maxlen_for(F.col("split"))) |
                    (F.size("attention_mask") != F.size("input_ids")) | (F.element_at("input_ids", 1) != 2))
    assert bad.count() == 0
    assert out.count() == out.select("sentence_id").distinct().count()


def test_global_rank_orders_timestamps_and_dates(spark, many_tasks):
    import datetime as dt
    base = dt.datetime(2020, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=(i * 37) % 500), (base + dt.timedelta(days=i % 9)).date()) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, d date")
    for col in ("ts", "d"):
        got = global_rank(df, [col, "id"]).select("id", "rank")
        want = df.select("id", F.row_number().over(Window.orderBy(col, "id")).alias("rank"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
