"""Model operators on planted signal: scaler state, forest quality, persistence and the linear head."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from petrichor.operators import forest, histogram_forest, metrics
from petrichor.operators.features import Standardizer, StandardizerModel
from petrichor.plans import rain_model
from petrichor.sources.tables import read_table
from petrichor.sources.weather import NUMERIC_COLUMNS


def _planted(spark, n=1500, seed=7):
    # Made-up rows with a known linear signal in two of three columns.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rnd.gauss(0, 1), rnd.gauss(5, 2), rnd.gauss(0, 1)
        y = int(a + 0.5 * (b - 5) + rnd.gauss(0, 0.5) > 0)
        rows.append((i, a, b, c, y, "test" if i % 4 == 0 else "train"))
    return spark.createDataFrame(rows, "k long, a double, b double, c double, y int, split string")


def test_standardizer_state_and_persistence(spark, tmp_path):
    df = _planted(spark)
    model = Standardizer(inputCols=["a", "b"]).fit(df.where("split = 'train'"))
    train = np.array([(r["a"], r["b"]) for r in df.where("split = 'train'").collect()])
    for (name, mean, std), col in zip(model.state(), train.T):
        assert mean == pytest.approx(col.mean()) and std == pytest.approx(col.std(ddof=0))
    model.write().overwrite().save(str(tmp_path / "scaler"))
    again = StandardizerModel.load(str(tmp_path / "scaler"))
    assert again.state() == model.state()


def test_forest_quality_and_reload(spark, tmp_path):
    df = _planted(spark)
    model = forest.fit_forest(df.where("split = 'train'"), ["a", "b", "c"], "y", trees=20, depth=5)
    scored = forest.class1_probability(model, df.where("split = 'test'")).withColumn("g", F.lit(1))
    auc = metrics.roc_auc(scored, "y", "probability", ["g"]).collect()[0]["roc_auc"]
    assert auc >= 0.85
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    reloaded = forest.class1_probability(PipelineModel.load(path), df.where("split = 'test'"))
    a = {r["k"]: r["probability"] for r in scored.collect()}
    b = {r["k"]: r["probability"] for r in reloaded.collect()}
    assert a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) <= 1e-12
    folds = df.withColumn("fold", (F.col("k") % 3).cast("int"))
    cv = forest.cross_validate(folds, ["a", "b", "c"], "y", trees=10, depth=4)
    assert [f for f, _, _ in cv] == [0, 1, 2] and all(acc > 0.75 for _, _, acc in cv)


def test_rain_features_and_forecast(spark, sf001, monkeypatch):
    monkeypatch.setattr(forest.fit_forest, "__defaults__", (20, 6, 0))
    monkeypatch.setattr(rain_model._fit, "__defaults__", (20, 6))
    observations = read_table(spark, sf001, "weather_obs")
    table = rain_model.weather_feature_build(spark, sf001).toPandas()
    n = len(table)
    assert table.obs_id.is_unique and table.notna().all(axis=None) and (table.split == "test").sum() == math.ceil(0.3 * n)
    winds = table.filter(regex="^Wind.*_[NESW]+$")
    assert winds.isin([0, 1]).all(axis=None) and table.RainTomorrow.isin([0, 1]).all()
    current = observations.toPandas().sort_values(["ingested_at", "obs_id"]).drop_duplicates(["station_id", "Date"], keep="last")
    assert set(table.obs_id) <= set(current.obs_id)

    forecast = rain_model.next_day_rain_forecast(spark, sf001).toPandas().set_index("station_id")
    latest = current.sort_values("Date").drop_duplicates("station_id", keep="last").set_index("station_id")
    assert forecast.index.is_unique and set(forecast.index) == set(latest.index)
    readings = [c for c in NUMERIC_COLUMNS if c in table.columns]
    flag = latest.RainToday.str.strip().str.lower().isin(["yes", "no"])
    complete = latest[readings].notna().all(axis=1) & flag
    assert (forecast.probability.notna() == complete.reindex(forecast.index)).all()
    known = forecast.join(latest.RainTomorrow.str.strip().str.lower().map({"yes": 1, "no": 0})).dropna(subset=["probability", "RainTomorrow"])
    if len(known) >= 50:
        ranks = known.probability.rank()
        wet = known.RainTomorrow == 1
        assert (ranks[wet].sum() - wet.sum() * (wet.sum() + 1) / 2) / (wet.sum() * (~wet).sum()) >= 0.7


def test_tuning_chooses_the_most_accurate_forest(spark, sf0001, monkeypatch):
    monkeypatch.setattr(rain_model, "TUNED_TREES", (2, 5))
    monkeypatch.setattr(rain_model, "TUNED_DEPTHS", (2,))
    rows = rain_model.tune_forest(spark, sf0001).collect()
    assert [r.chosen for r in rows].count(True) == 1 and max(rows, key=lambda r: r.mean_accuracy).mean_accuracy == next(r for r in rows if r.chosen).mean_accuracy


def _vectors(spark, n=3000, dim=8, seed=3):
    # Made-up sentence vectors whose label is a noisy linear function of the vector.
    rng = np.random.default_rng(seed)
    w = rng.normal(size=dim)
    x = rng.normal(size=(n, dim))
    y = (x @ w + rng.normal(scale=0.5, size=n) > 0).astype(int)
    rows = [(i, "train" if i % 5 else "val", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "vector_id long, split string, label int, vec array<float>")


def test_approximate_area_with_extreme_scores(spark):
    # Made-up logits with one far out, infinities, and many ties beside rare positives.
    rng = random.Random(1)
    rows = [("a", rng.gauss(i % 2, 1), i % 2) for i in range(4000)] + [("a", 1e6, 0), ("a", float("inf"), 1), ("a", float("-inf"), 1)]
    rows += [("b", 0.5, 0)] * 3000 + [("b", 0.5 - 1e-9, 1)] * 2 + [("c", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, score double, y int")
    exact = {r.g: r.roc_auc for r in metrics.roc_auc(df, "y", "score", ["g"]).collect()}
    near = {r.g: r.roc_auc for r in metrics.roc_auc_binned(df, "y", "score", ["g"]).collect()}
    assert near["c"] is None and exact["c"] is None
    assert near["a"] == pytest.approx(exact["a"], abs=0.002) and near["b"] == pytest.approx(exact["b"], abs=0.002)


def test_fitted_encoders_round_trip(spark, tmp_path):
    from pyspark.ml import Pipeline
    from petrichor.operators.features import OneHotIndicators, SparseColumnFilter
    df = spark.createDataFrame([(1, "N", None), (2, None, None), (3, "E", 1.0), (4, "N", None)], "k int, b string, s double")
    model = Pipeline(stages=[SparseColumnFilter(maxMissing=0.3), OneHotIndicators(inputCols=["b"])]).fit(df)
    path = str(tmp_path / "encoders")
    model.write().overwrite().save(path)
    out = PipelineModel.load(path).transform(df).orderBy("k")
    assert out.columns == ["k", "b_E", "b_N"]
    assert [tuple(r) for r in out.collect()] == [(1, 0, 1), (2, 0, 0), (3, 1, 0), (4, 0, 1)]


def test_first_trees_vote_like_a_smaller_forest(spark):
    rows = spark.range(600).selectExpr("double(id % 7) AS a", "double(id % 11) AS b", "int(id % 7 + id % 11 > 8) AS y", "int(id % 3) AS fold")
    model = forest.fit_forest(rows, ["a", "b"], "y", trees=12, depth=3)
    few = forest.first_trees(model, 5)
    assert len(few.stages[-1].trees) == 5 and len(model.stages[-1].trees) == 12
    vector, trees = Vectors.dense([0.5, -1.0]), few.stages[-1].trees
    votes = [tree.predictProbability(vector)[1] for tree in trees]
    assert few.stages[-1].predictProbability(vector)[1] == pytest.approx(sum(votes) / 5)
    assert forest.class1_probability(few, rows).where("probability BETWEEN 0 AND 1").count() == 600
    found = forest.cross_validate_sizes(rows, ["a", "b"], "y", (3, 12), depth=3)
    assert found.keys() == {3, 12} and all([(k, n) for k, n, _ in folds] == [(0, 200), (1, 200), (2, 200)] for folds in found.values())


def test_folds_are_stored_by_column(spark, sf0001, monkeypatch):
    monkeypatch.setattr(forest, "cross_validate", lambda rows, *_: [(0, rows.count(), float(all(f.endswith(".parquet") for f in rows.inputFiles())))])
    row = rain_model.cross_validate_forest(spark, sf0001).first()
    assert row.rows > 0 and row.accuracy == 1


def test_first_levels_equal_a_fit_of_that_depth(spark):
    rows = spark.range(3000).selectExpr("id % 37 AS a", "id % 11 AS b", "int((id % 37 > 20) <> (id % 11 > 6)) AS y").repartition(2)
    deep, flat = (forest.fit_forest(rows, ["a", "b"], "y", trees=8, depth=depth) for depth in (6, 2))
    cut = forest.first_trees(deep, 8, 2)
    assert cut.stages[-1].getOrDefault("maxDepth") == 2
    either = [[r.probability for r in forest.class1_probability(m, rows.orderBy("a", "b")).collect()] for m in (cut, flat)]
    assert either[0] == either[1]


def test_forest_tasks_stay_alike_as_rows_grow(spark):
    few = spark.range(4000).selectExpr("double(id % 7) AS a", "double(id % 11) AS b", "5.0D AS same", "int(id % 7 + id % 11 > 8) AS y")
    many = few.crossJoin(spark.range(8)).drop("id")
    model = forest.fit_forest(many, ["a", "b", "same"], "y", trees=10, depth=6)
    assert forest.class1_probability(model, few).where("int(probability > 0.5) = y").count() >= 3950
    assert forest.scaler_state(model)[2] == ("same", 5.0, 1.0)
    # What a task keeps and sends on is one count per tried bin and label, however many rows it reads.
    level = histogram_forest.Level(0, np.array([7, 11, 1]), [np.array([0])] * 10, [np.array([[0], [1]])] * 10)
    sent = []
    for rows in (1000, 50_000):
        batch = pa.RecordBatch.from_pydict({"bins": [bytes([i % 7, i % 11, 0]) for i in range(rows)], "label": pa.array([i % 2 for i in range(rows)], pa.int8()),
                                            "salt": pa.array(range(rows), pa.int32())})
        parts = list(histogram_forest.count_labels(iter([batch]), level, np.zeros((10, 1), dtype=np.int64), np.full((10, 1), 255, dtype=np.uint8)))
        counts = [np.frombuffer(part["counts"][0].as_py(), dtype=part["kind"][0].as_py()) for part in parts]
        sent.append([len(count) for count in counts])
        assert all(abs(count.sum() / 2 - rows) < 6 * rows**0.5 for count in counts)
    assert sent[0] == sent[1] == [36] * 10


def test_replaced_features_are_scored_like_rows_with_these_values(spark):
    random, names = np.random.default_rng(3), ["a", "b", "c", "d"]
    values = random.normal(size=(600, 8)).round(1).tolist()
    rows = spark.createDataFrame([(i, *v, int(v[0] + v[1] * v[2] > 0)) for i, v in enumerate(values)], ["id", *names, *(f"other_{c}" for c in names), "y"])
    model = forest.fit_forest(rows, names, "y", trees=15, depth=5)
    trees, groups = model.stages[-1], [["a"], ["b", "d"], ["c"], []]

    def scored(replaced, column):
        mixed = rows.select("id", *[F.col(f"other_{c}" if c in replaced else c).alias(c) for c in names])
        return {r.id: r[1] for r in forest.class1_probability(model, mixed).select("id", column).collect()}

    own, other = (scored(replaced, trees.feature_bins()) for replaced in ([], names))
    pairs = spark.createDataFrame([(i, own[i], other[i]) for i in own], "id bigint, own binary, other binary")
    found = {r.id: r[1] for r in pairs.select("id", trees.replaced_probabilities("own", "other", groups)).collect()}
    for at, group in enumerate(groups):
        assert {i: p[at] for i, p in found.items()} == scored(group, "probability")


def test_forests_are_fitted_with_methods_that_the_jvm_compiles(spark, monkeypatch):
    limit, before, seen = "spark.sql.codegen.hugeMethodLimit", spark.conf.get("spark.sql.codegen.hugeMethodLimit"), []
    fit = histogram_forest.HistogramForest._fit
    monkeypatch.setattr(histogram_forest.HistogramForest, "_fit", lambda self, rows: seen.append(spark.conf.get(limit)) or fit(self, rows))
    forest.fit_forest(_planted(spark, 200), ["a", "b"], "y", trees=2, depth=2)
    assert seen == ["8000"] and spark.conf.get(limit) == before
