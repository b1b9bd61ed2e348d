"""The rain-tomorrow model: feature table, forest fits, scoring, cross-validation and reports.

The feature table follows the tabular flow: current observations (latest
delivery per station and day), sparse columns dropped, identifiers dropped,
wind directions one-hot encoded, rain flags binarized, incomplete rows
removed and a seeded 70/30 holdout. It is written to the shared folder
because every fit and evaluation reads it many times.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions.flags import yes_no_flag
from petrichor.operators import clean, features, forest, metrics, profile, sampling
from petrichor.operators.upsert import latest_per_key
from petrichor.session import fresh_work_path, materialize, stored, wide_rows
from petrichor.sources.tables import read_table
from petrichor.sources.weather import IDENTIFIER_COLUMNS, KEY, RAIN_FLAG_COLUMNS, STATION_DAY, TARGET, WIND_COLUMNS

NON_FEATURES = [KEY, "split", TARGET]
METADATA_COLUMNS = ["station_id", "ingested_at"]
#: Trees and depth of the forests that tuning compares.
TUNED_TREES, TUNED_DEPTHS = (50, 200), (5, 10)


def current_observations(observations: DataFrame) -> DataFrame:
    """One row per station and day, the latest delivery, stored so that later passes read only their columns."""
    return stored(latest_per_key(observations, STATION_DAY, ["ingested_at", KEY]), "current-observations")


def encode_features(current: DataFrame, max_missing: float = 0.15) -> DataFrame:
    """obs_id, RainTomorrow (0/1) and numeric feature columns for every current row, incomplete ones too."""
    sparse = profile.sparse_columns(current, max_missing)
    kept = clean.drop_columns(current.drop(*sparse), IDENTIFIER_COLUMNS).drop(*METADATA_COLUMNS)
    winds = [c for c in WIND_COLUMNS if c in kept.columns]
    encoded = features.one_hot(kept, winds) if winds else kept
    return features.binarize_flags(encoded, [c for c in RAIN_FLAG_COLUMNS if c in encoded.columns])


def split_complete(encoded: DataFrame, test_size: float = 0.3, seed: int = 0) -> DataFrame:
    """The complete rows with their ``split``: an exact, seeded holdout."""
    split = sampling.train_test_split(clean.drop_incomplete_rows(encoded), KEY, test_size=test_size, seed=seed, exact=True)
    return split.select(*NON_FEATURES, *feature_columns(split))


def build_features(observations: DataFrame) -> DataFrame:
    """obs_id, split, RainTomorrow (0/1) and numeric feature columns, one row per complete current observation."""
    return split_complete(encode_features(current_observations(observations)))


def weather_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table built from the observation table, written to the shared folder."""
    with wide_rows(spark):
        return stored(build_features(read_table(spark, data_dir, "weather_obs")), "weather-features")


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in NON_FEATURES]


def _fit(table: DataFrame, trees: int = forest.TREES, depth: int = forest.DEPTH) -> PipelineModel:
    return forest.fit_forest(table.where(F.col("split") == "train"), feature_columns(table), TARGET, trees, depth)


def _test_scores(model: PipelineModel, table: DataFrame) -> DataFrame:
    return forest.class1_probability(model, table.where(F.col("split") == "test")).select(KEY, TARGET, "probability")


def _auc(scored: DataFrame) -> float:
    rows = metrics.roc_auc(scored.withColumn("_g", F.lit(1)), TARGET, "probability", ["_g"]).collect()
    return rows[0]["roc_auc"] if rows else None


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 200-tree, depth-10 forest on the training rows and describe it."""
    table = weather_feature_build(spark, data_dir)
    model = _fit(table)
    rf = model.stages[-1]
    train_rows = table.where(F.col("split") == "train").count()
    auc = _auc(_test_scores(model, table))
    return spark.createDataFrame(
        [(rf.getNumTrees, rf.getOrDefault("maxDepth"), len(feature_columns(table)), train_rows, auc)],
        "trees int, max_depth int, features int, train_rows bigint, test_roc_auc double")


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def fit_scaled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler and forest as one saved unit; report the scaler's fitted mean and std per feature."""
    table = weather_feature_build(spark, data_dir)
    model = _fit(table)
    save_model(model, fresh_work_path(spark, "models", "rain_forest"))
    return spark.createDataFrame(forest.scaler_state(model), "feature string, mean double, std double")


def predict_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 rain-tomorrow prediction for each holdout observation."""
    table = weather_feature_build(spark, data_dir)
    scored = _test_scores(_fit(table), table)
    return scored.select(KEY, forest.predicted().alias("prediction"))


def predict_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability of rain tomorrow for each holdout observation."""
    table = weather_feature_build(spark, data_dir)
    return _test_scores(_fit(table), table).select(KEY, "probability")


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the whole pipeline on each of three stratified contiguous folds."""
    table = weather_feature_build(spark, data_dir)
    folded = stored(sampling.stratified_folds(table, KEY, TARGET, 3), "folds")
    rows = forest.cross_validate(folded, feature_columns(table), TARGET, "fold", 3)
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def score_saved(spark: SparkSession, model_path: str, table: DataFrame) -> DataFrame:
    """Score the holdout rows of ``table`` with a model loaded from ``model_path``."""
    return _test_scores(PipelineModel.load(model_path), table).select(KEY, "probability")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save in one job; load the saved model and score the holdout with it."""
    table = weather_feature_build(spark, data_dir)
    path = save_model(_fit(table), fresh_work_path(spark, "models", "rain_forest"))
    return score_saved(spark, path, table)


def next_day_rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of rain on the day after each station's latest observation, from the saved model.

    A station whose latest row lacks a reading or the rain flag that the model uses gets no probability.
    """
    current = current_observations(read_table(spark, data_dir, "weather_obs"))
    encoded = encode_features(current)
    with wide_rows(spark):
        table = stored(split_complete(encoded), "weather-features")
    path = save_model(_fit(table), fresh_work_path(spark, "models", "rain_forest"))
    latest = latest_per_key(current.select(KEY, *STATION_DAY, "Location"), "station_id", "Date")
    complete = clean.drop_incomplete_rows(encoded.join(latest.select(KEY), KEY, "left_semi"), feature_columns(table))
    scored = forest.class1_probability(PipelineModel.load(path), complete).select(KEY, "probability")
    return stored(latest.join(scored, KEY, "left").select(
        "station_id", "Location", F.date_add("Date", 1).alias("forecast_date"), "probability", forest.predicted().alias("prediction")), "rain-forecast")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accuracy over three folds of the training rows for each forest size and depth; the best one is refitted and saved."""
    table = weather_feature_build(spark, data_dir).where(F.col("split") == "train")
    folded = stored(sampling.stratified_folds(table, KEY, TARGET, 3), "folds")
    shapes = [(trees, depth) for depth in TUNED_DEPTHS for trees in TUNED_TREES]
    validated = forest.cross_validate_shapes(folded, feature_columns(table), TARGET, shapes)
    rows = [(*shape, sum(accuracy for _, _, accuracy in folds) / len(folds)) for shape, folds in validated.items()]
    best = max(rows, key=lambda r: (r[2], -r[0], -r[1]))
    save_model(_fit(table, *best[:2]), fresh_work_path(spark, "models", "tuned_rain_forest"))
    return spark.createDataFrame([(*r, r is best) for r in rows], "trees int, max_depth int, mean_accuracy double, chosen boolean")


def forecast_backtest(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """How a forest trained on the past forecasts the latest ``days`` at each place, beside 'tomorrow as today'."""
    current = current_observations(read_table(spark, data_dir, "weather_obs"))
    about = current.select(KEY, "Date", "Location", yes_no_flag(F.col("RainToday")).alias("_today"))
    with wide_rows(spark):
        table = split_complete(encode_features(current))
        rows = stored(table.join(about, KEY), "dated-features")
    recent = F.col("Date") > F.date_sub(F.lit(rows.agg(F.max("Date")).first()[0]), days)
    model = forest.fit_forest(rows.where(~recent), feature_columns(table), TARGET)
    scored = forest.class1_probability(model, rows.where(recent))
    label = F.col(TARGET)
    return stored(scored.groupBy("Location").agg(
        F.count("*").alias("rows"), F.avg(label.cast("double")).alias("rain_share"),
        F.avg((forest.predicted() == label).cast("double")).alias("accuracy"),
        F.avg(F.coalesce(F.col("_today") == label, F.lit(False)).cast("double")).alias("persistence_accuracy"),
        F.avg((F.col("probability") - label) ** 2).alias("brier")), "forecast-backtest")


def reading_importance(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How much of the forecast's ROC AUC is lost when one reading is shuffled among the holdout rows.

    Every row gets a random partner whose values stand in for its own, one reading at a time. The forest sees only in which bin a value
    lies, so rows are paired by their bins, and each pair is scored once for all readings.
    """
    table = weather_feature_build(spark, data_dir)
    names = feature_columns(table)
    reading_of = {c: next((w for w in WIND_COLUMNS if c.startswith(f"{w}_")), c) for c in names}
    readings = sorted(set(reading_of.values()))

    model = _fit(table)
    trees = model.stages[-1]
    scored = forest.class1_probability(model, table.where("split = 'test'"))
    with wide_rows(spark):
        test = stored(scored.select(KEY, TARGET, "probability", trees.feature_bins().alias("own")), "binned-holdout")
    partners = sampling.shuffle_epoch(test.select(KEY, F.col("own").alias("other")), KEY, 0, f"{seed}:partner").drop(KEY)
    paired = sampling.shuffle_epoch(test, KEY, 1, f"{seed}:partner").join(partners, "position")
    shuffled = trees.replaced_probabilities("own", "other", [[c for c in names if reading_of[c] == r] for r in readings])
    variants = forest.spread(paired).select(TARGET, F.posexplode(F.concat(F.array("probability"), shuffled)).alias("variant", "probability"))
    auc = {["", *readings][r["variant"]]: r["roc_auc"] for r in metrics.roc_auc(variants, TARGET, "probability", ["variant"]).collect()}
    drops = [(r, None if auc.get(r) is None else auc[""] - auc[r]) for r in readings]
    ordered = sorted(drops, key=lambda d: (d[1] is None, -(d[1] or 0.0), d[0]))
    return spark.createDataFrame([(*d, i + 1) for i, d in enumerate(ordered)], "reading string, auc_drop double, rank int")


def rain_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training split; report holdout quality beside the no-skill baseline.

    Saves the fitted model, the metrics table, the holdout ROC curve and the
    training precision-recall curve under the shared folder.
    """
    table = weather_feature_build(spark, data_dir)
    model = _fit(table)
    out = fresh_work_path(spark, "runs", "rain_forecast")
    save_model(model, f"{out}/model")
    scored = forest.class1_probability(model, table).select(KEY, "split", TARGET, "probability")
    scored = materialize(scored.withColumn("pred", forest.predicted()))
    by = ["split"]
    conf = metrics.confusion(scored, TARGET, "pred", by).collect()
    figures = {r["split"]: r for r in conf}

    def acc(split):
        r = figures[split]
        return (r["tp"] + r["tn"]) / r["n"]

    t = figures["test"]
    f1 = 0.0 if 2 * t["tp"] + t["fp"] + t["fn"] == 0 else 2 * t["tp"] / (2 * t["tp"] + t["fp"] + t["fn"])
    test = scored.where(F.col("split") == "test")
    train = scored.where(F.col("split") == "train")
    auc = _auc(test)
    p08 = metrics.precision(train, TARGET, metrics.apply_threshold(F.col("probability"), 0.8)).collect()[0]["precision"]
    base = metrics.no_skill_auc(test, TARGET).collect()[0]["baseline_auc"]
    rows = [("forest", "train_accuracy", acc("train")), ("forest", "test_accuracy", acc("test")),
            ("forest", "test_f1", f1), ("forest", "test_roc_auc", auc),
            ("forest", "train_precision_at_0_8", p08), ("no_skill", "test_roc_auc", base)]
    report = spark.createDataFrame(rows, "model string, metric string, value double")
    report.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    metrics.roc_curve(test, TARGET, "probability", by).write.mode("overwrite").parquet(f"{out}/test_roc_curve")
    metrics.pr_curve(train, TARGET, "probability", by).write.mode("overwrite").parquet(f"{out}/train_pr_curve")
    return spark.read.parquet(f"{out}/metrics")
