"""Evaluation jobs over scored rows: confusion metrics, exact AUC and curves.

Forest runs (run_id starting with 'rfc') carry a class-1 probability in
``score``; head runs carry a ``logit``. Every job counts a score_id once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions.logits import predicted_class, sigmoid
from petrichor.operators import metrics
from petrichor.operators.clean import once_per_key
from petrichor.sources.tables import read_table

GROUP = ["run_id", "split"]
KEY = "score_id"


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per_key(read_table(spark, data_dir, "scored_rows"), KEY)


def _ranking_value() -> Column:
    return F.when(F.col("run_id").startswith("rfc"), F.col("score")).otherwise(F.col("logit"))


def _prediction() -> Column:
    return F.when(F.col("run_id").startswith("rfc"), (F.col("score") > 0.5).cast("int")).otherwise(
        predicted_class(F.col("logit")))


def forest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable forest rows: label 0/1 and a score neither null nor NaN."""
    return metrics.usable(scored(spark, data_dir), "label", "score")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable head rows: label 0/1 and a logit."""
    df = scored(spark, data_dir)
    return df.where(F.col("label").isin(0, 1) & F.col("logit").isNotNull())


def all_rows_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's usable rows with ``value`` (score or logit) and ``pred``."""
    df = scored(spark, data_dir).withColumn("value", _ranking_value()).withColumn("pred", _prediction())
    return metrics.usable(df, "label", "value")


_DEDUP = "WITH d AS (SELECT * FROM scored_rows QUALIFY row_number() OVER (PARTITION BY score_id) = 1)"
_FOREST = _DEDUP + ", u AS (SELECT * FROM d WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score))"
_HEAD = _DEDUP + ", u AS (SELECT * FROM d WHERE label IN (0, 1) AND logit IS NOT NULL)"
_ALL = _DEDUP + """, v AS (SELECT *, CASE WHEN starts_with(run_id, 'rfc') THEN score ELSE logit END AS value,
  CASE WHEN starts_with(run_id, 'rfc') THEN CAST(score > 0.5 AS INTEGER) ELSE CAST(logit > 0 AS INTEGER) END AS pred FROM d),
  u AS (SELECT * FROM v WHERE label IN (0, 1) AND value IS NOT NULL AND NOT isnan(value))"""
_COUNTS = """, c AS (SELECT run_id, split, score, count(*) FILTER (WHERE label = 1) AS pos,
  count(*) FILTER (WHERE label = 0) AS neg FROM u GROUP BY ALL),
  r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
               sum(pos) OVER (PARTITION BY run_id, split) AS P, sum(neg) OVER (PARTITION BY run_id, split) AS N
        FROM c WINDOW w AS (PARTITION BY run_id, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING))"""


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, F1 and exact ROC AUC per run and split."""
    df = all_rows_ranked(spark, data_dir)
    conf = metrics.confusion(df, "label", "pred", GROUP)
    auc = metrics.roc_auc(df, "label", "value", GROUP).select(*GROUP, "roc_auc")
    return conf.join(auc, GROUP, "left").select(
        *GROUP, "n", "tp", "fp", "fn", "tn",
        metrics.accuracy_col().alias("accuracy"), metrics.precision_col().alias("precision"),
        metrics.f1_col().alias("f1"), "roc_auc")


EVALUATION_REPORT_SQL = _ALL + """,
 k AS (SELECT run_id, split, count(*) AS n, count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp, count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn FROM u GROUP BY ALL),
 c AS (SELECT run_id, split, value, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM u GROUP BY ALL),
 r AS (SELECT *, sum(pos) OVER (PARTITION BY run_id, split ORDER BY value DESC ROWS UNBOUNDED PRECEDING) - pos AS above FROM c),
 a AS (SELECT run_id, split, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(neg * (above + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc FROM r GROUP BY ALL)
SELECT k.run_id, k.split, n, tp, fp, fn, tn, (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1, roc_auc
FROM k JOIN a USING (run_id, split)
"""


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and accuracy per forest run and split at probability above 0.5."""
    df = forest_rows(spark, data_dir)
    return metrics.accuracy(df, "label", (F.col("score") > 0.5).cast("int"), GROUP)


ACCURACY_SQL = _FOREST + """
SELECT run_id, split, count(*) AS rows, avg(CAST(CAST(score > 0.5 AS INTEGER) = label AS INTEGER)) AS accuracy
FROM u GROUP BY ALL
"""


def precision_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per forest run and split with positives at score >= 0.8."""
    df = forest_rows(spark, data_dir)
    return metrics.precision(df, "label", metrics.apply_threshold(F.col("score"), 0.8), GROUP)


PRECISION_SQL = _FOREST + """
SELECT run_id, split, count(*) FILTER (WHERE score >= 0.8 AND label = 1) AS tp,
       count(*) FILTER (WHERE score >= 0.8 AND label = 0) AS fp,
       coalesce((count(*) FILTER (WHERE score >= 0.8 AND label = 1))::DOUBLE / nullif(count(*) FILTER (WHERE score >= 0.8), 0), 0) AS precision
FROM u GROUP BY ALL
"""


def f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 F1 per forest run and split at probability above 0.5."""
    df = forest_rows(spark, data_dir)
    return metrics.f1(df, "label", (F.col("score") > 0.5).cast("int"), GROUP)


F1_SQL = _FOREST + """, k AS (SELECT run_id, split, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp, count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
FROM u GROUP BY ALL)
SELECT run_id, split, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM k
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per forest run and split, ties counting half."""
    return metrics.roc_auc(forest_rows(spark, data_dir), "label", "score", GROUP)


ROC_AUC_SQL = _FOREST + _COUNTS + """
SELECT run_id, split, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM r GROUP BY ALL
"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per run and split from counts in 1,024 cells of equal rank."""
    return metrics.roc_auc_binned(all_rows_ranked(spark, data_dir), "label", "value", GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points per forest run and split, plus the origin."""
    return metrics.roc_curve(forest_rows(spark, data_dir), "label", "score", GROUP)


ROC_CURVE_SQL = _FOREST + _COUNTS + """,
 n AS (SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY score DESC) AS i,
              count(*) OVER (PARTITION BY run_id, split) AS last,
              lead(pos) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS npos,
              lead(neg) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS nneg FROM r WHERE P > 0 AND N > 0)
SELECT run_id, split, score AS threshold, fp::DOUBLE / N AS fpr, tp::DOUBLE / P AS tpr FROM n
WHERE i = 1 OR i = last OR npos <> pos OR nneg <> neg
UNION ALL
SELECT DISTINCT run_id, split, NULL::DOUBLE, 0.0, 0.0 FROM r WHERE P > 0 AND N > 0
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per forest run and split, plus the end point."""
    return metrics.pr_curve(forest_rows(spark, data_dir), "label", "score", GROUP)


_PR_POINTS = """
SELECT run_id, split, score AS threshold, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / P AS recall
FROM r WHERE P > 0 AND tp - pos < P"""

PR_CURVE_SQL = _FOREST + _COUNTS + _PR_POINTS + """
UNION ALL SELECT DISTINCT run_id, split, NULL::DOUBLE, 1.0, 0.0 FROM r WHERE P > 0
"""


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per decision threshold, per forest run and split."""
    return metrics.threshold_table(forest_rows(spark, data_dir), "label", "score", GROUP)


THRESHOLD_TABLE_SQL = _FOREST + _COUNTS + _PR_POINTS


def no_skill_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the constant score 0 per run and split."""
    df = scored(spark, data_dir).where(F.col("label").isin(0, 1))
    return metrics.no_skill_auc(df, "label", GROUP)


NO_SKILL_SQL = _DEDUP + """
SELECT run_id, split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN 0.5 END AS baseline_auc
FROM d WHERE label IN (0, 1) GROUP BY ALL
"""


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 decisions at score >= 0.8; NaN scores give null."""
    df = scored(spark, data_dir).where(F.col("score").isNotNull())
    return df.select(KEY, metrics.apply_threshold(F.col("score"), 0.8).alias("prediction"))


THRESHOLD_DECISIONS_SQL = _DEDUP + """
SELECT score_id, CASE WHEN isnan(score) THEN NULL ELSE CAST(score >= 0.8 AS INTEGER) END AS prediction
FROM d WHERE score IS NOT NULL
"""


def predict_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and 0/1 prediction from each logit."""
    df = scored(spark, data_dir).where(F.col("logit").isNotNull())
    z = F.col("logit")
    return df.select(KEY, sigmoid(z).alias("probability"), predicted_class(z).alias("prediction"))


LOGIT_PREDICTIONS_SQL = _DEDUP + """
SELECT score_id, 1 / (1 + exp(-logit)) AS probability, CAST(logit > 0 AS INTEGER) AS prediction
FROM d WHERE logit IS NOT NULL
"""


def bce_with_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean cross-entropy per head run and split."""
    return metrics.mean_bce(head_rows(spark, data_dir), "logit", "label", GROUP)


_BCE = "greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))"

MEAN_BCE_SQL = _HEAD + f"""
SELECT run_id, split, count(*) AS rows, avg({_BCE}) AS loss FROM u GROUP BY ALL
"""


def batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per batch of 32 rows in score_id order, per head run and split."""
    return metrics.batch_accuracy(head_rows(spark, data_dir), "logit", "label", KEY, GROUP, 32)


_BATCHED = """, b AS (SELECT *, (row_number() OVER (PARTITION BY run_id, split ORDER BY score_id) - 1) // 32 AS batch FROM u)"""

BATCH_ACCURACY_SQL = _HEAD + _BATCHED + """
SELECT run_id, split, batch, count(*) AS rows, avg(CAST(CAST(logit > 0 AS INTEGER) = label AS INTEGER)) AS accuracy
FROM b GROUP BY ALL
"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-averaged and row-weighted validation accuracy and loss per head run and split."""
    return metrics.validation_summary(head_rows(spark, data_dir), "logit", "label", KEY, GROUP, 32)


VALIDATION_SUMMARY_SQL = _HEAD + _BATCHED + f""",
 pb AS (SELECT run_id, split, batch, avg(CAST(CAST(logit > 0 AS INTEGER) = label AS INTEGER)) AS acc,
               avg({_BCE}) AS loss FROM b GROUP BY ALL),
 pr AS (SELECT run_id, split, avg(CAST(CAST(logit > 0 AS INTEGER) = label AS INTEGER)) AS row_accuracy,
               avg({_BCE}) AS row_loss FROM u GROUP BY ALL)
SELECT run_id, split, count(*) AS batches, avg(acc) AS mean_batch_accuracy, sum(loss) AS sum_batch_loss,
       any_value(row_accuracy) AS row_accuracy, any_value(row_loss) AS row_loss
FROM pb JOIN pr USING (run_id, split) GROUP BY run_id, split
"""


def operating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forest run the training score with the best F1, and what it gives on training and test rows."""
    rows = forest_rows(spark, data_dir)
    train = metrics.cumulative_counts(rows.where("split = 'train'"), "label", "score", ["run_id"])
    positives = train.groupBy("run_id").agg(F.sum("pos").alias("positives")).where("positives > 0")
    points = train.join(positives, "run_id").withColumn("fn", F.col("positives") - F.col("tp"))
    measured = points.select("run_id", "score", metrics.precision_col().alias("train_precision"),
                             (F.col("tp") / F.col("positives")).alias("train_recall"), metrics.f1_col().alias("train_f1"))
    best = measured.groupBy("run_id").agg(F.max_by(F.struct(
        F.col("score").alias("threshold"), "train_precision", "train_recall", "train_f1"), F.struct("train_f1", "score")).alias("b"))
    best = best.select("run_id", "b.*")
    test = rows.where("split = 'test'").join(best.select("run_id", "threshold"), "run_id")
    test = metrics.confusion(test, "label", (F.col("score") >= F.col("threshold")).cast("int"), ["run_id"]).select(
        "run_id", metrics.precision_col().alias("test_precision"),
        F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fn")), F.lit(0.0)).alias("test_recall"), metrics.f1_col().alias("test_f1"))
    return best.join(test, "run_id", "left")


OPERATING_THRESHOLD_SQL = _FOREST + """,
 t AS (SELECT DISTINCT run_id, score AS threshold FROM u WHERE split = 'train'),
 k AS (SELECT t.run_id, threshold, split, count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
              count(*) FILTER (WHERE score >= threshold) AS p, count(*) FILTER (WHERE label = 1) AS y
       FROM t JOIN u USING (run_id) GROUP BY ALL),
 m AS (SELECT *, coalesce(tp::DOUBLE / nullif(p, 0), 0) AS precision, coalesce(tp::DOUBLE / nullif(y, 0), 0) AS recall,
              coalesce(2.0 * tp / nullif(p + y, 0), 0) AS f1 FROM k),
 b AS (SELECT * FROM m WHERE split = 'train' AND y > 0
       QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1)
SELECT b.run_id, b.threshold, b.precision AS train_precision, b.recall AS train_recall, b.f1 AS train_f1,
       m.precision AS test_precision, m.recall AS test_recall, m.f1 AS test_f1
FROM b LEFT JOIN m ON m.run_id = b.run_id AND m.threshold = b.threshold AND m.split = 'test'
"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast, observed share and Brier score per forest run, split and tenth of the probability range."""
    rows = forest_rows(spark, data_dir).where("score BETWEEN 0 AND 1")
    tenth = F.least(F.lit(10), 1 + F.floor(10 * F.col("score"))).cast("int")
    return rows.groupBy(*GROUP, tenth.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"), F.avg("label").alias("positive_share"),
        F.avg(F.pow(F.col("score") - F.col("label"), F.lit(2))).alias("brier"))


CALIBRATION_SQL = _FOREST + """
SELECT run_id, split, CAST(least(10, 1 + floor(10 * score)) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
       avg(label) AS positive_share, avg((score - label) ** 2) AS brier
FROM u WHERE score BETWEEN 0 AND 1 GROUP BY ALL
"""
