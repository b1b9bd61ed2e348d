"""Evaluation metrics over scored tables.

Confusion-count metrics (accuracy, precision, F1) are one grouped aggregate.
Ranking metrics (exact ROC AUC and the ROC / precision-recall curves) first
count positives and negatives per distinct score, then take running sums over
the distinct scores with ``running_totals``, so heavily tied scores are exact
and no group is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrichor.functions.logits import bce_from_logit, predicted_class
from petrichor.operators.ordering import global_rank, running_totals
from petrichor.operators.sampling import assign_batches
from petrichor.session import materialize


def usable(df: DataFrame, label: str, value: str | Column) -> DataFrame:
    """Rows with label 0 or 1 and a ranking value neither null nor NaN."""
    v = F.col(value) if isinstance(value, str) else value
    return df.where(F.col(label).isin(0, 1) & v.isNotNull() & ~F.isnan(v))


def confusion(df: DataFrame, label: str, pred: str | Column, by=()) -> DataFrame:
    """n, tp, fp, fn, tn per group."""
    p = F.col(pred) if isinstance(pred, str) else pred
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def accuracy_col() -> Column:
    return ((F.col("tp") + F.col("tn")) / F.col("n")).cast("double")


def precision_col() -> Column:
    return F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).cast("double")


def f1_col() -> Column:
    return F.coalesce(
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)
    ).cast("double")


def accuracy(df: DataFrame, label: str, pred, by=()) -> DataFrame:
    c = confusion(df, label, pred, by)
    return c.select(*by, F.col("n").alias("rows"), accuracy_col().alias("accuracy"))


def precision(df: DataFrame, label: str, pred, by=()) -> DataFrame:
    c = confusion(df, label, pred, by)
    return c.select(*by, "tp", "fp", precision_col().alias("precision"))


def f1(df: DataFrame, label: str, pred, by=()) -> DataFrame:
    c = confusion(df, label, pred, by)
    return c.select(*by, "tp", "fp", "fn", f1_col().alias("f1"))


def apply_threshold(score: Column, threshold: float = 0.8) -> Column:
    """1 at or above the threshold, 0 below, null for a NaN or null score."""
    return F.when(F.isnan(score), F.lit(None)).otherwise((score >= F.lit(threshold)).cast("int")).cast("int")


def score_counts(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def cumulative_counts(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Per group and distinct score s (descending): pos, neg, tp and fp of ``score >= s``."""
    counts = materialize(score_counts(df, label, score, by))
    return running_totals(counts, "score", {"pos": "tp", "neg": "fp"}, by=by, descending=True)


def roc_auc(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; null when a class is absent.

    ``AUC = sum_s neg_s * (positives above s + pos_s / 2) / (P * N)``.
    """
    cum = cumulative_counts(df, label, score, by)
    return _area(cum.withColumn("_above", F.col("tp") - F.col("pos")), by)


def _area(counts: DataFrame, by) -> DataFrame:
    part = F.col("neg").cast("double") * (F.col("_above").cast("double") + F.col("pos").cast("double") / 2)
    agg = counts.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(part).alias("_area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*by, "positives", "negatives", auc.cast("double").alias("roc_auc"))


def roc_auc_binned(df: DataFrame, label: str, score: str, by, cells: int = 1 << 10) -> DataFrame:
    """ROC AUC per group from counts in cells of equal rank, whatever the scale of the scores.

    Approximate quantiles cut each group into ``cells`` open ranges with about as many rows each; a quantile itself is a
    cell of its own, so heavily tied scores count exactly. Only pairs inside one range are mis-scored (as
    ties), which shifts the area by about ``1 / cells`` at most.
    """
    by = list(by)
    steps = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    bounds = df.groupBy(*by).agg(F.array_distinct(F.percentile_approx(score, steps, 20 * cells)).alias("_bounds"))
    # Binary search: how many bounds lie below the score.
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(cells.bit_length()))])
    below = F.aggregate(halves, F.lit(0), lambda at, step: at + F.when(
        F.get("_bounds", at + step - 1) < F.col(score), step).otherwise(0))
    placed = df.join(bounds, by).withColumn("_below", below)
    on_bound = F.coalesce(F.get("_bounds", F.col("_below")) == F.col(score), F.lit(False)).cast("int")
    counts = score_counts(placed.withColumn("_cell", 2 * F.col("_below") + on_bound), label, "_cell", by)
    above = F.coalesce(F.sum("pos").over(Window.partitionBy(*by).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return _area(counts.withColumn("_above", above), by)


def roc_curve(df: DataFrame, label: str, score: str, by, drop_intermediate: bool = True) -> DataFrame:
    """Thinned ROC points per group with both classes, plus the origin.

    A distinct-score point is kept when it is first, last, or when tp or fp has
    a non-zero second difference there, which is when the next point's
    (pos, neg) differs from this point's. The next point is found by an
    equi-join on the distinct-score rank, not by a window across the group.
    """
    by = list(by)
    cum = materialize(cumulative_counts(df, label, score, by))
    ranked = global_rank(cum, "score", by=by, rank_col="_i", descending=True)
    totals = ranked.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max("_i").alias("_last"))
    nxt = ranked.select(*by, (F.col("_i") - 1).alias("_i"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
    pts = ranked.join(nxt, [*by, "_i"], "left").join(totals, by, "inner")
    pts = pts.where((F.col("P") > 0) & (F.col("N") > 0))
    if drop_intermediate:
        keep = (F.col("_i") == 1) | (F.col("_i") == F.col("_last")) | \
            (F.col("_npos") != F.col("pos")) | (F.col("_nneg") != F.col("neg"))
        pts = pts.where(keep)
    points = pts.select(*by, F.col("score").alias("threshold"),
                        (F.col("fp") / F.col("N")).cast("double").alias("fpr"),
                        (F.col("tp") / F.col("P")).cast("double").alias("tpr"))
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def threshold_table(df: DataFrame, label: str, score: str, by) -> DataFrame:
    """Precision and recall per distinct score, highest first, down to the first full recall."""
    by = list(by)
    cum = cumulative_counts(df, label, score, by)
    totals = cum.groupBy(*by).agg(F.sum("pos").alias("P"))
    j = cum.join(totals, by, "inner")
    j = j.where(F.col("P") > 0)
    # The first point reaching tp = P is the one whose positives above it are fewer than P.
    j = j.where((F.col("tp") - F.col("pos")) < F.col("P"))
    return j.select(*by, F.col("score").alias("threshold"),
                    (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
                    (F.col("tp") / F.col("P")).cast("double").alias("recall"))


def pr_curve(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """``threshold_table`` plus the end point (null threshold, precision 1, recall 0)."""
    by = list(by)
    table = threshold_table(df, label, score, by)
    ends = df.where(F.col(label) == 1).select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return table.unionByName(ends)


def no_skill_auc(df: DataFrame, label: str, by=()) -> DataFrame:
    """AUC of the constant score 0: 0.5 when both classes occur, else null."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    auc = F.when((F.col("positives") > 0) & (F.col("positives") < F.col("rows")), F.lit(0.5))
    return agg.select(*by, "rows", "positives", auc.cast("double").alias("baseline_auc"))


def mean_bce(df: DataFrame, logit: str, label: str, by=()) -> DataFrame:
    """Rows and mean cross-entropy from logits per group."""
    loss = bce_from_logit(F.col(logit).cast("double"), F.col(label))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"))


def batch_accuracy(df: DataFrame, logit: str, label: str, key: str, by=(), batch_size: int = 32) -> DataFrame:
    """Rows and accuracy of logit predictions per batch of ``batch_size`` rows in key order."""
    batched = assign_batches(df, key, batch_size, by=by)
    correct = (predicted_class(F.col(logit)) == F.col(label)).cast("double")
    return batched.groupBy(*by, "batch").agg(F.count(F.lit(1)).alias("rows"), F.avg(correct).alias("accuracy"))


def validation_summary(df: DataFrame, logit: str, label: str, key: str, by=(), batch_size: int = 32) -> DataFrame:
    """Batch-level and row-level validation figures per group.

    ``mean_batch_accuracy`` averages batch accuracies without weights and
    ``sum_batch_loss`` adds up batch mean losses, as a per-batch loop reports
    them; ``row_accuracy`` and ``row_loss`` weight every row equally.
    """
    batched = assign_batches(df, key, batch_size, by=by)
    z = F.col(logit).cast("double")
    correct = (predicted_class(z) == F.col(label)).cast("double")
    loss = bce_from_logit(z, F.col(label))
    per_batch = batched.groupBy(*by, "batch").agg(
        F.count(F.lit(1)).alias("k"), F.avg(correct).alias("acc"), F.avg(loss).alias("loss"),
        F.sum(correct).alias("hits"), F.sum(loss).alias("loss_sum"))
    return per_batch.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("acc").alias("mean_batch_accuracy"),
        F.sum("loss").alias("sum_batch_loss"),
        (F.sum("hits") / F.sum("k")).alias("row_accuracy"),
        (F.sum("loss_sum") / F.sum("k")).alias("row_loss"),
    )


def best_so_far(df: DataFrame, value: str, order: str, by=(), start: float = 0.0) -> DataFrame:
    """Running best of earlier rows (``start`` for the first) and whether each row beats it strictly.

    The window is per run (``by``), whose rows are epochs: a handful per group.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    best = F.coalesce(F.greatest(F.max(value).over(w), F.lit(start)), F.lit(start))
    return df.withColumn("best_before", best.cast("double")).withColumn("improved", F.col(value) > F.col("best_before"))
