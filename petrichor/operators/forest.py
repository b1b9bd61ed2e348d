"""Random-forest rain model: a standardizer and a forest in one Pipeline.

The fitted ``PipelineModel`` is the unit that is saved, loaded and scored, so
the scaler's statistics always come from the rows the forest was fitted on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.operators.features import Standardizer, StandardizerModel
from petrichor.operators.histogram_forest import HistogramForest
from petrichor.session import wide_rows

TREES = 200
DEPTH = 10


def forest_pipeline(feature_cols, label: str, trees: int = TREES, depth: int = DEPTH, seed: int = 0) -> Pipeline:
    """Standardize (population std) → Gini forest trying sqrt(features) per split."""
    columns = list(feature_cols)
    return Pipeline(stages=[Standardizer(inputCols=columns), HistogramForest(inputCols=columns, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)])


def spread(df: DataFrame) -> DataFrame:
    """Give a small table at least one partition per core, so scoring uses every core.

    A table that arrives in a single partition (one file, one row group) would be
    scored on one core. Tables that already have enough partitions are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def fit_forest(train: DataFrame, feature_cols, label: str, trees: int = TREES, depth: int = DEPTH,
               seed: int = 0) -> PipelineModel:
    with wide_rows(train.sparkSession):
        return forest_pipeline(feature_cols, label, trees, depth, seed).fit(train.select(*feature_cols, label))


def scaler_state(model: PipelineModel) -> list[tuple[str, float, float]]:
    """(feature, mean, std) of the fitted standardizer."""
    stage = next(s for s in model.stages if isinstance(s, StandardizerModel))
    return stage.state()


def class1_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the forest's probability of class 1; the features are standardized."""
    return PipelineModel([*model.stages[:-1], model.stages[-1].copy({model.stages[-1].probabilityCol: out})]).transform(spread(df))


def predicted(prob: str = "probability"):
    """Class 1 when its probability is above 0.5."""
    return (F.col(prob) > 0.5).cast("int")


def first_trees(model: PipelineModel, trees: int, depth: int | None = None) -> PipelineModel:
    """The pipeline with only the first trees of its forest, cut off at ``depth``, which vote as a smaller forest would."""
    return PipelineModel([*model.stages[:-1], model.stages[-1].first(trees, depth)])


def cross_validate_shapes(df: DataFrame, feature_cols, label: str, shapes, fold_col: str = "fold", folds: int = 3,
                          seed: int = 0, parallelism: int = 3) -> dict[tuple[int, int], list[tuple]]:
    """(fold, rows, accuracy) for each fold and each (trees, depth), from one fit per fold.

    The whole pipeline is fitted on the other folds with the most trees and the greatest depth. Trees grow level by level, so smaller
    forests are its first trees and levels. Fold fits are independent Spark jobs and run concurrently.
    """
    shapes = list(shapes)

    def one(k: int):
        model = fit_forest(df.where(F.col(fold_col) != k), feature_cols, label, *map(max, zip(*shapes)), seed)
        results = []
        for trees, depth in shapes:
            held = class1_probability(first_trees(model, trees, depth), df.where(F.col(fold_col) == k))
            row = held.agg(F.count(F.lit(1)).alias("rows"),
                           F.avg((predicted() == F.col(label)).cast("double")).alias("accuracy")).collect()[0]
            results.append((k, int(row["rows"]), float(row["accuracy"])))
        return results

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(shapes, map(list, zip(*pool.map(one, range(folds))))))


def cross_validate_sizes(df: DataFrame, feature_cols, label: str, sizes, fold_col: str = "fold", folds: int = 3,
                         depth: int = DEPTH, seed: int = 0, parallelism: int = 3) -> dict[int, list[tuple]]:
    """(fold, rows, accuracy) for each fold and number of trees, from one fit per fold."""
    found = cross_validate_shapes(df, feature_cols, label, [(trees, depth) for trees in sizes], fold_col, folds, seed, parallelism)
    return {trees: results for (trees, _), results in found.items()}


def cross_validate(df: DataFrame, feature_cols, label: str, fold_col: str = "fold", folds: int = 3,
                   trees: int = TREES, depth: int = DEPTH, seed: int = 0, parallelism: int = 3) -> list[tuple]:
    """(fold, rows, accuracy) for each fold, refitting the whole pipeline on the other folds."""
    return cross_validate_sizes(df, feature_cols, label, [trees], fold_col, folds, depth, seed, parallelism)[trees]
