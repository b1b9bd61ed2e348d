"""Feature encoding: indicators, text casts, label binarizing, scaling, assembly.

Learned encodings are split into a fit (one small aggregate) and a transform
(a projection of literals), so the schema is fixed after the fit and the
transform pipelines with the rest of the plan. The standardizer is also a
persistable ``Estimator``/``Model`` pair usable in an ML ``Pipeline``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.functions.flags import text_or_missing, yes_no_flag
from petrichor.functions.missing import nan_to_null, quoted
from petrichor.operators.ordering import global_rank

#: Indicator columns that one-hot encoding adds at most.
MOST_INDICATORS = 10_000


def category_levels(df: DataFrame, columns) -> dict:
    """Distinct non-null values per column, sorted; each becomes a column of its own when encoded.

    Equal values merge within each task. More than ``MOST_INDICATORS`` values are an error, as no table can have so many columns.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), quoted(c).cast("string").alias("text")) for i, c in enumerate(columns)]))
    found = df.select(pairs.alias("p")).where("p.text IS NOT NULL").select("p.*").distinct().limit(MOST_INDICATORS + 1).collect()
    if len(found) > MOST_INDICATORS:
        raise ValueError(f"more than {MOST_INDICATORS} values in {list(columns)}; encode them with indicator_vectors")
    return {c: sorted((r.text for r in found if r.i == i), key=str.encode) for i, c in enumerate(columns)}


def value_index(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of a column as ``value``, numbered from 0 in ascending order as ``index``.

    The index stays distributed, so a column may have any number of values. Store it to encode later rows alike.
    """
    values = df.select(quoted(column).alias("value")).where("value IS NOT NULL").distinct()
    return global_rank(values, "value", rank_col="index").select("value", (F.col("index") - 1).alias("index"))


def with_index(df: DataFrame, column: str, index: DataFrame, output: str) -> DataFrame:
    """Add the number of each row's value in a stored ``value_index``; null for a missing or unknown value."""
    numbered = index.select(F.col("value").alias("_value"), F.col("index").alias(output))
    return df.join(numbered, quoted(column) == F.col("_value"), "left").drop("_value")


def indicator_vectors(df: DataFrame, column: str, index: DataFrame, output: str = "indicators") -> DataFrame:
    """Add a sparse 0/1 vector with one place per value of ``index``, however many there are; all zeros for a missing or unknown value."""
    places = index.count()
    # The encoder leaves its last category out, which here stands for rows without a value.
    encoder = OneHotEncoder(inputCols=["_index"], outputCols=[output]).fit(df.sparkSession.createDataFrame([(float(max(places, 1)),)], "_index double"))
    numbered = with_index(df, column, index, "_index")
    return encoder.transform(numbered.withColumn("_index", F.coalesce(F.col("_index"), F.lit(max(places, 1))).cast("double"))).drop("_index")


def label_indicators(df: DataFrame, column: str, index: DataFrame, output: str = "indicators") -> DataFrame:
    """Binarize a label column by the classes of a stored ``value_index``: add an int array.

    With two classes it has one element, 1 for the later class; with three or more it has one per class, 1 at the row's own; with a
    single class it is one 0. A missing or unknown label gives null.
    """
    classes = index.count()
    own = F.col("_class").cast("int")
    if classes > 2:
        array = F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda i: (i == own).cast("int"))
    else:
        array = F.array(own)
    return with_index(df, column, index, "_class").withColumn(output, F.when(own.isNotNull(), array)).drop("_class")


def one_hot(df: DataFrame, columns, levels: dict | None = None, keep=None) -> DataFrame:
    """Replace each column by ``<column>_<value>`` 0/1 indicators, one per value.

    Values are the sorted distinct non-null values (fitted here unless
    ``levels`` is given); a null gives all zeros. Indicator columns take the
    place of the encoded column in table order.
    """
    levels = levels or category_levels(df, columns)
    out = []
    for name in df.columns:
        if name in columns:
            c = quoted(name)
            out += [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)).alias(f"{name}_{v}") for v in levels[name]]
        elif keep is None or name in keep:
            out.append(quoted(name))
    return df.select(*out)


def stringify(df: DataFrame, columns, missing: str = "nan") -> DataFrame:
    """Cast columns to text, writing null as ``missing``."""
    return df.select(*[text_or_missing(quoted(c), missing).alias(c) if c in columns else quoted(c)
                       for c in df.columns])


def binarize_flags(df: DataFrame, columns, positive: str = "yes", negative: str = "no") -> DataFrame:
    """Two-class text columns to 0/1 ints; unreadable text stays null."""
    return df.select(*[yes_no_flag(quoted(c), positive, negative).alias(c) if c in columns else quoted(c)
                       for c in df.columns])


def assemble_array(df: DataFrame, columns, output: str = "features") -> DataFrame:
    """Pack numeric columns into one ``array<double>`` column."""
    return df.withColumn(output, F.array(*[quoted(c).cast("double") for c in columns]))


def _moments(batches):
    """Per column of a task's rows: how many values are neither null nor NaN, their mean, summed squared deviations from it, and range."""
    n = mean = squares = 0.0
    low, high = np.inf, -np.inf
    for batch in batches:
        if len(batch):
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            held = ~np.isnan(values)
            more = held.sum(axis=0)
            here = np.where(held, values, 0).sum(axis=0) / np.maximum(more, 1)
            apart, both = here - mean, np.maximum(n + more, 1)
            squares = squares + (np.where(held, values - here, 0)**2).sum(axis=0) + apart**2 * n * more / both
            mean, n = mean + apart * more / both, n + more
            low, high = np.minimum(low, np.where(held, values, np.inf).min(axis=0)), np.maximum(high, np.where(held, values, -np.inf).max(axis=0))
    if np.any(n):
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"at": pa.array(some, pa.int32()), "n": n[some].astype(float), "mean": mean[some], "squares": squares[some],
                                          "low": low[some], "high": high[some]})


class Standardizer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre by the mean and scale by the population standard deviation.

    Every task sums up its values that are neither null nor NaN, all columns at
    once, and the sums are combined; a column with deviation 0 gets scale 1. The model
    rewrites the same columns in place.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        values = dataset.select(*[quoted(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
        parts = values.mapInArrow(_moments, "at int, n double, mean double, squares double, low double, high double").toPandas()
        means, stds = [0.0] * len(cols), [1.0] * len(cols)
        for at, part in parts.groupby("at"):
            n = part["n"].sum()
            mean = (part["n"] * part["mean"]).sum() / n
            deviation = np.sqrt((part["squares"] + part["n"] * (part["mean"] - mean) ** 2).sum() / n)
            constant = part["low"].min() == part["high"].max()
            means[at], stds[at] = (float(part["low"].min()), 1.0) if constant else (float(mean), float(deviation))
        model = StandardizerModel(inputCols=cols, means=means, stds=stds)
        return self._copyValues(model)


class StandardizerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted means and scales; ``transform`` applies ``(x - mean) / std``."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted scales", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def state(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = {c: (m, s) for c, m, s in self.state()}
        out = []
        for name in dataset.columns:
            if name in fitted:
                m, s = fitted[name]
                v = nan_to_null(quoted(name).cast("double"))
                out.append(((v - F.lit(m)) / F.lit(s)).alias(name))
            else:
                out.append(quoted(name))
        return dataset.select(*out)


def standardize(df: DataFrame, columns, fit_on: DataFrame | None = None) -> DataFrame:
    """Standardize ``columns`` with statistics from ``fit_on`` (default: ``df`` itself)."""
    model = Standardizer(inputCols=list(columns)).fit(fit_on if fit_on is not None else df)
    return model.transform(df)


class SparseColumnFilter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which columns are missing in more than ``maxMissing`` of the rows and drops them."""

    maxMissing = Param(Params._dummy(), "maxMissing", "largest missing share kept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, maxMissing=0.15):
        super().__init__()
        self._setDefault(maxMissing=0.15)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ColumnDropModel":
        from petrichor.operators.profile import sparse_columns
        return ColumnDropModel(dropped=sparse_columns(dataset, self.getOrDefault(self.maxMissing)))


class ColumnDropModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Drops the fitted column names (absent names are ignored at transform time)."""

    dropped = Param(Params._dummy(), "dropped", "columns to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, dropped=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.getOrDefault(self.dropped))


class OneHotIndicators(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the sorted distinct values of each input column; the model writes 0/1 indicators."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneHotIndicatorsModel":
        import json
        levels = category_levels(dataset, self.getInputCols())
        return OneHotIndicatorsModel(inputCols=self.getInputCols(), levels=json.dumps(levels))


class OneHotIndicatorsModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by ``<column>_<value>`` indicators for the fitted values."""

    levels = Param(Params._dummy(), "levels", "fitted values per column, as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, levels=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        import json
        return one_hot(dataset, self.getInputCols(), json.loads(self.getOrDefault(self.levels)))
