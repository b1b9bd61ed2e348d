"""A random forest for 0/1 labels whose memory and shuffles do not grow with the training rows.

Values are cut into bins once and stored with one byte each. Every level of all trees takes one pass over them: tasks
count the labels per node, tried feature and bin, the counts are added up per tree, and each tree's best splits follow
from the sums. Which rows a tree draws, and the node where a row stands, are computed anew in each pass, so no state is
kept per row and tree.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasProbabilityCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.functions.missing import quoted
from petrichor.session import stored

#: Quantiles between which a feature's bins lie, rows that a task counts at once, and the least gain in purity for which a node is split.
BINS, CHUNK_ROWS, LEAST_GAIN = 32, 40_000, 1e-12
#: Points by which a task describes the distribution of a feature.
POINTS = 16 * BINS
#: Groups of trees whose counts are added up by one call each.
PARTS = 50
#: The cut of a node that is not split: every bin lies below it, so rows go on to its first child.
NO_CUT = 255
#: Which of 2**16 random numbers let a tree draw a row once, twice and so on: a Poisson distribution with mean 1, as for draws with replacement.
DRAWS = [np.uint16(2**16 * part) for part in np.cumsum([math.exp(-1) / math.factorial(k) for k in range(7)])]
#: Counts of class 1 are kept in the upper half of an integer whose lower half counts all rows.
ONE = 2**32


def draws(salt: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree draws each row, from the rows' random 32-bit numbers."""
    mixed = (salt ^ np.uint32((tree + 1) * 0x9E3779B9 % 2**32)) * np.uint32(0x85EBCA6B)
    for shift, factor in ((15, 0xC2B2AE35), (13, 0x27D4EB2F)):
        mixed ^= mixed >> np.uint32(shift)
        mixed *= np.uint32(factor)
    number = (mixed >> np.uint32(16)).astype(np.uint16)
    times = np.zeros(len(salt), dtype=np.uint8)
    for least in DRAWS:
        times += number >= least
    return times


def bins_of(columns: list[np.ndarray], thresholds: list[np.ndarray]) -> np.ndarray:
    """Each row's bin per feature, one byte each; a value in bin ``b`` is above ``b`` of its feature's thresholds."""
    if any(np.isnan(values).any() for values in columns):
        raise ValueError("a feature has missing values")
    return np.column_stack([np.searchsorted(cuts, values) for cuts, values in zip(thresholds, columns)]).astype(np.uint8)


def reached(bins: np.ndarray, starts: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node of one tree where each row stands after ``depth`` splits, numbered from 0 in its level.

    ``starts`` has the place of each row's first feature in the flat ``bins``. The children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``.
    """
    # Counted from 1 here, the children of a node are twice its number and the next.
    node, both = np.ones(len(starts), dtype=np.int64), np.concatenate([[0], feature * 256 + cut])
    for _ in range(depth):
        split = both.take(node, mode="clip")
        right = bins.take((split >> 8) + starts, mode="clip") > split.astype(np.uint8)
        node += node
        node += right
    return node - 2**depth


@dataclass
class Level:
    """The nodes of one level that may still be split: per tree their numbers in the level, and the features that each tries (a row per try)."""

    depth: int
    widths: np.ndarray
    nodes: list[np.ndarray]
    tried: list[np.ndarray]

    def begins(self, tree: int) -> np.ndarray:
        """Where the bins of each try and node begin among all that are counted for a tree; the last number is their end."""
        return np.concatenate([[0], np.cumsum(self.widths[self.tried[tree]].ravel())])


def count_labels(batches: Iterator[pa.RecordBatch], level: Level, feature: np.ndarray, cut: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The label counts per try, node and bin of one task's rows, a row of bytes per tree."""
    slots, totals, tries = np.full((len(level.nodes), 2**level.depth), -1), {}, {}
    for t, nodes in enumerate(level.nodes):
        if len(nodes):
            slots[t, nodes] = np.arange(len(nodes))
            begins = level.begins(t)
            totals[t] = np.zeros(begins[-1], dtype=np.int64)
            edges = begins[::len(nodes)]
            # One number tells where a node's bins begin and which feature it tries.
            tries[t] = [(start, end, (begins[i * len(nodes):(i + 1) * len(nodes)] - start) * 2**16 + tried)
                        for i, (start, end, tried) in enumerate(zip(edges, edges[1:], level.tried[t]))]
    seen = False
    for rows in chunks(batches):
        bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), dtype=np.uint8)
        weight, salt = 1.0 + ONE * rows["label"].to_numpy().astype(np.float64), rows["salt"].to_numpy().view(np.uint32)
        seen = True
        for t, total in totals.items():
            times = draws(salt, t)
            drawn = np.flatnonzero(times != 0)
            starts = drawn * len(level.widths)
            slot = slots[t].take(reached(bins, starts, feature[t], cut[t], level.depth))
            if slot.min(initial=0) < 0:
                live = slot >= 0
                drawn, starts, slot = drawn[live], starts[live], slot[live]
            weights = times.take(drawn) * weight.take(drawn)
            for start, end, tried in tries[t]:
                cell = tried.take(slot, mode="clip")
                value = bins.take((cell & (2**16 - 1)) + starts, mode="clip")
                cell >>= 16
                cell += value
                total[start:end] += np.bincount(cell, weights, end - start).astype(np.int64)
    for t, total in totals.items() if seen else ():
        counts = np.column_stack([total % ONE - total // ONE, total // ONE])
        kind = np.min_scalar_type(counts.max())
        yield pa.RecordBatch.from_pydict({"part": pa.array([t % PARTS], pa.int32()), "tree": pa.array([t], pa.int32()),
                                          "kind": [kind.str], "counts": [counts.astype(kind).tobytes()]})


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, joined to about ``CHUNK_ROWS`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def evenly(values: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value and ``count`` others that share the weight evenly."""
    order = np.argsort(values)
    upto = np.cumsum(weights[order])
    at = np.searchsorted(upto, (np.arange(count) + 0.5) / count * upto[-1])
    return values[order[np.concatenate([[0], at, [-1]])]], np.concatenate([[0], np.full(count, upto[-1] / count), [0]])


def spread_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points that stand for the distribution of each column of a task's rows, with their weights."""
    held: dict[int, list] = {}
    for rows in chunks(batches):
        for i, column in enumerate(rows.columns):
            held.setdefault(i, []).append(evenly(column.to_numpy(), np.ones(len(rows)), POINTS))
    for i, parts in held.items():
        values, weights = evenly(*map(np.concatenate, zip(*parts)), POINTS)
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.full(len(values), i), pa.int32()), "value": values, "weight": weights})


def best_splits(counts: np.ndarray, begins: np.ndarray, nodes: int) -> pd.DataFrame:
    """The purest split of each of a tree's nodes by Gini impurity: which try, the last bin on the left, and both sides' labels.

    ``counts`` has both labels' counts per bin. Nodes that no split makes purer are left out.
    """
    starts, lengths = begins[:-1], np.diff(begins)
    sums = np.concatenate([np.zeros((1, 2)), np.cumsum(counts, axis=0, dtype=np.float64)])
    left = sums[1:] - np.repeat(sums[starts], lengths, axis=0)
    whole = np.repeat(sums[begins[1:]] - sums[starts], lengths, axis=0)
    right = whole - left
    here, there, rows = left.sum(axis=1), right.sum(axis=1), whole.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = ((left**2).sum(axis=1) / here + (right**2).sum(axis=1) / there) / rows - (whole**2).sum(axis=1) / rows**2
    gain = np.where((here > 0) & (there > 0), gain, 0.0)
    best = np.maximum.reduceat(gain, starts)
    attempt = best.reshape(-1, nodes).argmax(axis=0)
    segment = attempt * nodes + np.arange(nodes)
    of = np.repeat(np.arange(len(starts)), lengths)
    hits = np.flatnonzero(gain == best[of])
    at = hits[np.searchsorted(of[hits], segment)]
    found = pd.DataFrame({"slot": np.arange(nodes), "attempt": attempt, "cut": at - starts[segment],
                          "left0": left[at, 0], "left1": left[at, 1], "right0": right[at, 0], "right1": right[at, 1]})
    return found[best[segment] > LEAST_GAIN]


class HistogramForest(Estimator, HasInputCols, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Gini trees on rows drawn with replacement, each node trying the square root of the number of features.

    Labels are 0 or 1. Split points are approximate quantiles of all training rows.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "splits from the root to the deepest leaves", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", numTrees=200, maxDepth=10, seed=0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _binned(self, dataset: DataFrame, thresholds: list[np.ndarray]) -> DataFrame:
        """The training rows as bytes, each with its label and a random number."""
        names = [f"x{i}" for i in range(len(thresholds))]

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                label = batch["label"].to_numpy(zero_copy_only=False)
                if not np.isin(label, (0, 1)).all():
                    raise ValueError("labels must be 0 or 1")
                bins = bins_of([batch[name].to_numpy(zero_copy_only=False) for name in names], thresholds)
                ends = np.arange(len(bins) + 1, dtype=np.int32) * len(names)
                packed = pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(bins.tobytes())])
                yield pa.RecordBatch.from_pydict({"bins": packed, "label": pa.array(label.astype(np.int8)), "salt": batch["salt"]})

        salt = F.hash(F.monotonically_increasing_id(), F.lit(self.getOrDefault(self.seed))).alias("salt")
        values = [quoted(c).cast("double").alias(name) for c, name in zip(self.getInputCols(), names)]
        rows = dataset.select(*values, quoted(self.getLabelCol()).cast("double").alias("label"), salt)
        binned = rows.mapInArrow(cut, "bins binary, label tinyint, salt int")
        # Every level reads these rows, so each core gets the same share of them; they are much smaller than the features.
        cores = dataset.sparkSession.sparkContext.defaultParallelism
        return stored(binned.repartition(cores * math.ceil(max(1, binned.rdd.getNumPartitions()) / cores)), "binned-features")

    def _fit(self, dataset: DataFrame) -> "HistogramForestModel":
        columns, trees, depth = self.getInputCols(), self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth)
        points = dataset.select(*[quoted(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]).mapInArrow(
            spread_points, "at int, value double, weight double").toPandas()
        if points.empty:
            raise ValueError("no training rows")
        # The largest value is no threshold, as nothing lies above it.
        thresholds = [np.unique(evenly(part["value"].to_numpy(), part["weight"].to_numpy(), BINS)[0])[:-1] for _, part in points.groupby("at")]
        rows = self._binned(dataset, thresholds)
        widths, random = np.array([len(cuts) + 1 for cuts in thresholds]), np.random.default_rng(self.getOrDefault(self.seed))
        feature, cut = np.zeros((trees, 2**depth - 1), dtype=np.int64), np.full((trees, 2**depth - 1), NO_CUT, dtype=np.uint8)
        share = np.zeros((trees, 2**(depth + 1) - 1))
        share[:, 0] = rows.agg(F.avg("label")).first()[0]
        open_nodes = [np.zeros(1 if 0 < share[0, 0] < 1 else 0, dtype=np.int64)] * trees
        for at in range(depth):
            tries = math.ceil(math.sqrt(len(columns)))
            tried = [random.random((len(nodes), len(columns))).argsort(axis=1)[:, :tries].T for nodes in open_nodes]
            if not any(map(len, open_nodes)):
                break
            splits = self._split(rows, Level(at, widths, open_nodes, tried), feature, cut)
            open_nodes = [np.empty(0, dtype=np.int64)] * trees
            for t, found in splits.groupby("tree"):
                node = found["node"].to_numpy() + 2**at - 1
                feature[t, node], cut[t, node] = found["feature"], found["cut"]
                mixed = []
                for side in (0, 1):
                    zeros, ones = (found[f"{('left', 'right')[side]}{label}"].to_numpy() for label in (0, 1))
                    share[t, 2 * node + 1 + side] = ones / (zeros + ones)
                    mixed.append(2 * found["node"].to_numpy()[(zeros > 0) & (ones > 0)] + side)
                open_nodes[t] = np.sort(np.concatenate(mixed))
        for node in range(2**depth - 1):
            share[:, 2 * node + 1] = np.where(cut[:, node] == NO_CUT, share[:, node], share[:, 2 * node + 1])
        model = HistogramForestModel(inputCols=columns, forest=packed_forest(thresholds, feature, cut, share))
        return self._copyValues(model)

    def _split(self, rows: DataFrame, level: Level, feature: np.ndarray, cut: np.ndarray) -> pd.DataFrame:
        """The best splits of a level: tree, node in the level, feature, cut, and the labels on both sides."""
        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            chosen = []
            for tree, of_tree in parts.groupby("tree"):
                begins, nodes = level.begins(tree), level.nodes[tree]
                counts = np.zeros(2 * begins[-1], dtype=np.int64)
                for kind, part in zip(of_tree["kind"], of_tree["counts"]):
                    counts += np.frombuffer(part, dtype=kind)
                found = best_splits(counts.reshape(-1, 2), begins, len(nodes))
                slot = found.pop("slot").to_numpy()
                chosen.append(found.assign(tree=tree, node=nodes[slot], feature=level.tried[tree][found.pop("attempt"), slot]))
            return pd.concat(chosen)

        counted = rows.mapInArrow(lambda batches: count_labels(batches, level, feature, cut), "part int, tree int, kind string, counts binary")
        return counted.groupBy("part").applyInPandas(
            choose, "cut int, left0 double, left1 double, right0 double, right1 double, tree int, node int, feature int").toPandas()


def packed_forest(thresholds: list[np.ndarray], feature: np.ndarray, cut: np.ndarray, share: np.ndarray) -> str:
    """A fitted forest as text, so that it is saved with the model's parameters; ``share`` has a column per node, leaves last."""
    file = io.BytesIO()
    np.savez_compressed(file, cuts=np.concatenate(thresholds), sizes=[len(t) for t in thresholds], feature=feature, cut=cut, share=share)
    return base64.b64encode(file.getvalue()).decode()


class FittedTrees:
    """Trees of a fitted forest, to be scored in memory."""

    def __init__(self, packed: str):
        with np.load(io.BytesIO(base64.b64decode(packed))) as saved:
            self.feature, self.cut, self.share = saved["feature"], saved["cut"], saved["share"]
            self.thresholds = np.split(saved["cuts"], np.cumsum(saved["sizes"])[:-1])
        self.depth = (self.feature.shape[1] + 1).bit_length() - 1

    def subset(self, some: slice, depth: int | None = None) -> str:
        """Some of the trees, cut off at a depth; the nodes there become leaves."""
        inner = 2**(self.depth if depth is None else depth) - 1
        return packed_forest(self.thresholds, self.feature[some, :inner], self.cut[some, :inner], self.share[some, :2 * inner + 1])

    def probability(self, columns: list[np.ndarray]) -> np.ndarray:
        """The mean over the trees of the share of class 1 in the leaf that each row reaches."""
        bins = bins_of(columns, self.thresholds)
        starts, total = np.arange(len(bins)) * bins.shape[1], np.zeros(len(bins))
        for feature, cut, leaves in zip(self.feature, self.cut, self.share[:, -2**self.depth:]):
            total += leaves.take(reached(bins.ravel(), starts, feature, cut, self.depth))
        return total / len(self.share)

    def replaced_probabilities(self, own: np.ndarray, other: np.ndarray, groups: list[list[int]]) -> np.ndarray:
        """A column per group of features: the probabilities when these features take their bins from ``other`` and the rest from ``own``.

        A tree is gone through again only for rows whose path depends on the group.
        """
        rows, features = own.shape
        both, starts, total = np.hstack([own, other]).ravel(), np.arange(rows) * 2 * features, np.zeros((len(groups), rows))
        of_group = np.full(features, -1)
        for i, group in enumerate(groups):
            of_group[group] = i
        for feature, cut, leaves in zip(self.feature, self.cut, self.share[:, -2**self.depth:]):
            # Which groups decide the way to each node, level by level down to the leaves.
            asked = (of_group[feature] == np.arange(len(groups))[:, None]) & (cut != NO_CUT)
            used = np.zeros((len(groups), 1), dtype=bool)
            for at in range(self.depth):
                used = np.repeat(used | asked[:, 2**at - 1:2**(at + 1) - 1], 2, axis=1)
            leaf = reached(both, starts, feature, cut, self.depth)
            votes = leaves.take(leaf)
            for i in range(len(groups)):
                some = np.flatnonzero(used[i].take(leaf))
                changed = votes.copy()
                changed[some] = leaves.take(reached(both, starts[some], feature + features * (of_group[feature] == i), cut, self.depth))
                total[i] += changed
        return total.T / len(self.share)


class HistogramForestModel(Model, HasInputCols, HasLabelCol, HasSeed, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest; ``transform`` adds the probability of class 1."""

    numTrees, maxDepth = HistogramForest.numTrees, HistogramForest.maxDepth
    forest = Param(Params._dummy(), "forest", "the fitted trees", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, forest=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def getNumTrees(self) -> int:
        return len(self._fitted().share)

    @property
    def trees(self) -> list["HistogramForestModel"]:
        """Each tree as a forest of its own."""
        fitted = self._fitted()
        return [self._with(fitted.subset(slice(i, i + 1))) for i in range(len(fitted.share))]

    def first(self, trees: int, depth: int | None = None) -> "HistogramForestModel":
        """The forest of only the first trees, and of these only the first ``depth`` splits: what a fit with these settings gives."""
        return self._with(self._fitted().subset(slice(trees), depth))

    def predictProbability(self, vector) -> np.ndarray:
        """The probabilities of both classes for one row's values."""
        one = self._fitted().probability([np.array([value], dtype=np.float64) for value in vector])[0]
        return np.array([1 - one, one])

    def _with(self, packed: str) -> "HistogramForestModel":
        other = self.copy()
        other._set(forest=packed)
        fitted = other._fitted()
        other._set(numTrees=len(fitted.share), maxDepth=fitted.depth)
        return other

    def _fitted(self) -> FittedTrees:
        return FittedTrees(self.getOrDefault(self.forest))

    def feature_bins(self) -> Column:
        """Each row's bins, one byte per feature: all that the trees look at."""
        fitted = self._fitted()

        def cut(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in parts:
                yield pd.Series([row.tobytes() for row in bins_of([c.to_numpy(dtype=np.float64) for c in columns], fitted.thresholds)], dtype=object)

        return F.pandas_udf(cut, "binary")(*[quoted(c).cast("double") for c in self.getInputCols()])

    def replaced_probabilities(self, own: str, other: str, groups: list[list[str]]) -> Column:
        """The probabilities of class 1, one per group of features, when the group's bins come from column ``other`` and all others from ``own``."""
        fitted, columns = self._fitted(), self.getInputCols()
        places = [[columns.index(c) for c in group] for group in groups]

        def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for pair in parts:
                bins = [np.frombuffer(b"".join(side), dtype=np.uint8).reshape(-1, len(columns)) for side in pair]
                yield pd.Series(list(fitted.replaced_probabilities(*bins, places)), dtype=object)

        return F.pandas_udf(score, "array<double>")(own, other)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self._fitted()

        def score(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in parts:
                yield pd.Series(fitted.probability([c.to_numpy(dtype=np.float64) for c in columns]))

        scored = F.pandas_udf(score, "double")(*[quoted(c).cast("double") for c in self.getInputCols()])
        return dataset.withColumn(self.getProbabilityCol(), scored)
