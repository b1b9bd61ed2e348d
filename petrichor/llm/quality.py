"""Quality rules on whole documents, with an isolation forest for what fixed limits miss."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.rows import sampled
from petrichor.session import stored
from petrichor.sources.tables import read_table

TREES, ROWS_PER_TREE = 100, 256
#: Share of the documents labelled as good that the forest may reject at most while no document is labelled as bad.
GOOD_LOSS = 0.001
SPACE = " \t\n\r\x0b\x0c"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_marks", "n_lines")


def rule_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; a missing text is empty. Words lie between ASCII white space.

    Symbols are ``#*$%&|<>`` and marks ``!?``. A duplicate line holds a word and equals an earlier line. A
    repeated word lies in a run of three words that the text has more than once.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated, n = 0, len(words)
    if n > 3:
        first: dict[bytes, int] = {}
        ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
        pairs = ids[:-1] * n + ids[1:]
        if n > 2**21 - 1:  # three ids no longer fit into 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        runs = pairs[:-1] * n + ids[2:]
        ordered = np.sort(runs)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if again.size:
            twice = np.flatnonzero(np.isin(runs, again))
            repeated = np.unique(np.concatenate([twice, twice + 1, twice + 2])).size
    return (
        len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)), repeated, sum(map(bytes.isupper, words)), text.count("!") + text.count("?"),
        len(lines),
    )


def statistics_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([rule_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")


def features(statistics: pd.DataFrame) -> np.ndarray:
    """Symbols, upper-case words, marks, characters and repeated words per word, and the share of duplicate lines.

    These rates do not depend on a document's length.
    """
    words, lines = (np.maximum(statistics[c].to_numpy(float), 1) for c in ("n_words", "n_lines"))
    per_word = [statistics[c].to_numpy(float) / words for c in ("n_symbols", "n_upper_words", "n_marks", "word_chars", "n_repeat_words")]
    return np.column_stack([*per_word, statistics.n_dup_lines.to_numpy(float) / lines])


def average_path(n: float) -> float:
    """Mean depth at which a random binary tree over n rows isolates one of them."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Random trees as an array (tree, node, [feature, split, path length, limit]); node i has children 2i+1 and 2i+2.

    A row whose feature exceeds the node's limit, its largest value plus the range of its values, is isolated there.
    """
    random, depth = np.random.default_rng(seed), int(math.log2(ROWS_PER_TREE))
    forest = np.zeros((TREES, 2 ** (depth + 1) - 1, 4))

    def grow(tree: np.ndarray, node: int, part: np.ndarray, level: int) -> None:
        spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
        if level == depth or not len(spread):
            tree[node] = -1, 0, level + average_path(len(part)), 0
            return
        feature = random.choice(spread)
        low, high = part[:, feature].min(), part[:, feature].max()
        split = random.uniform(low, high)
        tree[node] = feature, split, level + 1, 2 * high - low
        grow(tree, 2 * node + 1, part[part[:, feature] <= split], level + 1)
        grow(tree, 2 * node + 2, part[part[:, feature] > split], level + 1)

    for tree in forest:
        grow(tree, 0, rows[random.integers(0, len(rows), min(ROWS_PER_TREE, len(rows)))], 0)
    return forest


def path_lengths(forest: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many splits isolate each row, with a column per tree."""
    paths = np.zeros((len(rows), len(forest)))
    for i, tree in enumerate(forest):
        node, moving = np.zeros(len(rows), dtype=int), np.arange(len(rows))
        while moving.size:
            at = node[moving]
            feature = tree[at, 0].astype(int)
            values = rows[moving, feature]
            inner = (feature >= 0) & (values <= tree[at, 3])
            moving, at, values = moving[inner], at[inner], values[inner]
            node[moving] = 2 * at + 1 + (values > tree[at, 1])
        paths[:, i] = tree[node, 2]
    return paths


def anomaly(forest: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores in (0, 1]; rows that few random splits isolate come near 1."""
    return 2 ** (-path_lengths(forest, rows).mean(axis=1) / average_path(ROWS_PER_TREE))


def weigh_trees(forest: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """The forest with its path lengths scaled, so that trees which tell good rows from bad ones count more.

    Some rare traits, such as a repeated line, are common in good documents; trees that isolate those lose weight. The weights are
    the non-negative least-squares fit to the labels, drawn towards equal weights, with both labels counting alike.
    """
    paths = [path_lengths(forest, rows) / average_path(ROWS_PER_TREE) for rows in (good, bad)]
    middle = (paths[0].mean(axis=0) + paths[1].mean(axis=0)) / 2
    products = sum((p - middle).T @ (p - middle) / len(p) for p in paths) / 2 + 0.01 * np.eye(len(forest))
    target = (paths[0].mean(axis=0) - paths[1].mean(axis=0)) / 4 + 0.01 / len(forest)
    weights, step = np.full(len(forest), 1 / len(forest)), 1 / np.linalg.norm(products, 2)
    for _ in range(3000):
        weights = np.maximum(weights - step * (products @ weights - target), 0)
    weighed = forest.copy()
    if weights.any():
        weighed[:, :, 2] *= (weights / weights.mean())[:, None]
    return weighed


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated runs."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def score_with(forest: np.ndarray | None) -> Column:
    """The anomaly score of a row with the ``STATISTICS``; 0 without a forest."""
    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(anomaly(forest, features(part)) if forest is not None else np.zeros(len(part)))

    return F.pandas_udf(score, "double")(F.struct(*STATISTICS))


def measured(docs: DataFrame, *columns: Column) -> DataFrame:
    """A stored table with ``doc_id``, ``text_key``, the ``STATISTICS``, ``base_failed`` and the given columns of ``docs``."""
    statistics = F.pandas_udf(statistics_of, ", ".join(f"{name} long" for name in STATISTICS))("text")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), statistics.alias("s"), *columns)
    return stored(rows.select("doc_id", "text_key", "s.*", *rows.columns[3:]).withColumn("base_failed", base_failed()), "quality")


def threshold_from(steps: pd.DataFrame, good_loss: float) -> float:
    """The highest score that passes, from the numbers of ``good`` and ``bad`` documents per ``step`` of 0.001, highest first.

    It lies halfway between the last step that passes and the first that does not, or 1 if all pass.
    """
    good, bad = steps["good"].sum(), steps["bad"].sum()
    if not good:
        return 1.0
    if bad:
        rejected = steps[["good", "bad"]].cumsum() - steps[["good", "bad"]]
        last = int((rejected["good"] / good - rejected["bad"] / bad).to_numpy().argmin())
    else:
        last = int((steps["good"].cumsum() > good_loss * good).to_numpy().argmax())
    above = steps["step"].iloc[last - 1] - 1 if last else 1000
    return float((steps["step"].iloc[last] + above) / 2000)


def sample_texts(rows: DataFrame) -> pd.DataFrame:
    """The statistics of at most ``TREES * ROWS_PER_TREE`` different texts, picked by a hash; copies count once."""
    texts = rows.select("text_key", *STATISTICS).distinct()
    return sampled(texts, "text_key", TREES * ROWS_PER_TREE).toPandas()


def fit_quality(rows: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS) -> tuple[DataFrame, np.ndarray | None, float]:
    """The ``measured`` rows with their scores, the forest, and the highest score that passes.

    The forest is fitted on at most ``TREES * ROWS_PER_TREE`` different texts that pass the fixed limits, picked by a hash of the
    text; its trees are weighed by as many labelled documents of each kind (``labels``: ``doc_id``, ``quality`` 0 or 1). All
    documents are scored. The threshold comes from every labelled document: the one with the least sum of the share of
    good ones rejected and the share of bad ones kept. Without bad labels at most ``good_loss`` of the
    good ones score higher; without good labels the forest rejects nothing.
    """
    rows = rows.select("doc_id", "text_key", *STATISTICS, "base_failed")
    sample = sample_texts(rows.where("NOT base_failed"))
    forest = fit_forest(features(sample)) if len(sample) else None
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    labelled = rows.where("NOT base_failed").join(labels, "doc_id")
    bad, good = (sample_texts(labelled.where(F.col("quality") == kind)) for kind in (0, 1))
    if len(good) and len(bad):
        forest = weigh_trees(forest, features(good), features(bad))
    scored = stored(rows.withColumn("score", score_with(forest)), "quality-scores")
    steps = scored.where("NOT base_failed").join(labels, "doc_id").groupBy(F.ceil(F.col("score") * 1000).alias("step")).agg(
        F.expr("count_if(quality = 1) AS good"), F.expr("count_if(quality = 0) AS bad")).toPandas()
    return scored, forest, threshold_from(steps.sort_values("step", ascending=False), good_loss)


def judge_quality(docs: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS) -> DataFrame:
    """A row per document of ``docs`` with its statistics, ``base_failed``, ``score`` and ``kept``.

    Missing texts count as empty and fail; repeated rows get equal verdicts.
    """
    scored, _, threshold = fit_quality(measured(docs), labels, good_loss)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") <= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document; the labelled documents set the forest's threshold."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "score", *STATISTICS[5:7])


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Each document is stored beside its statistics, so texts are measured once and never shuffled.
    """
    rows = measured(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    _, forest, threshold = fit_quality(rows, labels)
    return rows.where("NOT base_failed").withColumn("score", score_with(forest)).where(F.col("score") <= threshold).select("doc.*")
