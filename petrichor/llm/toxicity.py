"""Toxicity of documents, by the votes of the labelled texts nearest to them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.rows import text_key
from petrichor.operators.ordering import global_rank
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Labelled documents to learn from, about; one text in four of them calibrates the scores, the others are the examples.
LABELLED = 20_000
#: Terms of the vectors at most. A term's share of toxic texts lies this many standard deviations from that of all texts.
TERMS, DEVIATIONS = 5000, 6
#: Examples that vote on a document, examples in a block of the index, and the weight of the overall share in a vote.
NEIGHBOURS, BLOCK, PRIOR = 20, 64, 0.5
CALIBRATION_STEPS = 20
WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> Iterable[str]:
    """The lower-case runs of letters and digits of a text."""
    text = (text or "").lower()
    return WORD.findall(text) if len(text) < 1_000_000 else (m.group() for m in WORD.finditer(text))


class Examples:
    """Block-max inverted index over unit vectors: for each term its postings, and its largest weight in every block of examples."""

    def __init__(self, vectors: list[dict[int, float]], toxic: np.ndarray, ids: np.ndarray):
        # Examples with the same heaviest terms share blocks, so that most blocks can be passed over.
        order = sorted(range(len(vectors)), key=lambda i: sorted(vectors[i].items(), key=lambda x: (-x[1], x[0])))
        self.toxic, self.ids, self.blocks = toxic[order], ids[order], -(-len(order) // BLOCK)
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        lists: dict[int, list[tuple[int, float]]] = {}
        for place, i in enumerate(order):
            for term, weight in vectors[i].items():
                lists.setdefault(term, []).append((place, weight))
        self.postings = {}
        for term, found in lists.items():
            places, weights = np.array([p for p, _ in found]), np.array([w for _, w in found])
            blocks, first = np.unique(places // BLOCK, return_index=True)
            self.postings[term] = places, weights, blocks, np.maximum.reduceat(weights, first)

    def similarities(self, vector: dict[int, float], searched: np.ndarray) -> np.ndarray:
        """Exact cosines with the examples in the searched blocks."""
        found = np.zeros(self.blocks * BLOCK)
        for term, weight in vector.items():
            places, weights, _, _ = self.postings[term]
            inside = searched[places // BLOCK]
            found[places[inside]] += weight * weights[inside]
        return found

    def nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``NEIGHBOURS`` nearest examples that share a term with the vector.

        The blocks with the highest bounds are searched first. The cosine that they reach rules out all blocks with a lower bound.
        """
        vector = {term: weight for term, weight in vector.items() if term in self.postings}
        bounds = np.zeros(self.blocks)
        for term, weight in vector.items():
            _, _, blocks, largest = self.postings[term]
            bounds[blocks] += weight * largest
        searched = np.zeros(self.blocks, dtype=bool)
        searched[np.argsort(-bounds, kind="stable")[:2]] = True
        found = self.similarities(vector, searched)
        reached = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS] if len(found) else 0.0
        further = (bounds >= reached - 1e-9) & (bounds > 0) & ~searched
        if further.any():
            found += self.similarities(vector, further)
        places = np.flatnonzero(found > 0)
        places = places[np.argsort(-found[places].round(9), kind="stable")[:NEIGHBOURS]]
        return places, found[places]

    def vote(self, vector: dict[int, float]) -> tuple[float, list[int]]:
        """The toxic share of the nearest examples, nearer ones counting more, and the ids of the three nearest."""
        places, near = self.nearest(vector)
        return (near @ self.toxic[places] + PRIOR * self.share) / (near.sum() + PRIOR), self.ids[places[:3]].tolist()


def tfidf(terms: Iterable[int], counts: Iterable[int], idf: np.ndarray) -> dict[int, float]:
    """A unit vector with logarithmic term counts."""
    weights = {int(t): (1 + np.log(n)) * idf[t] for t, n in zip(terms, counts)}
    norm = np.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in weights.items()} if norm else {}


def calibration(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The observed toxic share at evenly spaced votes, never falling; each step also counts one text that fits its vote."""
    centres = np.linspace(0, 1, CALIBRATION_STEPS + 1)
    step = np.rint(votes * CALIBRATION_STEPS).astype(int)
    merged: list[tuple[float, float, int]] = []
    for hits, seen in zip(np.bincount(step, toxic, len(centres)) + centres, np.bincount(step, minlength=len(centres)) + 1.0):
        merged.append((hits, seen, 1))
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            merged[-2:] = [tuple(a + b for a, b in zip(*merged[-2:]))]
    return np.concatenate([np.full(steps, hits / seen) for hits, seen, steps in merged])


def telling_terms(texts: DataFrame) -> list[str]:
    """Words whose texts (``words``, ``toxic``) are toxic far more or less often than others, the clearest first."""
    total, share = texts.agg(F.count("*"), F.avg("toxic")).first()
    if not total or not 0 < share < 1:
        return []
    counts = texts.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    deviation = F.abs(F.col("hits") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    clear = counts.where("n >= 5").withColumn("deviation", deviation).where(F.col("deviation") >= DEVIATIONS)
    ranked = global_rank(clear.withColumn("order", -F.col("deviation")), ["order", "word"])
    return [r.word for r in ranked.where(F.col("rank") <= TERMS).orderBy("rank").collect()]


def labelled_texts(docs: DataFrame, labels: DataFrame, labelled: int) -> DataFrame:
    """A stored table of about ``labelled`` labelled texts at most, picked by a hash of the id: ``text_key``, ``words`` and ``toxic``.

    Copies of a text count once, with the mean of their labels.
    """
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(words(text))) for text in texts])

    known = stored(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.avg("toxic").alias("toxic")), "toxic-labels")
    part = min(1.0, labelled / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < part * 2**20)
    # The picked ids are bounded by ``labelled``, whatever the size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(text_key().alias("text_key"), "text", "toxic")
    texts = rows.groupBy("text_key").agg(F.any_value("text").alias("text"), F.avg("toxic").alias("toxic"))
    return stored(texts.select("text_key", F.pandas_udf(distinct_words, "array<string>")("text").alias("words"), "toxic"), "labelled-texts")


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` for every row of ``docs`` (``doc_id``, ``text``), learnt from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Texts are TF-IDF vectors over the words that tell toxic texts from others; the spread of these words is that over all
    documents. The nearest labelled texts by cosine vote on each document, and labelled texts outside the examples turn
    votes into probabilities. ``evidence`` lists the ids of up to three nearest examples.

    A text without such words, an empty or a missing one gets the share of toxic texts among its like. Without labels of both kinds
    every score is the share of toxic labels, or 0 without any. Repeated rows are scored alike and further columns are not read.
    """
    texts = labelled_texts(docs, labels, labelled)
    is_example = F.pmod("text_key", F.lit(4)) > 0
    terms = {word: i for i, word in enumerate(telling_terms(texts.where(is_example)))}

    def count_terms(column: pd.Series) -> pd.DataFrame:
        found = [Counter(terms[word] for word in words(text) if word in terms) for text in column]
        return pd.DataFrame({"terms": [list(f.keys()) for f in found], "counts": [list(f.values()) for f in found]})

    counted = F.pandas_udf(count_terms, "terms array<int>, counts array<int>")("text")
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), counted.alias("v")).select("doc_id", "text_key", "v.*"), "term-counts")
    idf = np.full(len(terms), np.log(1.0 + rows.count()))
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        idf[term] -= np.log(n)

    known = rows.join(F.broadcast(texts.select("text_key", "toxic")), "text_key").groupBy("text_key").agg(
        F.any_value("terms").alias("terms"), F.any_value("counts").alias("counts"), F.any_value("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    known = known.withColumn("is_example", is_example).orderBy("text_key").toPandas()
    vectors = [tfidf(t, n, idf) for t, n in zip(known["terms"], known["counts"])]
    chosen, toxic = known["is_example"].to_numpy(bool), known["toxic"].to_numpy(float)
    examples = Examples([v for v, c in zip(vectors, chosen) if c], toxic[chosen], known["doc_id"].to_numpy()[chosen])
    votes = np.array([examples.vote(v)[0] for v, c in zip(vectors, chosen) if not c])
    shares = calibration(votes, toxic[~chosen])

    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [examples.vote(tfidf(t, n, idf)) for t, n in zip(*part)]
            scores = np.interp([vote for vote, _ in found], np.linspace(0, 1, len(shares)), shares)
            yield pd.DataFrame({"score": scores, "evidence": [ids for _, ids in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = F.pandas_udf(score, f"score double, evidence array<{kind}>")("terms", "counts")
    return rows.select("doc_id", scored.alias("s")).select("doc_id", "s.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity. Labels of documents whose id has a CRC-32 divisible by five are held out to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
