"""The index against a search of all examples, and scores on texts made up for the test."""

import numpy as np
import pytest

from petrichor.llm import toxicity

SCHEMA = "doc_id bigint, text string, toxic string, score string, `a.b` int"
RUDE = ["grubbo", "snivelt", "wretchit"]


def test_nearest_examples_equal_a_full_search():
    random = np.random.default_rng(0)
    unit = lambda v: {t: w / np.sqrt(sum(x * x for x in v.values())) for t, w in v.items()}
    vectors = [unit({int(t): float(w) for t, w in zip(random.zipf(1.5, n) % 60, random.random(n) + 0.1)}) for n in random.integers(1, 9, 3000)]
    examples = toxicity.Examples(vectors[:2500], random.random(2500), np.arange(2500))
    for query in [*vectors[2500:], {}, {77: 1.0}]:
        every = np.array([sum(query.get(t, 0) * w for t, w in vectors[i].items()) for i in examples.ids])
        places, near = examples.nearest(query)
        best = np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS]
        assert near == pytest.approx(best) and every[places] == pytest.approx(near)


def test_calibration_never_falls():
    random = np.random.default_rng(0)
    votes = random.random(2000)
    shares = toxicity.calibration(votes, (random.random(2000) < votes**2).astype(float))
    assert (np.diff(shares) >= 0).all() and abs(np.interp(0.5, np.linspace(0, 1, 21), shares) - 0.25) < 0.1


@pytest.fixture(scope="module")
def texts(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"word{n}" for n in random.integers(0, 400, 60)]
        if i % 5 == 0:
            words[10:12] = random.choice(RUDE, 2)
        rows.append((i, " ".join(words), "x", "y", 1))
    odd = [(700, None, "x", "y", 1), (701, "", "x", "y", 1), (702, "plain " * 300_000 + RUDE[0], "x", "y", 1), (None, RUDE[1], None, None, None), (0, rows[0][1], "x", "y", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_scores_of_documents_without_a_label(spark, texts):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600) if i % 3] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(texts, labels).collect()
    assert len(found) == 605 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id in (None, 702) or r.doc_id < 600 and r.doc_id % 5 == 0) for r in found)
    evidence = next(r.evidence for r in found if r.doc_id == 15)
    assert 0 < len(evidence) <= 3 and all(i % 5 == 0 and i % 3 for i in evidence)


def test_no_labels_one_label_and_no_rows(spark, texts):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    few = texts.where("doc_id >= 590 OR doc_id < 3")
    assert {r.score for r in toxicity.score_toxicity(few, labels.limit(0)).collect()} == {0.0}
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(few, labels).collect())
    assert toxicity.score_toxicity(texts.limit(0), labels).collect() == []
