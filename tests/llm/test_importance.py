"""Importance weights and draws against a plain count of word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from petrichor.llm import importance

SCHEMA = "doc_id bigint, text string, weight string, `rank` int, `a.b` string"
TEXTS = [None, "", "One", "one TWO", "a-b_c d", "Été é\x00x\x7fy ÉTÉ", "...", "été", "z " * 30_000] + [
    " ".join(f"W{(i * j) % 17}" for j in range(15 + i)) for i in range(40)]


def runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(texts):
    return [[zlib.crc32(run.encode()) % 10_000 for run in runs(text)[1]] for text in texts]


def test_importance_equals_plain_count(spark):
    rows = [(i, text, "x", 1, "y") for i, text in enumerate(TEXTS)]
    docs, target = spark.createDataFrame(rows, SCHEMA), ["w1 w2 w3 w4 w2 w1", None, "été d"]
    s, t = (Counter(b for found in buckets(texts) for b in found) for texts in (TEXTS, target))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    want = {}
    for i, found in enumerate(buckets(TEXTS)):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    eligible = sorted((i for i in want if runs(TEXTS[i])[0] >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(eligible[:len(eligible) * 20 // 100])}
    target = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.importance(docs, target, percent=20).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == {i: (*want[i], ranks.get(i)) for i in want}
    drawn = importance.resample(docs, target, percent=20)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_crc_of_joined_texts():
    random = np.random.default_rng(0)
    parts = [(random.bytes(int(a)), random.bytes(int(b))) for a, b in random.integers(0, 300, (200, 2))]
    first, second = (np.array([zlib.crc32(p[i]) for p in parts], dtype=np.uint32) for i in (0, 1))
    joined = importance.shifted_crc(first, np.array([len(b) for _, b in parts])) ^ second
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, long, "x", 1, "y")] * 3 + [(5, long, "x", 1, "y")] * 40, SCHEMA)
    found = importance.importance(docs, docs.limit(0)).collect()
    assert len(found) == 43 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert importance.importance(docs.limit(0), docs).collect() == []
