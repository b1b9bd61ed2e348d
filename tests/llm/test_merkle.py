"""The manifest against a plain construction of the same trees."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from petrichor.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, `leaf` string, `a.b` int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over (digest, proofs) nodes, where every leaf's proof grows by its siblings on each level."""
    while len(nodes) > 1:
        level = []
        for start in range(0, len(nodes), 8):
            run, members = nodes[start:start + 8], []
            for i, (_, proofs) in enumerate(run):
                left, right = "".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])
                members += [(leaf, [*steps, (left, right)]) for leaf, steps in proofs]
            level.append((sha("".join(d for d, _ in run)), members))
        nodes = level
    return nodes[0]


def expected(rows):
    trees = []
    for _, group in groupby(sorted(rows, key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)), key=lambda r: r.lang):
        trees.append(climb([(leaf_of(r, r.text), [(r.doc_id, [])]) for r in group]))
    subroots = {doc: digest for digest, members in trees for doc, _ in members}
    root, proofs = climb(trees)
    return {doc: (subroots[doc], root, steps) for doc, steps in proofs}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 600, None: 1, "": 8, "é": 65, "de": 64}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_plain_trees(spark, sizes):
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [((i * 7919) % 100_003, None if i % 5 == 0 else "s", lang, i, [None, "", "Ünï TEXT", f"x {i}"][i % 4], "x", 1) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = expected(docs.collect())
    lowered = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.merkle_manifest(docs, merkle.leaf_digest(text=lowered)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, [tuple(s) for s in r.steps]) == want[r.doc_id]
        changed = r.doc_id % 2 == 0 and texts[r.doc_id] is not None and texts[r.doc_id] != texts[r.doc_id].lower()
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "s", "en", 1, "a", "x", 1)] * 20 + [(None, None, None, None, None, None, None)] * 3
    found = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 23 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
