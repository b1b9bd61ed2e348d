"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.components import components
from petrichor.llm.rows import keep_where, sampled, text_key
from petrichor.session import stored
from petrichor.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS = 3, 2
#: Fingerprints that the tree's upper levels are fitted on at most. All fingerprints are routed and compared.
SAMPLE = 100_000
#: Leaves of the distributed tree at least, fingerprints that a leaf should hold, and sampled ones it needs.
LEAST_LEAVES, LEAF_ROWS, LEAF_SAMPLE = 128, 50_000, 32
#: Within a leaf, parts up to this size are compared directly.
DIRECT = 1024
CHUNK = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; a text without words gives 0.

    A-Z count as a-z, and words lie between ASCII white space. A shorter text is one shingle. A bit is set when
    more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else iter([b" ".join(tokens)])
    total, ones = max(1, len(tokens) - words + 1), np.zeros(64, dtype=np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, dtype="<u8", count=min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def best_split(prints: np.ndarray, bits: int, random: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve the fingerprints with few of them near the boundary.

    Fingerprints within ``radius + bits`` go inside and those beyond ``radius`` outside, so that any two within
    ``bits`` of each other meet on one side (triangle inequality). None if no split leaves both sides clearly smaller.
    """
    best, found = 0.9 * len(prints), None
    for point in random.choice(prints, min(8, len(prints)), replace=False):
        upto = np.cumsum(np.bincount(distances(prints, point), minlength=65))
        radius = np.arange(65)
        larger = np.maximum(upto[np.minimum(radius + bits, 64)], len(prints) - upto)
        if larger.min() < best:
            best, found = larger.min(), (point, int(larger.argmin()))
    return found


def fit_tree(sample: np.ndarray, leaves: int, bits: int, seed: int = 0) -> list[tuple[np.uint64, int, int]]:
    """The upper levels of a vantage-point tree as a list of (point, radius, index of the outer child).

    The inner child follows its parent. A leaf has radius -1.
    """
    random, nodes = np.random.default_rng(seed), []

    def grow(part: np.ndarray, leaves: int) -> None:
        split = best_split(part, bits, random) if leaves > 1 and len(part) >= 2 * LEAF_SAMPLE else None
        at = len(nodes)
        nodes.append((np.uint64(0), -1, 0))
        if split:
            near = distances(part, split[0])
            grow(part[near <= split[1] + bits], leaves // 2)
            nodes[at] = (*split, len(nodes))
            grow(part[near > split[1]], leaves - leaves // 2)

    grow(sample, leaves)
    return nodes


def route(prints: np.ndarray, tree: list, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that holds some of the fingerprints, with those; one near a boundary is in several leaves."""
    waiting = [(0, prints)]
    while waiting:
        node, part = waiting.pop()
        point, radius, outer = tree[node]
        if radius < 0:
            yield node, part
        elif len(part):
            near = distances(part, point)
            waiting += [(node + 1, part[near <= radius + bits]), (outer, part[near > radius])]


def linked(prints: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """For each of the distinct fingerprints the smallest one it is linked to, links over ``bits`` or fewer bits.

    The vantage-point tree goes on within the leaf until parts are small or cannot be divided, and those are compared in blocks.
    """
    prints = np.sort(prints)
    root, random, waiting = np.arange(len(prints)), np.random.default_rng(seed), [np.arange(len(prints))]

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (up := root[root])[root != up].size:
                root[:] = up

    while waiting:
        part = waiting.pop()
        split = best_split(prints[part], bits, random) if len(part) > DIRECT else None
        if split:
            near = distances(prints[part], split[0])
            waiting += [part[near <= split[1] + bits], part[near > split[1]]]
            continue
        for start in range(0, len(part), DIRECT):
            a, b = np.nonzero(distances(prints[part[start:start + DIRECT], None], prints[None, part[start:]]) <= bits)
            join(part[start + a], part[start + b])
    return np.column_stack([prints, prints[root]])


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """For each document (``doc_id``, ``text``) its fingerprint and the smallest ``doc_id`` of its group.

    Documents belong together when a chain of fingerprints links them, each differing from the next in ``bits`` bits or
    fewer. Equal fingerprints are compared once. A vantage-point tree deals the distinct ones out to tasks, those near a
    boundary to both sides, so that no link is lost; each task returns one link per fingerprint and not all pairs.

    Adds ``text_key``, ``fingerprint`` (bigint) and ``component_id``. Missing and empty texts have fingerprint 0,
    missing ids never name a group that has another id, and repeated rows share a group.
    """
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    hashed = F.pandas_udf(prints_of, "bigint")("text")
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), hashed.alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    count = distinct.count()
    leaves = max(LEAST_LEAVES, count // LEAF_ROWS)
    sample = sampled(distinct.select("fingerprint"), "fingerprint", min(SAMPLE, 2 * LEAF_SAMPLE * leaves)).toPandas()
    tree = fit_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), leaves, bits)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for leaf, members in route(part["fingerprint"].to_numpy(np.int64).view(np.uint64), tree, bits):
                yield pd.DataFrame({"leaf": leaf, "fingerprint": members.view(np.int64)})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        pairs = linked(part["fingerprint"].to_numpy(np.int64).view(np.uint64), bits).view(np.int64)
        return pd.DataFrame(pairs[pairs[:, 0] != pairs[:, 1]], columns=["a", "b"])

    dealt = distinct.select("fingerprint").mapInPandas(deal, "leaf int, fingerprint bigint")
    roots = components(dealt.groupBy("leaf").applyInPandas(compare, "a bigint, b bigint"))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "near-copy-groups")
    return rows.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the smallest id of each group stays, with all its columns."""
    return keep_where(docs, near_copies(docs), "doc_id <=> component_id")
