"""A Merkle manifest of a dataset: a digest over all documents, and for each document the proof that it belongs to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.operators.ordering import global_rank
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Nodes that one parent hashes.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ALL_TREES = "*"
NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over the ``FIELDS`` of a document: ``-`` for a missing one, else its length in bytes, ``:`` and its value.

    ``changed`` replaces fields by other columns.
    """
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def joined(nodes: str, first: str, count: str) -> str:
    """SQL for the digests of some of the nodes as one string."""
    return f"array_join(slice(transform({nodes}, n -> n.digest), {first}, {count}), '')"


def siblings(nodes: str, at: str) -> str:
    """SQL for the digests left and right of the node at a place in its run."""
    return f"struct({joined(nodes, '1', at)} AS left, {joined(nodes, f'{at} + 2', str(FANOUT))} AS right)"


def parents(nodes: DataFrame, level: int) -> DataFrame:
    """A row for every run of ``FANOUT`` consecutive nodes of a tree, with the run as ``children`` and their common ``digest``.

    A tree's only leaf is its own root and is not hashed again.
    """
    columns = [c for c in nodes.columns if c not in ("tree", "position", "size")]
    runs = nodes.groupBy("tree", "size", F.expr(f"position div {FANOUT}").alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("position", *columns))).alias("children"))
    return stored(runs.select(
        F.concat_ws("/", F.lit(level), "run", "tree").alias("node"), "tree", F.col("run").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"),
        F.expr(f"if(size = 1, children[0].digest, sha2({joined('children', '1', str(FANOUT))}, 256))").alias("digest"), "children"), "merkle-runs")


def grow(nodes: DataFrame, size: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash ``nodes`` level by level up to one root per tree; ``size`` is the largest tree's.

    Returns the links of all nodes to their parents, the roots, and the last level.
    """
    links, roots = [], [nodes.where("size = 1")]
    while size > 1:
        level += 1
        runs = parents(nodes.where("size > 1"), level)
        links.append(runs.select(F.lit(level - 1).alias("level"), F.col("node").alias("up"), "children", F.posexplode("children").alias("at", "child")).select(
            "level", "child.node", "up", F.expr(f"array({siblings('children', 'at')})").alias("steps"), F.col("child.digest").alias("digest")))
        nodes, size = runs.drop("children"), -(-size // FANOUT)
        roots.append(nodes.where("size = 1"))
    return links, reduce(DataFrame.unionByName, roots), level


def jump_to_root(links: DataFrame, levels: int) -> DataFrame:
    """Pointer jumping: every node takes over the steps of the ancestor it points to, until all point to the root.

    Each round doubles the distance. The ancestors that a round needs lie so many levels higher that they are either few
    enough to broadcast or each the target of few nodes.
    """
    distance = 1
    while distance < levels:
        above = stored(links.where(F.col("level") > distance).select(
            F.col("node").alias("via"), F.col("up").alias("beyond"), F.col("steps").alias("onward"), F.col("subroot").alias("above")), "merkle-ancestors")
        links = stored(links.join(above, F.col("up") == F.col("via"), "left").select(
            "level", "node", F.coalesce("beyond", "up").alias("up"), F.expr(f"concat(steps, coalesce(onward, {NO_STEPS}))").alias("steps"),
            F.coalesce("subroot", "above").alias("subroot")), "merkle-links")
        distance *= 2
    return links


def merkle_manifest(docs: DataFrame, checked: Column | None = None) -> DataFrame:
    """The digest of every document, of its language and of the whole table, with a proof per document.

    Each language is a tree over its documents by ascending ``doc_id``, and the languages' roots, missing language first,
    form the tree above. ``checked`` is the digest of a copy of each document, by default of the document itself.
    Returns ``doc_id``, ``leaf``, ``subroot`` (of the language), ``root``, ``steps`` (the digests left and right of the node on every
    level up to the root), ``folded_root`` (what the checked digest gives with these steps) and ``verified``.

    Missing values have a digest of their own. Repeated rows are leaves each, and rows with equal or missing ids stand in
    the order of their digests. An empty table has no rows. Further columns are not read.
    """
    checked = leaf_digest() if checked is None else checked
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    leaves = global_rank(docs.select("doc_id", tree, leaf_digest().alias("digest"), checked.alias("checked")), ["doc_id", "digest"], by=["tree"], rank_col="position", size_col="size")
    runs = parents(leaves.withColumn("position", F.col("position") - 1), 1)
    most = runs.agg(F.max("size")).first()[0] or 1
    links, subroots, level = grow(runs.drop("children"), most, 1)
    links = [part.withColumn("subroot", F.lit(None).cast("string")) for part in links]

    tops = global_rank(subroots.select("node", "digest", "tree"), "tree", rank_col="position", size_col="size")
    tops = stored(tops.withColumns({"tree": F.lit(ALL_TREES), "position": F.col("position") - 1}), "merkle-subroots")
    upper, roots, top_level = grow(tops, tops.count(), level)
    # A language's root may lie on any level below the trees' common one.
    links += [part.withColumn("subroot", F.when(F.col("level") == level, F.col("digest"))) for part in upper]
    root = F.lit(next((r.digest for r in roots.select("digest").collect()), None)).cast("string")

    if links:
        links = stored(reduce(DataFrame.unionByName, links).drop("digest"), "merkle-links")
        paths = jump_to_root(links, top_level).where(F.col("node").startswith("1/")).select("node", "steps", "subroot")
    else:
        paths = docs.sparkSession.createDataFrame([], "node string, steps array<struct<left: string, right: string>>, subroot string")
    placed = runs.select("node", F.expr("size = 1 AND size(children) = 1").alias("lone"), "children").join(paths, "node", "left")
    each = placed.select("*", F.posexplode("children").alias("at", "child")).select(
        F.col("child.doc_id").alias("doc_id"), F.col("child.digest").alias("leaf"), F.coalesce("subroot", root).alias("subroot"), root.alias("root"), "child.checked",
        F.expr(f"concat(if(lone, {NO_STEPS}, array({siblings('children', 'at')})), coalesce(steps, {NO_STEPS}))").alias("steps"))
    folded = F.expr("aggregate(steps, checked, (digest, s) -> sha2(concat(s.left, digest, s.right), 256))")
    return each.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root")).drop("checked")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy whose texts lost their capital letters in every third document."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = merkle_manifest(read_table(spark, data_dir, "documents"), leaf_digest(text=F.when(altered, lowered).otherwise(F.col("text"))))
    proof = F.sha2(F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), ""), 256)
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
