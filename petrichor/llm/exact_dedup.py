"""Exact duplicates: one document stays of each group with equal texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Digests that the frequency sketch tracks. Every digest with more than 7/TRACKED of all rows is among them.
TRACKED = 4096
#: Groups of input partitions whose sketches are merged first, so that no task merges all of them.
SKETCHES = 64


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text in which every run of ASCII white space is one space; a missing text is empty."""
    runs = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " "), 256)


def frequent_copies(rows: DataFrame) -> DataFrame:
    """Digests that fill a large share of the table, with their exact size and first row.

    A Misra-Gries sketch proposes at most ``TRACKED`` digests in one pass. Those are then counted
    exactly, with sums per task before the shuffle. The result is small enough to broadcast at any input size.
    """
    sketches = rows.groupBy((F.spark_partition_id() % SKETCHES).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {TRACKED})").alias("sketch"))
    # Grouped by a constant, since a partition without sketches cannot take part in the merge.
    merged = sketches.withColumn("all", F.lit(0)).groupBy("all").agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    proposed = merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {TRACKED}))")
    proposed = proposed.where("count > 1").select(F.col("item").alias("digest"))
    return rows.join(F.broadcast(proposed), "digest").groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("place").alias("first"))


def _place() -> Column:
    """Orders the rows of a group: smallest id first, missing ids last, repeated ids by their place in the table."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))


def group_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): its text's digest, group size, and which row of the group stays.

    The groups that fill a large share of the table are settled where their rows lie, by a broadcast of
    their first rows. The other digests are shuffled, without texts. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` for every row, dropped ones too. Exactly one row of each
    group is kept, also if ids are missing or repeated. Other columns are not read.
    """
    rows = stored(docs.select("doc_id", text_digest().alias("digest")).withColumn("place", _place()), "digests")
    frequent = frequent_copies(rows)
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    alike = Window.partitionBy("digest")
    rest = marked.where("first IS NULL").withColumns(
        {"group_size": F.count("*").over(alike), "first": F.min("place").over(alike)})
    return marked.where("first IS NOT NULL").unionByName(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("place.row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the smallest ``doc_id`` stays, whole.

    Copies in frequent groups are removed before the shuffle. All columns are returned as they came.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", text_digest().alias("digest"))
    rows = stored(packed.select("doc_id", "digest").withColumn("place", _place()), "digests")
    first = frequent_copies(rows).select("digest", F.col("first.doc_id").alias("first_id"), F.lit(True).alias("frequent"))
    left = packed.join(F.broadcast(first), "digest", "left").where("frequent IS NULL OR doc_id <=> first_id")
    order = Window.partitionBy("digest").orderBy(F.col("doc_id").isNull(), "doc_id")
    return left.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, for texts equal up to white space."""
    return group_copies(read_table(spark, data_dir, "documents"))


#: What ``document_copies`` returns, for DuckDB.
DOCUMENT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
