"""A uniform random shuffle of documents into shards of exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.llm.permute import split_counts, with_running_totals
from petrichor.session import stored
from petrichor.sources.tables import read_table


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    All assignments with shard sizes at most one apart are equally likely, and so is every order
    within a shard. How many rows each input partition gives to each shard is drawn first, from the
    hypergeometric law that a shuffle of single rows would follow. Then each partition permutes
    its rows and cuts them by those counts, and each shard permutes what it receives. Only
    counts per partition meet in one place.

    ``rows`` should hold keys and sizes rather than texts, since it is shuffled twice. Nulls in any
    column and repeated rows are dealt out like other rows; an empty table gives an empty result. Columns
    of ``rows`` named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = stored(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.spark_partition_id().alias("block"),
        F.monotonically_increasing_id().alias("id"),
    ), "shards")
    keyed = packed.withColumn("first", F.xxhash64(F.lit(seed), "id")).withColumn("second", F.xxhash64(F.lit(seed + 1), "id"))

    blocks = stored(packed.groupBy("block").agg(F.count("*").alias("n")), "shard-blocks")
    count = blocks.count()
    listed = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.sum("n").alias("total"))
    quotas = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((F.col("total") + shards - 1 - s) / shards))
    counts = split_counts(listed.select(F.col("blocks.n").alias("sizes"), quotas.alias("pool")), count, seed)
    # The upper end of each shard's stretch in the block's own random order.
    ends = F.transform(F.sequence(F.lit(1), F.size("counts")), lambda i: F.aggregate(F.slice("counts", F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x))
    numbered = listed.select(F.posexplode("blocks.block").alias("part", "block"))
    cuts = counts.join(numbered, "part").select("block", ends.alias("ends"))

    place = F.row_number().over(Window.partitionBy("block").orderBy("first", "id"))
    dealt = keyed.withColumn("place", place).join(cuts, "block").select(
        "row", "second", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"), "id",
    )
    dealt = stored(dealt, "shards-dealt")
    slots = with_running_totals(dealt, "shard", "second", {"slot": F.lit(1).cast("long")}, ties=["id"])
    return slots.select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shuffled shards whose row counts are at most one apart.

    A missing text counts as empty. Sizes are UTF-8 bytes plus one for a separator; the checksum lets a reader
    verify that a shard holds the right text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    return shuffle_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
