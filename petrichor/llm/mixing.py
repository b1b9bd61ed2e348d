"""Mixing document sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.llm.permute import split_counts, with_running_totals
from petrichor.llm.rows import text_key
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the input.
SHARE = 1.5
#: A source may give its own size so many times at most.
MOST_REPEATS = 2
#: Parts that the mix is written in.
SHARDS = 64


def word_count(text: str = "text"):
    """Words between ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = SHARE, most: int = MOST_REPEATS, weights=WEIGHTS) -> DataFrame:
    """Add ``position`` and ``target`` to a table with one row per source (``source``, ``source_size``).

    The total is shared by weight. A source whose share exceeds ``most`` times its size stops there, and the
    others take up the rest by weight. Sorted by the level at which each source is full, the common level
    follows from running sums, without repeated passes. A missing source comes last.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "position")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sources.withColumn("position", F.row_number().over(by_name) - 1).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int")),
        "cap": F.col("source_size").cast("double") * most, "wanted": F.sum("source_size").over(everything) * share,
    })
    full = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.col("wanted") - full) / sharing)
    common = F.max(F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("common", common).withColumn(
        "target", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    ).drop("weight", "cap", "wanted", "level", "common")


def mix_sources(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Decide how often each row of ``rows`` (with ``source`` and ``size``) goes into the mix, and to which shards.

    Each source's rows get a random order that depends on their content only. The source is taken
    whole as often as its target allows, and then from the start of that order until the rest of the target is
    reached within half a row. How many rows of each source go to each shard is drawn without
    replacement down a tree of halved shards; each shard then takes its own stretch of the source's order. All
    shards have the same number of rows, give or take one.

    Adds ``source_size``, ``target``, ``copies`` and ``shards`` (the shard of each copy). A null source is a source
    of its own, rows of size 0 move no target, and an empty table gives an empty result.
    """
    packed = stored(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), "size",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
    ).withColumn("order", F.xxhash64(F.lit(seed), "row")), "mix")
    sizes = packed.groupBy("group").agg(
        F.min("row.source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("n"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = stored(source_targets(sizes).withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-sources")

    ordered = with_running_totals(packed, "group", "order", {"before": F.col("size"), "place": F.lit(1).cast("long")}, ties=["row"])
    extra = ((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest"))).cast("long")
    taken = stored(ordered.join(sources.drop("source"), "group").select(
        "group", "row", "order", "place", "n", "position", "source_size", "target", (F.col("whole") + extra).alias("copies")), "mix-taken")

    quotas = taken.groupBy("position").agg(F.sum("copies").alias("quota")).agg(
        F.sort_array(F.collect_list(F.struct("position", "quota"))).getField("quota").alias("pool"), F.sum("quota").alias("total"))
    equal = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((F.col("total") + shards - 1 - s) / shards))
    dealt = split_counts(quotas.select(equal.alias("sizes"), "pool"), shards, seed)
    upto = F.sum("count").over(Window.partitionBy("position").orderBy("part"))
    ends = dealt.select("part", F.posexplode("counts").alias("position", "count")).select("position", upto.alias("end")).groupBy(
        "position").agg(F.sort_array(F.collect_list("end")).alias("ends"))
    return taken.join(ends, "position").select(
        "row.*", "source_size", "target", "copies",
        F.expr("""transform(if(copies > 0, sequence(0, copies - 1), array()),
            nth -> size(filter(ends, end -> end <= nth * n + place)))""").alias("shards"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its source's size and target."""
    rows = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(rows).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "shards")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, shuffled within their shards.

    Keeps the columns of ``docs``. Rows that agree in id and text share one decision. The texts are shuffled once, by a
    hash of id and text, which spreads every shard over all tasks; each task then orders its part of every shard at random.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), "doc_id", text_key().alias("key"))
    plan = mix_sources(docs.select("doc_id", "source", text_key().alias("key"), word_count().alias("size")), seed=seed)
    plan = plan.where("copies > 0").groupBy("doc_id", "key").agg(F.max("shards").alias("shards"))
    matched = keyed.alias("d").join(plan.hint("merge").alias("p"), F.expr("d.doc_id <=> p.doc_id AND d.key = p.key"))
    dealt = matched.select("doc", "d.doc_id", F.posexplode("shards").alias("nth", "shard"))
    dealt = dealt.withColumn("order", F.xxhash64(F.lit(seed + 1), "doc_id", "nth"))
    return dealt.sortWithinPartitions("shard", "order").select("doc.*")
