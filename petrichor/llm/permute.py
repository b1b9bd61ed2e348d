"""Random orders and exact random splits of large tables, with no task that sees a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one slice of a group's random order should hold.
ROWS_PER_SLICE = 50_000
#: Slices of a group at least, so that one large group spreads over many tasks.
LEAST_SLICES = 256
#: Levels of the halving tree after which its nodes are dealt out to all tasks anew.
SPREAD_LEVELS = 5


def with_running_totals(rows: DataFrame, group: str, order: str, totals: dict[str, Column], ties: list[str]) -> DataFrame:
    """Add to each row, for every entry of ``totals``, the sum over the rows of its group that come before it.

    ``order`` is a column of evenly spread random longs that gives the order, and the columns in ``ties`` decide between equal ones. The order is cut into slices by its top bits; each slice is ordered in a task of its own and starts from
    the sum of the slices before it. ``rows`` is read three times and should be stored. ``group`` must not be null.
    """
    bits = max(LEAST_SLICES, math.ceil(rows.count() / ROWS_PER_SLICE)).bit_length()
    slices = rows.withColumn("_slice", F.expr(f"shiftrightunsigned(`{order}`, {64 - bits})"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.groupBy(group, "_slice").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
        .select(group, "_slice", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    )
    within = Window.partitionBy(group, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.select("*", *[F.coalesce(F.sum(value).over(within), F.lit(0)).alias(name) for name, value in totals.items()])
    return placed.join(starts, [group, "_slice"]).select(
        *rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals]
    )


def _ln_factorial(n: str) -> str:
    """SQL for ln n!, exact up to 20 and by Stirling's series beyond."""
    return (
        f"if({n} <= 20, ln(factorial(int(least({n}, 20)))), {n} * ln({n}) - {n} + ln({2 * math.pi}D * {n}) / 2"
        f" + 1 / (12 * {n}) - 1 / (360 * pow({n}, 3)))"
    )


def hypergeometric(population: str, marked: str, draws: str, seed: str) -> str:
    """SQL for how many of ``draws`` items, taken without replacement, are marked; ``seed`` decides.

    Every possible value gets its log probability plus Gumbel noise, and the largest wins, which
    picks each value with its probability. Values over 9 standard deviations from the mean are
    left out: their share is far below what a double can tell.
    """
    mean = f"({draws} * double({marked}) / greatest({population}, 1))"
    reach = f"(9 * sqrt({mean} * (1 - {marked} / greatest({population}, 1)) * (1 - {draws} / greatest({population}, 1))) + 12)"
    low = f"greatest(0L, {draws} - {population} + {marked}, bigint({mean} - {reach}))"
    high = f"least({draws}, {marked}, bigint({mean} + {reach}))"
    noise = f"-ln(-ln((shiftrightunsigned(xxhash64({seed}, x), 11) + 0.5D) / {2.0**53}D))"
    outcomes = ("x", f"({marked} - x)", f"({draws} - x)", f"({population} - {marked} - {draws} + x)")
    weight = " - ".join([noise, *map(_ln_factorial, outcomes)])
    return f"array_max(transform(sequence({low}, {high}), x -> struct({weight} AS weight, x AS drawn))).drawn"


def draw_without_replacement(pool: str, draws: str, seed: str) -> str:
    """SQL for the counts per category of ``draws`` items taken at random from a pool with those counts."""
    drawn = hypergeometric("s.population", "item.n", "s.draws", f"{seed}, item.i")
    return f"""aggregate(
        transform({pool}, (n, i) -> struct(n, i)),
        struct(aggregate({pool}, 0L, (a, n) -> a + n) AS population, {draws} AS draws, array_repeat(0L, 0) AS counts),
        (s, item) -> transform(array({drawn}), k -> struct(
            s.population - item.n AS population, s.draws - k AS draws, array_append(s.counts, k) AS counts))[0],
        s -> s.counts)"""


def split_counts(pools: DataFrame, parts: int, seed: int) -> DataFrame:
    """Deal a pool of categories out to parts of fixed sizes, as a random deal of the single items would.

    ``pools`` has one row: ``sizes`` (array of bigint, one per part, ``parts`` in all) and ``pool``
    (array of bigint, items per category), with equal sums. The parts are halved again and again,
    and each half draws its share of the categories without replacement. Returns a row per part:
    ``part`` (from 0) and ``counts`` (items per category).
    """
    nodes = pools.selectExpr("0 AS part", "sizes", "pool", "int(ceil(size(sizes) / 2)) AS half")
    for level in range(max(0, parts - 1).bit_length()):
        if level and level % SPREAD_LEVELS == 0:
            # By now there are many nodes, and each one's draws are independent of the others'.
            nodes = nodes.repartition(nodes.sparkSession.sparkContext.defaultParallelism, "part")
        draws = "aggregate(slice(sizes, 1, half), 0L, (a, n) -> a + n)"
        drawn = draw_without_replacement("pool", draws, f"{seed}, {level}, part")
        nodes = nodes.selectExpr("*", f"{drawn} AS drawn").selectExpr("""inline(array(
            struct(part, slice(sizes, 1, half) AS sizes, drawn AS pool),
            struct(part + half AS part, slice(sizes, half + 1, size(sizes)) AS sizes, zip_with(pool, drawn, (a, b) -> a - b) AS pool)))""")
        nodes = nodes.where("size(sizes) > 0").selectExpr("*", "int(ceil(size(sizes) / 2)) AS half")
    return nodes.selectExpr("part", "pool AS counts")
