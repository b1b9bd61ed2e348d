"""Column profiles: missing values, summaries, distinct values and histograms.

Every profile is one aggregate over the input (partial aggregation on each
partition, one small final merge), so its cost is a single scan however many
columns are profiled. Results have one row per input column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrichor.functions.missing import (
    float_fields, is_missing, missing_sql, present, present_sql, quoted, sql_name, sql_string,
)

#: Values that a quantile's range may hold when they are ordered, and the accuracy of the sketches that narrow it.
VALUES_SELECTED, SKETCH_ACCURACY = 100_000, 10_000


def _explode_structs(df: DataFrame, structs) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _one_row_per_column(df: DataFrame, parts) -> DataFrame:
    """One aggregate whose per-column struct results are unpacked to one row per column.

    ``parts`` holds, per input column, a list of ``(sql_text, alias)`` pairs;
    the aggregate is written as SQL text so that wide tables cost one call into
    the JVM rather than one per expression.
    """
    structs = []
    for i, fields in enumerate(parts):
        inner = ", ".join(f"{sql_string(alias)}, {text}" for text, alias in fields)
        structs.append(f"named_struct({inner}) AS c{i}")
    wide = df.selectExpr(*structs)
    return wide.selectExpr(f"inline(array({', '.join(f'c{i}' for i in range(len(structs)))}))")


def null_counts(df: DataFrame) -> DataFrame:
    """Rows per column whose value is null or, in a float column, NaN."""
    return _one_row_per_column(df, [[(sql_string(f.name), "column"), (f"count_if({missing_sql(f)})", "missing")]
                                    for f in df.schema.fields])


def _missing_long(df: DataFrame) -> DataFrame:
    return _one_row_per_column(df, [[(sql_string(f.name), "column"), (f"count_if({missing_sql(f)})", "missing"),
                                     ("count(1)", "rows")] for f in df.schema.fields])


def null_fractions(df: DataFrame) -> DataFrame:
    """Missing rows over all rows per column; null for an empty table."""
    long = _missing_long(df)
    return long.select("column", F.try_divide(F.col("missing"), F.col("rows")).cast("double").alias("fraction"))


def rank_columns(profile_df: DataFrame, by: str, rank_col: str = "rank") -> DataFrame:
    """Number a column profile (one row per input column) largest ``by`` first, ties by column name.

    The window runs over one row per profiled column, never over data rows.
    """
    w = Window.orderBy(F.col(by).desc(), F.col("column").asc())
    return profile_df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def missing_report(df: DataFrame, max_missing: float = 0.15) -> DataFrame:
    """Missing count, fraction, drop flag and rank per column, worst first.

    ``dropped`` is true when the fraction is strictly above ``max_missing``.
    Rank 1 is the highest fraction; ties go by column name. The ranking window
    runs over one row per input column, not over data rows.
    """
    long = _missing_long(df).withColumn(
        "fraction", F.try_divide(F.col("missing"), F.col("rows")).cast("double")
    )
    flagged = long.select("column", "missing", "fraction", (F.col("fraction") > F.lit(max_missing)).alias("dropped"))
    return rank_columns(flagged, "fraction")


def sparse_columns(df: DataFrame, max_missing: float = 0.15) -> list[str]:
    """Names of columns whose missing fraction is strictly above the limit (one small collect)."""
    rows = null_fractions(df).where(F.col("fraction") > F.lit(max_missing)).collect()
    return [r["column"] for r in rows]


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type name and non-missing count per column."""
    return _one_row_per_column(df, [[(str(i + 1), "position"), (sql_string(f.name), "column"),
                                     (sql_string(f.dataType.simpleString()), "type"),
                                     (f"count_if(NOT {missing_sql(f)})", "non_null")]
                                    for i, f in enumerate(df.schema.fields)])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(quoted(column)).distinct()


def _moments(df: DataFrame, columns, approx_accuracy=None) -> DataFrame:
    parts = []
    for f in float_fields(df, columns):
        v = present_sql(f)
        fields = [(sql_string(f.name), "column"), (f"count({v})", "count"), (f"avg({v})", "mean"),
                  (f"stddev_samp({v})", "std"), (f"min({v})", "min"), (f"max({v})", "max")]
        if approx_accuracy is not None:
            fields.append((f"percentile_approx({v}, array(0.25, 0.5, 0.75), {int(approx_accuracy)})", "q"))
        parts.append(fields)
    return _one_row_per_column(df, parts)


class _Bracket:
    """A range of one column that holds two neighbouring places (from 0) of its ascending values."""

    def __init__(self, value: str, count: int, prob: float):
        self.value, self.position = value, prob * (count - 1)
        self.low, self.high = float("-inf"), float("inf")
        self.below, self.inside, self.closed = 0, count, False

    def holds(self) -> str:
        """SQL for whether a value lies in the range."""
        return f"{self.value} BETWEEN double('{self.low}') AND double('{self.high}')"


def _narrow(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Shrink each range to about a thousandth of its values: a sketch proposes its new ends, and a second scan counts below and inside."""
    margin = 5 / SKETCH_ACCURACY
    ends = []
    for b in brackets:
        first, last = (b.position // 1 - b.below) / b.inside, (-(-b.position // 1) - b.below + 1) / b.inside
        ends.append(f"percentile_approx(CASE WHEN {b.holds()} THEN {b.value} END, array({max(0.0, first - margin)}D, {min(1.0, last + margin)}D), {SKETCH_ACCURACY})")
    before = [(b.low, b.high, b.below, b.inside) for b in brackets]
    for b, (low, high) in zip(brackets, df.selectExpr(*ends).first()):
        b.low, b.high = low, high
    counts = df.selectExpr(*[f"struct(count_if({b.value} < double('{b.low}')), count_if({b.holds()}))" for b in brackets]).first()
    for b, old, (below, inside) in zip(brackets, before, counts):
        b.below, b.inside = below, inside
        if not (below <= b.position // 1 and -(-b.position // 1) < below + inside):
            b.low, b.high, b.below, b.inside = old
        # A range that no longer shrinks holds few different values.
        b.closed = b.low == b.high or b.inside == old[3]


def exact_quantiles(df: DataFrame, counts: dict[str, int], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Linearly interpolated quantiles ``q0``, ``q1`` and so on of float columns, by selection.

    ``counts`` has the number of present values per column. Quantile p is the value at place ``p * (n - 1)`` of the ascending values. Ranges
    around the wanted places are narrowed by whole scans until they hold at most ``VALUES_SELECTED`` values; only those values are shuffled
    and ordered, so the shuffle does not grow with the table.
    """
    values = {f.name: f"CAST({present_sql(f)} AS DOUBLE)" for f in float_fields(df, list(counts))}
    wanted = [(name, i, _Bracket(value, counts[name], p)) for name, value in values.items() if counts[name] for i, p in enumerate(probs)]
    while wide := [b for _, _, b in wanted if b.inside > VALUES_SELECTED and not b.closed]:
        _narrow(df, wide)

    # Quantiles of a column that share a range share its values.
    ranges = list({(name, b.low, b.high): b for name, _, b in wanted}.items())
    code = {key: i for i, (key, _) in enumerate(ranges)}
    schema = "range int, column string, q int, low long, high long, part double"
    places = df.sparkSession.createDataFrame([
        (code[name, b.low, b.high], name, i, int(b.position // 1) - b.below, int(-(-b.position // 1)) - b.below, b.position % 1) for name, i, b in wanted], schema)
    pairs = ", ".join(f"CASE WHEN {b.holds()} THEN named_struct('range', {i}, 'value', {b.value}) END" for i, (_, b) in enumerate(ranges))
    held = df.selectExpr(f"explode(array({pairs or 'CAST(NULL AS struct<range: int, value: double>)'})) AS v").where("v IS NOT NULL").groupBy("v.range", "v.value").count()
    upto = F.sum("count").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = held.withColumn("upto", upto).withColumn("start", F.col("upto") - F.col("count"))
    at = lambda place: F.max(F.when((F.col("start") <= F.col(place)) & (F.col(place) < F.col("upto")), F.col("value")))
    found = held.join(F.broadcast(places), "range").groupBy("column", "q", "part").agg(at("low").alias("lo"), at("high").alias("hi"))
    exact = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("part"))
    return found.groupBy("column").agg(*[F.max(F.when(F.col("q") == i, exact)).alias(f"q{i}") for i in range(len(probs))])


def describe(df: DataFrame, columns=None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per float column.

    Missing values (null, NaN) are ignored. With ``exact`` the quartiles are
    interpolated exactly (by selection, see ``exact_quantiles``); otherwise
    ``percentile_approx`` with the given accuracy (rank error about
    ``count / accuracy``) keeps the whole summary in one scan.
    """
    names = [f.name for f in float_fields(df, columns)]
    if exact:
        rows = _moments(df, names).collect()
        moments = df.sparkSession.createDataFrame(rows, "column string, count bigint, mean double, std double, min double, max double")
        quartiles = exact_quantiles(df, {r["column"]: r["count"] for r in rows}).withColumnsRenamed({"q0": "q25", "q1": "q50", "q2": "q75"})
        out = moments.join(F.broadcast(quartiles), "column", "left")
    else:
        out = _moments(df, names, approx_accuracy=accuracy).select(
            "*", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
        )
    return out.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def finite_sql(field) -> str:
    """SQL for the value of a float column, null when it is missing or infinite."""
    return f"CASE WHEN abs({present_sql(field)}) < double('infinity') THEN {present_sql(field)} END"


def _min_max(df: DataFrame, names) -> dict:
    fields = float_fields(df, names)
    aggs = []
    for i, f in enumerate(fields):
        aggs += [f"min({finite_sql(f)}) AS lo{i}", f"max({finite_sql(f)}) AS hi{i}"]
    row = df.selectExpr(*aggs).collect()[0]
    return {f.name: (row[f"lo{i}"], row[f"hi{i}"]) for i, f in enumerate(fields)}


def _bin_sql(v: str, lo, hi, bins: int) -> str:
    if lo == hi:
        return "1"
    return f"CAST(least({bins}, 1 + floor({float(bins)!r} * ({v} - {float(lo)!r}) / ({float(hi) - float(lo)!r}))) AS INT)"


def histograms(df: DataFrame, columns=None, bins: int = 10) -> DataFrame:
    """Binned counts per float column between its own finite minimum and maximum; infinite values have no bin.

    Bin of x is ``min(bins, 1 + floor(bins * (x - m) / (M - m)))``; every bin
    1..bins gets a row, empty ones with count 0. One small collect fetches
    each column's range, then a single aggregate holds one counter per
    (column, bin): no explode and no shuffle beyond the final merge.
    """
    names = [f.name for f in float_fields(df, columns)]
    ranges = {k: v for k, v in _min_max(df, names).items() if v[0] is not None}
    if not ranges:
        schema = "column string, bin int, lower double, upper double, count bigint"
        return df.sparkSession.createDataFrame([], schema)
    fields = {f.name: f for f in float_fields(df, list(ranges))}
    binned = df.selectExpr(*[
        f"CASE WHEN ({finite_sql(fields[n])}) IS NOT NULL THEN {_bin_sql(finite_sql(fields[n]), lo, hi, bins)} END AS b{j}"
        for j, (n, (lo, hi)) in enumerate(ranges.items())])
    cells = []
    for j, (n, (lo, hi)) in enumerate(ranges.items()):
        width = (float(hi) - float(lo)) / bins
        cells += [(j * bins + k - 1, n, k, float(lo) + (k - 1) * width, float(lo) + k * width) for k in range(1, bins + 1)]
    codes = ", ".join(f"b{j} - 1 + {j * bins}" for j in range(len(ranges)))
    counted = (binned.selectExpr(f"explode(array({codes})) AS i").where(F.col("i").isNotNull())
               .groupBy("i").agg(F.count(F.lit(1)).alias("count")))
    bins_df = df.sparkSession.createDataFrame(cells, "i int, column string, bin int, lower double, upper double")
    return (bins_df.join(F.broadcast(counted), "i", "left")
            .select("column", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def pair_density(df: DataFrame, columns, bins: int = 10) -> DataFrame:
    """Two-dimensional binned counts for every ordered pair of the given columns.

    Each column is binned as in ``histograms`` over its own range; a row counts
    for a pair only when both values are present and finite. Each row emits one integer
    cell code per pair, so the grouped count hashes small integers. Only
    non-empty cells appear.
    """
    ranges = _min_max(df, columns)
    fields = {f.name: f for f in float_fields(df, columns)}
    names = [c for c in columns if c in fields]
    pairs, codes = [], []
    for i, x in enumerate(names):
        for y in names[i + 1:]:
            (xl, xh), (yl, yh) = ranges[x], ranges[y]
            if xl is None or yl is None:
                continue
            xv, yv = finite_sql(fields[x]), finite_sql(fields[y])
            base = len(pairs) * bins * bins
            code = f"{base} + ({_bin_sql(xv, xl, xh, bins)} - 1) * {bins} + ({_bin_sql(yv, yl, yh, bins)} - 1)"
            codes.append(f"CASE WHEN ({xv}) IS NOT NULL AND ({yv}) IS NOT NULL THEN {code} END")
            pairs.append((x, y))
    schema = "x_col string, y_col string, x_bin int, y_bin int, count bigint"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    counted = (df.selectExpr(f"explode(array({', '.join(codes)})) AS code").where(F.col("code").isNotNull())
               .groupBy("code").agg(F.count(F.lit(1)).alias("count")))
    cells = [(p * bins * bins + (a - 1) * bins + (b - 1), x, y, a, b)
             for p, (x, y) in enumerate(pairs) for a in range(1, bins + 1) for b in range(1, bins + 1)]
    names_df = df.sparkSession.createDataFrame(cells, "code int, x_col string, y_col string, x_bin int, y_bin int")
    return counted.join(F.broadcast(names_df), "code").select("x_col", "y_col", "x_bin", "y_bin", "count")


def missing_by_group(df: DataFrame, group: str, columns) -> DataFrame:
    """Rows, missing count and fraction per (group value, column).

    One grouped aggregate with map-side combine, so a group holding a large
    share of the rows costs no more than any other.
    """
    fields = {f.name: f for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(fields[c])).alias(f"m{i}") for i, c in enumerate(columns)
    ]
    grouped = df.groupBy(quoted(group).alias(group)).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)])
    return grouped.select(group, "_rows", F.explode(pairs).alias("p")).select(
        group, "p.column", F.col("_rows").alias("rows"), "p.missing",
        (F.col("p.missing") / F.col("_rows")).cast("double").alias("fraction"),
    )
