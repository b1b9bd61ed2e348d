"""Parsing landed text files (one row per line) into typed tables.

Lines arrive as ``(line_id, path, line_no, line)`` rows, so a file's lines are
spread over many partitions. Each data line is joined with its file's header
(one row per file), split and typed with Spark
SQL functions, and marked good or bad. Both outcomes are written in a single
pass, as partitions of one staged table, so quarantined lines are never lost
and the data is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrichor.sources.store import write_version

# Cell texts, after trimming, that mean "missing".
NULL_MARKERS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL"]

# A field starts with a quote and runs to the closing one (or the line's end), or runs to the next comma. The possessive
# repeats keep the matcher from recursing, so cells may be of any length.
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_BLANK = r"^\s*$"


def unquoted(c: Column) -> Column:
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.regexp_replace(F.substring(c, F.lit(2), F.length(c) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def csv_fields(line: Column) -> Column:
    """The comma-separated fields of a line as written, quotes respected."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def parse_csv_lines(lines: DataFrame, columns: list[str], double_columns: list[str], date_columns: list[str]) -> DataFrame:
    """Typed rows and bad-line reasons for headed CSV files given as line rows.

    Output columns: ``path, line_no, reason`` (null for a good line), the raw
    ``line``, then ``columns`` typed (doubles, dates, text). A column absent
    from a file's header is null. A line is bad when its file has no header,
    its field count differs from the header's, a date is not yyyy-mm-dd, or a
    double cell is neither a decimal number nor a missing marker.
    """
    header_names = F.transform(csv_fields(F.col("line")), unquoted)
    headers = lines.where(F.col("line_no") == 1).select(
        "path", F.transform(header_names, lambda f: F.trim(f)).alias("_header"))
    # Per file, once: the field count and each wanted column's 1-based position (0 when absent).
    headers = headers.select(
        "path", F.size("_header").alias("_width"),
        *[F.array_position(F.col("_header"), F.lit(n)).cast("int").alias(f"_p{i}") for i, n in enumerate(columns)])
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))
    joined = data.select("path", "line_no", "line", csv_fields(F.col("line")).alias("_fields")).join(headers, "path", "left")

    picked = []
    for i in range(len(columns)):
        pos = F.col(f"_p{i}")
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        picked.append(unquoted(raw).alias(f"_u{i}"))
    staged = joined.select("path", "line_no", "line", F.size("_fields").alias("_n"), "_width", *picked)

    # Stage 2: trimmed values with missing markers as null, and one flag per check.
    cleaned, flags = [], [F.col("_width").isNull().alias("_no_header"), (F.col("_n") != F.col("_width")).alias("_bad_width")]
    for i, name in enumerate(columns):
        u = F.col(f"_u{i}")
        v = F.when(~F.trim(u).isin(*NULL_MARKERS), F.trim(u))
        cleaned.append(v.alias(f"_v{i}"))
    staged = staged.select("path", "line_no", "line", *[f"_u{i}" for i in range(len(columns))], *flags, *cleaned)

    typed, checks = [], [(F.col("_no_header"), "no_header"), (F.col("_bad_width"), "field_count")]
    for i, name in enumerate(columns):
        v = F.col(f"_v{i}")
        if name in double_columns:
            ok = v.rlike(_DECIMAL)
            checks.append((v.isNotNull() & ~ok, f"number:{name}"))
            typed.append(F.when(ok, v.try_cast("double")).alias(name))
        elif name in date_columns:
            parsed = F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
            checks.append((parsed.isNull(), f"date:{name}"))
            typed.append(parsed.alias(name))
        else:
            typed.append(F.when(v.isNotNull(), F.col(f"_u{i}")).alias(name))
    # Stage 3: the first failed check names the reason.
    failed = F.array(*[F.when(bad, F.lit(why)) for bad, why in checks])
    reason = F.try_element_at(F.filter(failed, lambda x: x.isNotNull()), F.lit(1))
    return staged.select("path", "line_no", reason.alias("reason"), "line", *typed)


def parse_tsv_lines(lines: DataFrame, split_pattern: str) -> DataFrame:
    """``path, line_no, reason, line, split, sentence, label`` for headed sentence<TAB>label files.

    A line splits at its last tab; a sentence wrapped in double quotes is
    unquoted (doubled quotes become one); a line without a tab, or whose
    trimmed label is not 0 or 1, is bad. ``split`` is the first group of
    ``split_pattern`` applied to the path.
    """
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))
    has_tab = F.instr(F.col("line"), "\t") > 0
    label_text = F.substring_index(F.col("line"), "\t", -1)
    sentence = F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)")
    label = F.trim(label_text)
    reason = (F.when(~has_tab, F.lit("no_tab"))
              .when(~label.isin("0", "1"), F.lit("label"))
              .otherwise(F.lit(None).cast("string")))
    out = data.select(
        "path", "line_no", reason.alias("reason"), "line",
        F.regexp_extract("path", split_pattern, 1).alias("split"),
        F.when(has_tab, sentence).alias("_s"),
        F.when(label.isin("0", "1"), label.cast("int")).alias("label"),
    )
    return out.withColumn("sentence", unquoted(F.col("_s"))).select(
        "path", "line_no", "reason", "line", "split", "sentence", "label")


def write_outcomes(parsed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write good and bad lines in one pass, as the newest version of the table under ``root``; return (good rows, quarantined lines)."""
    staged = parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("bad"))
    back = write_version(staged, root, ["outcome"])
    good = back.where(F.col("outcome") == "good").drop("outcome", "reason", "line")
    bad = back.where(F.col("outcome") == "bad").select("path", "line_no", "reason", "line")
    return good, bad
