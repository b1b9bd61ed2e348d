"""Secret scans that read every version of a text once per rule version."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.rows import keep_where, text_key
from petrichor.session import fresh_work_path, stored
from petrichor.sources.tables import read_table

#: Kind: (version, pattern, group that must be long enough, its least length). Letters in ``assign``'s names match in either case.
#: Change the version with the pattern, so that texts already scanned are scanned again for that kind.
RULES = {
    "assign": (1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (1, r"[0-9a-f]{16,}", 0, 16),
    "pem": (1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
}
FINDINGS = "array<struct<start: int, end: int, kind: string>>"


def find_secrets(text: str | None, rules: dict = RULES) -> list[tuple[int, int, str]]:
    """Leftmost non-overlapping matches per kind as (start, end, kind), in code points, by start and then kind as listed."""
    found = []
    for order, (kind, (_, pattern, group, least)) in enumerate(rules.items()):
        for match in re.compile(pattern, re.ASCII).finditer(text or ""):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def scan_versions(docs: DataFrame, ledger: str, rules: dict = RULES) -> DataFrame:
    """Findings for every row of ``docs`` (``doc_id``, ``text``), from texts scanned now or in earlier runs.

    Texts are addressed by their SHA-256. ``ledger`` is a folder in shared storage that records which rule versions each
    text was scanned for, and what they found. Only text and rule-version pairs missing there are scanned, each
    text once however many rows hold it, and added to it. The folder need not exist.

    Returns ``doc_id`` and ``findings`` (spans by start and then kind as listed). Missing texts count as
    empty, and repeated rows each get the findings of their text.
    """
    spark = docs.sparkSession
    wanted = [f"{kind}:{rule[0]}" for kind, rule in rules.items()]
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")), "versions")
    unseen = rows.groupBy("blob").agg(F.min("doc_id").alias("first_id"))
    try:
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = unseen.join(seen, "blob", "left")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        unseen = unseen.withColumn("seen", F.lit(None).cast("array<string>"))
    missing = F.array_except(F.array(*map(F.lit, wanted)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = stored(unseen.select("blob", "first_id", missing.alias("missing")).where("size(missing) > 0"), "unseen-versions")

    # One scan per set of missing rules: usually all of them, or the few that have a new version.
    for missing_rules in [r.missing for r in unseen.select("missing").distinct().collect()]:
        chosen = {kind: rule for kind, rule in rules.items() if f"{kind}:{rule[0]}" in missing_rules}
        due = unseen.where(F.col("missing") == F.array(*map(F.lit, missing_rules))).select("blob", "first_id", F.lit(True).alias("due"))
        decisions = rows.join(due, "blob", "left").select("doc_id", "text_key", F.expr("due IS NOT NULL AND doc_id <=> first_id").alias("due"))

        def scan(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: find_secrets(text, chosen))

        keep_where(docs.select("doc_id", "text"), decisions, "due").select(
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"),
            F.array(*map(F.lit, missing_rules)).alias("rules"), F.pandas_udf(scan, FINDINGS)(F.coalesce("text", F.lit(""))).alias("findings"),
        ).write.mode("append").parquet(ledger)

    known = spark.read.parquet(ledger).select("blob", F.explode(F.arrays_zip("rules")).alias("rule"), "findings")
    known = known.where(F.col("rule.rules").isin(wanted) & (F.size("findings") > 0)).select(
        "blob", F.explode(F.filter("findings", lambda f: f["kind"] == F.split_part("rule.rules", F.lit(":"), F.lit(1)))).alias("f"))
    order = F.array_position(F.array(*map(F.lit, rules)), F.col("f.kind"))
    # Stored, so that Spark may split the rows of a very common text over several tasks of the join.
    found = stored(known.select("blob", F.struct("f.start", order.alias("order"), "f.end", "f.kind").alias("f")).groupBy("blob").agg(
        F.sort_array(F.collect_set("f")).alias("findings")), "findings")
    return rows.join(found, "blob", "left").select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the three basic kinds' spans.

    Starts a ledger of its own, so every distinct text is scanned.
    """
    found = scan_versions(read_table(spark, data_dir, "documents"), fresh_work_path(spark, "secret-ledger"))
    basic = F.filter("findings", lambda f: f["kind"] != "pem")
    written = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(written(basic), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"))
