"""Personal data in documents, and the terms that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.rows import listed_in, text_key
from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Kind: (what a text must hold to be searched, pattern, condition on a match ``m``).
#: Possessive repeats and the look-behinds keep the search linear in very long runs; ``\G`` lets a match follow another directly.
KINDS = {
    "email": (
        r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (
        r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(m, '[.]'), part -> part rlike '^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$')"),
    "card": (
        r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++",
        # Luhn: every second digit from the right counts double, with its digits added up
        """length(translate(m, ' -', '')) BETWEEN 16 AND 19 AND aggregate(
            transform(split(reverse(translate(m, ' -', '')), ''), (d, i) -> int(d) * (1 + i % 2) - if(i % 2 = 1 AND int(d) > 4, 9, 0)),
            0, (a, d) -> a + d) % 10 = 0"""),
    "phone": (
        r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "length(regexp_replace(m, '[^0-9]', '')) BETWEEN 8 AND 15"),
}
#: A term gives an entity away if knowing the term yields this share of the information in the entity (pointwise mutual
#: information over the entity's own).
DISCLOSURE = 0.9
SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{2,}"


def scan(items: str, carried: str, step: str, found: str) -> str:
    """SQL for a fold over ``items`` whose ``step`` appends to the list ``s.found`` and moves the number ``s.at`` on.

    The items are folded in about as many chunks as each chunk has items, so that an append copies a short list only. ``carried`` gives ``s.at`` at
    the start of a chunk from the ``earlier`` items.
    """
    folded = f"""aggregate(
        slice(items, chunk * width + 1, width), struct({carried} AS at, CAST(array() AS {found}) AS found), (s, x) -> {step}, s -> s.found)"""
    chunks = "if(width > 0, sequence(0, (size(items) - 1) div width), array())"
    each = f"flatten(transform({chunks}, chunk -> transform(array(slice(items, 1, chunk * width)), earlier -> {folded})[0]))"
    return f"transform(array({items}), items -> transform(array(int(ceil(sqrt(size(items))))), width -> {each})[0])[0]"


def spans(text: str, pattern: str, condition: str, kind: str) -> str:
    """SQL for the matches that meet the condition: the lengths of the pieces between all matches give the positions."""
    return scan(
        f"zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), (gap, m) -> struct(length(gap) AS gap, length(m) AS length, m))",
        "aggregate(earlier, 0, (a, x) -> a + x.gap + coalesce(x.length, 0))",
        f"""transform(array(x.m), m -> struct(
            s.at + x.gap + coalesce(x.length, 0) AS at,
            if(m IS NOT NULL AND {condition}, array_append(s.found, struct(
                '{kind}' AS kind, s.at + x.gap AS start, s.at + x.gap + x.length AS end, m AS value)), s.found) AS found))[0]""", SPANS)


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def find_entities() -> Column:
    """Array of (kind, start, end, value) for the kinds in order, in code points; a missing text has none."""
    found = [
        f"if(coalesce(text rlike {_literal(hint)}, false), {spans('text', _literal(pattern), condition, kind)}, CAST(array() AS {SPANS}))"
        for kind, (hint, pattern, condition) in KINDS.items()
    ]
    return F.expr(f"concat({', '.join(found)})")


def discloses(total: int) -> Column:
    """Whether a term gives an entity away, from the numbers of texts with both (``joint``) and with each, of ``total``."""
    shared = F.log(F.lit(float(total)) * F.col("joint") / (F.col("n_term") * F.col("n_entity")))
    return shared >= DISCLOSURE * F.log(F.lit(total + 1.0) / F.col("n_entity"))


def suspected_terms(rows: DataFrame, total: int) -> DataFrame:
    """Pairs of ``entity`` and ``term`` that may disclose, with ``joint`` and ``n_entity``, from whole texts.

    ``rows`` has ``text_key``, ``entities`` and ``words``, the terms outside the entities. Copies of a text count once. A pair
    must recur in a second text: within a single one every rare word would seem to belong to the entity. A term's spread over
    the texts with entities is the least it can have, so pairs that fail with it are settled here.
    """
    held = rows.select("text_key", F.explode("entities.value").alias("entity")).distinct()
    recurring = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where("n_entity > 1")
    words = stored(rows.where("size(entities) > 0").select("text_key", F.explode("words").alias("term")).distinct(), "entity-words")
    spread = words.groupBy("term").agg(F.count("*").alias("n_term")).where("n_term > 1")
    pairs = held.join(recurring, "entity").join(words, "text_key").groupBy("entity", "term").agg(
        F.count("*").alias("joint"), F.first("n_entity").alias("n_entity")).where("joint > 1")
    return stored(pairs.join(spread, "term").where(discloses(total)).drop("n_term"), "entity-terms")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data, and of terms that reveal it, for every row of ``docs`` (``doc_id``, ``text``).

    Terms that recur in the texts of an entity are suspects, wherever they stand. Their spread over all texts then tells
    how much of the entity they give away; those above ``DISCLOSURE`` are marked wherever they stand. Returns
    ``doc_id``, ``text_key``, ``entities`` (the kinds in order) and ``terms``, arrays of (kind, start, end, value). Missing texts have none,
    repeated rows are treated one by one, and other columns are not read.
    """
    rows = docs.select("doc_id", "text", text_key().alias("text_key"), find_entities().alias("entities"))
    outside = "text"
    for _, pattern, _ in KINDS.values():
        outside = f"regexp_replace({outside}, {_literal(pattern)}, ' ')"
    outside = f"array_distinct(regexp_extract_all({outside}, {_literal(TERM)}, 0))"
    rows = stored(rows.withColumn("words", F.expr(f"if(size(entities) > 0, {outside}, array())")).drop("text"), "entities")
    total = rows.select("text_key").distinct().count()
    pairs = suspected_terms(rows, total)

    # Only words that may be suspects, and texts that may hold revealing terms, leave the task that reads them.
    suspects = stored(pairs.select("term").distinct(), "suspects")
    words = docs.select(text_key().alias("text_key"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    holders = stored(words.where(listed_in("term", suspects)).distinct().join(suspects, "term", "left_semi"), "term-texts")
    spread = holders.groupBy("term").agg(F.count("*").alias("n_term"))
    revealing = pairs.join(spread, "term").where(discloses(total)).select("term").distinct()
    marked = holders.join(revealing, "term").groupBy("text_key").agg(F.collect_set("term").alias("held"))
    marked = stored(marked.withColumnRenamed("text_key", "marked_key"), "marked-texts")
    marked_keys = marked.select("marked_key")

    letter = TERM.removesuffix("{2,}")
    pattern = f"concat({_literal(f'(?<!{letter})(?:')}, array_join(held, '|'), {_literal(f')(?!{letter})')})"
    holding = docs.select("text", text_key().alias("text_key")).where(listed_in("text_key", marked_keys)).distinct()
    located = holding.join(marked, F.col("text_key") == F.col("marked_key"))
    # Stored, so that Spark may split the rows of a very common text over several tasks of the join.
    terms = stored(located.select("text_key", F.expr(spans("text", pattern, "true", "term")).alias("terms")), "term-places")
    may_hold, none = listed_in("text_key", marked_keys), F.expr(f"CAST(array() AS {SPANS})")
    found = rows.where(may_hold).join(terms, "text_key", "left").select("doc_id", "text_key", "entities", F.coalesce("terms", none).alias("terms"))
    return found.unionByName(rows.where(~may_hold).select("doc_id", "text_key", "entities", none.alias("terms")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of the spans without revealing terms."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    counts = [F.expr(f"bigint(size(filter(entities, f -> f.kind = '{kind}'))) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("entities"), 256).alias("base_sha256"), written(F.concat("entities", "terms")).alias("spans"))


def redact(text: str, found: str) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one names the place.

    In UTF-32 every character has four bytes, so a piece is cut out without counting characters from the start.
    """
    piece = "decode(substring(wide, 4 * {0} + 1, 4 * ({1} - {0})), 'UTF-32')"
    pieces = scan(
        f"array_sort(transform({found}, f -> struct(f.start AS start, f.end AS end, f.kind AS kind)))",
        "coalesce(array_max(earlier.end), 0)",
        f"""if(x.start < s.at, struct(greatest(s.at, x.end) AS at, s.found AS found), struct(
            x.end AS at, array_append(s.found, concat({piece.format('s.at', 'x.start')}, '[', x.kind, ']')) AS found))""", "array<string>")
    rest = piece.format(f"array_max({found}.end)", f"length({text})")
    return F.expr(f"transform(array(encode({text}, 'UTF-32')), wide -> concat(array_join({pieces}, ''), {rest}))[0]")


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and personal data and the terms that reveal it replaced in ``text`` by their kinds."""
    found = find_personal_data(docs).where("size(entities) + size(terms) > 0").groupBy(F.col("text_key").alias("redacted_key")).agg(
        F.any_value(F.concat("entities", "terms")).alias("redacted_spans"))
    joined = docs.join(stored(found, "redactions"), text_key(docs["text"]) == F.col("redacted_key"), "left")
    clean = F.when(F.col("redacted_key").isNull(), F.col("text")).otherwise(redact("text", "redacted_spans")).alias("text")
    return joined.select(*[clean if c == "text" else F.col(f"`{c}`") for c in docs.columns])
