"""Licence notices in documents, found through the rare words that licences use."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrichor.session import stored
from petrichor.sources.tables import read_table

#: Runs of digits, ASCII letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Label, words of a usual notice, and the phrase in it that must be there whole.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
]
#: A text without any of these words has no notice: every key phrase holds one.
HINTS = ("license", "permission", "redistribution", "cc")
#: The least share of a notice's words that must stand in place.
LEAST_SHARE = 0.6


def postings(spark: SparkSession) -> DataFrame:
    """Where each word stands in each notice, and whether it belongs to the notice's key phrase."""
    rows = []
    for notice, (label, text, phrase) in enumerate(NOTICES):
        words, key = text.split(), phrase.split()
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rows += [(notice, label, word, i, first <= i < first + len(key), len(words), len(key)) for i, word in enumerate(words)]
    return spark.createDataFrame(rows, "notice int, label string, word string, at int, key boolean, length int, key_length int")


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence labels and phrase places for every row of ``docs`` (``doc_id``, ``text``).

    Words are counted in all texts. Those with a hint of a licence are indexed by word and position. The rarest
    word of each notice's key phrase (by the number of documents that hold it) is looked up in them; the difference
    of both positions says where the notice would begin. A text with the whole phrase has that word, so no notice is missed. A label needs its whole key phrase and ``LEAST_SHARE`` of the notice's
    words in place there.

    Returns ``doc_id``, ``n_words``, ``places`` (start word and label of each basic phrase), ``labels`` (from notices) and
    ``score`` (largest share in place). Missing texts are empty; repeated rows are treated one by one.
    """
    letter = WORD.removesuffix("+")
    lowered = F.regexp_extract_all(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))
    rows = stored(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(f"(?i)(?<!{letter})(?:{'|'.join(HINTS)})(?!{letter})"), lowered).alias("words"), F.monotonically_increasing_id().alias("row"),
    ), "licences")
    index = F.broadcast(postings(docs.sparkSession))
    vocabulary = sorted({word for _, text, _ in NOTICES for word in text.split()})
    found = stored(rows.where("words IS NOT NULL").select("row", F.posexplode("words").alias("at", "word")).where(F.col("word").isin(vocabulary)), "licence-words")
    spread = found.groupBy("word").agg(F.count_distinct("row").alias("documents"))  # a row per word of the notices at most
    rare = index.where("key").join(F.broadcast(spread), "word").withColumn(
        "rank", F.row_number().over(Window.partitionBy("notice").orderBy("documents", "word", "at"))).where("rank = 1")
    starts = found.join(F.broadcast(rare), "word").select("row", "notice", (found["at"] - rare["at"]).alias("start")).distinct()
    in_place = found.join(index, "word").select("row", "notice", "label", "length", "key_length", "key", (found["at"] - index["at"]).alias("start"))
    matched = in_place.join(starts, ["row", "notice", "start"]).groupBy("row", "notice", "label", "start").agg(
        (F.count("*") / F.first("length")).alias("share"), (F.count_if("key") == F.first("key_length")).alias("whole"))
    labelled = matched.where(F.col("whole") & (F.col("share") >= LEAST_SHARE)).groupBy("row").agg(
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))

    places = """transform(filter(transform(words, (word, i) -> struct(word, i)), w -> w.word = 'license' AND w.i > 0), w -> CASE
        WHEN words[w.i - 1] = 'mit' THEN struct(w.i - 1 AS start, 'mit' AS label)
        WHEN words[w.i - 1] = 'apache' THEN struct(w.i - 1 AS start, 'apache' AS label)
        WHEN w.i > 1 AND words[w.i - 1] = 'public' AND words[greatest(w.i - 2, 0)] = 'general' THEN struct(w.i - 2 AS start, 'gpl' AS label) END)"""
    return rows.join(labelled, "row", "left").select(
        "doc_id", "n_words", F.expr(f"coalesce(filter({places}, p -> p IS NOT NULL), array())").alias("places"),
        F.expr("coalesce(labels, array())").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and range of the basic phrases' places."""
    found = find_notices(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "labels")).alias("labels"), "score")
