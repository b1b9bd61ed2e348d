"""Sentence encoding jobs: word and subword tokens, special tokens, ids and masks.

Word mode (a regex over lower-cased text) is the portable encoding and runs
entirely in Spark SQL. Subword mode applies the WordPiece vocabulary and is
what the text model consumes: 30 positions for training rows, 50 for
validation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.functions import text as T
from petrichor.operators import text as ops
from petrichor.plans.sentences import sentences
from petrichor.session import work_path
from petrichor.sources.store import write_version
from petrichor.sources.tables import read_table

KEY = "sentence_id"
TRAIN_MAXLEN = 30
VAL_MAXLEN = 50

_DEDUP = ("WITH d AS (SELECT * FROM labelled_sentences WHERE sentence IS NOT NULL "
          "QUALIFY row_number() OVER (PARTITION BY sentence_id) = 1)")
_WORDS_SQL = "regexp_extract_all(lower(sentence), '[\\p{L}\\p{N}]+|[^\\p{L}\\p{N}\\s\\x0B\\x{85}\\p{Z}]')"
_WRAPPED_SQL = f"list_concat(['[CLS]'], {_WORDS_SQL}, ['[SEP]'])"


def with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence_id with a non-null sentence."""
    return sentences(spark, data_dir, [KEY, "split", "label", "sentence"]).where(F.col("sentence").isNotNull())


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text(spark, data_dir).select(KEY, "split", "label", T.word_tokens(F.col("sentence")).alias("tokens"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word and symbol tokens of each sentence."""
    return words(spark, data_dir).select(KEY, "tokens")


WORD_TOKENS_SQL = _DEDUP + f" SELECT sentence_id, {_WORDS_SQL} AS tokens FROM d"


def add_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens between [CLS] and [SEP]."""
    return words(spark, data_dir).select(KEY, T.wrap(F.col("tokens"), T.CLS, T.SEP).alias("tokens"))


WRAPPED_TOKENS_SQL = _DEDUP + f" SELECT sentence_id, {_WRAPPED_SQL} AS tokens FROM d"


def pad_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrapped word tokens right-padded with [PAD] to 30; longer lists unchanged."""
    wrapped = T.wrap(F.col("tokens"), T.CLS, T.SEP)
    return words(spark, data_dir).select(KEY, T.pad_to(wrapped, TRAIN_MAXLEN, T.PAD).alias("tokens"))


PADDED_TOKENS_SQL = _DEDUP + f"""
SELECT sentence_id, list_concat({_WRAPPED_SQL}, list_transform(range(greatest(0, 30 - len({_WRAPPED_SQL}))), lambda i: '[PAD]')) AS tokens FROM d
"""


def truncate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrapped word tokens of 30 or more cut to 29 and [SEP]; shorter lists unchanged."""
    wrapped = T.wrap(F.col("tokens"), T.CLS, T.SEP)
    return words(spark, data_dir).select(KEY, T.truncate_to(wrapped, TRAIN_MAXLEN, T.SEP).alias("tokens"))


TRUNCATED_TOKENS_SQL = _DEDUP + f"""
SELECT sentence_id, CASE WHEN len({_WRAPPED_SQL}) >= 30 THEN list_concat({_WRAPPED_SQL}[1:29], ['[SEP]'])
                         ELSE {_WRAPPED_SQL} END AS tokens FROM d
"""


def vocab_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wordpiece_vocab")


def tokens_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ids of each sentence's word tokens, [UNK] for unknown ones."""
    toks = words(spark, data_dir).select(KEY, "tokens")
    return ops.tokens_to_ids(toks, KEY, "tokens", vocab_table(spark, data_dir))


_IDS_SQL = """, t AS (SELECT sentence_id, label, split, unnest(CASE WHEN len(w) = 0 THEN [NULL] ELSE w END) AS tok,
                     unnest(CASE WHEN len(w) = 0 THEN [NULL] ELSE range(len(w)) END) AS pos
              FROM (SELECT *, """ + _WORDS_SQL + """ AS w FROM d)),
 j AS (SELECT t.*, coalesce(v.token_id, (SELECT token_id FROM wordpiece_vocab WHERE token = '[UNK]')) AS tid
       FROM t LEFT JOIN wordpiece_vocab v ON v.token = t.tok),
 i AS (SELECT sentence_id, any_value(label) AS label, any_value(split) AS split,
              coalesce(list(tid ORDER BY pos) FILTER (WHERE pos IS NOT NULL), []) AS ids FROM j GROUP BY sentence_id)"""

WORD_IDS_SQL = _DEDUP + _IDS_SQL + " SELECT sentence_id, CAST(ids AS INTEGER[]) AS ids FROM i"


def attention_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-long mask of real (1) and padding (0) positions, from token counts."""
    w = words(spark, data_dir)
    return w.select(KEY, T.length_mask(F.size("tokens"), TRAIN_MAXLEN).alias("attention_mask"))


MASKS_SQL = _DEDUP + f"""
SELECT sentence_id, list_transform(range(1, 31), lambda p: CASE WHEN p <= least(len({_WORDS_SQL}) + 2, 30) THEN 1 ELSE 0 END) AS attention_mask FROM d
"""


def _special_ids(spark: SparkSession, data_dir: str) -> dict:
    vocab = vocab_table(spark, data_dir)
    rows = vocab.where(F.col("token").isin(T.CLS, T.SEP, T.PAD, T.UNK)).collect()
    return {r["token"]: int(r["token_id"]) for r in rows}


def encode_words_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-long id and mask arrays from word tokens, for rows labelled 0 or 1."""
    sp = _special_ids(spark, data_dir)
    toks = words(spark, data_dir).where(F.col("label").isin(0, 1)).select(KEY, "label", "tokens")
    ids = ops.tokens_to_ids(toks, KEY, "tokens", vocab_table(spark, data_dir))
    return ids.select(
        KEY, "label",
        T.fixed_length(F.col("ids"), TRAIN_MAXLEN, sp[T.CLS], sp[T.SEP], sp[T.PAD]).alias("input_ids"),
        T.length_mask(F.size("ids"), TRAIN_MAXLEN).alias("attention_mask"))


_FIXED_SQL = """, s AS (SELECT (SELECT token_id FROM wordpiece_vocab WHERE token = '[CLS]') AS cls,
                    (SELECT token_id FROM wordpiece_vocab WHERE token = '[SEP]') AS sep,
                    (SELECT token_id FROM wordpiece_vocab WHERE token = '[PAD]') AS pad),
 f AS (SELECT sentence_id, label, list_concat([cls], ids[1:28], [sep]) AS wrapped, len(ids) AS n, pad FROM i, s)"""

WORD_ENCODING_SQL = _DEDUP.replace("WHERE sentence IS NOT NULL", "WHERE sentence IS NOT NULL AND label IN (0, 1)") + _IDS_SQL + _FIXED_SQL + """
SELECT sentence_id, label,
       CAST(list_concat(wrapped, list_transform(range(30 - len(wrapped)), lambda x: pad)) AS INTEGER[]) AS input_ids,
       list_transform(range(1, 31), lambda p: CASE WHEN p <= least(n + 2, 30) THEN 1 ELSE 0 END) AS attention_mask
FROM f
"""


# --- subword encoding ---------------------------------------------------------

def _subword(df: DataFrame, spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    vocab = ops.vocabulary(vocab_table(spark, data_dir))
    return df.withColumn("_wp", ops.wordpiece_column(F.col("sentence"), vocab)), vocab


def tokenize_wordpiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """WordPiece tokens of each sentence, unknown words as [UNK], no special tokens."""
    df, _ = _subword(with_text(spark, data_dir), spark, data_dir)
    return df.select(KEY, F.col("_wp.tokens").alias("tokens"))


def encodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences that are encoded for training: non-null text and a 0/1 label."""
    return with_text(spark, data_dir).where(F.col("label").isin(0, 1))


def maxlen_for(split) -> F.Column:
    return F.when(split == "train", F.lit(TRAIN_MAXLEN)).otherwise(F.lit(VAL_MAXLEN))


def fixed_inputs(ids: F.Column, maxlen, vocab: dict) -> tuple[F.Column, F.Column]:
    """``input_ids`` and ``attention_mask`` of ``maxlen`` positions from a text's subword ids."""
    return (T.fixed_length(ids, maxlen, vocab[T.CLS], vocab[T.SEP], vocab[T.PAD]).cast("array<int>").alias("input_ids"),
            T.length_mask(F.size(ids), maxlen).alias("attention_mask"))


def encode_sentences(df: DataFrame, vocab: dict) -> DataFrame:
    """Fixed-length subword ids and masks for a table of (sentence_id, split, label, sentence)."""
    wp = df.withColumn("_wp", ops.wordpiece_column(F.col("sentence"), vocab))
    return wp.select(KEY, "split", "label", *fixed_inputs(F.col("_wp.ids"), maxlen_for(F.col("split")), vocab))


def sentence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled sentences (30 positions for train, 50 for val) and store them by split."""
    vocab = ops.vocabulary(vocab_table(spark, data_dir))
    encoded = encode_sentences(encodable(spark, data_dir), vocab)
    path = work_path(spark, "tables", "encoded_sentences")
    return write_version(encoded, path, ["split"]).select(KEY, "split", "label", "input_ids", "attention_mask")


def _piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df, _ = _subword(encodable(spark, data_dir), spark, data_dir)
    return df.select(KEY, "split", F.col("_wp.tokens").alias("tokens"))


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: sentences padded, fitting exactly and truncated at the encoding length."""
    df = _piece_counts(spark, data_dir)
    n = F.size("tokens") + 2
    m = maxlen_for(F.col("split"))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(n < m).alias("padded"),
        F.count_if(n == m).alias("exact"),
        F.count_if(n > m).alias("truncated"),
        F.avg(F.size("tokens")).alias("mean_tokens"),
    )


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: sentences, subword tokens, [UNK] tokens and their share."""
    df = _piece_counts(spark, data_dir)
    unknown = F.size(F.filter("tokens", lambda t: t == T.UNK))
    agg = df.groupBy("split").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.sum(F.size("tokens")).alias("tokens"),
        F.sum(unknown).alias("unknown"),
    )
    return agg.select("split", "sentences", "tokens", "unknown",
                      F.try_divide(F.col("unknown"), F.col("tokens")).cast("double").alias("rate"))
