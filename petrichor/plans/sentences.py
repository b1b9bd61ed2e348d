"""Jobs over the labelled sentence table: counts, previews, leaks, splits and batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.operators import clean, sampling
from petrichor.sources.store import write_version
from petrichor.sources.tables import read_table
from petrichor.session import work_path

KEY = "sentence_id"


def sentences(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per sentence_id (repeated submissions are exact copies), with the given columns."""
    return clean.once_per_key(read_table(spark, data_dir, "labelled_sentences"), KEY, columns)


def normalized_text(c: Column) -> Column:
    """Trimmed text with each inner run of white space replaced by one space; '' becomes null."""
    t = F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " "))
    return F.when(t != "", t)


_DEDUP = "WITH d AS (SELECT * FROM labelled_sentences QUALIFY row_number() OVER (PARTITION BY sentence_id) = 1)"
_NORM_SQL = "nullif(trim(regexp_replace(sentence, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g')), '')"


def row_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per split."""
    return sentences(spark, data_dir, [KEY, "split"]).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


ROWS_PER_SPLIT_SQL = _DEDUP + " SELECT split, count(*) AS rows FROM d GROUP BY split"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per split and stored label, null and invalid labels included."""
    return sentences(spark, data_dir, [KEY, "split", "label"]).groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


CLASS_BALANCE_SQL = _DEDUP + " SELECT split, label, count(*) AS rows FROM d GROUP BY split, label"


def preview_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two smallest sentence_ids of each split, as stored."""
    df = read_table(spark, data_dir, "labelled_sentences")
    return clean.first_rows(df, KEY, 2, by=["split"]).select("split", KEY, "sentence", "label")


PREVIEW_SPLITS_SQL = _DEDUP + """
SELECT split, sentence_id, sentence, label FROM d
QUALIFY row_number() OVER (PARTITION BY split ORDER BY sentence_id) <= 2
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sentences submitted with both labels."""
    df = sentences(spark, data_dir, [KEY, "sentence", "label"]).where(F.col("label").isin(0, 1))
    df = df.withColumn("norm_sentence", normalized_text(F.col("sentence"))).where(F.col("norm_sentence").isNotNull())
    agg = df.groupBy("norm_sentence").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return agg.where((F.col("positives") > 0) & (F.col("negatives") > 0))


LABEL_CONFLICTS_SQL = _DEDUP + f"""
SELECT {_NORM_SQL} AS norm_sentence, count(*) AS ids, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM d WHERE label IN (0, 1) AND {_NORM_SQL} IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sentences present in both the train and the val split."""
    df = sentences(spark, data_dir, [KEY, "split", "sentence"]).withColumn("norm_sentence", normalized_text(F.col("sentence")))
    df = df.where(F.col("norm_sentence").isNotNull())
    agg = df.groupBy("norm_sentence").agg(
        F.count_if(F.col("split") == "train").alias("train_ids"),
        F.count_if(F.col("split") == "val").alias("val_ids"),
    )
    return agg.where((F.col("train_ids") > 0) & (F.col("val_ids") > 0))


SPLIT_OVERLAP_SQL = _DEDUP + f"""
SELECT {_NORM_SQL} AS norm_sentence, count(*) FILTER (WHERE split = 'train') AS train_ids,
       count(*) FILTER (WHERE split = 'val') AS val_ids
FROM d WHERE {_NORM_SQL} IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'val') > 0
"""


def materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentences partitioned by split, as the table's newest version, and read them back."""
    df = sentences(spark, data_dir, [KEY, "split", "sentence", "label"])
    path = work_path(spark, "tables", "labelled_sentences_by_split")
    return write_version(df, path, ["split"]).select(KEY, "split", "sentence", "label")


SENTENCES_ONCE_SQL = _DEDUP + " SELECT sentence_id, split, sentence, label FROM d"


def shuffle_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded positions of the training sentences for epochs 0 and 1."""
    train = sentences(spark, data_dir, [KEY, "split"]).where(F.col("split") == "train").select(KEY)
    epochs = [sampling.shuffle_epoch(train, KEY, e, seed=0).select(F.lit(e).alias("epoch"), KEY, "position")
              for e in (0, 1)]
    return epochs[0].unionByName(epochs[1])


EPOCH_ORDER_SQL = _DEDUP + """, t AS (SELECT sentence_id FROM d WHERE split = 'train'),
 e AS (SELECT CAST(i AS INTEGER) AS epoch FROM range(0, 2) r(i))
SELECT epoch, sentence_id,
       row_number() OVER (PARTITION BY epoch ORDER BY ('0x' || substr(md5('0:' || epoch || ':' || CAST(sentence_id AS VARCHAR)), 1, 8))::BIGINT,
                                                     sentence_id) AS position
FROM t, e
"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 32 validation sentences in sentence_id order."""
    val = sentences(spark, data_dir, [KEY, "split"]).where(F.col("split") == "val").select(KEY)
    return sampling.assign_batches(val, KEY, 32)


VALIDATION_BATCHES_SQL = _DEDUP + """
SELECT sentence_id, (row_number() OVER (ORDER BY sentence_id) - 1) // 32 AS batch FROM d WHERE split = 'val'
"""
