"""From raw documents to packed training batches, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrichor.llm import exact_dedup, mixing, packing, quality, simhash
from petrichor.session import stored
from petrichor.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact copies."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates but for the first document of each group."""
    return simhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the documents' sequences to batches."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
