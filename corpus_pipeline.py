"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, documents, data folder).  Its result is
written as Parquet and read again by the next one, so a stage that fails can be
run anew from what the last one left.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.llm.packing import pack_documents
from ledgerscore.llm.quality_rules import keep_good
from ledgerscore.llm.secret_scan import mask_secrets
from ledgerscore.llm.simhash import keep_one_per_group
from ledgerscore.llm.source_mix import repeat_documents
from ledgerscore.llm.text import read_table
from ledgerscore.session import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs)


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix to target weights takes them."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mix", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    current, folder = read_table(spark, data_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, current, data_dir).write.parquet(f"{folder}/{number}")
        current = spark.read.parquet(f"{folder}/{number}")
    return current
