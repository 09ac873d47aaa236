"""Shared pieces of the text operators: the word pattern and documents as rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space, the same set that bytes.split() uses.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; null and blank texts have none."""
    gaps = F.regexp_replace(text, WORD, "w")
    return F.coalesce(F.length(F.translate(gaps, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def text_key(docs: DataFrame) -> Column:
    """What a finding about a text depends on: repeated rows share it, other texts of the same doc_id don't."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def whole_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """Each row as one column ``row``, so that nothing joined to it can clash with its columns."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *more)


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that work on whole batches stays small."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(batch.nbytes, size))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
