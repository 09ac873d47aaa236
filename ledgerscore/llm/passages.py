"""Remove passages that occur in more than one place.

Texts are cut into pieces at the ends of sentences and, within them, after words
picked by their hashes, so that the same passage is cut alike wherever it
stands.  Runs of pieces are hashed.  Of each run that occurs more than once, the
first place (by doc_id, then position) keeps its text; later places lose it.
Every shared passage of 50 words holds a run, even if it starts or ends within a
sentence, and documents that merely share a short sentence stay whole.

Each task first settles the runs of its own documents, so a passage that stands
in a third of all documents leaves at most one row per task to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table

# The fewest words of a run of pieces.
RUN_WORDS = 25
# Runs of three whole sentences may be shorter, but not "Yes. No. Why?", which repeats by chance.
RUN_SENTENCES = 3
MIN_RUN_WORDS = 12
# Of so many neighbouring words of a sentence, a piece ends after the one with the smallest hash.
CUT_WINDOW = 7
SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")
WORD = re.compile(r"\S+")
# A run's place is its first word's index and, in the lowest bits, its number of words.
LENGTH_BITS = 6
MIX = np.uint64(0x9E3779B97F4A7C15)


def sentences(text: str) -> list[list[str]]:
    """The words of each sentence that has any."""
    return [words for part in SENTENCE_END.split(text) if (words := part.split())]


def runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all runs of a text.  Case and white space don't count.

    A text too short for a run is one as a whole, which only equals other whole texts.
    """
    said = sentences(text.lower())
    sizes = np.array([len(words) for words in said], np.int64)
    n = int(sizes.sum())
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(said)), np.uint64, n)
    last = np.cumsum(sizes)
    first, ends = last - sizes, last
    if n >= CUT_WINDOW:
        picked = np.lib.stride_tricks.sliding_window_view(word, CUT_WINDOW).argmin(axis=1) + np.arange(n - CUT_WINDOW + 1)
        sentence = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.union1d(last, picked[sentence[CUT_WINDOW - 1:] == sentence[:n - CUT_WINDOW + 1]] + 1)
    starts = np.concatenate([[0], ends[:-1]])
    # From every piece on, and back from the end of every sentence.
    onward, back = starts[starts + RUN_WORDS <= n], last[last >= RUN_WORDS]
    begin = [onward, starts[np.searchsorted(starts, back - RUN_WORDS, side="right") - 1]]
    end = [ends[np.searchsorted(ends, onward + RUN_WORDS)], back]
    some, to = first[:1 - RUN_SENTENCES], last[RUN_SENTENCES - 1:]
    short = (to - some >= MIN_RUN_WORDS) & (to - some < RUN_WORDS)
    begin, end = np.concatenate([*begin, some[short]]), np.concatenate([*end, to[short]])
    place = np.unique(begin << LENGTH_BITS | end - begin)
    begin, size = place >> LENGTH_BITS, place & (1 << LENGTH_BITS) - 1
    # Sums of words times powers; a run's own sum is brought to the same power wherever it begins.
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, MIX)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(word * power[:-1], dtype=np.uint64)])
    run = (sums[begin + size] - sums[begin]) * power[n - begin]
    run = run * np.uint64(pow(int(MIX), -n, 1 << 64)) + size.astype(np.uint64)
    if n < RUN_WORDS:
        run, place = np.append(run, sums[n:] ^ MIX), np.append(place, n)
    return run, place


def _first_of_run(run: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by run and place, and which rows in that order come first in their run."""
    order = np.lexsort((at, doc, run))
    ordered = run[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, at)`` of every run that has an earlier place.

    Rows that share doc_id and text are one place.
    """
    schema = "run long, doc_id long, at long, repeated boolean"
    names = ["run", "doc_id", "at", "repeated"]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            for doc_id, text, text_hash in zip(*(c for c in batch.columns)):
                run, at = runs(text.as_py() or "")
                found.append((run, np.full(len(run), doc_id.as_py() or 0), at | (text_hash.as_py() & 0x7FFFFFFF) << 32))
        run, doc, at = map(np.concatenate, zip(*found))
        order, first = _first_of_run(run, doc, at)
        same_place = np.concatenate([[False], (doc[order][1:] == doc[order][:-1]) & (at[order][1:] == at[order][:-1])])[:len(order)]
        order, first = order[~same_place | first], first[~same_place | first]
        yield pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (run.view(np.int64), doc, at)] + [pa.array(~first)], names)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first place of the run that the last batch ended in.
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            *places, repeated = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            keep, open_rows = repeated.copy(), np.flatnonzero(~repeated)
            if len(open_rows):
                run, doc, at = (np.concatenate([h, p[open_rows]]) for h, p in zip(held, places))
                begins = np.concatenate([[True], run[1:] != run[:-1]])
                first = np.maximum.accumulate(np.where(begins, np.arange(len(run)), 0))
                later = (doc != doc[first]) | (at != at[first])
                keep[open_rows] = later[-len(open_rows):]
                held = [x[first[-1:]] for x in (run, doc, at)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2)], ["doc_id", "at"]).filter(pa.array(keep))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(docs["text"]).alias("hash"))
    # Settled rows go anywhere; the others meet by run.
    lane = F.when(F.col("repeated"), F.xxhash64("doc_id", "at")).otherwise(F.col("run"))
    met = texts.mapInArrow(local, schema).repartition(lane).sortWithinPartitions(F.col("repeated").desc(), "run", "doc_id", "at")
    return met.mapInArrow(across, "doc_id long, at long").select(
        "doc_id", F.shiftright("at", 32).alias("text_hash"), F.col("at").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("at"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the passages that stand earlier elsewhere.

    Returns doc_id, text, n_sentences, n_removed (sentences of which no word is
    left) and ``removed``, the removed spans as ``[start, end)`` in characters of the given text.  A null text stays
    null.  Rows that share doc_id and text are treated as one and stay alike.
    """
    again = (repeated_runs(docs).groupBy("doc_id", "text_hash")
             .agg(F.collect_set("at").alias("runs"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "runs"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    low = F.xxhash64("text").bitwiseAND(F.lit(0x7FFFFFFF))
    marked = texts.join(again, (F.coalesce("doc_id", F.lit(0)) == F.col("_id")) & (low == F.col("_hash")), "left")
    names = ["doc_id", "text", "n_sentences", "n_removed", "removed"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                sizes = [len(words) for words in sentences(text or "")]
                if not places:
                    rows.append((text, len(sizes), 0, []))
                    continue
                gone = _covered(sum(sizes), np.array(places, np.int64))
                spans = _spans(text, gone)
                kept = "".join(text[a["end"]:b["start"]] for a, b in zip([{"end": 0}, *spans], [*spans, {"start": len(text)}]))
                left = np.add.reduceat(~gone, np.cumsum([0, *sizes[:-1]]), dtype=np.int64)
                rows.append((kept, len(sizes), int((left == 0).sum()), spans))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.int64(), pa.int64(), pa.list_(span))))], names)

    return marked.select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, text string, n_sentences long, n_removed long, removed array<struct<start:long,end:long>>")


def _covered(n_words: int, places: np.ndarray) -> np.ndarray:
    """Which words lie in a run at one of ``places``."""
    begin = places >> LENGTH_BITS
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + (places & (1 << LENGTH_BITS) - 1), -1)
    return np.cumsum(change)[:-1] > 0


def _spans(text: str, gone: np.ndarray) -> list[dict[str, int]]:
    """Stretches of words that are ``gone``, with the white space after them, in characters."""
    begins = [0, *(m.start() for m in WORD.finditer(text))][2:]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    at = [0, *begins, len(text)]
    return [{"start": at[a], "end": at[b]} for a, b in zip(edges[::2], edges[1::2])]


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
