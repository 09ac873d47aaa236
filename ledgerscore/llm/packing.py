"""Pack tokenised documents into fixed-length training sequences with little padding.

Every document is tokenised once and cut into pieces of ``capacity`` ids and a
shorter tail.  Which pieces share a sequence depends on their lengths alone, so
the plan is made from the counts per length (at most ``capacity`` numbers,
whatever the corpus size) by *minimum bin slack*: take the longest remaining
length, find by a bitset subset-sum programme the multiset of remaining lengths
that fills the rest of the window best, and repeat that multiset as often as the
counts allow.  A piece then finds its place from its length and its rank among
the pieces of that length, so token ids move between tasks only if they are
part of the result.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.llm.bpe import RANKS_FILE, BatchTokenizer
from ledgerscore.llm.text import read_table, small_batches
from ledgerscore.session import scratch_folder

END_ID = 0
CAPACITY = 1024


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut each into pieces of at most ``capacity`` ids.

    Every document ends with id 0; a null text is an empty one, so it has that
    id alone.  ``ids`` holds little-endian 32-bit ids.  ``part`` and ``seat``
    number the pieces of one length within the task that made them.
    """
    schema = "doc_id long, start long, length int, doc_tokens long, ids binary, part int, seat long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = BatchTokenizer(ranks_path).encode, TaskContext.get().partitionId()
        held = np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches):
            ids, ends = encode(batch.column(1))
            ids, ends = np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            seat, order = np.empty(len(doc), np.int64), np.argsort(length, kind="stable")
            found, at, n = np.unique(length[order], return_index=True, return_counts=True)
            seat[order] = np.arange(len(doc)) - np.repeat(at - held[found], n)
            held[found] += n
            stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(length) * 4])), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length.astype(np.int32)),
                 pa.array(sizes[doc]), stored.cast(pa.binary()), pa.array(np.full(len(doc), part, np.int32)),
                 pa.array(seat)], ["doc_id", "start", "length", "doc_tokens", "ids", "part", "seat"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fill_window(counts: dict[int, int], space: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``space`` from below.

    Bit s of ``reach`` says that sum s can be made.  Counts are taken in powers
    of two, so each length costs a few shifts; the sets before each step are
    kept and walked back to read off how often each length is used.
    """
    steps, reach, within = [], 1, (1 << (space + 1)) - 1
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, take = min(counts[length], space // length), 1
        while left:
            take = min(take, left)
            grown = (reach | reach << length * take) & within
            if grown != reach:
                steps.append((length, take, reach))
                reach = grown
            left, take = left - take, take * 2
        if reach >> space & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Seats for all pieces: (length, first rank, first sequence, pieces per sequence, offset).

    The pieces of a length from ``first rank`` on sit in consecutive sequences,
    ``pieces per sequence`` in each, from ``offset`` on.
    """
    left, taken, seats, sequence = {n: c for n, c in counts.items() if c}, Counter(), [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        used = Counter(fill_window({n: c for n, c in rest.items() if c}, capacity - longest))
        used[longest] += 1
        times, offset = min(left[n] // k for n, k in used.items()), 0
        for length, k in sorted(used.items(), reverse=True):
            seats.append((length, taken[length], sequence, k, offset))
            taken[length] += k * times
            offset += k * length
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequence += times
    return sorted(seats)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each stored piece its ``sequence_id`` and ``offset``.

    ``pieces`` must be a stored table (it is read twice).  Ranks are the seat
    numbers of a task's pieces plus the number that earlier tasks hold, so a
    length that a third of all pieces share needs no task of its own.
    """
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 5)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = plan[np.searchsorted(keys, length.astype(np.int64) << 48 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(row[:, 2] + nth // row[:, 3]),
                 pa.array(row[:, 4] + nth % row[:, 3] * length)], [*kept, "sequence_id", "offset"])

    ranked = (pieces.join(ahead, ["length", "part"])
              .withColumn("rank", F.col("ahead") + F.col("seat")).drop("ahead", "seat", "part"))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in ranked.dtypes if name != "rank")
    return ranked.mapInArrow(seat, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Pack ``docs(doc_id, text)``; one row per piece with its ids and its place.

    Returns doc_id, start, length, doc_tokens, ids_crc32, sequence_id, offset and,
    unless ``with_ids`` is off, ids (little-endian 32-bit).  Sequences are filled from offset 0 without
    gaps.  Repeated rows are packed as often as they occur; an empty table gives
    an empty result.  The pieces are stored under the shared checkpoint folder.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    folder = scratch_folder(docs.sparkSession, "pieces")
    cut_documents(docs, ranks_path, capacity).write.option("compression", "zstd").parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(checked if with_ids else checked.drop("ids"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)
    return packed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "doc_tokens", "sequence_id", "offset")
