"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint is cut into segments that form a ring.  If two fingerprints differ
in at most ``d`` of 64 bits, then going round the ring from some segment the
differences summed over the first 1, 2, 3, ... segments never exceed their
share of ``d`` in proportion.  So from that start several of the next segments
must be equal: those are the keys that bring candidates together.  Within a key
the chain of budgets is followed segment by segment, and only pairs that keep
to it reach the check of the whole distance.

Equal fingerprints are merged first, so copies never meet as pairs, and what
leaves a key's rows is a spanning forest of the links, not the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.components import components
from ledgerscore.llm.text import read_table, whole_rows
from ledgerscore.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = 7
# Equal segments that make a key: 3 of 7 leave keys of 27 to 28 bits.
EQUAL_SEGMENTS = 3
HASHES_AT_ONCE = 1 << 16
# Fingerprints of one key that a task compares with each other; more are split up.
BLOCK_ROWS = 8_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *ends], ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, bits)`` of every row of ``docs(doc_id, text)``; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in batch.column(2)), np.uint64,
                               len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(work, "doc_id long, text_hash long, bits long")


def ring(segments: int, max_distance: int) -> tuple[list[int], list[int]]:
    """Bit masks of the segments, and the differences allowed in the first 1, 2, ... of them."""
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return masks, [max_distance * n // segments for n in range(1, segments + 1)]


def equal_offsets(budgets: list[int], equal: int) -> list[tuple[int, ...]]:
    """Where, from the start of a chain, ``equal`` segments without a difference may lie.

    Every chain within the budgets has its first such segments at one of these offsets.
    """
    reach = next(n for n in range(1, len(budgets) + 1) if n - budgets[n - 1] >= equal)
    return [at for at in combinations(range(reach), equal)
            if all(sum(i < n for i in at) >= min(n - budgets[n - 1], equal) for n in range(1, reach + 1))]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index each of n rows is linked to, directly or not."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        if (label[a] == least).all() and (label[b] == least).all():
            return label
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label = label[label]


def _links(key: np.ndarray, bits: np.ndarray, segments: int, max_distance: int) -> np.ndarray:
    """For rows sorted by key: the row that each is linked to within its key (itself if none)."""
    masks, budgets = ring(segments, max_distance)
    # chain[s][n]: the bits of the n + 1 segments from s on.
    chain = np.array([list(accumulate((masks[(s + n) % segments] for n in range(segments)), int.__or__))
                      for s in range(segments)], np.uint64)
    label, found_a, found_b, waiting = np.arange(len(key)), [], [], 0
    near, step = np.arange(len(key)), 0
    while True:
        step += 1
        near = near[near + step < len(key)]
        near = near[key[near] == key[near + step]]
        if not len(near):
            break
        row, diff = near, bits[near] ^ bits[near + step]
        start = (key[near] & 7).astype(np.intp)
        for n in range(1, segments):
            keep = np.bitwise_count(diff & chain[start, n]) <= budgets[n]
            row, diff, start = row[keep], diff[keep], start[keep]
        found_a.append(row)
        found_b.append(row + step)
        waiting += len(row)
        if waiting > 1 << 20:
            label = _forest(np.concatenate([*found_a, np.arange(len(key))]), np.concatenate([*found_b, label]),
                            len(key))
            found_a, found_b, waiting = [], [], 0
    return _forest(np.concatenate([*found_a, np.arange(len(key))]), np.concatenate([*found_b, label]), len(key))


def split_large_keys(keyed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``keyed(key, node, bits)`` with new keys for the rows of keys that have more than ``block_rows``.

    Such rows are dealt to blocks, and each pair of blocks gets a key of its own,
    so any two rows still meet and no key has more than about two blocks.  The
    three lowest bits of a key stay.
    """
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    sized = keyed.join(large.select("key", blocks.alias("blocks")), "key", "left")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)
    pairs = F.transform(others, lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))
                        .bitwiseAND(F.lit(-8)).bitwiseOR(F.col("key").bitwiseAND(F.lit(7))))
    return sized.select(F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("key"),
                        "node", "bits")


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(node, bits)`` within ``max_distance`` bits.

    ``bits`` must be distinct.  Two nodes are connected through the result if
    and only if a chain of pairs within the distance joins them.
    """
    if not max_distance < segments <= 8:
        raise ValueError("there must be more segments than differing bits, and at most 8")
    masks, budgets = ring(segments, max_distance)
    equal = min(EQUAL_SEGMENTS, segments - max_distance)
    keys = []
    for start in range(segments):
        for at in equal_offsets(budgets, equal):
            mask = sum(masks[(start + i) % segments] for i in at)
            signed = mask - (1 << 64) if mask >> 63 else mask
            hashed = F.xxhash64(F.lit(signed), F.col("bits").bitwiseAND(F.lit(signed)))
            # The lowest three bits carry the start of the chain.
            keys.append(hashed.bitwiseAND(F.lit(-8)).bitwiseOR(F.lit(start)))
    keyed = nodes.select(F.explode(F.array(*keys)).alias("key"), "node", "bits")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            yield link(rows[:, :last])
            held = rows[:, last:]
        yield link(held)

    def link(rows: np.ndarray) -> pa.RecordBatch:
        key, node, bits = rows
        to = _links(key, bits.view(np.uint64), segments, max_distance) if len(key) else np.zeros(0, np.intp)
        moved = to != np.arange(len(key))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[to[moved]])], ["a", "b"])

    together = split_large_keys(keyed, block_rows).repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits, the document's own included.  Texts without
    words have fingerprint 0 and are linked like any other.  A row without a
    doc_id takes part in no link; it gets the group of its fingerprint, or null.
    """
    marked = reliable_checkpoint(fingerprints(docs, shingle_words).select("doc_id", "bits"))
    nodes = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = components(near_links(nodes.select("node", "bits"), max_distance))
    by_bits = (nodes.join(groups, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return marked.join(by_bits, "bits", "left").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the text with the smallest doc_id.

    Only texts make copies: different texts that share a doc_id, or have none,
    are told apart.  A text without a doc_id stays if no other of its group has
    one.  Of repeated rows one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = reliable_checkpoint(fingerprints(docs, shingle_words).groupBy("bits").agg(F.min(place).alias("first")))
    groups = components(near_links(nodes.select(F.col("bits").alias("node"), "bits"), max_distance))
    first = (nodes.join(groups, F.col("bits") == F.col("node"), "left")
             .groupBy(F.coalesce("component", "bits")).agg(F.min("first").alias("first"))
             .select(F.struct("first.doc_id", "first.text_hash").alias("first")))
    key = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"))
    kept = whole_rows(docs, key.alias("key")).join(first, F.col("key") == F.col("first"), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
