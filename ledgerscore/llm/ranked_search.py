"""Ranked lexical search of all documents for a set of items, by branch and bound over a document tree.

Documents are cut down to the terms that the items ask for, with the most
frequent terms first, so that documents that begin alike share a path of one
tree.  Each branch knows the largest count of every term and the smallest length
penalty below it.  No document below can score more than these two would give;
a depth-first walk leaves a branch out for every item whose best documents so
far score higher, and scores what remains exactly.

Items are taken in blocks, and each block is held against all documents.  A task
builds trees over a bounded number of its documents at a time and keeps only
the best of each item, so nothing but these ever meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop
from itertools import count, groupby, islice
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table, small_batches
from ledgerscore.session import scratch_folder

KEPT = 50
ITEMS_AT_ONCE = 250
DOCS_AT_ONCE = 10_000
# The length penalty of a document of mean length is 100; half of it does not depend on the length.
FLAT, BY_LENGTH = 50, 50
# Letters A to Z in lower case; ASCII signs that are neither letters nor digits separate terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(FOLD).split()


def share(times: np.ndarray, penalty: int) -> np.ndarray:
    """What terms add to a score per unit of weight; more for higher counts, less for a higher penalty."""
    return 1_000_000_000 * times // (1000 * times + 20 * penalty)


def restricted_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, size, terms, counts)``: number of all terms, and counts of those in the vocabulary."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py() or b"")
                codes = np.fromiter((c for c in map(vocabulary.get, found) if c is not None), np.int32)
                code, times = np.unique(codes, return_counts=True)
                sizes.append(len(found))
                terms.append(code)
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "size", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(work, "doc_id long, size long, terms array<int>, counts array<int>"))


class Branch:
    """Documents that share their first terms: bounds over all of them, and the branches below.

    A leaf has no branches but the documents of one vector, so its bounds are exact.
    """

    __slots__ = ("terms", "most", "penalty", "below", "doc_ids")

    def __init__(self, terms: np.ndarray, most: np.ndarray, penalty: int, below: list[Branch], doc_ids: list[int]):
        self.terms, self.most, self.penalty, self.below, self.doc_ids = terms, most, penalty, below, doc_ids


def _over(below: list[Branch]) -> Branch:
    """The branch over others: the largest count of each term and the smallest penalty."""
    terms, most = np.concatenate([b.terms for b in below]), np.concatenate([b.most for b in below])
    order = np.argsort(terms, kind="stable")
    terms, first = np.unique(terms[order], return_index=True)
    most = np.maximum.reduceat(most[order], first) if len(terms) else most
    return Branch(terms, most, min(b.penalty for b in below), below, [])


def _common(a: bytes, b: bytes) -> int:
    """How many terms two paths share from the start."""
    size = min(len(a), len(b)) // 4
    apart = np.flatnonzero(np.frombuffer(a, ">u4", size) != np.frombuffer(b, ">u4", size))
    return int(apart[0]) if len(apart) else size


def document_tree(vectors: list[tuple[bytes, bytes, int, int]]) -> Branch:
    """The tree of documents ``(terms, counts, penalty, doc_id)``.

    Terms are numbered from the most frequent one on and written in that order
    as big-endian numbers, so sorting puts documents with a common path next to
    each other.  Only where paths part is there a branch.
    """
    vectors.sort()
    distinct = [(vector, [v[3] for v in same]) for vector, same in groupby(vectors, key=lambda v: v[:3])]
    shared = [_common(a[0][0], b[0][0]) for a, b in zip(distinct, distinct[1:])] + [0]
    # Branches that may still grow, from the root on, with the number of terms they share.
    growing: list[tuple[int, list[Branch]]] = [(0, [])]
    for ((terms, counts, penalty), doc_ids), depth in zip(distinct, shared):
        node = Branch(np.frombuffer(terms, ">u4").astype(np.int32), np.frombuffer(counts, "<i4"), penalty, [], doc_ids)
        while growing[-1][0] > depth:
            node = _over([*growing.pop()[1], node])
        if growing[-1][0] < depth:
            growing.append((depth, []))
        growing[-1][1].append(node)
    return _over(growing[0][1])


class Best:
    """The highest-scoring documents of each item so far; of equal scores, those with the smallest ids."""

    def __init__(self, weights: np.ndarray, kept: int):
        """``weights`` has a row per term and a column per item, zero where the item lacks the term."""
        self.weights, self.kept = weights, kept
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(weights.shape[1])]
        self.least = np.ones(weights.shape[1])

    def search(self, tree: Branch) -> None:
        """Walk the tree depth-first, for each item only where a branch can still hold one of its best."""
        waiting = [(tree, np.arange(len(self.least)))]
        while waiting:
            node, items = waiting.pop()
            # Doubles hold these sums exactly: they stay below 2^53.
            bound = (share(node.most.astype(np.int64), node.penalty).astype(np.float64) @ self.weights[node.terms])[items]
            open_to = bound >= self.least[items]
            items = items[open_to]
            if not len(items):
                continue
            waiting += [(branch, items) for branch in node.below]
            if node.doc_ids:
                for item, score in zip(items.tolist(), bound[open_to].tolist()):
                    self._add(item, int(score), node.doc_ids)

    def _add(self, item: int, score: int, doc_ids: list[int]) -> None:
        best = self.found[item]
        for doc_id in doc_ids:
            if len(best) < self.kept:
                heappush(best, (score, -doc_id))
            elif heappushpop(best, (score, -doc_id)) == (score, -doc_id):
                break
        if len(best) == self.kept:
            self.least[item] = best[0][0]


def _search_block(docs: DataFrame, texts: list[str | None], kept: int, folder: str) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task for each text, numbered from 0."""
    asked = [set(terms_of((text or "").encode())) for text in texts]
    vocabulary = {term: code for code, term in enumerate(sorted(set().union(*asked)))}
    restricted_vectors(docs, vocabulary).write.parquet(folder)
    vectors = docs.sparkSession.read.parquet(folder)
    n_docs, n_terms = vectors.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(held))
    weights = np.zeros((len(held), len(texts)))
    for item, terms in enumerate(asked):
        for code in map(vocabulary.__getitem__, terms):
            weights[rank[code], item] = floor(1000 * log((2 * n_docs + 2) / (2 * int(held[code]) + 1)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, vectors = Best(weights, kept), []
        for batch in batches:
            for doc_id, size, terms, counts in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:]):
                path = rank[terms.values.to_numpy()]
                order = np.argsort(path)
                vectors.append((path[order].astype(">u4").tobytes(), counts.values.to_numpy()[order].tobytes(),
                                FLAT + BY_LENGTH * size * n_docs // n_terms, doc_id))
                if len(vectors) == DOCS_AT_ONCE:
                    best.search(document_tree(vectors))
                    vectors = []
        if vectors:
            best.search(document_tree(vectors))
        rows = [(item, -doc_id, score) for item, found in enumerate(best.found) for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "doc_id", "score"])

    known = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", "size", "terms", "counts")
    return known.mapInArrow(work, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, kept: int = KEPT) -> DataFrame:
    """The ``kept`` highest-scoring rows of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id.
    Only scores above 0 count, so a null or empty text finds nothing and is not
    found.  Rows without a doc_id count towards the statistics but are not
    returned.  Repeated rows are documents, or items, of their own.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "search")
    rows = items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator()
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in count():
        asked = list(islice(rows, ITEMS_AT_ONCE))
        if not asked and block:
            break
        found = _search_block(docs, [r["text"] for r in asked], kept, f"{folder}/vectors-{block}")
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= kept)
         .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
         .write.parquet(f"{folder}/found/block={block}"))
    return spark.read.parquet(f"{folder}/found").drop("block")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
