"""Score texts with an n-gram language model counted over the whole corpus.

Counts are exact and global, but no task ever holds the whole model.  Documents
are gathered into blocks of a bounded size.  Each block sends its distinct
n-grams with its own counts to where equal n-grams meet, and gets the corpus
counts back.  From these it builds the part of the model that its texts ask for:
a trie whose levels are Elias-Fano sequences of successors with monotone
pointers, and smoothed probabilities quantised to 16 bits.  A word is looked up
among the successors of its context, relative to where they begin.

Probabilities are smoothed by interpolation with the shorter context, which
counts like ``strength`` observations; single words have add-0.1 counts.  The
model is a distribution over words and the end of text in every context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.elias_fano import EliasFano
from ledgerscore.llm.text import read_table
from ledgerscore.session import scratch_folder

ORDER = 3
# Gives held-out texts without near copies in training the highest probability.
STRENGTH = 300.0
ADDED = 0.1
BLOCK_BYTES = 4_000_000
# Distinct n-grams compared by one task at a time, about.
GROUP_TOKENS = 3_000_000
END_HASH = np.uint64(0xE5D0F7E87)
MIX = np.uint64(0x9E3779B97F4A7C15)
# Steps per unit of log10 probability; 16 bits reach to 10^-16.
STEPS = 4096
# Bits of the hash by which texts compare n-grams; single words have all 64.
GRAM_BITS = 56


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first: the upper ones are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restore(squeezed: bytes, dtype: str) -> np.ndarray:
    n, width = int.from_bytes(squeezed[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(squeezed[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).reshape(n)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as word numbers with a list of the hashes of the distinct words, in blocks."""
    part, number = TaskContext.get().partitionId(), 0
    known, docs, size = {}, [], 0

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        doc_ids, learned, codes = zip(*docs)
        return pa.RecordBatch.from_pylist([{
            "block": part << 32 | number, "n_tokens": sum(map(len, codes)) + len(codes), "doc_ids": doc_ids,
            "learned": learned, "sizes": [len(c) for c in codes], "codes": _squeeze(np.concatenate(codes)),
            "words": hashes.tobytes()}], schema=BLOCK)

    for batch in batches:
        for doc_id, learned, text in zip(*batch.columns):
            words = (text.as_py() or b"").lower().split()
            codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words))
            docs.append((doc_id.as_py(), learned.as_py(), codes))
            size += sum(map(len, words)) + len(words) + 100
            if size >= BLOCK_BYTES:
                yield block()
                known, docs, size, number = {}, [], 0, number + 1
    if docs:
        yield block()


BLOCK = pa.schema([("block", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("learned", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("codes", pa.binary()),
                   ("words", pa.binary())])


class Tokens:
    """The tokens of a block: per text the end mark as first context, the words, and the end mark."""

    def __init__(self, row: dict):
        sizes = np.array(row["sizes"], np.int64)
        words = np.frombuffer(row["words"], np.uint64)
        self.last = np.cumsum(sizes + 2) - 1
        self.first = self.last - sizes - 1
        text = np.ones(self.last[-1] + 1, bool)
        text[self.first] = text[self.last] = False
        self.word = np.full(len(text), len(words), np.int64)
        self.word[text] = _restore(row["codes"], "<u4")
        self.hash = np.append(words, END_HASH)[self.word]
        self.doc = np.repeat(np.arange(len(sizes)), sizes + 2)
        self.learned = np.array(row["learned"], bool)[self.doc]
        self.depth = np.arange(len(text)) - self.first[self.doc]

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ...: hashes of the n words up to each token, and which tokens have so many."""
        whole = self.hash * MIX
        for n in range(1, order + 1):
            if n > 1:
                whole = np.concatenate([whole[:1], (whole[:-1] ^ (whole[:-1] >> np.uint64(29))) * MIX + self.hash[1:]])
            # The upper bits are the spread ones; what is left out would only take up space.
            yield whole if n == 1 else whole >> np.uint64(64 - GRAM_BITS), self.depth >= max(n - 1, 1)


def _ask(order: int, groups: int):
    """Distinct n-grams of each block with their counts in its training texts, by group."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = Tokens(row)
            for n, (gram, there) in enumerate(tokens.grams(order), 1):
                keys, inverse = np.unique(gram[there], return_inverse=True)
                counts = np.bincount(inverse, weights=tokens.learned[there], minlength=len(keys)).astype("<u4")
                # Keys are sorted, so each group is a range of them.
                bits = 64 if n == 1 else GRAM_BITS
                cuts = np.searchsorted(keys, np.array([(g << bits) // groups for g in range(groups)], np.uint64)).tolist()
                pieces = [(n, g, row["block"], a, _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b]))
                          for g, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), (
                    pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["n", "part", "block", "begin", "steps", "counts"])
    return work


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts of one group of n-grams, for each block where they differ from its own.

    A count is told by its place among the block's sorted n-grams, as the distance from the one before.
    A row without a block tells how many distinct n-grams there are, and how many in all.
    """
    keys = [np.cumsum(_restore(k.as_py(), "<u8"), dtype=np.uint64) for k in asked["steps"]]
    own = np.concatenate([_restore(c.as_py(), "<u4") for c in asked["counts"]])
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(inverse, weights=own, minlength=len(distinct)).astype(np.int64)
    n, end, rows = asked["n"][0].as_py(), 0, []
    for block, begin, key in zip(asked["block"].to_pylist(), asked["begin"].to_pylist(), keys):
        here = slice(end, end := end + len(key))
        count = total[inverse[here]]
        news = np.flatnonzero(count != own[here])
        if len(news):
            rows.append((n, block, begin, _squeeze(np.diff(news, prepend=0).astype("<u4")), _squeeze(count[news]), 0, 0))
    rows.append((n, None, 0, b"", b"", int((total > 0).sum()), int(total.sum())))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
        pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
        ["n", "block", "begin", "steps", "counts", "distinct", "total"])


class Level:
    """One level of the trie: the successors of each context, and their quantised probabilities."""

    def __init__(self, context: np.ndarray, word: np.ndarray, contexts: int, log_p: np.ndarray):
        """Rows are sorted by context and word, without repeats."""
        begins = np.searchsorted(context, np.arange(contexts + 1))
        self.pointers = EliasFano(begins)
        # Words are stored relative to the context, on top of the last value before it.
        filled = np.flatnonzero(np.diff(begins))
        top = np.cumsum(word[begins[filled + 1] - 1] + 1)
        base = np.concatenate([[0], top[:-1]]) if len(top) else np.zeros(0, np.int64)
        self.successors = EliasFano(np.repeat(base, np.diff(begins)[filled]) + word)
        self.codes = np.minimum(np.rint(-log_p * STEPS), 65535).astype(np.uint16)

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place of each word among the successors of its context, -1 if it isn't one."""
        if not self.successors.size or not len(word):
            return np.full(len(word), -1)
        # Words of one context mostly follow each other: look up each run's context once.
        new = np.append(True, context[1:] != context[:-1])
        begin, end = self.pointers.get(context[new]), self.pointers.get(context[new] + 1)
        base = np.where(begin > 0, self.successors.get(np.maximum(begin - 1, 0)) + 1, 0)
        begin, end, base = (x[np.cumsum(new) - 1] for x in (begin, end, base))
        wanted = base + word
        last = self.successors.get(np.array([self.successors.size - 1]))[0]
        place = self.successors.find(np.minimum(wanted, last))
        found = (place < end) & (place >= begin) & (wanted <= last)
        found[found] = self.successors.get(place[found]) == wanted[found]
        return np.where(found, place, -1)

    def log_p(self, place: np.ndarray) -> np.ndarray:
        return self.codes[place] / -STEPS


def score_block(row: dict, order: int, strength: float, total: int, distinct: int) -> dict[str, np.ndarray]:
    """Scores of a block's texts; ``row`` also has the corpus counts that differ from the block's own."""
    tokens = Tokens(row)
    scored = tokens.depth > 0
    log_p, base, node, context_count = np.zeros(len(tokens.word)), None, None, None
    for n, (gram, there) in enumerate(tokens.grams(order), 1):
        keys, inverse = np.unique(gram[there], return_inverse=True)
        count = np.bincount(inverse, weights=tokens.learned[there], minlength=len(keys))
        for answer in row["answers"] or []:
            if answer["n"] == n:
                count[answer["begin"] + np.cumsum(_restore(answer["steps"], "<u4"))] = _restore(answer["counts"], "<i8")
        each = np.zeros(len(gram))
        each[there] = count[inverse]
        if n == 1:
            known = each > 0
            base = np.log10((each + ADDED) / (total + ADDED * (distinct + 1)))
            codes = np.rint(-base * STEPS)
            log_p, node = codes / -STEPS, tokens.word
            # An end mark before a text is a context as often as there are texts, that is, end marks.
            each[tokens.first] = each[tokens.last]
            contexts, context_count = int(tokens.word.max()) + 1, each
            continue
        # Tokens whose context is in the model; the others keep the shorter context's probability.
        at = np.flatnonzero(there & np.append(False, (context_count[:-1] > 0) & (node[:-1] >= 0)))
        context, word, before = node[at - 1], tokens.word[at], context_count[at - 1]
        pair, first, again = np.unique(context * (int(tokens.word.max()) + 1) + word, return_index=True, return_inverse=True)
        lower, seen = log_p[at], each[at][first] > 0
        smoothed = np.log10((each[at] + strength * 10.0 ** lower) / (before + strength))
        stored = first[seen]
        level = Level(context[stored], word[stored], contexts, smoothed[stored])
        place = level.find(context[first], word[first])[again]
        hit = place >= 0
        log_p[at] = np.where(hit, level.log_p(np.maximum(place, 0)) if len(stored) else 0, lower + np.log10(strength / (before + strength)))
        node = np.full(len(gram), -1)
        node[at] = place
        contexts, context_count = max(len(stored), 1), each
    add = lambda values: np.bincount(tokens.doc[scored], weights=values[scored], minlength=len(tokens.last))
    return {"doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": pa.array(row["learned"]),
            "n_tokens": pa.array(np.array(row["sizes"], np.int64) + 1), "n_known": pa.array(add(known).astype(np.int64)),
            "base_score": pa.array(add(base)), "score": pa.array(add(log_p))}


def score_texts(docs: DataFrame, learned: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text)`` under a model of those where ``learned``.

    Returns doc_id, learned, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (single words alone) and score.  A null text is an
    empty one: its only token is the end.  Repeated rows count as often as they
    occur.  Blocks and counts are stored under the shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "ngrams")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(learned, F.lit(False)),
                        F.col("text").cast("string").cast("binary"))
    texts.mapInArrow(_blocks, "block long, n_tokens long, doc_ids array<long>, learned array<boolean>, "
                              "sizes array<long>, codes binary, words binary").write.parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.parquet(f"{folder}/blocks")
    groups = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // GROUP_TOKENS
    asked = blocks.mapInArrow(_ask(order, groups), "n int, part int, block long, begin long, steps binary, counts binary")
    asked.groupBy("n", "part").applyInArrow(
        _answer, "n int, block long, begin long, steps binary, counts binary, distinct long, total long").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    sums = counts.where("block is null and n = 1").agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = sums[0] or 0, sums[1] or 0
    back = counts.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("n", "begin", "steps", "counts")).alias("answers"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            found = score_block(row, order, strength, total, distinct)
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))

    scored = blocks.join(back, "block", "left").mapInArrow(
        work, "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def held_out(doc_id: Column) -> Column:
    """One document in ten, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model that has seen nine tenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out(F.col("doc_id")))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
