"""Quality filtering by weak supervision instead of all-must-pass rules.

Each rule votes good or bad on a document, or abstains where it has nothing to
say.  How reliable the rules are is not given but estimated: expectation
maximisation alternates between each document's probability of being good and
each rule's accuracy on good and on bad documents.  The posterior then weighs
the votes, so one harsh rule can't reject a document that the others vouch for.

Documents are summed up by their votes before the estimation.  There are at most
3^rules combinations, whatever the size of the corpus, so the estimate is exact
over all documents and takes no time on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table, small_batches, text_key, whole_rows
from ledgerscore.session import reliable_checkpoint

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
GOOD, ABSTAIN, BAD = 1, 0, -1


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    run = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        run = run * np.uint64(0x9E3779B97F4A7C15) + word[i:i + len(run)]
    order = np.argsort(run)
    same = run[order[1:]] == run[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """What the rules look at, for every row of ``docs(doc_id, text)``; a null text has no words.

    Besides the documented counts: capital letters, words that end in two or
    more marks, words of marks alone, lines with a word, and distinct words.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marked",
             "n_bare", "n_lines", "n_distinct"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text = pc.fill_null(batch.column(1), "")
            rows = []
            for raw in text.cast(pa.binary()):
                raw = raw.as_py()
                words = raw.split()
                lines = sum(1 for line in raw.split(b"\n") if line.strip())
                rows.append((len(words), repeated_lines(raw), repeated_words(words), lines, len(set(words))))
            words, dup_lines, repeats, lines, distinct = np.array(rows, np.int64).reshape(-1, 5).T
            chars = pc.subtract(pc.utf8_length(text), pc.count_substring_regex(text, r"[ \t-\r]"))
            found = {"n_words": words, "word_chars": chars, "n_symbols": pc.count_substring_regex(text, SYMBOLS),
                     "n_dup_lines": dup_lines, "n_repeat_words": repeats,
                     "n_capitals": pc.count_substring_regex(text, r"\p{Lu}"),
                     "n_marked": pc.count_substring_regex(text, r"[^\p{L}\p{N}\s]{2,}(\s|$)"),
                     "n_bare": pc.count_substring_regex(text, r"(^|\s)[^\p{L}\p{N}\s]+(\s|$)"),
                     "n_lines": lines, "n_distinct": distinct}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *(pa.array(found[n]).cast(pa.int64()) for n in names)],
                ["doc_id", "text_hash", *names])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(docs["text"]).alias("hash"))
    return texts.mapInArrow(work, "doc_id long, text_hash long, " + ", ".join(f"{n} long" for n in names))


def rules() -> dict[str, Column]:
    """Votes by name: 1 for good, -1 for bad, 0 where the rule abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def vote(value: Column, good: float, bad: float, heard: Column | None = None) -> Column:
        """Small values are good, large ones bad; in between, or where not ``heard``, the rule abstains."""
        said = F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)
        return said if heard is None else F.when(heard, said).otherwise(ABSTAIN)

    long_enough = F.col("n_words") >= 50
    return {
        "symbols": vote(F.col("n_symbols") / words, 0.02, 0.15),
        "marked_words": vote(F.col("n_marked") / words, 0.05, 0.25),
        "bare_marks": vote(F.col("n_bare") / words, 0.05, 0.2),
        "capitals": vote(F.col("n_capitals") / chars, 0.1, 0.35),
        "repeated_runs": vote(F.col("n_repeat_words") / words, 0.1, MAX_REPEATED_PERCENT / 100, long_enough),
        "repeated_lines": vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.4,
                               F.col("n_lines") >= 4),
        "vocabulary": vote(-F.col("n_distinct") / words, -0.3, -0.15, long_enough),
        "word_length": vote(F.abs(chars / words - 6), 2.5, 6),
        "length": vote(-F.col("n_words"), -30, -MIN_WORDS),
    }


def estimate(votes: np.ndarray, count: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good for each combination of votes, by expectation maximisation.

    A rule's chance of being right is estimated for good and for bad documents
    apart: most rules look for one fault, so they seldom blame a good document
    but also pass most bad ones.  The start says so, and weighs like a few
    documents; it keeps the two classes from swapping.
    """
    if not len(votes):
        return np.zeros(0)
    good, bad = (votes == GOOD), (votes == BAD)
    start = np.array([[0.98], [0.4]])
    accuracy = np.repeat(start, votes.shape[1], axis=1)
    prior, posterior = 0.8, np.zeros(len(votes))
    for _ in range(rounds):
        for_good = np.log(accuracy[0]) * good + np.log(1 - accuracy[0]) * bad
        for_bad = np.log(1 - accuracy[1]) * good + np.log(accuracy[1]) * bad
        odds = np.log(prior / (1 - prior)) + (for_good - for_bad).sum(axis=1)
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weights = np.stack([posterior, 1 - posterior]) * count
        right, wrong = np.stack([weights[0] @ good, weights[1] @ bad]), np.stack([weights[0] @ bad, weights[1] @ good])
        accuracy = np.clip((right + 10 * start) / (right + wrong + 10), 0.001, 0.999)
        prior = (weights[0].sum() + 8) / (count.sum() + 10)
        if np.abs(posterior - before).max() < 1e-9:
            break
    return posterior


def judge(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Measures, verdict of the base rules, quality and ``kept`` for every row of ``docs(doc_id, text)``.

    ``quality`` is the posterior probability that a document is good.  Documents
    of fewer than ten words, or with over a fifth of their words in repeated
    runs, fail in any case.  An empty table gives an empty result; repeated rows
    are judged alike. 
    """
    voted = rules()
    measured = measure(docs).select("*", *[v.cast("int").alias(f"vote_{n}") for n, v in voted.items()])
    measured = reliable_checkpoint(measured)
    names = [f"vote_{n}" for n in voted]
    patterns = measured.groupBy(names).count().collect()
    votes = np.array([[r[n] for n in names] for r in patterns], np.int64).reshape(-1, len(names))
    quality = estimate(votes, np.array([r["count"] for r in patterns], float))
    known = docs.sparkSession.createDataFrame(
        [(*map(int, v), float(q)) for v, q in zip(votes, quality)], ", ".join(f"{n} int" for n in names) + ", quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # At most 3^rules rows of a few numbers.
    return (measured.join(F.broadcast(known), names).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= min_quality)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def keep_good(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged."""
    kept = (judge(docs, min_quality).where("kept")
            .select(F.struct("doc_id", F.col("text_hash").alias("text")).alias("good")).distinct())
    return whole_rows(docs, text_key(docs).alias("key")).join(kept, F.col("key") == F.col("good"), "left_semi").select("row.*")
