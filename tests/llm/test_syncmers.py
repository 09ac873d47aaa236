"""Anchors against their definition, and likeness of texts that share parts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerscore.llm.syncmers import INNER_WORDS, RUN_WORDS, anchors, as_text, fingerprint, likeness


def say(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def test_likeness_follows_shared_text_in_order(spark):
    long, other = say(1, 20_000), say(2, 20_000)
    changed = [*long[:9000], *say(3, 100), *long[9100:]]
    pairs = {
        "equal": (long, long), "changed": (long, changed), "reordered": (long, long[10_000:] + long[:10_000]),
        "moved": (long, say(4, 300) + long), "passage": (long, [*other[:5000], *long[700:1000], *other[5300:]]), "other": (long, other),
        "empty": ([], None), "one empty": (["a"], []), "short": (["a", "b"], ["a", "b"]), "short apart": (["a", "b"], ["b", "a"])}
    rows = [(name, *(None if t is None else " ".join(t) for t in texts)) for name, texts in pairs.items()]
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    found = {r["name"]: r for r in spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", likeness(a, b).alias("near"), likeness(b, a).alias("back"), (as_text(a) == as_text(b)).alias("same")).collect()}
    near = {name: r["near"] for name, r in found.items()}
    assert all(r["near"] == r["back"] and r["same"] == (r["near"] == 1) for r in found.values())
    assert near["equal"] == near["empty"] == near["short"] == 1 and near["one empty"] == near["short apart"] == 0
    assert 0.97 < near["changed"] < 1 and 0.95 < near["moved"] < 1 and near["reordered"] < 0.6
    assert 0.005 < near["passage"] < 0.05 and near["other"] < 0.001


def test_anchors_are_runs_whose_smallest_part_lies_at_an_edge(spark):
    texts = [" ".join(say(seed, 60)) for seed in range(5)]
    docs = spark.createDataFrame([(t, t.split()) for t in texts], "text string, words array<string>")
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.hash(F.hash(F.get("words", i)), F.hash(F.get("words", i + 1))))
    for row in docs.select(anchors(F.col("text")).alias("anchors"), pairs.alias("pairs")).collect():
        inner = RUN_WORDS - INNER_WORDS + 1
        expected = [i for i in range(60 - RUN_WORDS + 1) for part in [row["pairs"][i:i + inner]] if min(part) in (part[0], part[-1])]
        assert [a["place"] for a in row["anchors"]] == expected


def test_an_empty_table_has_no_fingerprints(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).count() == 0
