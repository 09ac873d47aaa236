"""Ranked search against scores worked out for every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerscore.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_ranking(docs: list[tuple], items: list[tuple], kept: int) -> list[tuple]:
    said = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in said), sum(c.total() for _, c in said)
    rows = []
    for item_id, text in items:
        scores = []
        terms = set(TERM.findall((text or "").translate(UPPER)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in said) + 1))) for t in terms}
        for doc_id, counts in said:
            penalty = 100 - 50 + (50 * counts.total() * n_docs) // total
            score = sum(w * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * penalty)) for t, w in weight.items())
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:kept], 1)]
    return sorted(rows)


@pytest.mark.parametrize("docs_at_once", [7, 10_000])
def test_ranking_equals_scores_of_all_pairs(spark, monkeypatch, docs_at_once):
    # Made-up texts of few words, so that paths, copies and equal scores are frequent.
    monkeypatch.setattr(ranked_search, "DOCS_AT_ONCE", docs_at_once)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 9)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["É", "a-b", "X", "x", "水"]
    say = lambda most: " ".join(words[min(int(pick.expovariate(0.12)), 34)] for _ in range(pick.randint(0, most)))
    texts = [say(25) for _ in range(250)]
    docs = [*enumerate(texts + texts[:60] + [None, "", "...", "w1 " * 5000]), (None, "w1 w2"), (3, texts[3])]
    items = [(i, say(12)) for i in range(20)] + [(20, None), (21, "nowhere"), (22, " ".join(words))]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, score int"), kept=10)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id string, text string")
    some = spark.createDataFrame([(1, "a", "b c")], none.schema)
    assert [ranked_search.search(a, b).count() for a, b in ((none, some), (some, none), (none, none))] == [0, 0, 0]
