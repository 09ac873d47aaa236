"""The conversation trie against one made of plain dictionaries."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerscore.llm import turn_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def plain_trie(conversations: list[tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns, _ in conversations:
        said = tuple((role or "", text or "") for role, text in turns or [])
        if conv_id is not None:
            for depth in range(len(said) + 1):
                members.setdefault(said[:depth], []).append((conv_id, len(said)))
    rows = []
    for node, here in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(i) for i, size in sorted(here) if size == len(node))
        rows.append((min(here)[0], len(node), min(members[node[:-1]])[0] if node else None, len(here), len(children),
                     sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("tree_rows", [3, 20_000])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(turn_trie, "TREE_ROWS", tree_rows)
    pick = random.Random(2)
    # Made-up turns; a few of them are frequent, so that paths are shared, repeated and end within others.
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é水"), (None, None), ("", ""), ("user", "hi there"), *(("user", str(i)) for i in range(90))]
    say = lambda: turns[min(int(pick.expovariate(0.4)), len(turns) - 1)]
    rows = [(i, [say() for _ in range(pick.randint(0, 5))], i) for i in range(400)]
    rows += [(1000 + i, [turns[0], turns[6 + i % 90]], 0) for i in range(180)]
    rows += [(2000 + i, [turns[0]] * 4, 0) for i in range(40)] + [rows[7], (-5, None, 1), (None, [turns[0]], 1), (9999, [turns[1]] * 60, 1)]
    found = turn_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert turn_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_change_their_layout_as_they_grow():
    root = turn_trie.RadixNode(b"", [])
    for row in range(256):
        turn_trie.insert(root, bytes([row * 7 % 256]) * 16, row)
        kind = turn_trie.Small if row < 16 else turn_trie.Indexed if row < 48 else turn_trie.Direct
        assert type(root.children) is kind and len(root.children) == row + 1
    assert [key for key, _ in root.children.items()] == list(range(256))
