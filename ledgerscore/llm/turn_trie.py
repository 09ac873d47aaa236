"""The trie of all conversations, from adaptive radix trees over their turns.

A turn becomes an id of fixed width, and a conversation the string of its turns'
ids.  Strings are sorted over the cluster, and each task puts stretches of them
into adaptive radix trees: nodes grow with the number of their children, and
bytes without a fork are kept as one prefix.  Only where an id ends, that is at
every 16th byte, is there a node of the conversation trie.

A node may lie in several stretches.  Its pieces are few - one per stretch - and
are put together in a stream.  What a whole subtree adds up to is the difference
of two running sums, as in sorted order a subtree is one stretch of the nodes.
So a first turn that a third of all conversations share is no more work for one
task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators.ordering import ordered_scan
from ledgerscore.session import reliable_checkpoint

# A turn's id: 12 bytes of a digest, and 4 that hold the length of its text.
ID_BYTES = 16
# Conversations of one tree, and about how many bytes of ids it may hold.
TREE_ROWS = 20_000
TREE_BYTES = 4_000_000


class Small:
    """Up to 16 children, found by searching their sorted first bytes."""

    __slots__ = ("keys", "nodes")
    limit = 16

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, key: int) -> RadixNode | None:
        at = self.keys.find(key)
        return self.nodes[at] if at >= 0 else None

    def put(self, key: int, node: RadixNode) -> None:
        at = self.keys.find(key)
        if at >= 0:
            self.nodes[at] = node
        else:
            at = sum(k < key for k in self.keys)
            self.keys.insert(at, key)
            self.nodes.insert(at, node)

    def __len__(self) -> int:
        return len(self.nodes)

    def items(self) -> Iterator[tuple[int, RadixNode]]:
        return zip(self.keys, self.nodes)


class Indexed:
    """Up to 48 children in order of arrival, with a table from bytes to places."""

    __slots__ = ("places", "nodes")
    limit = 48

    def __init__(self):
        self.places, self.nodes = bytearray(b"\xff" * 256), []

    def get(self, key: int) -> RadixNode | None:
        at = self.places[key]
        return self.nodes[at] if at != 255 else None

    def put(self, key: int, node: RadixNode) -> None:
        if self.places[key] == 255:
            self.places[key] = len(self.nodes)
            self.nodes.append(node)
        else:
            self.nodes[self.places[key]] = node

    def __len__(self) -> int:
        return len(self.nodes)

    def items(self) -> Iterator[tuple[int, RadixNode]]:
        return ((key, self.nodes[at]) for key, at in enumerate(self.places) if at != 255)


class Direct:
    """A place for each of 256 children."""

    __slots__ = ("nodes",)
    limit = 256

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, key: int) -> RadixNode | None:
        return self.nodes[key]

    def put(self, key: int, node: RadixNode) -> None:
        self.nodes[key] = node

    def __len__(self) -> int:
        return sum(node is not None for node in self.nodes)

    def items(self) -> Iterator[tuple[int, RadixNode]]:
        return ((key, node) for key, node in enumerate(self.nodes) if node is not None)


LARGER = {Small: Indexed, Indexed: Direct}


class RadixNode:
    """Bytes that all keys below have in common, the rows whose key ends with them, and the children."""

    __slots__ = ("prefix", "rows", "children")

    def __init__(self, prefix: bytes, rows: list[int]):
        self.prefix, self.rows, self.children = prefix, rows, Small()

    def add(self, node: RadixNode) -> None:
        """Take a child, which is known by its first byte; move to a larger layout if there is no place left."""
        if len(self.children) == self.children.limit and self.children.get(node.prefix[0]) is None:
            larger = LARGER[type(self.children)]()
            for key, child in self.children.items():
                larger.put(key, child)
            self.children = larger
        self.children.put(node.prefix[0], node)


def _same_bytes(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: RadixNode, key: bytes, row: int) -> None:
    """Add a row under its key."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.add(RadixNode(key[at:], [row]))
            return
        same = _same_bytes(child.prefix, key[at:at + len(child.prefix)])
        if same < len(child.prefix):
            fork = RadixNode(child.prefix[:same], [])
            child.prefix = child.prefix[same:]
            fork.add(child)
            node.add(fork)
            child = fork
        node, at = child, at + same
    node.rows.append(row)


def tree_of(paths: list[bytes]) -> RadixNode:
    """A radix tree with row n under the nth path."""
    root = RadixNode(b"", [])
    for row, path in enumerate(paths):
        insert(root, path, row)
    return root


class Place:
    """A place of the tree where a turn's id ends: a node of the trie, as far as this tree knows it."""

    __slots__ = ("node", "parent", "depth", "size", "rows", "span", "n_below", "first_below", "last_below")

    def __init__(self, node: bytes, parent: bytes | None, depth: int, size: int):
        self.node, self.parent, self.depth, self.size = node, parent, depth, size
        self.rows, self.n_below, self.first_below, self.last_below = [], 0, None, None


def aligned_places(root: RadixNode, ids: list[int]) -> list[Place]:
    """All places where an id ends, in the order of their paths; nothing is emitted within an id.

    A place is named by a digest of the ids that lead to it.  Its ``span`` is the
    first and last row below it and the smallest of their ``ids``; rows must have
    been added in the order of their paths.
    """
    top = Place(bytes(ID_BYTES), None, 0, 0)
    places, visited = [top], []
    # With each radix node goes the last place above it, and the bytes since then.
    waiting = [(root, top, b"")]
    while waiting:
        node, place, rest = waiting.pop()
        path, own = rest + node.prefix, [top] if node is root else []
        whole = len(path) // ID_BYTES * ID_BYTES
        for at in range(0, whole, ID_BYTES):
            turn, above = path[at:at + ID_BYTES], place
            place = Place(blake2b(above.node + turn, digest_size=ID_BYTES).digest(), above.node, above.depth + 1,
                          int.from_bytes(turn[12:], "big"))
            above.n_below, above.first_below, above.last_below = above.n_below + 1, above.first_below or place.node, place.node
            own.append(place)
        if node.rows:
            place.rows = node.rows
        places += own[node is root:]
        visited.append((node, own))
        waiting += [(child, place, path[whole:]) for _, child in reversed(list(node.children.items()))]
    spans: dict[int, tuple[int, int, int]] = {}
    for node, own in reversed(visited):
        below = [spans.pop(id(child)) for _, child in node.children.items()]
        if node.rows:
            below.append((node.rows[0], node.rows[-1], min(map(ids.__getitem__, node.rows))))
        first, last, least = zip(*below)
        spans[id(node)] = span = min(first), max(last), min(least)
        for place in own:
            place.span = span
    return places


PIECE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("stretch", pa.int64()),
    ("first", pa.int64()), ("last", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_below", pa.int64()),
    ("first_below", pa.binary()), ("last_below", pa.binary()), ("ends", pa.string())])
NODE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
    ("first", pa.int64()), ("last", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64()),
    ("ends_sha256", pa.string()), ("stretches", pa.list_(pa.int64()))])


def _columns(schema: pa.Schema) -> str:
    kinds = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of trie nodes from sorted rows ``(path, conv_id, rank)``, one tree per stretch of rows."""
    def pieces(paths: list[bytes], ids: list[int], ranks: list[int]) -> pa.RecordBatch:
        root = RadixNode(b"", [])
        for row, path in enumerate(paths):
            insert(root, path, row)
        rows = []
        for p in aligned_places(root, ids):
            first, last, least = p.span
            rows.append((p.node, p.parent, p.depth, p.size, ranks[0], ranks[first], ranks[last], last - first + 1, least,
                         p.n_below, p.first_below, p.last_below, ",".join(str(ids[row]) for row in p.rows)))
        return _batch(rows, PIECE)

    paths, ids, ranks, size = [], [], [], 0
    for batch in batches:
        for path, conv_id, rank in zip(*(column.to_pylist() for column in batch.columns)):
            paths.append(path)
            ids.append(conv_id)
            ranks.append(rank)
            size += len(path)
            if len(paths) == TREE_ROWS or size >= TREE_BYTES:
                yield pieces(paths, ids, ranks)
                paths, ids, ranks, size = [], [], [], 0
    if paths:
        yield pieces(paths, ids, ranks)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their pieces, sorted by node and place; one node is held at a time."""
    open_node, ends, last_below = None, None, None
    for batch in batches:
        done = []
        for p in batch.to_pylist():
            if open_node is None or open_node["node"] != p["node"]:
                if open_node:
                    done.append((*open_node.values(), ends.hexdigest(), stretches))
                open_node = {f.name: p.get(f.name, 0) for f in list(NODE)[:-2]}
                open_node["n_convs"], ends, stretches, last_below, between = 0, sha256(), [], None, ""
            open_node["last"] = p["last"]
            open_node["n_convs"] += p["n_convs"]
            open_node["conv_id"] = min(open_node["conv_id"], p["conv_id"])
            # A child that reaches over the end of a stretch is the last of one piece and the first of the next.
            again = last_below is not None and p["first_below"] == last_below
            open_node["n_children"] += p["n_below"] - again
            last_below = p["last_below"] or last_below
            if p["ends"]:
                ends.update((between + p["ends"]).encode())
                between = ","
            stretches.append(p["stretch"])
        if done:
            yield _batch(done, NODE)
    if open_node:
        yield _batch([(*open_node.values(), ends.hexdigest(), stretches)], NODE)


def path_of(turns: Column) -> Column:
    """The ids of ``turns``, an array of (role, text), one after the other; null roles and texts count as empty."""
    def turn_id(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("role", "text"))
        said = F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256)
        return F.concat(F.substring(said, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))

    return F.unhex(F.coalesce(F.array_join(F.transform(turns, turn_id), ""), F.lit("")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations(conv_id, turns)``, ``turns`` being an array of (role, text) in order.

    Each distinct sequence of first turns is a node, and the conversations that
    start with it are its members; the root is the empty sequence, so it has all
    of them, those without turns or with null ones included.  Rows without a
    conv_id are left out, and repeated rows are members of their own.  Returns
    per node: conv_id (smallest member), depth, parent_conv_id (the parent's
    conv_id), n_convs, n_children, n_leaves (nodes without children in the
    subtree), saved_tokens (characters that need not be repeated if the subtree
    is written once) and ends_sha256 (digest of the members that end here, in
    ascending order, joined by commas).  An empty table has no nodes.
    """
    keyed = (conversations.where("conv_id is not null")
             .select(path_of(F.col("turns")).alias("path"), F.col("conv_id").cast("long").alias("conv_id")))
    ordered = reliable_checkpoint(keyed.orderBy("path", "conv_id").withColumn("rank", F.monotonically_increasing_id()))
    pieces = ordered.mapInArrow(_grow_trees, _columns(PIECE))
    nodes = reliable_checkpoint(pieces.repartition("node").sortWithinPartitions("node", "first")
                                .mapInArrow(_join_pieces, _columns(NODE)))

    # In the order of first members and depth, a subtree lies between its node and the last member's last node.
    saved = (F.col("n_convs") - 1) * F.col("size")
    leaf = (F.col("n_children") == 0).cast("long")
    begins = nodes.select("node", F.col("first").alias("at"), "depth", saved.alias("saved"), leaf.alias("leaves"))
    ends = nodes.select("node", F.col("last").alias("at"), F.lit(None).cast("long").alias("depth"),
                        F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaves"))
    summed = ordered_scan(begins.unionByName(ends), [F.col("at"), F.col("depth").asc_nulls_last(), F.col("node")],
                          sum_cols=["saved", "leaves"])
    within = lambda name: F.sum(F.when(F.col("depth").isNull(), F.col(f"cum_{name}")).otherwise(F.col(name) - F.col(f"cum_{name}")))
    subtrees = summed.groupBy(F.col("node").alias("_node")).agg(within("saved").alias("saved_tokens"), within("leaves").alias("n_leaves"))

    # A parent meets its children stretch by stretch, so one with very many of them is spread out.
    parents = (nodes.where("n_children > 0")
               .select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"), F.explode("stretches").alias("_stretch")))
    found = (F.col("parent") == F.col("_parent")) & (F.col("stretches")[0] == F.col("_stretch"))
    return (nodes.join(subtrees, F.col("node") == F.col("_node")).join(parents, found, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
