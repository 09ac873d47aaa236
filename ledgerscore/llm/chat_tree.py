"""Format conversations as one prefix tree, so that shared first turns are emitted once.

Turns are the nodes: conversations that begin alike share the nodes of their
common turns.  Nodes are laid out depth-first in one long stream of tokens.  A
token's position id counts from the start of its conversation, and it may attend
to its own turn and to the turns before it, given as intervals of the stream.

Conversations are sorted by their paths and each turn belongs to the first one
that has it; that order is the depth-first order.  A first turn that a third of
all conversations share is one small row, found by a minimum that is combined
before the shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.bpe import RANKS_FILE, TextCodec
from ledgerscore.operators.ordering import ordered_scan
from ledgerscore.session import reliable_checkpoint

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of this and other common templates: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(?=\||/?s>|/?INST\])"
GUARD = re.compile(rf"([<\[])(\\*){CONTROL}")
GUARDED = re.compile(rf"([<\[])\\(\\*){CONTROL}")
LEARNED_ROLE = "assistant"


def guard(text: str) -> str:
    """Break control strings in a text with a backslash after their first character."""
    return GUARD.sub(r"\1\\\2", text)


def unguard(text: str) -> str:
    """The text that :func:`guard` was given."""
    return GUARDED.sub(r"\1\2", text)


def conversations(turns: DataFrame) -> DataFrame:
    """One row ``(conv_id, turns)`` per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are sorted by number, and by role and text where numbers repeat; a
    null role or text is an empty one.
    """
    said = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))


def _format_turns(ranks_path: str):
    """Turns of conversations as rows of token ids with the path that leads to them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(ranks_path)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                key, position, path, own = b"", 0, [], []
                for depth, turn in enumerate(turns.as_py()):
                    role, text = turn["role"], turn["text"]
                    said = f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")
                    key = blake2b(key + said, digest_size=16).digest()
                    head, body, end = (codec.encode(x) for x in (TURN + guard(role) + SAYS, guard(text), END))
                    ids = head + body + end
                    learned = [len(head), len(head) + len(body)] if role == LEARNED_ROLE else [0, 0]
                    own.append((conv_id, depth, key, position, ids, len(ids), *learned))
                    path.append(key)
                    position += len(ids)
                rows += [(*row, path if not row[1] else None) for row in own]
            yield pa.RecordBatch.from_pylist([dict(zip(NODE_FIELDS, row)) for row in rows], schema=NODE_SCHEMA)
    return work


NODE_FIELDS = ["conv_id", "depth", "node", "position", "ids", "size", "learn_from", "learn_to", "path"]
NODE_SCHEMA = pa.schema(zip(NODE_FIELDS, [
    pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int32(), pa.int32(),
    pa.list_(pa.binary())]))


def merge_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of all conversations: its nodes, and the branch of each conversation.

    Nodes, one per distinct turn in its context: ``node``, ``start`` (place in
    the stream), ``position`` (position id of the first token), ``ids``,
    ``learn_from`` and ``learn_to`` (tokens that carry loss, within the turn),
    and ``attends`` (intervals of the stream with all turns before it).
    Branches: ``conv_id``, ``depth``, ``node``, one row per turn.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    schema = ("conv_id long, depth int, node binary, position long, ids array<int>, size long, learn_from int, "
              "learn_to int, path array<binary>")
    formatted = reliable_checkpoint(conversations(turns).select(F.col("conv_id").cast("long"), "turns")
                                    .mapInArrow(_format_turns(ranks_path), schema))
    # Sorting whole paths puts branches next to each other, shorter ones first.
    ranked = ordered_scan(formatted.where("depth = 0").select("conv_id", "path"),
                          [F.col("path"), F.col("conv_id")], position_col="rank").select(F.col("conv_id").alias("_id"), "rank")
    branches = formatted.join(ranked, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id", "path")
    first = branches.groupBy("node").agg(F.min("rank").alias("rank"), F.first("depth").alias("depth"),
                                         F.first("size").alias("size"))
    placed = (ordered_scan(first, [F.col("rank"), F.col("depth")], sum_cols=["size"])
              .select(F.col("node").alias("_node"), F.col("rank").alias("owner"),
                      (F.col("cum_size") - F.col("size")).alias("start")))
    located = branches.join(placed, F.col("node") == F.col("_node")).drop("_node")
    # The conversation that owns a node also has all turns before it, so its own branch gives the intervals.
    owners = placed.select(F.col("owner").alias("rank")).distinct()
    chains = (located.join(owners, "rank").groupBy("rank")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "start", (F.col("start") + F.col("size")).alias("end"))))
                   .alias("chain")))

    def join_up(done, turn):
        last = F.element_at(done, -1)
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"], turn["end"].alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] == turn["start"]), grown).otherwise(
            F.concat(done, F.array(F.struct(turn["start"].alias("start"), turn["end"].alias("end")))))

    before = F.filter("chain", lambda t: t["depth"] < F.col("depth"))
    attends = F.aggregate(before, F.array().cast("array<struct<start:bigint,end:bigint>>"), join_up)
    nodes = (located.where("rank = owner").join(chains, "rank")
             .select("node", "start", "position", "ids", "learn_from", "learn_to", attends.alias("attends")))
    return nodes, branches.select("conv_id", "depth", "node")


def read_back(nodes: DataFrame, branches: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Conversations as the tree has them, with digests of their turns and of the text that carries loss."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    turns = F.sort_array(F.collect_list(F.struct("depth", "ids", "learn_from", "learn_to")))
    whole = branches.join(nodes.select("node", "ids", "learn_from", "learn_to"), "node").groupBy("conv_id").agg(turns.alias("turns"))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(ranks_path)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                said, learned, loss_chars, chars, n = sha256(), sha256(), 0, 0, 0
                for turn in turns.as_py():
                    line = codec.decode(turn["ids"])
                    role, text = line.removeprefix(TURN).removesuffix(END).split(SAYS)
                    said.update(f"{unguard(role)}\n{unguard(text)}\n".encode())
                    loss = unguard(codec.decode(turn["ids"][turn["learn_from"]:turn["learn_to"]]))
                    learned.update(loss.encode())
                    loss_chars, chars, n = loss_chars + len(loss), chars + len(line), n + 1
                rows.append((conv_id, n, said.hexdigest(), loss_chars, learned.hexdigest(), chars))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=pa.schema(zip(names, [
                pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))

    return whole.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")
