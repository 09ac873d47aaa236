"""Encode texts with a SentencePiece model, and decode them, one distinct chunk at a time.

SentencePiece marks every space with a sign that only ever starts a piece.  So no
piece reaches from one marked word into the next, and a text's ids are those of
its marked words in a row.  Words repeat a lot: a table per task holds the ids of
each distinct one, and a text's ids are joined up from it by position.  Nothing
is shuffled, and the table is emptied when it is full, so memory stays bounded
however many words there are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table, small_batches

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Spaces and the word they lead to; a mark that stands in the text counts as a space.
CHUNK = re.compile(rf"[ {MARK}]+[^ {MARK}]*")
KEPT_CHUNKS = 500_000
# Longer chunks hardly repeat and are not kept.
KEPT_LENGTH = 64


class ChunkTable(dict):
    """Ids of marked words, worked out when first asked for."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that reach over a space")
        if "".join(self.model.encode("a  b ", out_type=str)) != "▁a▁▁b▁":
            raise ValueError("the model doesn't keep all spaces, or doesn't mark the first word")

    def __missing__(self, chunk: str) -> list[int]:
        # The model puts the first mark itself.
        ids = self.model.encode(chunk[1:]) if len(chunk) > 1 else [self.model.piece_to_id(MARK)]
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without an end id."""
        return list(chain.from_iterable(map(self.__getitem__, CHUNK.findall(" " + text)))) if text else []


def _model_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs(doc_id, text)``: the model's ids and its end id.

    A null text is an empty one, which has the end id alone.  Repeated rows are
    encoded one by one; other columns are left out.
    """
    path = _model_path(tokenizer_dir)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(path)
        end = [table.model.eos_id()]
        for batch in small_batches(batches):
            ids = [table.encode(text or "") + end for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, ids array<int>"))


def decode_texts(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded(doc_id, ids)`` with the ``text`` that the model reads from the ids; null ids give an empty text."""
    path = _model_path(tokenizer_dir)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ChunkTable(path).model
        for batch in small_batches(batches):
            texts = [model.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text string")


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the text they decode to."""
    coded = decode_texts(encode_texts(read_table(spark, data_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
