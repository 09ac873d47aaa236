"""SentencePiece ids and texts against the library itself."""

from __future__ import annotations

import os
import random

import pytest

from ledgerscore.llm import piece_coding


@pytest.fixture(scope="module")
def model():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_coding.MODEL_FILE))


def odd_texts() -> list[str | None]:
    """Made-up texts with runs of spaces, marks, control characters, names of control pieces and rare signs."""
    pick, parts = random.Random(4), ["a", " ", "  ", "▁", "\n", "\t", "é", "水", "🙂", "</s>", "<0x0A>", "The", "\0", "12", "…", " "]
    return [None, "", " ", "   ", "▁", "a ", " a", "x" * 5000, "The river. " * 3000, *("".join(pick.choices(parts, k=12)) for _ in range(300))]


def test_ids_and_decoded_texts_equal_the_library(spark, model):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = piece_coding.decode_texts(piece_coding.encode_texts(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = model.encode(texts[r["doc_id"]] or "", add_eos=True)
        assert r["ids"] == expected and r["text"] == model.decode(expected)


def test_a_full_table_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(piece_coding, "KEPT_CHUNKS", 3)
    table = piece_coding.ChunkTable(os.path.join(os.environ["TOKENIZER_DIR"], piece_coding.MODEL_FILE))
    for text in odd_texts():
        assert table.encode(text or "") == model.encode(text or "")
        assert len(table) <= 3


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert piece_coding.decode_texts(piece_coding.encode_texts(empty)).count() == 0


def test_null_ids_decode_to_an_empty_text(spark):
    rows = piece_coding.decode_texts(spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")).collect()
    assert [r["text"] for r in rows] == ["", ""]
