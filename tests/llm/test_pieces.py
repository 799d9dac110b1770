"""Piece ids against the library's own, and back to the text."""

from __future__ import annotations

import random

from ridgeline.llm import pieces


def test_ids_equal_the_library_and_read_back(spark, monkeypatch):
    """Texts made up for the test: markers, runs of spaces, control characters and long unbroken strings."""
    monkeypatch.setattr(pieces, "RUN_LENGTH", 500)
    rng = random.Random(4)
    parts = [" ", "  ", "▁", "\n", "\t", "\0", "é", "é", "İ", "ﬁ", "　", "\xa0", "the", "ing", "<s>", "</s>", "<unk>", "<0x0A>", "😀", "漢字", ",", "1999"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    texts += ["", None, " ", "▁", "x" * 5000, "word " * 3000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = pieces.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.decode(pieces.encode(table, pieces.default_model()), pieces.default_model()).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.text == (library.decode(ids) if ids else "")
    assert pieces.encode(table.limit(0), pieces.default_model()).count() == 0


def test_table_starts_afresh_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    table = pieces.PieceTable(pieces.default_model())
    text = "one two three four five one two six"
    assert table.encode(text) == table.encode(text) and len(table) <= 3
