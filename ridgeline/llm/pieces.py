"""SentencePiece ids of texts and back, segmenting each distinct word once.

The model writes every space as a marker, and none of its pieces holds a
marker after another character.  A text can therefore be cut before each run
of markers, and the ids of the cuts, joined in order, are the ids of the text.
Words repeat, so nearly all cuts are found in a table instead of being
segmented again.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridgeline.sources.tables import read_table

MARKER = "▁"
#: Longest marked word that the table remembers, and how many it holds before it starts afresh.
REMEMBERED_CHARS = 48
REMEMBERED_WORDS = 400_000
#: Characters encoded, or ids decoded, before a batch is passed on.
RUN_LENGTH = 1 << 22


class PieceTable(dict):
    """Ids, as little-endian 32-bit bytes, of marked words; filled in as words are met."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.cut = re.compile(f"{MARKER}+[^{MARKER}]*")
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces) or self.model.normalize(" a  Å\n") != f"{MARKER * 2}a{MARKER * 2}Å\n":
            raise ValueError(f"{path} does not segment words independently")

    def __missing__(self, word: str) -> bytes:
        # The library adds the first marker itself.
        ids = np.array(self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id(MARKER)], "<i4").tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids that the library gives for ``text``; null counts as empty."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.cut.findall(MARKER + text.replace(" ", MARKER))))


@functools.cache
def piece_table(path: str) -> PieceTable:
    """One table for each model file and Python process, kept between tasks."""
    return PieceTable(path)


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows whose sizes add up to ``RUN_LENGTH`` or are one row."""
    ends, low = np.cumsum(sizes), 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + RUN_LENGTH, "right")))
        yield low, high
        low = high


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    table = piece_table(path)
    for batch in batches:
        texts = batch.column(1)
        for low, high in _runs(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)):
            coded = [table.encode(text.as_py()) for text in texts.slice(low, high - low)]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), ids], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_table(path).model
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        for low, high in _runs(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)):
            some = batch.slice(low, high - low)
            texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids.values) else ""
                     for ids in some.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every row's ``text``, without begin and end ids.

    ``model`` is the path of a SentencePiece BPE model that keeps texts as they
    are.  Null and empty texts have no ids; rows that repeat stay as often as
    they occur; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _encode_batches(batches, model), "doc_id long, ids array<int>")


def decode(coded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` with the ``text`` that the ids stand for; null and empty lists give an empty text."""
    return coded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode_batches(batches, model), "doc_id long, ids array<int>, text string")


def default_model() -> str:
    """The model file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    model = default_model()
    done = decode(encode(read_table(spark, data_dir, "documents"), model), model)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
