"""Packing tokenised documents into training sequences of equal capacity.

A document is cut wherever a sequence is full: its whole sequences need no
packing, and only its last piece is shorter.  Last pieces are pooled, and each
pool is dealt into windows by Karmarkar-Karp multiway differencing: partial
partitions merge the fullest window of one with the emptiest of the other, so
the windows come out near-equal.  A pool starts with the fewest windows that
could hold it and takes one more while any window exceeds the capacity.

Every task packs the documents it reads, so nothing is shuffled, and a task
that is run again makes the same sequences with the same ids.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.tokens import encoder
from ridgeline.sources.tables import read_table

CAPACITY = 4096
END_OF_TEXT = 2
#: Windows' worth of last pieces that are dealt out together.
POOL_WINDOWS = 64
#: Characters tokenised at once, beyond which a batch is cut between documents.
RUN_CHARS = 1 << 23


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal item numbers into ``windows`` groups of near-equal total size.

    A partial partition lists its non-empty windows, largest first.  Merging
    two pairs the largest of one with the smallest of the other.
    """
    parts = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(parts)
    while len(parts) > 1:
        _, order, one = heapq.heappop(parts)
        _, _, other = heapq.heappop(parts)
        apart = max(0, windows - len(one))
        merged = one + other[:apart]
        for (size, items), at in zip(other[apart:], range(len(one) - 1, -1, -1)):
            merged[at] = (merged[at][0] + size, (merged[at][1], items))
        merged.sort(key=lambda window: -window[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(parts, (-spread, order, merged))
    return [_flat(items) for _, items in parts[0][2]] if parts else []


def _flat(items: tuple) -> list[int]:
    found, left = [], [items]
    while left:
        item = left.pop()
        if isinstance(item, tuple):
            left.extend(item)
        else:
            found.append(item)
    return sorted(found)


def windows_for(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal groups of items, none over ``capacity``, in as few windows as differencing finds."""
    count = -(-sum(sizes) // capacity)
    while True:
        groups = difference(sizes, count)
        over = sum(max(0, sum(sizes[i] for i in g) - capacity) for g in groups)
        if not over:
            return groups
        count += 1 + over // capacity


def pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end: int,
                 with_ids: bool, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces of all documents (columns ``doc_id`` and ``text``) with their places in sequences."""
    words, sequence = encoder(tokenizer), first
    pool: list[tuple] = []

    def placed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 8
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        arrays = [pa.array(c, pa.int64()) for c in (*columns[:5], *columns[6:])]
        if with_ids:
            names, arrays = [*names, "ids"], [*arrays, pa.array([x.astype(np.int32) for x in columns[5]], pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(arrays, names)

    def deal() -> Iterator[tuple]:
        nonlocal sequence
        for group in windows_for([p[2] for p in pool], capacity):
            offset = 0
            for i in group:
                yield (*pool[i], sequence, offset)
                offset += pool[i][2]
            sequence += 1
        pool.clear()

    held = 0
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        cuts, chars = [0], 0
        for i, size in enumerate(pa.compute.utf8_length(texts).to_pylist()):
            chars += size or 0
            if chars > RUN_CHARS:
                cuts.append(i + 1)
                chars = 0
        for low, high in zip(cuts, [*cuts[1:], len(keys)]):
            rows = []
            for key, ids in zip(keys[low:high], words.encode(texts.slice(low, high - low)) if high > low else []):
                ids = np.append(ids, np.uint32(end))
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    row = (key, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), piece if with_ids else None)
                    if len(piece) == capacity:
                        rows.append((*row, sequence, 0))
                        sequence += 1
                        continue
                    pool.append(row)
                    held += len(piece)
                    if held >= POOL_WINDOWS * capacity:
                        rows += deal()
                        held = 0
            yield placed(rows)
    yield placed(list(deal()))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT,
         with_ids: bool = True) -> DataFrame:
    """Cut and place every document's tokens; one row per piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is the single token ``end``; repeated rows are packed as often
    as they occur; no rows give no sequences.  Within a sequence pieces follow
    each other without gaps from ``offset`` 0.  ``ids`` holds the token ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_batches(batches, tokenizer, capacity, end, with_ids, TaskContext.get().partitionId() << 32)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, schema + (", ids array<int>" if with_ids else ""))


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)
