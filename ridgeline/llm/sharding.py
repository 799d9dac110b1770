"""Placing documents on shards through a look-up table that changes little when shards do.

Each shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns claiming their next free slot until none is left,
so every shard owns an equal part of the table to within one slot, and adding
or removing a shard moves few of the others' slots.  The table is of fixed
size and broadcast; a document is placed by one look-up.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table

SLOTS = 65_537
SHARDS = 64


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Number of the owning shard for every slot; ``slots`` is a prime of at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("give distinct shard names and a prime number of slots, no fewer than the shards")
    owners, left, turns = [-1] * slots, slots, []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        turns.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    while left:
        for shard, turn in enumerate(turns):
            if not left:
                break
            at, skip = turn
            while owners[at] >= 0:
                at = (at + skip) % slots
            owners[at] = shard
            turn[0] = (at + skip) % slots
            left -= 1
    return owners


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace columns of those names.

    Rows with equal keys go to the same shard; null is a key like any other.
    """
    owners = slot_owners(shards, slots)
    table = docs.sparkSession.createDataFrame(pd.DataFrame({"slot": range(slots), "shard": [shards[i] for i in owners]}),
                                              "slot long, shard string")
    placed = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(docs[key]), F.lit(slots)))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 64."""
    names = [f"shard-{i:03d}" for i in range(SHARDS)]
    return place(read_table(spark, data_dir, "documents").select("doc_id"), names)
