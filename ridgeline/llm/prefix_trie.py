"""The trie of conversation prefixes: what conversations share, and what caching it would save.

Conversations are ordered by their turns and dealt to shards by range.  A
shard's turns become numbers in a zero-padded matrix, which is sorted; where a
column, or one before it, differs from the row above, a node of that depth
begins, and sums over the rows between two beginnings describe the node.

Every sum counts a row by what it adds to the row above, and a shard also sees
the last row of the shard before.  A node that reaches over the edge of its
shard is therefore the plain sum of its parts.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.matrices import flat_lists, padded
from ridgeline.sources.tables import settled

#: Conversations in a shard, and turns in one padded matrix.
SHARD_ROWS = 4096
COLUMNS = 64

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("shard int, depth long, key binary, parent_key binary, parent_conv_id long, conv_id long, "
        + ", ".join(f"{c} long" for c in COUNTS) + ", ends array<long>")


def turn_path(turns: Column) -> Column:
    """Digest and length of every turn (``role``, ``content``) of an array."""
    return F.transform(turns, lambda t: F.struct(
        F.unhex(F.md5(F.concat(F.length(t["role"]), F.lit(":"), t["role"], t["content"]))).alias("turn"),
        F.length(t["content"]).alias("chars")))


def _order(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """Rows by their turns, then by conversation; sorted from the last columns to the first."""
    rank = np.argsort(np.argsort(convs, kind="stable"))
    for left in reversed(range(0, int(sizes.max(initial=0)), COLUMNS)):
        ended, longer = np.flatnonzero(sizes <= left), np.flatnonzero(sizes > left)
        matrix = padded(turns, begins[longer] + left, sizes[longer] - left, COLUMNS)
        order = np.lexsort((rank[longer], *matrix.T[::-1]))
        rank[np.concatenate([ended[np.argsort(rank[ended])], longer[order]])] = np.arange(len(rank))
    return np.argsort(rank)


def _shared(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of first turns that each row has in common with the row above."""
    shared, left = np.zeros(len(sizes), np.int64), 0
    rows = np.arange(1, len(sizes))
    while len(rows := rows[np.minimum(sizes[rows], sizes[rows - 1]) > left]):
        here, above = (padded(turns, begins[r] + left, sizes[r] - left, COLUMNS) for r in (rows, rows - 1))
        changed = np.logical_or.accumulate(here != above, axis=1)
        shared[rows] += COLUMNS - changed.sum(axis=1)
        rows, left = rows[~changed[:, -1]], left + COLUMNS
    shared[1:] = np.minimum(shared[1:], np.minimum(sizes[1:], sizes[:-1]))
    return shared


def _shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one shard; those at its edges have a ``key``, and their children a ``parent_key``."""
    path, begins, sizes = flat_lists(table["path"])
    digests = np.array(path.field("turn").to_pylist(), "S16")
    turns = np.unique(digests, return_inverse=True)[1] + 1
    total = np.concatenate([[0], np.cumsum(path.field("chars").to_numpy(), dtype=np.int64)])
    convs = table["conv_id"].to_numpy()
    order = _order(turns, begins, sizes, convs)
    begins, sizes, convs = begins[order], sizes[order], convs[order]
    own = table["own"].to_numpy()[order]
    shared = _shared(turns, begins, sizes)
    reused = total[begins + shared] - total[begins]  # characters in common with the row above
    leaf = np.concatenate([[False], shared[1:] < np.minimum(sizes[1:], sizes[:-1])])
    if own[0]:
        shared[0] = -1  # nothing stands above the first conversation of all, so even the root begins there
    last, edges = len(convs) - 1, {int(np.argmax(own)): hashlib.md5(), len(convs) - 1: hashlib.md5()}

    out: dict[str, list] = {name.split()[0]: [] for name in NODE.split(", ")}
    group, above = np.zeros(len(convs), np.int64), None
    for depth in range(int(sizes[own].max()) + 1):
        at = np.flatnonzero(own & (sizes >= depth))
        begun = shared[at] < depth
        starts = np.flatnonzero(begun | (np.arange(len(at)) == 0))
        new, head = begun[starts].astype(np.int64), at[starts]
        rows = np.diff(starts, append=len(at))
        before = total[begins[head] + max(depth - 1, 0)] - total[begins[head]]
        for row, digest in edges.items():
            if depth and sizes[row] >= depth:
                digest.update(digests[begins[row] + depth - 1].ljust(16, b"\0"))
        keys = np.full(len(head), None, object)
        if not new[0]:
            keys[0] = edges[int(np.argmax(own))].digest()
        if at[-1] == last:
            keys[-1] = edges[last].digest()

        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), starts)

        smallest = np.minimum.reduceat(convs[at], starts)
        ending = sizes[at] == depth
        ends = np.split(convs[at][ending], np.cumsum(summed(ending))[:-1])
        parent = group[head]
        found = {"depth": np.full(len(head), depth), "key": keys, "conv_id": smallest, "n_convs": rows,
                 "parent_key": above[0][parent] if depth else np.full(len(head), None, object),
                 "parent_conv_id": above[1][parent].astype(object) if depth else np.full(len(head), None, object),
                 "n_children": summed((sizes[at] > depth) & (shared[at] <= depth)),
                 "n_leaves": summed(leaf[at]) + new * (1 - leaf[head]),
                 "saved_tokens": summed(reused[at]) - new * reused[head] - (rows - new) * before, "ends": ends}
        for name, values in found.items():
            out[name].extend(values)
        group[at] = np.repeat(np.arange(len(head)), rows)
        above = keys, smallest
    out["shard"] = [table["shard"][0].as_py()] * len(out["depth"])
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in NODE.split(", ")]
    return pa.table({name: pa.array(out[name], kinds[kind]) for name, kind in fields})


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from ``conv_id`` and ``path`` (see ``turn_path``).

    ``conv_id`` is the smallest conversation that begins with the sequence and
    ``parent_conv_id`` that of the sequence without its last turn; ``n_convs``
    counts conversations, ``n_children`` the sequences one turn longer,
    ``n_leaves`` those below (or the node itself) that nothing continues.
    ``saved_tokens`` adds up, over the node and all below, the characters of
    the last turn for every conversation but the first.  ``ends`` lists the
    conversations that have no further turn.

    The root stands for the empty sequence; without conversations there is
    none.  A null path counts as empty, and rows without ``conv_id`` take no
    part.  Conversation ids must be unique.  A conversation, and the ids of
    conversations that are equal throughout, must each fit into one row.
    """
    paths = settled(paths.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("path", F.array().cast(paths.schema["path"].dataType)).alias("path")), "trie-paths")
    shards = max(1, math.ceil(paths.count() / SHARD_ROWS))
    dealt = settled(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "trie-shards")
    last = dealt.groupBy("shard").agg(F.max(F.struct("path", "conv_id")).alias("last"))
    above = last.select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "last.conv_id", "last.path", F.lit(False).alias("own"))
    rows = dealt.select("shard", "conv_id", "path", F.lit(True).alias("own")).unionByName(above.where("shard is not null"))
    nodes = settled(rows.groupBy("shard").applyInArrow(_shard_nodes, NODE), "trie-nodes")

    edge = nodes.where("key is not null")
    joined = settled(edge.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in COUNTS), F.array_sort(F.flatten(F.collect_list("ends"))).alias("ends")), "trie-edges")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Children of a node at an edge meet it once for each shard, so a node with many children is no hot key.
    local = edge.select("shard", F.col("key").alias("parent_key")).join(parents, "parent_key")
    inner = nodes.where("key is null")
    result = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends"]
    return (inner.where("parent_key is null").select(result)
            .unionByName(inner.drop("parent_conv_id").join(local, ["shard", "parent_key"]).select(result))
            .unionByName(joined.join(parents, "parent_key", "left").select(result)))
