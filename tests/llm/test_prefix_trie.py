"""The prefix trie against a plain walk over every prefix of every conversation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import prefix_trie
from ridgeline.llm.chat_format import message_records

FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def plain_trie(said: dict[int, tuple]) -> set[tuple]:
    """Every node as a tuple of ``FIELDS``, from the turns of each conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(said.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    nodes = set()
    for top, convs in members.items():
        below = [p for p in members if p[:len(top)] == top]
        children = [p for p in below if len(p) == len(top) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        nodes.add((convs[0], len(top), members[top[:-1]][0] if top else None, len(convs), len(children), len(leaves), saved,
                   tuple(c for c in convs if said[c] == top)))
    return nodes


def trie_of(spark, said: dict[int, tuple]) -> set[tuple]:
    rows = [(conv, [(role, text) for role, text in turns]) for conv, turns in said.items()]
    table = spark.createDataFrame(rows, "conv_id long, said array<struct<role:string,content:string>>")
    found = prefix_trie.prefix_trie(table.select("conv_id", prefix_trie.turn_path(F.col("said")).alias("path"))).collect()
    nodes = {(*(r[f] for f in FIELDS[:-1]), tuple(r.ends)) for r in found}
    assert len(nodes) == len(found)
    return nodes


@pytest.mark.parametrize("shard, columns", [(4096, 64), (7, 2), (1, 1)])
def test_nodes_across_shards(spark, monkeypatch, shard, columns):
    """Shared starts, copies, conversations without turns, and nodes that span many shards; turns are made up for the test."""
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard)
    monkeypatch.setattr(prefix_trie, "COLUMNS", columns)
    rng = random.Random(shard)
    said = {c: tuple((rng.choice("ua"), "x" * rng.randint(0, 2)) for _ in range(rng.randint(0, 5))) for c in rng.sample(range(1000), 60)}
    said |= {2000 + i: (("u", "hot"), ("a", "copy")) for i in range(25)}
    assert trie_of(spark, said) == plain_trie(said)


def test_long_and_few_conversations(spark):
    long = tuple(("u", str(i % 3)) for i in range(300))
    said = {5: long, 3: long[:200] + (("a", "é"),), 9: ()}
    assert trie_of(spark, said) == plain_trie(said)
    assert trie_of(spark, {4: ()}) == {(4, 0, None, 1, 0, 1, 0, (4,))}
    assert trie_of(spark, {}) == set()


def test_rows_with_nulls(spark):
    """Null roles and texts are empty, null turns come first, rows without a conversation take no part; made up for the test."""
    rows = [(1, 1, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 0, "user", "x"), (2, 0, "", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    paths = message_records(table).select("conv_id", prefix_trie.turn_path(F.col("messages")).alias("path"))
    found = {(r.depth, r.conv_id, r.n_convs, r.n_children) for r in prefix_trie.prefix_trie(paths).collect()}
    assert found == {(0, 1, 2, 1), (1, 1, 2, 2), (2, 1, 1, 0), (2, 2, 1, 0)}
