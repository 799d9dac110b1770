"""Exact duplicates of documents, found by comparing chunk recipes.

A text is cut into chunks where its own content says so, which makes equal
texts cut alike.  A chunk is named by a short hash, and a dictionary of all
chunks verifies with a SHA-256 digest that no two different chunks share a
name.  Documents are then equal when their ordered lists of names are.  Only
names and digests, a few hundredths of the text, are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table, settled

#: 256 to 4,096 characters up to the end of a line or sentence; 4,096 where there is none.
CHUNK = r"(?s).{255,4095}?(?:\n|[.!?] )|.{1,4096}"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    ``keep_id`` is the largest ``doc_id`` of the group and ``kept`` marks that
    row.  A null text counts as empty; all empty texts are one group.  Rows
    that repeat both id and text are the same document: they are counted in
    ``group_size`` and stay or go together, as do the rows of a group without
    any id.  Other columns are ignored.
    """
    chunks = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CHUNK), 0)
    recipes = settled(docs.select(
        F.col("doc_id"), text_digest(F.col("text")).alias("text_sha256"), chunks.alias("chunk")).select(
        "doc_id", "text_sha256",
        F.transform("chunk", lambda c: F.struct(F.xxhash64(c).alias("name"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")),
        "chunk-recipes")

    listed = recipes.select("text_sha256", F.explode("chunks").alias("chunk")).select("text_sha256", "chunk.*")
    # Both are nearly always empty; as stored tables their size is known, so nothing is shuffled to meet them.
    shared_names = settled(listed.groupBy("name").agg(F.min("digest").alias("one"), F.max("digest").alias("other")).where(
        F.col("one") != F.col("other")).select("name"), "shared-chunk-names")
    disputed = settled(listed.join(shared_names, "name", "left_semi").select("text_sha256").distinct(), "disputed-recipes").withColumn(
        "disputed", F.lit(True))
    # Where a name stands for two chunks, the documents that hold it list digests instead.
    named = recipes.join(disputed, "text_sha256", "left").select(
        "doc_id", "text_sha256",
        F.when(F.col("disputed"), F.transform("chunks", lambda c: F.hex(c["digest"])))
        .otherwise(F.transform("chunks", lambda c: F.hex(c["name"]))).alias("recipe"))
    groups = named.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (text_digest(docs["text"]) == gone["gone_text"]), "left_anti")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, one row per document."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
