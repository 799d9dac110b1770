"""Benchmark items that occur inside training documents.

Both sides are sets of five-word shingles.  Items are partitioned by the size
of their set, and each partition keeps as many minimum hashes per item as it
takes for any document holding the wanted share of an item to hold at least
one of them.  Documents that hold none are done after one look-up per
shingle; the others are verified by counting the item's shingles they hold.
The search compares hashes of the item against the whole document, so the
length of a document does not weaken it.

An item of fewer than five words is one shingle of its own length, and the
documents are then searched for runs of that length too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ridgeline.llm.text import SHINGLE_WORDS, explode_shingles, words
from ridgeline.sources.tables import read_table, settled

MIN_CONTAINMENT = 0.8
#: Hashes (24 bytes each) that are sent to every task; a larger index is shuffled to instead.
BROADCAST_HASHES = 1_000_000


def _at_hand(index: DataFrame) -> DataFrame:
    """``index``, broadcast if counting it shows that it is small."""
    return F.broadcast(index) if index.count() <= BROADCAST_HASHES else index


def _runs(df: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key`` and the shingles of the texts, those of the further ``lengths`` included."""
    found = explode_shingles(df, "text", key)
    for length in lengths:
        found = found.unionByName(explode_shingles(df, "text", key, length=length))
    return found


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of ``key`` and ``item_id`` where the text holds enough of the item's shingles.

    ``docs`` has ``key`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  ``containment`` is the share of the item's
    distinct shingles found in the documents of that key.  Letter case and
    punctuation don't matter.  Items of fewer than five words are found where
    they occur whole.  Items without an id or without words are never found.
    Repeated rows count once.
    """
    named = items.where(F.col("item_id").isNotNull()).select("item_id", "text", F.size(words(F.col("text"))).alias("words"))
    brief = named.where(F.col("words").between(1, SHINGLE_WORDS - 1))
    lengths = sorted(row.words for row in brief.select("words").distinct().collect())
    listed = explode_shingles(named, "text", "item_id")
    for length in lengths:
        listed = listed.unionByName(explode_shingles(brief.where(F.col("words") == length), "text", "item_id", length=length))
    shingles = settled(listed.distinct(), "item-shingles")
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    ranked = shingles.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))).join(sizes, "item_id")
    largest = F.pow(F.lit(2), F.floor(F.log2("item_shingles")) + 1) - 1  # of the item's size partition
    absent = F.floor(largest * (1 - min_containment) + 1e-9)  # 1 - 0.8 is slightly less than 0.2
    sketches = settled(ranked.where(F.col("rank") <= absent + 1).select("item_id", "shingle"), "item-sketches")

    found = _runs(docs, key, lengths)
    candidates = settled(found.join(_at_hand(sketches), "shingle").select(key, "item_id").distinct(), "candidate-items")
    suspects = candidates.select(F.col(key).alias("suspect")).distinct()
    suspects = docs.join(suspects, docs[key].eqNullSafe(suspects["suspect"]), "left_semi")
    held = _runs(suspects, key, lengths).join(_at_hand(shingles), "shingle").distinct().groupBy(key, "item_id").agg(
        F.count("*").alias("shared_shingles"))
    return held.join(sizes, "item_id").withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).where(
        F.col("containment") >= min_containment).select(key, "item_id", "shared_shingles", "item_shingles", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns."""
    digest = F.sha2(F.col("text"), 256)
    leaks = contained_items(docs.select(digest.alias("digest"), "text"), items, "digest").select("digest").distinct()
    return docs.join(leaks, F.sha2(docs["text"], 256) == leaks["digest"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
