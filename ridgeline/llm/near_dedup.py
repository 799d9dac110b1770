"""Near duplicates of documents by order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it has occurred before.  Every sketch takes the two labelled shingles with the
smallest hashes and keeps the order in which they stand in the text, so texts
agree on a sketch when they share both words and their order.  Texts that
agree on a sketch are compared with one leader of their group, a different one
for each sketch, and links are verified by aligning the two sequences within a
band.  Linked texts form classes.

Texts of a group that are then still in different classes are searched
further.  They are grouped by their rarest shingles, one of which any two near
duplicates share, and all texts of different classes in such a group meet each
other: their shared shingles are counted, first by a bound from short bitmaps,
and those that share enough are aligned.  So only texts that no leader joins
cost more than a few comparisons.

Texts that are equal up to letter case and punctuation are joined before any
sketch is compared, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ridgeline.llm.components import components
from ridgeline.llm.text import SHINGLE_WORDS, words
from ridgeline.sources.tables import read_table, settled

MIN_SIMILARITY = 0.8
#: Texts of similarity 0.8 agree on a sketch with a chance of about 0.64, so one pair in 200,000 agrees on none.
SKETCHES = 12
#: Words of 64 bits in the bitmap that bounds how many shingles two texts share.
BITMAP_WORDS = 16
#: Texts of one group that one task compares with the rest of the group.
GROUP_PART = 1024
#: Shingles before a rare one that tell whether two texts have met already.
LOOK_BACK = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Words sketched at once, beyond which a batch is cut between texts.
RUN_WORDS = 1 << 20


def content_key(text: Column) -> Column:
    """Equal for texts with the same words in the same order, and for equal texts without words."""
    listed = words(text)
    return F.md5(F.when(F.size(listed) > 0, F.array_join(listed, " ")).otherwise(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")))))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def labelled_shingles(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of texts whose word hashes end at ``ends``, and where each text's shingles end.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    sizes = np.diff(ends, prepend=0)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    stops = np.cumsum(counts)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - (stops - counts)[text] + (ends - sizes)[text]
    padded = np.concatenate([hashes.view(np.uint64), np.zeros(SHINGLE_WORDS, np.uint64)])
    shingles = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE_WORDS):
        word = padded[at + i]
        shingles = _mixed(shingles + np.where(at + i < ends[text], word, np.uint64(0)) + np.uint64(i + 1))
    own = shingles + _mixed(text.astype(np.uint64) + np.uint64(1))  # tells texts apart
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order[1:]] != own[order[:-1]]]) if len(order) else np.zeros(0, bool)
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        label = np.empty(len(order), np.uint64)
        label[order] = np.arange(len(order)) - first
        shingles = np.where(label > 0, _mixed(shingles ^ _mixed(label)), shingles)
    return shingles, stops


def sketches(hashes: np.ndarray, ends: np.ndarray, number: int) -> np.ndarray:
    """``number`` order-MinHash keys of every text that has words, one row each."""
    shingles, stops = labelled_shingles(hashes, ends)
    sizes = np.diff(stops, prepend=0)
    sizes, heads = sizes[sizes > 0], (stops - sizes)[sizes > 0]
    out = np.empty((len(sizes), number), np.int64)
    for i in range(number if len(sizes) else 0):
        drawn = _mixed(shingles ^ _mixed(np.uint64([i + 101]))[0])
        pair = []
        for _ in range(2):
            least = np.minimum.reduceat(drawn, heads)
            where = np.flatnonzero(drawn == np.repeat(least, sizes))
            where = where[np.searchsorted(where, heads)]
            drawn[where] = np.uint64(0xFFFFFFFFFFFFFFFF)
            pair.append(where)
        low, high = np.minimum(*pair), np.maximum(*pair)
        out[:, i] = _mixed(_mixed(shingles[low]) + shingles[high] + np.uint64(i)).view(np.int64)
    return out


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), (offsets - offsets[0])[1:].astype(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Replaces the word hashes, the last column, by the sketch keys; texts without words get none."""
    for batch in batches:
        hashes, ends = _flat(batch.column(batch.num_columns - 1))
        keys, low = [], 0
        while low < len(ends):
            begin = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, begin + RUN_WORDS)))
            some = ends[low:high] - begin
            made = iter(sketches(hashes[begin:ends[high - 1]], some, count))
            keys += [next(made) if size else np.zeros(0, np.int64) for size in np.diff(some, prepend=0)]
            low = high
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names[:-1], "keys"])


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Share of labelled shingles that align in order, out of all that either text has.

    Matches further apart than the band are left out: shifting them there
    takes more differences than ``least`` allows.
    """
    most = min(len(one), len(other)) / max(len(one), len(other), 1)
    if most < least:
        return 0.0
    _, at, to = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(one) + len(other))
    near = np.abs(at - to) <= band
    path = to[near][np.argsort(at[near])]
    aligned = len(path)
    if (np.diff(path) < 0).any():
        tails: list[int] = []
        for place in path.tolist():
            spot = bisect_left(tails, place)
            tails[spot:spot + 1] = [place]
        aligned = len(tails)
    return aligned / max(len(one) + len(other) - aligned, 1)


def _verify_batches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("one", "other"):
            shingles, stops = labelled_shingles(*_flat(batch.column(name)))
            sides.append(np.split(shingles, stops[:-1]))
        same = pa.array([aligned_similarity(x, y, least) >= least for x, y in zip(*sides)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(same)


def _verified(pairs: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` of texts that are near duplicates, stored."""
    both = (pairs.join(found.select(F.col("content").alias("a"), F.col("text").alias("one")), "a")
            .join(found.select(F.col("content").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", word_hashes(F.col("one")).alias("one"), word_hashes(F.col("other")).alias("other")))
    return settled(both.mapInArrow(lambda batches: _verify_batches(batches, least), "a string, b string").distinct(), "near-links")


def _classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Every ``content`` of ``texts`` with the class that ``links`` put it in as ``label``, stored."""
    return settled(texts.join(components(links).withColumnRenamed("node", "content"), "content", "left").select(
        "content", F.coalesce("component", "content").alias("label")), "near-labels")


def _divided(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts in those ``groups`` that hold more than one class, with their class, stored."""
    named = groups.join(classes, "content")
    several = named.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    return settled(named.join(several, "key").select("content", "label").distinct(), "near-apart")


def bitmaps(shingles: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A row of bits for every text, each telling whether an odd number of its shingles fall there.

    Two rows differ in no more bits than there are shingles that only one of the texts has.
    """
    text = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
    spread = _mixed(shingles)
    out = np.zeros((len(stops), BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(out, (text, (spread >> np.uint64(32)) % np.uint64(BITMAP_WORDS)), np.uint64(1) << (spread >> np.uint64(58)))
    return out.view(np.int64)


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the word hashes, the last column, by the labelled shingles and their bitmap."""
    for batch in batches:
        shingles, stops = labelled_shingles(*_flat(batch.column(batch.num_columns - 1)))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()), pa.array(shingles.view(np.int64)))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(stops) + 1) * BITMAP_WORDS, pa.int32()), pa.array(bitmaps(shingles, stops).ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, bits], [*batch.schema.names[:-1], "shingles", "bits"])


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``content``, ``shingles`` and ``bits`` of every text (``content``, ``text``), stored."""
    hashed = texts.select("content", word_hashes(F.col("text")).alias("hashes"))
    return settled(hashed.mapInArrow(_shingle_batches, "content string, shingles array<long>, bits array<long>"), "near-shingles")


def _rare_places(sets: DataFrame, least: float) -> DataFrame:
    """The rarest shingles of every text, each with its ``place``, those just ``before`` it and the text's ``size``.

    With the shingles of every text in one order, the rarest first, two near
    duplicates share one among the first of both: were there none, too few
    would be left to share.
    """
    listed = sets.select("content", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = listed.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("content")
    ordered = own.orderBy("texts", "shingle")
    # Shingles of one text only come first in it; they are counted but match nothing.
    placed = listed.join(shared, "shingle").withColumn(
        "place", F.row_number().over(ordered) + F.col("size") - F.count("*").over(own)).withColumn(
        "before", F.collect_list("shingle").over(ordered.rowsBetween(-LOOK_BACK, -1)))
    return settled(placed.where(F.col("place") <= F.col("size") * (1 - least) + 1 + 1e-6).select("content", "shingle", "size", "place", "before"),
                   "near-rare-shingles")


def _shared_needed(least: float) -> Column:
    """Shingles that two texts of ``size`` and ``its_size`` share at least if they are near duplicates."""
    return (F.col("size") + F.col("its_size")) * (least / (1 + least)) - 1e-6


def _enough_left(least: float) -> Column:
    """Whether what follows a shared shingle in both texts can be enough for the similarity."""
    return F.least(F.col("size") - F.col("place"), F.col("its_size") - F.col("its_place")) + 1 >= _shared_needed(least)


def _remaining_pairs(places: DataFrame, classes: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of different ``classes`` (``content``, ``label``) that share enough shingles to be near duplicates.

    What follows the first shared shingle must be enough for the similarity;
    this refuses texts that have only a common passage.  Texts that share an
    earlier shingle too have met there.  A large group is dealt to several
    tasks.
    """
    named = places.join(classes, "content")
    wide = named.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high")).where(
        "low < high").select("shingle", F.ceil(F.col("texts") / GROUP_PART).alias("parts"))
    met = named.join(wide, "shingle").join(sets.select("content", "bits"), "content")
    every = met.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                       *(F.col(c).alias(f"its_{c}") for c in ("content", "label", "size", "place", "before", "bits")))
    differing = sum((F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("its_bits", F.lit(i)))) for i in range(BITMAP_WORDS)), F.lit(0))
    most = (F.col("size") + F.col("its_size") - differing) / 2
    pairs = met.withColumn("part", F.pmod(F.xxhash64("content"), "parts")).join(every, ["shingle", "part"]).where(
        (F.col("content") < F.col("its_content")) & (F.col("label") != F.col("its_label")) & ~F.arrays_overlap("before", "its_before") & _enough_left(least)
        & (most >= _shared_needed(least))).select(F.col("content").alias("a"), F.col("its_content").alias("b")).distinct()
    one = sets.select(F.col("content").alias("a"), F.col("shingles").alias("one"), F.size("shingles").alias("size"))
    other = sets.select(F.col("content").alias("b"), F.col("shingles").alias("other"), F.size("shingles").alias("its_size"))
    return settled(settled(pairs, "near-candidates").join(one, "a").join(other, "b").where(
        F.size(F.array_intersect("one", "other")) >= _shared_needed(least)).select("a", "b"), "near-candidates")


def _further_links(groups: DataFrame, classes: DataFrame, found: DataFrame, least: float) -> DataFrame | None:
    """Links between texts of one group that comparing them with its leader left in different ``classes``; None if there are none."""
    apart = _divided(groups.where("members > 2"), classes)
    if apart.isEmpty():
        return None
    sets = _shingle_sets(found.join(apart, "content", "left_semi").dropDuplicates(["content"]))
    links = _verified(_remaining_pairs(_rare_places(sets, least), apart, sets, least), found, least)
    return None if links.isEmpty() else links


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after those that ``links`` connect have become one."""
    ends = links.join(classes.select(F.col("content").alias("a"), F.col("label").alias("one")), "a").join(
        classes.select(F.col("content").alias("b"), F.col("label").alias("other")), "b").select(F.col("one").alias("a"), F.col("other").alias("b"))
    return classes.join(components(ends).withColumnRenamed("node", "label"), "label", "left").select(
        "content", F.coalesce("component", "label").alias("label"))


def _named_classes(docs: DataFrame, min_similarity: float, sketch_count: int) -> DataFrame:
    """The result of ``near_duplicate_classes`` with a hash of each row's text as ``text_hash``."""
    source = docs.select("doc_id", "text")
    hashed = source.select("doc_id", F.xxhash64("text").alias("text_hash"), content_key(F.col("text")).alias("content"),
                           word_hashes(F.col("text")).alias("hashes"))
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, content string"
    drawn = settled(hashed.mapInArrow(lambda batches: _sketch_batches(batches, sketch_count), f"{fields}, keys array<long>"), "order-sketches")

    # One row stands for all copies of a text.
    texts = drawn.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    members = texts.select("content", F.explode("keys").alias("key"))
    leaders = members.groupBy("key").agg(F.min_by("content", F.xxhash64("content", "key")).alias("leader"), F.count("*").alias("members"))
    groups = settled(members.join(leaders.where(F.col("members") > 1), "key"), "near-groups")
    pairs = settled(groups.where(F.col("content") != F.col("leader")).select(
        F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")).distinct(), "near-candidates")

    wanted = pairs.select(F.col("a").alias("content")).unionByName(pairs.select(F.col("b").alias("content"))).distinct()
    wanted = texts.select("content", "doc_id").join(wanted, "content").select(F.col("content").alias("wanted"), F.col("doc_id").alias("wanted_id"))
    source = source.withColumn("content", content_key(F.col("text")))
    found = settled(source.join(wanted, (source["content"] == wanted["wanted"]) & source["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi").select(
        "content", "text"), "near-texts")
    links = _verified(pairs, found, min_similarity)
    classes = _classes(found.select("content").distinct(), links)
    further = _further_links(groups.drop("leader"), classes, found, min_similarity)
    if further is not None:
        links, classes = links.unionByName(further).distinct(), _joined(classes, further)

    linked = links.select(F.col("a").alias("content")).unionByName(links.select(F.col("b").alias("content"))).groupBy("content").agg(
        F.count("*").alias("links"))
    grouped = classes.join(linked, "content").select("content", F.col("label").alias("component"), "links")
    named = drawn.select("doc_id", "text_hash", "content").join(grouped, "content", "left").select(
        "doc_id", "text_hash", F.coalesce("component", "content").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    classes = named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "component").select(
        "doc_id", "class_id", "class_size", "links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "text_hash")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, sketch_count: int = SKETCHES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its class of near duplicates.

    ``class_id`` is the smallest ``doc_id`` of the class, ``class_size`` its
    number of rows, ``links`` how many other texts the row's text was found
    alike with, and ``kept`` marks the row that stands for the class.  Null
    counts as empty; texts without words are near duplicates only of equal
    texts.  Rows that repeat id and text stay or go together, as do the rows
    of a class without any id.  Other columns are ignored.
    """
    return _named_classes(docs, min_similarity, sketch_count).drop("text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stand for their class, with all their columns."""
    stay = _named_classes(docs, MIN_SIMILARITY, SKETCHES).where("kept").select(
        F.col("doc_id").alias("stays"), F.col("text_hash").alias("stays_hash")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]) & (F.xxhash64(docs["text"]) == stay["stays_hash"]), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents, one row per document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
