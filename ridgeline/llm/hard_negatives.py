"""Hard negatives: rows of another label that score close to an anchor, but clearly below its positives.

Every vector is kept with the mean and the deviation of each of its segments.
For two segments of n components the inner product lies within n times the
product of the means, plus or minus n times the product of the deviations.
These bounds, first over long segments and then over short ones, leave out the
vectors that no anchor can need; the others are scored exactly.

Anchors and vectors meet in blocks, one task for each block of anchors and
slice of vectors, and the best of every slice are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.matrices import flat_lists, padded
from ridgeline.sources.tables import settled

POSITIVES = 5
NEGATIVES = 10
#: A negative's score in percent of the positive's.
LEAST_PERCENT = 30
MOST_PERCENT = 90
#: Parts of one unit that components are rounded down to, so that scores are whole numbers.
STEPS = 256

#: Components in a short segment, and short segments in a long one.
SEGMENT = 4
JOINED = 4
SLICE_ROWS = 8192
BLOCK_ANCHORS = 8192
#: Scores held at once.
TILE_SCORES = 1 << 21


def usable(vector: Column) -> Column:
    """False for null vectors and those with a component that is null, infinite or not a number."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _summary_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the mean and the deviation of every short segment of the last column."""
    for batch in batches:
        values, begins, sizes = flat_lists(pa.chunked_array([batch.column(batch.num_columns - 1)]))
        count = -(-int(sizes.max(initial=1)) // SEGMENT)
        parts = padded(values.to_numpy(), begins, sizes, count * SEGMENT).reshape(len(sizes), count, SEGMENT)
        sides = [pa.array(list(side), pa.list_(pa.float64())) for side in (parts.mean(axis=2), parts.std(axis=2))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *sides], [*batch.schema.names, "means", "deviations"])


@dataclass
class Block:
    """Vectors with their ids, labels and segment summaries, the longest segments first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Block:
        count = -(-width // (SEGMENT * JOINED)) * JOINED

        def matrix(name: str, columns: int) -> np.ndarray:
            values, begins, sizes = flat_lists(table[name])
            return padded(values.to_numpy(), begins, sizes, columns)

        means, deviations = matrix("means", count), matrix("deviations", count)
        grouped = means.reshape(len(means), -1, JOINED)
        wide = np.sqrt(np.square(deviations).reshape(grouped.shape).mean(axis=2) + grouped.var(axis=2))
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix("vector", width),
                   [(SEGMENT * JOINED, grouped.mean(axis=2), wide), (SEGMENT, means, deviations)])


def _needed(anchors: Block, rows: Block, some: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``some`` of the rows that may score between ``low`` and ``high`` for an anchor that wants them."""
    kept = np.arange(len(some))
    for size, means, deviations in anchors.levels:
        level = next(one for one in rows.levels if one[0] == size)
        middle = size * (means @ level[1][some[kept]].T)
        reach = size * (deviations @ level[2][some[kept]].T)
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding must not leave a row out
        kept = kept[(wanted[:, kept] & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])).any(axis=0)]
    return kept


def _best(anchors: Block, rows: Block, same_label: bool, low: np.ndarray, high: np.ndarray, count: int) -> list[tuple]:
    """For each column of ``low`` and ``high``: anchor places, scores and ids of the ``count`` best rows between them."""
    best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for _ in range(low.shape[1])]
    low = low.copy()
    step = max(1, TILE_SCORES // max(len(anchors.ids), 1))
    for begin in range(0, len(rows.ids), step):
        some = np.arange(begin, min(begin + step, len(rows.ids)))
        wanted = (anchors.labels[:, None] == rows.labels[some]) == same_label
        wanted &= anchors.ids[:, None] != rows.ids[some]
        kept = _needed(anchors, rows, some, wanted, low.min(axis=1), high.max(axis=1))
        if not len(kept):
            continue
        some, wanted = some[kept], wanted[:, kept]
        scores = anchors.vectors @ rows.vectors[some].T
        for i, (at, score, ids) in enumerate(best):
            fit = np.where(wanted & (scores >= low[:, i, None]) & (scores <= high[:, i, None]), scores, -np.inf)
            least = np.partition(fit, -count, axis=1)[:, -count] if len(some) > count else np.full(len(fit), -np.inf)
            one, other = np.nonzero((fit >= least[:, None]) & (fit > -np.inf))
            at, score, ids = np.append(at, one), np.append(score, fit[one, other]), np.append(ids, rows.ids[some[other]])
            order = np.lexsort((ids, -score, at))
            place = np.arange(len(order)) - np.searchsorted(at[order], at[order])
            order, last = order[place < count], order[place == count - 1]
            best[i] = at[order], score[order], ids[order]
            low[at[last], i] = np.maximum(low[at[last], i], score[last])
    return best


def _width(*tables: pa.Table) -> int:
    return max(int(flat_lists(table["vector"])[2].max(initial=1)) for table in tables)


def _positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score"]
    if not len(anchors) or not len(rows):
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    width = _width(anchors, rows)
    one, other = Block.of(anchors, width), Block.of(rows, width)
    open_ends = np.full((len(one.ids), 1), np.inf)
    (at, score, ids), = _best(one, other, True, -open_ends, open_ends, count)
    return pa.table([pa.array(one.ids[at]), pa.array(ids), pa.array(score.astype(np.int64))], names)


def _negatives(anchors: pa.Table, rows: pa.Table, count: int, least: int, most: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not len(anchors) or not len(rows):
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    width = _width(anchors, rows)
    one, other = Block.of(anchors, width), Block.of(rows, width)
    found, begins, sizes = flat_lists(anchors["positives"])
    ids, scores = (padded(found.field(f).to_numpy(), begins, sizes, int(sizes.max())) for f in ("positive_id", "positive_score"))
    given = np.arange(ids.shape[1]) < sizes[:, None]
    low = np.where(given, -(-least * scores // 100), np.inf)
    high = np.where(given, most * scores // 100, -np.inf)
    parts = []
    for i, (at, score, negatives) in enumerate(_best(one, other, False, low, high, count)):
        parts.append((one.ids[at], ids[at, i], scores[at, i], negatives, score.astype(np.int64)))
    return pa.table([pa.array(np.concatenate(column)) for column in zip(*parts)], names)


def _dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
    """Rows dealt to parts by id, once for each part of the other side."""
    return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_parts))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))))


def _first(df: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, steps: int = STEPS) -> DataFrame:
    """For every anchor and each of its ``positives`` nearest rows of the same label, the ``negatives`` best hard negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says
    which rows are anchors.  Components are rounded down to ``1 / steps``, and
    scores are the inner products of the whole numbers this gives, exact below
    2**53.  Higher scores come first, then smaller ids.  A negative has another
    label and ``least_percent`` to ``most_percent`` of the positive's score.

    Rows without id, label or embedding, or with a component that is null or
    not finite, take no part.  Of two vectors the shorter one counts as filled
    up with zeros.  Rows that share an id are one anchor, by the smallest label
    and vector, and never each other's positives.  Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    rows = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), whole.alias("vector"))
    fields = "vec_id long, label long, anchor boolean, vector array<double>, means array<double>, deviations array<double>"
    rows = settled(rows.mapInArrow(_summary_batches, fields), "vector-summaries")
    anchors = rows.where("anchor").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector", "means", "deviations")).alias("row")).select("vec_id", "row.*")
    slices = max(1, math.ceil(rows.count() / SLICE_ROWS))
    blocks = max(1, math.ceil(rows.where("anchor").count() / BLOCK_ANCHORS))
    cell = ["block", "slice"]
    dealt = _dealt(rows.drop("anchor"), "slice", slices, "block", blocks).groupBy(*cell)

    near = _dealt(anchors, "block", blocks, "slice", slices).groupBy(*cell).cogroup(dealt).applyInArrow(
        lambda one, other: _positives(one, other, positives), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = settled(anchors.join(near, "vec_id"), "anchors-with-positives")
    found = _dealt(asked, "block", blocks, "slice", slices).groupBy(*cell).cogroup(dealt).applyInArrow(
        lambda one, other: _negatives(one, other, negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
