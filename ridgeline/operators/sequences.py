"""Dense ids for stored rows, given in two passes without sorting or moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.tables import settled


def _rows_before(df: DataFrame, order: str, within: str | None = None) -> DataFrame:
    """``df`` with the sum of ``rows`` over all earlier rows as ``before``."""
    window = (Window.partitionBy(within) if within else Window).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("before", F.coalesce(F.sum("rows").over(window), F.lit(0)))


def numbered(stored: DataFrame, name: str, first: int = 1) -> DataFrame:
    """The rows of a plain Parquet read, with ids ``first``, ``first + 1`` and so on as ``name``.

    Ids follow the part files and the rows in them, so they are the same
    whenever the rows are read again.  One pass counts the rows of each part;
    the next adds the counts of earlier parts to each row's place in its own.
    Only those counts, one row per part, are put in order by a single task.
    """
    part = F.col("_metadata.file_name")
    counts = stored.select(part.alias("part")).groupBy("part").agg(F.count("*").alias("rows"))
    shifts = settled(_rows_before(counts, "part").select("part", "before"), "id-shifts")
    placed = stored.select(F.struct(*stored.columns).alias("row"), part.alias("part"), F.col("_metadata.row_index").alias("place"))
    return placed.join(shifts, "part").select((F.col("place") + F.col("before") + F.lit(first)).alias(name), "row.*")


def numbered_without(stored: DataFrame, name: str, group: str, left_out: DataFrame, first: int = 1) -> DataFrame:
    """``numbered`` for the rows whose ``group`` is not listed in ``left_out``; the others are dropped and take no ids.

    Rows of one group must follow each other within a part, so that a run of
    rows has one count.  A NULL group is a group like any other.
    """
    part, place = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    runs = (stored.select(part.alias("part"), F.col(group).alias("run"), place.alias("place"))
                  .groupBy("part", "run").agg(F.min("place").alias("start"), F.count("*").alias("rows")))
    runs = runs.join(left_out.select(F.col(group).alias("out")), F.col("run").eqNullSafe(F.col("out")), "left_anti")
    parts = _rows_before(runs.groupBy("part").agg(F.sum("rows").alias("rows")), "part")
    shifts = (_rows_before(runs, "start", within="part").join(parts.select("part", F.col("before").alias("earlier")), "part")
              .select(F.struct("part", "run").alias("key"), (F.col("earlier") + F.col("before") - F.col("start")).alias("shift")))
    shifts = settled(shifts, "id-shifts")
    placed = stored.select(F.struct(*stored.columns).alias("row"), F.struct(part.alias("part"), F.col(group).alias("run")).alias("at"),
                           place.alias("place"))
    return placed.join(shifts, F.col("at").eqNullSafe(F.col("key"))).select(
        (F.col("place") + F.col("shift") + F.lit(first)).alias(name), "row.*")
