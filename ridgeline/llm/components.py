"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ridgeline.sources.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, from links ``a``, ``b``.

    Alternates two steps until only stars are left: every node points its
    larger neighbours, then its smaller ones, at the smallest of them all.
    Each round is written to the shared folder; paths shorten by half or more
    in every round.  Nodes without links, and loops, give no row.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        links = settled(_point_lower(_point_higher(links)), "components")
        if _between(links).isEmpty():
            break
    smallest = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(smallest.distinct())


def _between(links: DataFrame) -> DataFrame:
    """Nodes with a smaller neighbour that also have another neighbour; stars have none."""
    ends = F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("smaller")), F.struct(F.col("low").alias("node"), F.lit(0).alias("smaller")))
    return links.select(F.inline(ends)).groupBy("node").agg(F.max("smaller").alias("smaller"), F.count("*").alias("ends")).where("smaller = 1 AND ends > 1")


def _least(value: str, node: str) -> Column:
    """The smallest ``value`` of each ``node``.

    The rows of a node come in order, so the first one tells, and none of
    them has to be kept or joined.
    """
    return F.first(value).over(Window.partitionBy(node).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _point_higher(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("next")),
                   F.struct(F.col("low").alias("node"), F.col("high").alias("next")))
    both = links.select(F.inline(ends)).withColumn("least", _least("next", "node"))
    return both.where(F.col("next") > F.col("node")).select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct()


def _point_lower(links: DataFrame) -> DataFrame:
    """The link to the smallest neighbour stays; the other neighbours are linked to that one instead."""
    return links.withColumn("least", _least("low", "high")).select(
        F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low")).distinct()
