"""Bounded labelled samples that the classifiers learn from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int,
                    max_chars: int = 20_000) -> pd.DataFrame:
    """Texts and 0/1 labels of at most ``per_class`` learnable documents of each class.

    Documents are taken in the order of a hash of their id, so the sample is
    the same on every run.  Rows without a label or text, and texts longer
    than ``max_chars``, are not learned from; scoring has no such bounds.
    """
    learnable = labels.where(F.col(target).isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("sample_id"), F.col(target).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = (learnable.where(F.col("label") == value)
                .orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class))
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("sample_id"), "text").where(F.length("text") <= max_chars)
    # At most 2 * per_class ids, so this side always fits a broadcast.
    found = texts.join(F.broadcast(picked), "sample_id").select("sample_id", "text", "label").toPandas()
    return found.sort_values(["sample_id", "text"], ignore_index=True)[["text", "label"]]


def calibrate(value: np.ndarray, label: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns ``value`` into the chance of label 1."""
    x, fitted = np.column_stack([value, np.ones(len(value))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(2)
        fitted += np.clip(np.linalg.solve(curve, x.T @ (label - chance) - penalty * fitted), -5, 5)
    return float(fitted[0]), float(fitted[1])
