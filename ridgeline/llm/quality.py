"""Quality of documents from a conditional random field over their lines.

Every line is good or bad.  A linear-chain conditional random field weighs the
line's own features, those of the lines next to it, and how often good and bad
lines follow each other; its forward-backward marginals, weighted by line
length, add up to the quality of the document.

Labels exist for whole documents only, so in training each line carries the
label of its document; lines found in both kinds then pull neither way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.training import calibrate, held_out, labelled_sample
from ridgeline.sources.tables import read_table

BLOCK = 1 << 21
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.5
UPPER, LOWER, DIGIT, SPACE, MARK = range(5)


def _kinds() -> np.ndarray:
    """What each UTF-8 byte counts as; bytes after the first of a letter count as lower case."""
    table = np.full(256, MARK, np.uint8)
    table[0x80:] = LOWER
    table[list(b" \t\n\r\f\v")] = SPACE
    table[ord("0"):ord("9") + 1] = DIGIT
    table[ord("A"):ord("Z") + 1] = UPPER
    table[ord("a"):ord("z") + 1] = LOWER
    return table


KIND_OF = _kinds()
#: Two kinds counted at once, in the halves of one integer.
CASES, SIGNS = (np.where(KIND_OF == low, 1, 0) + (np.where(KIND_OF == high, 1, 0) << 32)
                for low, high in ((UPPER, LOWER), (DIGIT, MARK)))
#: A word is told from the one before it by the sum of these.
NAMES = np.where(KIND_OF == SPACE, 0, np.random.default_rng(0).integers(1, 1 << 40, 256))


def line_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and feature row of every line of the bytes, which end in a line break."""
    ends = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([[0], ends[:-1]])
    length = ends - starts
    share = []
    for table in (CASES, SIGNS):
        counts = np.add.reduceat(table[data], starts)
        share += [(counts & 0xFFFFFFFF) / length, (counts >> 32) / length]

    solid = KIND_OF[data] != SPACE
    first = np.flatnonzero(solid[1:] > solid[:-1]) + 1
    if solid[0]:
        first = np.concatenate([[0], first])
    if not len(first):
        return starts, length, np.column_stack([*share, *np.zeros((4, len(starts)))])
    name = np.add.reduceat(NAMES[data], first)
    line = np.searchsorted(ends, first, "right")
    words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    repeated = np.concatenate([[False], (name[1:] == name[:-1]) & (line[1:] == line[:-1])])
    last = np.flatnonzero(solid[:-1] > solid[1:])  # the bytes end in a line break
    marked = KIND_OF[data[last]] == MARK
    count = lambda flags: np.bincount(line[flags], minlength=len(starts)) / words
    return starts, length, np.column_stack([
        *share, count(repeated), count(marked), count(marked & (KIND_OF[data[first]] == MARK)), np.minimum(length / words, 30) / 30])


def _inputs(features: np.ndarray, length: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Own, previous and next line's features with coarse steps, and a constant."""
    own = np.hstack([features, features > 0.1, features > 0.4, (length < 40)[:, None]]).astype(np.float32)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[opens] = 0
    after[np.roll(opens, -1)] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)])


def _marginals(emit: np.ndarray, follow: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected count of each pair of neighbouring states.

    ``emit`` is the log-odds of good per line, ``follow`` the 2 x 2 log weights
    of neighbouring states.  Documents step through their lines side by side.
    """
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    rows = [heads[:np.searchsorted(-sizes, -t, "left")] + t for t in range(longest)]
    local = np.exp(np.column_stack([np.minimum(0, -emit), np.minimum(0, emit)]))
    step, alpha, beta = np.exp(follow), np.empty_like(local), np.ones_like(local)
    pairs = np.zeros((2, 2))
    for t, at in enumerate(rows):
        now = local[at] * (alpha[at - 1] @ step if t else 1)
        alpha[at] = now / now.sum(1, keepdims=True)
    for at in rows[:0:-1]:
        back = local[at] * beta[at]
        joint = alpha[at - 1][:, :, None] * step * back[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back = back @ step.T
        beta[at - 1] = back / back.sum(1, keepdims=True)
    both = alpha * beta
    return both[:, 1] / both.sum(1), pairs


def _lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and length of all lines of the texts, and each text's number of lines."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, length, features = line_features(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0)
    opens = np.cumsum(sizes) - sizes
    return _inputs(features, length, opens), length, sizes


@dataclass(frozen=True)
class QualityModel:
    """Weights of line inputs and of neighbouring states, and the logistic that calibrates a document's share."""

    emit: np.ndarray
    follow: np.ndarray
    slope: float
    offset: float

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted probability that a document's lines are good."""
        inputs, length, sizes = _lines(texts)
        good, _ = _marginals(inputs @ self.emit, self.follow, sizes)
        opens = np.cumsum(sizes) - sizes
        return np.add.reduceat(good * length, opens) / np.add.reduceat(length, opens)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality between 0 and 1 of every text, read whole."""
        out, run, size = [np.zeros(0)], [], 0
        for text in texts:
            run.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(run[-1])
            if size > BLOCK:
                out.append(self.shares(run))
                run, size = [], 0
        if run:
            out.append(self.shares(run))
        return 1 / (1 + np.exp(-(self.slope * np.concatenate(out) + self.offset)))


def fit(sample: pd.DataFrame, rounds: int = 200, penalty: float = 1e-3) -> QualityModel:
    """Fit on columns ``text`` and ``label`` by gradient steps on the likelihood of the line labels.

    A quarter of the texts only calibrates the scores.  A sample that lacks
    one of the classes gives a model that scores everything alike.
    """
    labels = sample["label"].to_numpy()
    texts = [t.encode("utf-8", "replace") for t in sample["text"]]
    spare = np.arange(len(texts)) % 4 == 3
    width = _lines([b"a"])[0].shape[1]
    if min((labels[s] == v).sum() for s in (spare, ~spare) for v in (0, 1)) < 2 if len(texts) else True:
        return QualityModel(np.zeros(width), np.zeros((2, 2)), 0.0, 1.0)
    inputs, _, sizes = _lines([t for t, s in zip(texts, spare) if not s])
    truth = np.repeat(labels[~spare], sizes)
    same = np.bincount(labels[~spare], np.maximum(sizes - 1, 0), 2)
    seen = np.concatenate([inputs.T @ truth, np.diag(same).ravel()])
    theta, mean, square = np.zeros(width + 4), 0.0, 0.0
    for i in range(1, rounds + 1):
        good, pairs = _marginals(inputs @ theta[:width], theta[width:].reshape(2, 2), sizes)
        slope = (seen - np.concatenate([inputs.T @ good, pairs.ravel()])) / len(truth) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    model = QualityModel(theta[:width], theta[width:].reshape(2, 2), 1.0, 0.0)
    share = model.shares([t for t, s in zip(texts, spare) if s])
    slope, offset = calibrate(share, labels[spare])
    return QualityModel(model.emit, model.follow, slope, offset)


def score_column(model: QualityModel, text: Column) -> Column:
    """Score of ``text`` under ``model``; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A model fitted on a bounded sample of the labelled documents (``labels.quality``)."""
    return fit(labelled_sample(docs, labels, "quality", per_class))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with labels learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
