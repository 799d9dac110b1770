"""Toxicity of texts by a string-kernel support vector machine.

Strings are compared by the gapped subsequences of three characters they
share: each occurrence counts less the wider it is spread, so an insult still
matches after characters are inserted or dropped.  The kernel is approximated
from landmark words (Nystroem), and a linear machine separates insulting from
ordinary words in that space.

Only texts carry labels.  The machine therefore learns in rounds: the word
that scores highest stands for its text, and the next machine is fitted on
those words.  Words that clean texts hold never stand for a toxic one.  A text is as toxic as its worst word.

The kernel against fixed landmarks is linear in the subsequences, so the
fitted machine folds into one weight per subsequence, and scoring a text of
any length is a handful of array look-ups per character.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.training import calibrate, held_out, labelled_sample
from ridgeline.sources.tables import read_table

SYMBOLS = 32
SPACE = 0
#: Distances of the second and third character from the first.
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.6
REACH = max(b for _, b in GAPS)
#: Texts are scored in runs of about this many bytes.
BLOCK = 1 << 21
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7


def _symbols() -> np.ndarray:
    """The symbol of each UTF-8 byte: case and accents of Latin letters are dropped."""
    table = np.full(256, 30, np.int32)
    table[0xC0:] = 29
    table[list(b" \t\n\r\f\v")] = SPACE
    table[ord("0"):ord("9") + 1] = 27
    for byte in (*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)):
        table[byte] = (byte | 32) - 96
    for byte in range(0x80, 0xC0):  # the second byte of an accented Latin letter
        base = unicodedata.normalize("NFKD", chr(byte + 0x40)).lower()[0]
        table[byte] = ord(base) - 96 if "a" <= base <= "z" else 28
    return table


SYMBOL_OF = _symbols()


def _subsequences(symbols: np.ndarray):
    """Subsequence code at every position and its weight, one pair per gap pattern."""
    n = len(symbols) - REACH
    first = symbols[:n] * (SYMBOLS * SYMBOLS)
    for a, b in GAPS:
        yield first + symbols[a:a + n] * SYMBOLS + symbols[b:b + n], DECAY ** (b - 2)


def _word_scores(data: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word in the bytes, the space before it included, and its score."""
    symbols = np.concatenate([[SPACE], SYMBOL_OF[data], [SPACE] * (REACH + 1)]).astype(np.int32)
    total = np.zeros(len(symbols) - REACH, np.float32)
    for codes, decay in _subsequences(symbols):
        total += np.float32(decay) * weights[codes]
    gap = symbols[:len(total)] == SPACE
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    if not len(starts):
        return starts, np.zeros(0, np.float32)
    return starts, np.add.reduceat(total, starts)


def _features(words: list[bytes]) -> np.ndarray:
    """Weighted subsequence counts of words, one row each."""
    rows = np.zeros((len(words), SYMBOLS ** 3), np.float32)
    for row, word in zip(rows, words):
        symbols = np.concatenate([[SPACE], SYMBOL_OF[np.frombuffer(word, np.uint8)], [SPACE] * (REACH + 1)])
        for codes, decay in _subsequences(symbols.astype(np.int32)):
            np.add.at(row, codes[:len(word) + 1], np.float32(decay))
    return rows


def _separate(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, share = np.zeros(x.shape[1]), np.where(y > 0, len(y) / 2 / (y > 0).sum(), len(y) / 2 / (y < 0).sum())
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, ca = x[active], cost * share[active]
        step = np.linalg.solve((xa * ca[:, None]).T @ xa + np.eye(len(w)), (xa * ca[:, None]).T @ y[active])
        if np.abs(step - w).max() < 1e-6:
            break
        w = step
    return w


def _plain(word: bytes) -> bytes:
    return word.lower().strip(b".,;:!?()'\"")


def _words(text: bytes) -> set[bytes]:
    return set(map(_plain, text.split())) - {b""}


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: one per subsequence; a text scores the logistic of ``slope * margin + offset``."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Score of the worst word of each text; texts without words get -inf."""
        return self._worst(texts)[0]

    def _worst(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text's worst word and where the space before it is, in runs of bounded size."""
        found, run, size = [], [], 0
        for text in [*texts, None]:
            if text is None or size > BLOCK:
                found.append(self._worst_of_run(run))
                run, size = [], 0
            if text is not None:
                run.append(text)
                size += len(text)
        return tuple(map(np.concatenate, zip(*found)))

    def _worst_of_run(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        best, where = np.full(len(texts), -np.inf), np.full(len(texts), -1)
        joined = np.frombuffer(b"\n".join(texts), np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        starts, scores = _word_scores(joined, self.weights)
        owner = np.searchsorted(ends, starts, "right")
        order = np.lexsort((scores, owner))
        last = order[np.flatnonzero(np.diff(owner[order], append=len(texts)))]
        best[owner[last]], where[owner[last]] = scores[last], starts[last] - (ends - [len(t) + 1 for t in texts])[owner[last]]
        return best, where

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxicity between 0 and 1 of every text, read whole; texts without words have 0."""
        margins = self.margins([(text.as_py() or "").encode("utf-8", "replace") for text in texts])
        worded = np.isfinite(margins)
        chance = 1 / (1 + np.exp(-np.clip(self.slope * np.where(worded, margins, 0) + self.offset, -30, 30)))
        return np.where(worded, chance, 0.0)


def fit(sample: pd.DataFrame, landmarks: int = 256, rounds: int = 6, cost: float = 1.0) -> ToxicityModel:
    """Fit on columns ``text`` and ``label``; a quarter of the texts only calibrates the scores.

    Where that quarter or the rest would have fewer than two texts of a class,
    all texts serve for both.  A sample that lacks one of the classes gives a
    model that calls nothing toxic.
    """
    labels = sample["label"].to_numpy()
    texts = [t.encode("utf-8", "replace") for t in sample["text"]]
    flat = ToxicityModel(np.zeros(SYMBOLS ** 3, np.float32), 0.0, -5.0)
    if min((labels == 1).sum(), (labels == 0).sum()) < 1:
        return flat
    spare = np.arange(len(texts)) % 4 == 3
    learned = ~spare
    if min((labels[part] == value).sum() for part in (spare, learned) for value in (0, 1)) < 2:
        spare = learned = np.ones(len(texts), bool)
    used, toxic = [t for t, s in zip(texts, learned) if s], labels[learned] == 1

    harmless: set[bytes] = set()
    worst = [b""] * len(used)
    for i in np.flatnonzero(~toxic):
        words = _words(used[i])
        harmless |= words
        worst[i] = min(words, key=zlib.crc32, default=b"")
    suspects = {i: _words(used[i]) - harmless for i in np.flatnonzero(toxic)}
    texts_with = Counter(word for words in suspects.values() for word in words)
    # At first the word that most toxic texts and no clean one holds stands for its text.
    for i, words in suspects.items():
        word = max(words, key=lambda w: (texts_with[w], w), default=b"")
        worst[i] = word if texts_with[word] > 1 else b""
    clean: dict[bytes, None] = {}
    for turn in range(rounds):
        if turn:
            _, where = model._worst(used)
            worst = [_plain(next(iter(t[at:].split(maxsplit=1)), b"")) for t, at in zip(used, np.maximum(where, 0))]
        clean |= dict.fromkeys(w for w, bad in zip(worst, toxic) if not bad)
        insults = [w for w, bad in zip(worst, toxic) if bad and w and w not in harmless]
        if not insults:
            return flat
        words = insults + list(clean)
        y = np.array([1.0] * len(insults) + [-1.0] * len(clean))
        marks = [*dict.fromkeys(insults)][:landmarks // 2] + [*clean][-(landmarks // 2):]
        base = _features(marks)
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        values, vectors = np.linalg.eigh(base @ base.T)
        kept = values > 1e-4
        root = vectors[:, kept] / np.sqrt(values[kept])
        x = np.vstack([_features(words[i:i + 512]) @ base.T for i in range(0, len(words), 512)]) @ root
        w = _separate(x, y, cost)
        model = ToxicityModel(((root @ w[:-1]) @ base).astype(np.float32), 1.0, float(w[-1]))

    margin = model.margins([t for t, s in zip(texts, spare) if s])
    return ToxicityModel(model.weights, *calibrate(np.clip(margin, -20, 20), labels[spare]))


def score_column(model: ToxicityModel, text: Column) -> Column:
    """Score of ``text`` under ``model``; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents (``labels.toxic``)."""
    return fit(labelled_sample(docs, labels, "toxic", per_class))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with labels learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
