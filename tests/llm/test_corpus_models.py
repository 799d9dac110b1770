"""The text classifiers: accuracy on labels they have not learned from, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ridgeline.llm import quality, toxicity
from ridgeline.sources.tables import read_table


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.91), (quality.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    """These tables have some 300 toxic texts to learn from; accuracy grows with them."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = job(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id").toPandas()
    assert rows["score"].between(0, 1).all()
    assert (rows["predicted"] == rows[label]).mean() > least
    ranks = rows["score"].rank()
    ones = rows[label] == 1
    assert (ranks[ones].mean() - (ones.sum() + 1) / 2) / (~ones).sum() > least


@pytest.mark.parametrize("module", [toxicity, quality])
def test_odd_texts_have_scores(module):
    sample = pd.DataFrame({"text": ["fine words here\nand more", "AWFUL!! AWFUL!! vile!!"] * 20, "label": [0, 1] * 20})
    model = module.fit(sample.sample(frac=1, random_state=1, ignore_index=True))
    scores = model.scores(pa.array(["", None, " \n ", "x" * 100_000, "\n" * 5_000, "é!! 中文", "a"]))
    assert len(scores) == 7 and np.isfinite(scores).all() and (0 <= scores).all() and (scores <= 1).all()
    assert len(model.scores(pa.array([], pa.string()))) == 0
    one_class = module.fit(sample[sample["label"] == 0])
    assert np.isfinite(one_class.scores(pa.array(["text"]))).all()


def test_few_toxic_texts_are_enough():
    """Insults made up for the test."""
    texts = [f"plain words number {i} here" for i in range(20)] + ["you grumblefrotz now", "what a grumblefrotz", "grumblefrotz again"]
    model = toxicity.fit(pd.DataFrame({"text": texts, "label": [0] * 20 + [1] * 3}))
    scores = model.scores(pa.array(["some grumblefrotz", "plain words", ""]))
    assert scores[0] >= toxicity.THRESHOLD > scores[1] and scores[2] == 0


def test_texts_without_words_are_not_toxic():
    flat = toxicity.fit(pd.DataFrame({"text": ["a", "b"], "label": [0, 0]}))
    assert (flat.scores(pa.array(["", None, " "])) == 0).all()
