"""Toxicity of texts that the classifier has not seen.  All texts are made up."""

import random

import numpy as np
import pytest

from sheetfold.llm import toxicity

WORDS = "river stone amber quiet lantern meadow copper winter harbor violet thunder garden silver maple ocean".split()


def text(seed, toxic, words=80):
    """Clean prose; toxic texts hold words built on an invented insult."""
    rng = random.Random(seed)
    said = rng.choices(WORDS, k=words)
    if toxic:
        for _ in range(3):
            said[rng.randrange(words)] = "grublox" + rng.choice(WORDS)[:3]
    return " ".join(said)


def test_unseen_texts_and_odd_rows(spark):
    rows = [(i, text(i, i % 3 == 0), "extra") for i in range(240)]
    odd = [(900, None, "x"), (901, "", "x"), (902, "word " * 300000, "x"), (None, text(1, False), "x"), (0, text(0, True), "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    # A label given twice, one with both values, one without a document and a null one.
    labels = [(i, int(i % 3 == 0)) for i in range(120)] + [(0, 1), (4, 1), (5000, 1), (7, None), (None, 1)]
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), sample=60)
    got = toxicity.score(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    seen = {r.doc_id: r.score for r in got}
    assert all((seen[i] >= 0.5) == (i % 3 == 0) for i in range(120, 240))
    assert seen[900] == seen[901] and seen[None] < 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_examples_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a river"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.5}


def test_ngrams_of_stretches_are_those_of_the_whole(monkeypatch):
    whole = toxicity.ngrams(text(5, True, 500))
    monkeypatch.setattr(toxicity, "STRETCH", 37)
    assert np.array_equal(toxicity.ngrams(text(5, True, 500)), whole)


def test_ratios_compare_shares_of_examples():
    examples = [np.array(e, np.int32) for e in ([1, 2], [1], [1, 3], [2, 3])]
    ratios = toxicity.count_ratios(examples, np.array([1.0, 1, 0, 0]), min_examples=2)
    assert ratios[1] == pytest.approx(np.log(3 / 4) - np.log(2 / 4)) and ratios[2] == 0
    assert ratios[3] == pytest.approx(np.log(1 / 4) - np.log(3 / 4)) and not ratios[4:].any()
