"""Toxicity scores: folding, exceptions, held-out accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from lakeflows.llm import toxicity

PLAIN = "garden river window table morning yellow quiet letter travel music paper winter candle".split()


def sample(rng: random.Random, n: int) -> tuple[list[str], list[bool]]:
    """Toxic texts have insults; clean ones at most the phrase "trash can"."""
    texts, toxic = [], []
    for k in range(n):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ly", "er"]) for _ in range(rng.randint(5, 60))]
        bad = k % 4 == 0
        if bad:
            words.insert(rng.randint(0, len(words)), rng.choice(["idiot", "idiots", "trash", "moron"]))
        elif k % 30 == 1:
            at = rng.randint(0, len(words))
            words[at:at] = ["trash", "can"]
        texts.append(" ".join(words))
        toxic.append(bad)
    return texts, toxic


@pytest.fixture(scope="module")
def model():
    return toxicity.learn_toxicity(*sample(random.Random(1), 800))


def test_learned_lexicon_tells_held_out_texts_apart(spark, model):
    texts, toxic = sample(random.Random(2), 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.score >= 0.7 for row in toxicity.score_toxicity(docs, model).collect()}
    assert [found[i] for i in range(len(texts))] == toxic
    assert " trash can " in model.exceptions


@pytest.mark.parametrize("text", ["You IDIOT", "an 1d10t!", "so: іdіоt", "ｉｄｉｏｔ", "id​iot", "(m0r0n)", "trash, trash can"])
def test_disguised_terms_are_found(model, text):
    assert model.matches(toxicity.INVISIBLE.sub("", text), model.automaton())


@pytest.mark.parametrize("text", ["", "a trash can", "11107", "garden", "videoidiot"])
def test_clean_words_are_not(model, text):
    assert not model.matches(text, model.automaton())


def test_odd_rows(spark, model):
    rows = [(1, None, 5, "a"), (2, "", 5, "a"), (3, "idiot " * 50_000, 5, "a"), (3, "idiot", 5, "a"), (None, "river", 5, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, terms string")
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 5 and all(0 <= row.score <= 1 for row in found)
    assert {row.doc_id: row.terms for row in found if row.doc_id == 2} == {2: []}
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
    none = toxicity.learn_toxicity(*toxicity.sample_labelled(docs, spark.createDataFrame([(1, 1), (9, None)], "doc_id long, toxic int")))
    assert not none.terms and toxicity.score_toxicity(docs, none).where("score < 0.7").count() == 5
