"""Corpus operators on clashing column names, empty tables, very long texts and mostly bad sources.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeflows.llm import language_crf, personal_data, quality_outliers, sharding, source_mixing
from lakeflows.llm.text_hashing import text_slices

WORDS = "garden river window table morning yellow quiet letter travel music paper winter candle".split()


def test_languages_without_a_training_text(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "y")], "doc_id long, text string, lang_pred string")
    for table in (docs, docs.limit(0)):
        model = language_crf.train_language_model(*language_crf.sample_by_language(table.selectExpr("*", "string(null) as lang")))
        found = language_crf.identify_languages(table, model).collect()
        assert [(row.lang_pred, row.score, row.words) for row in found] == [("und", 0.0, {})] * table.count()


def test_messages_cross_the_cuts_between_chains(monkeypatch):
    """Probabilities equal those of all label sequences, however texts are cut."""
    model = language_crf.LanguageModel(["a", "b"], np.random.default_rng(1).normal(0, 0.6, (1 << language_crf.FEATURE_BITS, 2)).astype(np.float32), np.array([[1.5, -1], [-0.5, 1]]))
    texts = ["one two three four five six seven eight", "word", "", "nine ten eleven"]
    _, _, data, offsets = next(text_slices(pa.array(texts)))
    grams, words, starts, before = language_crf._features(data, offsets)
    scores = np.add.reduceat(model.features[grams], starts, axis=0) + model.features[words].sum(1)
    wanted = []
    for first, end in zip(before[:-1], before[1:]):
        total = np.zeros((end - first, 2))
        for labels in itertools.product(range(2), repeat=int(end - first)):
            value = sum(scores[first + i, x] for i, x in enumerate(labels)) + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
            for i, x in enumerate(labels):
                total[i, x] += np.exp(value)
        wanted.append(total / total.sum(1, keepdims=True))
    for length in (1, 2, 3, 5, 64):
        monkeypatch.setattr(language_crf, "CHAIN_WORDS", length)
        assert np.allclose(model.word_probabilities(data, offsets)[0], np.concatenate(wanted), atol=1e-4)


def test_clashing_column_names(spark):
    names = ["mixing_key", "mixing_copies", "mixing_copy", "mixed_row", "block", "ends", "to_shard", "part_start", "shuffle_rank", "shuffled_row", "shuffle_key", "d.x", "n"]
    rows = [(i, "ab " * (i % 5), "s1", *[f"{name} {i}" for name in names]) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    weights = spark.createDataFrame([("s1", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights, epochs=3.0)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
    dealt = sharding.shuffle_into_shards(docs, 4)
    assert dealt.columns == [*docs.columns, "shard", "slot"] and sorted(tuple(row)[:-2] for row in dealt.collect()) == rows


def test_copies_follow_the_poisson_distribution(spark):
    """Counts per document equal a plain inversion of the distribution at the same uniform number."""
    docs = spark.range(3000).selectExpr("id as doc_id", "'text' as text", "'s' as source")
    mean = 2.5
    copies = Counter(row.doc_id for row in source_mixing.mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"), epochs=mean, seed=3).collect())
    from pyspark.sql import functions as F

    for row in docs.select("doc_id", source_mixing.uniform_from_hash(F.col("doc_id"), F.lit(1).cast("long"), F.lit(3)).alias("u")).collect():
        n, p = 0, np.exp(-mean)
        total = p
        while total < row.u:
            n += 1
            p *= mean / n
            total += p
        assert copies[row.doc_id] == n


def test_masking_keeps_a_column_named_like_the_spans(spark):
    docs = spark.createDataFrame([(1, "write to jo@example.org now", "own"), (2, None, None)], "doc_id long, text string, personal_data string")
    tagger = personal_data.train_tagger(["write to jo@example.org now", "call +1 555 010 9999 or not"])
    masked = personal_data.mask_personal_data(docs, tagger)
    assert masked.columns == docs.columns
    assert [tuple(row) for row in masked.orderBy("doc_id").collect()] == [(1, "write to <email> now", "own"), (2, None, None)]


@pytest.mark.parametrize("junk_share", [0.3, 0.45])
def test_sources_of_mostly_junk_keep_their_clean_texts(spark, junk_share):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(80, 300))]
        if junk := i < 400 * junk_share:
            words = [word + rng.choice(["###", "$$$", "***"]) for word in words]
        rows.append((i, " ".join(words), "en", "s", junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, junk boolean")
    kept = {row.doc_id: row.kept for row in quality_outliers.judge_quality(docs).collect()}
    assert all(kept[i] != junk for i, _, _, _, junk in rows)
