"""Periodic runs against a search over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from lakeflows.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(3)
    values = rng.permutation(300)
    tree = periodic_runs.WaveletTree(values)
    low = rng.integers(0, 250, 200)
    high = low + rng.integers(1, 50, 200)
    bound = rng.integers(0, 700, 200)
    parts = [np.sort(values[a:b]) for a, b in zip(low, high)]
    assert tree.count_below(low, high, bound).tolist() == [int((x < c).sum()) for x, c in zip(parts, bound)]
    assert tree.smallest(low, high, (high - low) // 2).tolist() == [int(x[len(x) // 2]) for x in parts]


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(2)
    for letters in (1, 2, 3, 8):
        texts = []
        for _ in range(60):
            words: list[int] = []
            while len(words) < rng.randint(0, 90):
                words += [rng.randrange(letters) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 3, 4, 6, 11])
            texts.append(words)
        sizes = np.array([len(x) for x in texts])
        found = np.stack(periodic_runs.find_runs(np.array([w for x in texts for w in x], np.int64), sizes), 1)
        before = np.concatenate([[0], np.cumsum(sizes)])
        wanted = [(before[k] + a, n, p) for k, x in enumerate(texts) for a, n, p in all_runs(x)]
        assert found.tolist() == [list(map(int, run)) for run in wanted]


def test_collapse_keeps_one_period(spark):
    texts = ["a b c " * 5 + "d", None, "", " \n", "x x x x x", "x x x x x x", "é\tü\n" * 4000 + "end", "one two three", "la " * 9 + "di " * 9]
    docs = spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")
    got = {row.doc_id: row for row in periodic_runs.collapse_periodic_runs(docs).collect()}
    assert [got[i].collapsed for i in range(len(texts))] == ["a b c d", "", "", "", "x x x x x", "x", "é ü end", "one two three", "la di"]
    for i, text in enumerate(texts[:6] + texts[7:], 0):
        i += i >= 6
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [tuple(run) for run in got[i].runs] == all_runs(words)
    assert [tuple(run) for run in got[6].runs] == [(0, 8000, 2)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_periodic_runs(empty).collect() == []
