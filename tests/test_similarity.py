"""Near-equal titles against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from lakeflows.operators.similarity import similar_texts
from lakeflows.plans import pageviews
from tests.conftest import tables


def triples(text: str) -> set[str]:
    padded = f"-{text}-"
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def all_pairs(left: set[str], right: set[str], percent: int) -> dict:
    sets = {text: triples(text) for text in left | right}
    found = {}
    for a in left:
        for b in right:
            shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if shared and 100 * shared >= percent * either:
                found[a, b] = shared / either
    return found


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_similar_texts_equal_all_pairs(spark, percent):
    rng = random.Random(6)
    words = ["the-wall", "wallace", "aaa", "é", "", "x", "ab", "star-wars-1", "star-wars-2", "😀-film"]
    left = words + ["-".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(150)]
    right = [text[:k] + rng.choice(["", "s", "-"]) + text[k + 1 :] for text in left for k in [rng.randint(0, len(text))]]
    table = [spark.createDataFrame([(t, 1) for t in side + [None]], "text string, piece int") for side in (left, right)]
    got = {(row.left_text, row.right_text): row.similarity for row in similar_texts(*table, percent).collect()}
    assert got == all_pairs(set(left), set(right), percent)


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_fuzzy_title_match_finds_all_near_titles(spark, data_root, sf):
    folder = tables(data_root, sf) if sf != "odd" else f"{data_root}/odd"
    views: dict[str, int] = {}
    for row in spark.read.parquet(f"{folder}/pageview_lines.parquet").collect():
        fields = row.value.split(" ")
        if not re.fullmatch(r"/lake/wikidumps/[^/]+/[^/]*\.combined", row.path) or len(row.value.rstrip(" ").split(" ")) < 4:
            continue
        name = fields[1].lower()
        numbers = all(re.fullmatch(r"[+-]?[0-9]+", x) and abs(int(x)) < 2**63 for x in fields[2:4])
        if numbers and "_(" in name and name.endswith("film)"):
            slug = name[: name.rindex("_(")].replace("_", "-")
            views[slug] = views.get(slug, 0) + int(fields[2])
    items = {}
    for row in pageviews._catalogue_items(spark, folder).collect():
        items[row.id] = row.ftitle
    near = all_pairs(set(items.values()), set(views), 70)
    want = {(i, title, slug, x, views[slug]) for i, title in items.items() for (a, slug), x in near.items() if a == title}
    got = set(map(tuple, pageviews.fuzzy_title_match(spark, folder).collect()))
    assert got == want and want
