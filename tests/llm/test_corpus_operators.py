"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, values and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from lakeflows.llm import (
    byte_bpe,
    embedding_dedup,
    language_crf,
    minmax_dedup,
    personal_data,
    quality_outliers,
    repeated_windows,
    sharding,
    source_mixing,
    token_store,
)
from lakeflows.llm.components import connected_components
from lakeflows.llm.text_chunks import ChunkEncoder

SCHEMA = "doc_id long, text string, lang string, source string, shard string, spans string, component_id string"
WORDS = {"en": "the and ring thou wood stone water over", "fr": "le une être château eau où garçon été", "de": "der und straße über wald ich nicht"}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    words = WORDS[lang].split()
    return " ".join(rng.choice(words) + rng.choice(["", "s", "en", "a", "o", "ti", "ra"]) * rng.randint(0, 2) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain, empty, blank, repeated, near-equal, long and odd texts."""
    rng = random.Random(4)
    plain = [prose(rng, rng.randint(3, 200), rng.choice(list(WORDS))) for _ in range(40)]
    passage = prose(rng, 120)
    near = [re.sub(r"\S+", "changed", x, count=1) for x in plain[:10]]
    shared = [prose(rng, 30) + "\n" + passage + "\n" + prose(rng, 40) for _ in range(4)]
    odd = [None, "", " \n\t ", "word", "A b c D", "a b c d", "x" * 900, "ab " * 500, "é" * 300, "<|endoftext|> \0 end"]
    return plain + plain[:5] + near + shared + odd + [prose(rng, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_reachable(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 500), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.id: r.component_id for r in found} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_near_duplicate_texts(docs, texts, empty):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {
        (a, b) for a in sets for b in range(a) if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    group = smallest_reachable(list(sets), links)
    found = minmax_dedup.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert minmax_dedup.near_duplicate_groups(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minmax_dedup, "BLOCK_ROWS", 7)
    rng = random.Random(8)
    base = prose(rng, 100).split()
    rows = [(i, " ".join(base[:50] + [f"n{i}"] + base[50:])) for i in range(40)]
    found = minmax_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * rng.choice([0.02, 0.15])).tolist() for i in range(80)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, vectors[1][:8]]
    labels = [None if i % 11 == 0 else i % 2 for i in range(len(vectors))]
    rows = list(zip(range(len(vectors)), vectors, labels))
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    usable = {}
    for i, v, label in rows:
        array = np.array([np.nan if x is None else x for x in v or [np.nan]])
        if label is not None and np.isfinite(array).all() and array.any():
            usable[i] = label, array / np.linalg.norm(array)
    links = {
        (a, b)
        for a, (x, u) in usable.items()
        for b, (y, v) in usable.items()
        if b < a and x == y and len(u) == len(v) and u @ v >= 0.98
    }
    group = smallest_reachable([i for i, _, _ in rows], links)
    degree = Counter(i for link in links for i in link)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        (i, degree[i], group[i], group[i] == i) for i, _, _ in rows
    }


def test_repeated_windows(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    found = {r.doc_id: r for r in repeated_windows.remove_repeated_windows(docs).collect()}
    for i, text in enumerate(data):
        covered = bytearray(len(text))
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                covered[at : at + 400] = b"\1" * 400
        assert found[i].n_bytes == len(text)
        assert bytes(found[i].kept) == bytes(x for x, gone in zip(text, covered) if not gone)
        assert sum(r.end - r.start for r in found[i].removed) == sum(covered)
    assert repeated_windows.remove_repeated_windows(empty).count() == 0


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_byte_bpe_round_trip(docs, texts, ranks, reference, empty):
    found = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    for row in found:
        assert row.token_ids == reference.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert len(found) == len(texts)
    assert byte_bpe.encode_texts(empty, ranks).count() == 0


def test_chunks_and_edits(ranks, reference):
    rng = random.Random(6)
    encoder = byte_bpe.PrefixEncoder.from_file(ranks)
    made = ["".join(rng.choice(" \n\tabcthe'0123éü!?  ") for _ in range(rng.randrange(60))) for _ in range(400)]
    ids, ends = ChunkEncoder(encoder.encode_chunks)(made)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [reference.encode_ordinary(t) for t in made]
    for text in made[:60]:
        data = text.encode()
        start = rng.randrange(len(data) + 1)
        end = rng.randrange(start, len(data) + 1)
        edited, last = encoder.replaced(data, encoder.prefix_tokens(data), start, end, b"the cat")
        assert edited == data[:start] + b"the cat" + data[end:]
        assert last == encoder.prefix_tokens(edited)


def test_token_store(spark, docs, texts, reference, empty):
    manifest = token_store.write_token_store(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*reference.encode_ordinary(t or ""), 0] for i, t in enumerate(texts)}
    start = 0
    for row in sorted(token_store.read_token_store(manifest).collect(), key=lambda r: r.doc_id):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, expected[row.doc_id])
        start += len(ids)
    asked = spark.createDataFrame([(3,), (50,), (10**9,), (-5,)], "doc_id long")
    fetched = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_store.fetch_documents(manifest, asked).collect()}
    assert fetched == {3: expected[3], 50: expected[50]}
    assert token_store.write_token_store(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = token_store.KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + np.uint64(1)) == -1).all()


def test_text_statistics(docs, texts):
    for row in quality_outliers.text_statistics(docs, ["doc_id"]).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_lines) == (len(words), sum(map(len, words)), len(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_quality_outliers(spark, docs, empty):
    rng = random.Random(9)
    clean = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(90)) for _ in range(60)]
    spoiled = [x.replace(" ", " ### ") for x in clean[:8]] + [x.upper() for x in clean[8:12]]
    rows = [(i, t, "en", "web") for i, t in enumerate(clean + spoiled)] + [(900, None, None, None), (901, clean[0], None, None)]
    found = quality_outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == {*range(60), 901}
    assert quality_outliers.judge_quality(docs).count() == docs.count()
    assert quality_outliers.judge_quality(empty).count() == 0


def test_shuffle_into_shards(docs, empty):
    found = sharding.shuffle_into_shards(docs, 5).collect()
    assert len(found) == docs.count() == len({r.doc_id for r in found})
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(5))
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert found[0].asDict().keys() == {*docs.columns, "slot"}
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_hypergeometric_draws(spark):
    from math import comb

    from pyspark.sql import functions as F

    number = sharding.hypergeometric(
        *(F.lit(float(x)) for x in (30, 12, 9)), source_mixing.uniform_from_hash(F.col("id"))
    )
    counts = {int(r.k): r["count"] for r in spark.range(20_000).select(number.alias("k")).groupBy("k").count().collect()}
    for k in range(10):
        expected = 20_000 * comb(12, k) * comb(18, 9 - k) / comb(30, 9)
        assert abs(counts.get(k, 0) - expected) < 5 * expected**0.5 + 1


def test_mixing_reaches_target_shares(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40), ("a", "b", None)[min(2, i % 10)]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0), ("none", 5.0), ("zero", 0.0)], "source string, weight double")
    sizes = {r.source: r.bytes for r in source_mixing.source_bytes(source_mixing.mix_sources(frame, weights)).collect()}
    total = sum(sizes.values())
    assert [round(sizes[s] / total, 1) for s in ("a", "b", None)] == pytest.approx([0.5, 0.25, 0.25], abs=0.06)
    assert total == pytest.approx(sum(len(t.encode()) for _, t, _ in rows), rel=0.1)
    assert source_mixing.mix_sources(docs, weights).columns == docs.columns
    assert source_mixing.mix_sources(empty, weights).count() == 0


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(3)
    made = [(i, prose(rng, 60, lang), lang) for i, lang in enumerate(list(WORDS) * 60)]
    model = language_crf.train_language_model([t for i, t, _ in made if i % 5], [x for i, _, x in made if i % 5])
    mixed = [(1000, prose(rng, 30, "en") + " " + prose(rng, 30, "de"), None), (1001, None, None), (1002, "12 3 !", None)]
    frame = spark.createDataFrame([*made, *mixed], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_crf.identify_languages(frame, model).collect()}
    held_out = [(i, x) for i, _, x in made if i % 5 == 0]
    assert sum(found[i].lang_pred == x for i, x in held_out) >= 0.97 * len(held_out)
    assert min(found[1000].words["en"], found[1000].words["de"]) >= 25
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (1001, 1002))
    assert language_crf.identify_languages(docs, model).count() == docs.count()


def plain_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, match.start(), match.end()))
    return found


def test_pattern_matches_equal_plain_regular_expressions():
    rng = random.Random(7)
    made = ["".join(rng.choice("ab@..-+(1) 2345 6é") for _ in range(rng.randrange(80))) for _ in range(5000)]
    for text in [*made, "a@b.c@d.e@f.g", "0001.2.3.4", "1.2.3.4.5.6.7.8", "pay 4111 1111 1111 1111 now", "1" * 5000]:
        assert personal_data.base_spans(text) == plain_pattern_matches(text)


def test_numbers_side_by_side_are_all_masked(spark):
    # All numbers are made up for the test.
    tagger = personal_data.train_tagger([prose(random.Random(6), 200)], steps=1)
    texts = {
        "call +1 (826) 555-4081 190.137.223.204 now": "call <phone> <ip> now",
        "pay 4111111111111111 5500000000000004 now": "pay <card> <card> now",
        "pay 4111 1111 1111 1111 5500 0000 0000 0004 now": "pay <card> <card> now",
        "pay 2353820953013748 4111111111111111 now": "pay 2353820953013748 <card> now",
        "call +1 (826) 555-4081 4111111111111111 now": "call <phone> <card> now",
        "call +44 826 555 4081 2353820953013748 now": "call <phone> 2353820953013748 now",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = personal_data.mask_personal_data(rows, tagger).collect()
    assert [r.text for r in sorted(masked, key=lambda r: r.doc_id)] == list(texts.values())


@pytest.mark.parametrize("kind, value", [("email", "zoë@exämple.org"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (826) 555-4081"), ("phone", "(826) 555-4081")])
def test_tagged_values_of_every_kind_count(monkeypatch, kind, value):
    # The values are made up for the test, and so are the tags: those of a tagger that finds them.
    text = f"so {value} 1"
    tags = np.zeros((1, personal_data.READ), int)
    tags[0, personal_data.EDGE + 3 : personal_data.EDGE + 3 + len(value)] = personal_data.KINDS.index(kind) + 1
    tagger = personal_data.Tagger.new(np.random.default_rng(1))
    monkeypatch.setattr(tagger, "tags", lambda codes: tags)
    assert personal_data.tagged_spans([text], tagger) == [[(kind, 3, 3 + len(value))]]


def test_tagger_finds_secrets_without_digits_and_short_ones():
    rng = random.Random(8)
    tagger = personal_data.train_tagger([prose(rng, 200) for _ in range(50)])
    # The secrets are made up for the test.
    secrets = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.choice([8, 12, 30]))) for _ in range(60)]
    starts = [prose(rng, 60) + rng.choice([' password = "', ' token: "', ' API_KEY="']) for _ in secrets]
    found = personal_data.tagged_spans([f'{a}{s}" {prose(rng, 60)}' for a, s in zip(starts, secrets)], tagger)
    assert sum(("secret", len(a), len(a) + len(s)) in spans for a, s, spans in zip(starts, secrets, found)) >= 55
    assert sum(len(spans) for spans in found) <= 65


def test_tags_do_not_depend_on_precision_or_layout():
    rng = np.random.default_rng(4)
    tagger = personal_data.Tagger.new(rng)
    tagger.transitions = rng.normal(0, 1, tagger.transitions.shape)
    codes = rng.integers(32, 127, (20, 50))
    scores = tagger.states(codes)[0] @ tagger.output + tagger.bias
    best, back = scores[0], []
    for step in scores[1:]:
        ways = best[:, :, None] + tagger.transitions
        back.append(ways.argmax(1))
        best = ways.max(1) + step
    tags = [best.argmax(1)]
    for came in reversed(back):
        tags.append(came[np.arange(len(came)), tags[-1]])
    assert (tagger.tags(codes) == np.stack(tags[::-1], 1)).all()


def test_tagger_finds_secrets_and_masks_them(spark, docs):
    rng = random.Random(5)
    tagger = personal_data.train_tagger([prose(rng, 200) for _ in range(50)])
    secrets = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(i, f'{prose(rng, 20)} token = "{s}" {prose(rng, 20)} ann.{i}@mail.example.com') for i, s in enumerate(secrets)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()
    assert sum("<secret>" in r.text and secrets[r.doc_id] not in r.text for r in masked) >= 55
    assert all(r.text.endswith("<email>") for r in masked)
    same = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, tagger).collect()}
    assert same == {r.doc_id: r.text for r in docs.collect()}
