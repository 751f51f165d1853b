"""Odd lines, headers and reloads.  All inputs here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from lakeflows.operators import games as gm
from lakeflows.operators import movies as mv
from lakeflows.plans import games, pageviews
from lakeflows.sources.csv_docs import csv_documents, document_json
from lakeflows.sources.libsvm import parse_libsvm_lines
from lakeflows.sources.lines import read_text_lines

LINES = "path string, line_no long, value string"


def test_carriage_returns_do_not_split_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rmore\r\ntwo\n")
    found = read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in found] == [(1, "one\rmore\r"), (2, "two")]


def test_a_nameless_header_field_keeps_its_place(spark):
    lines = spark.createDataFrame([("f", 1, "a,,c,"), ("f", 2, "1,2,3,4")], LINES)
    row = csv_documents(lines).select("names", "cells", document_json().alias("doc")).first()
    assert (row.names, row.cells) == (["a", None, "c"], ["1", "2", "3"])
    assert json.loads(row.doc) == {"a": "1", "c": "3"}


@pytest.mark.parametrize("line", ["1 0:2", "1 2:1 2:3", "1 3:1 2:3", "oops 1:1"])
def test_malformed_samples_fail_even_without_their_label(spark, line):
    samples = parse_libsvm_lines(spark.createDataFrame([("f", 1, "0 1:2 4:1"), ("f", 2, line)], LINES))
    with pytest.raises(Exception, match="malformed LIBSVM line: f:2"):
        samples.select("indices", "values").collect()


def test_a_catalogue_line_of_commas_is_bad(spark):
    parsed = mv.parse_catalogue(spark.createDataFrame([("f", 1, ",,,"), ("f", 2, "7,Up (2009),Drama")], LINES))
    assert {r.line_no: r.kind for r in parsed.select("line_no", "kind").collect()} == {1: "bad", 2: "movie"}


def test_exported_answers_keep_odd_ids_and_survive_odd_events(spark, tmp_path):
    ids = [" padded ", "", "two\nlines", 'say "x", y', None]
    events = [
        {"eventTimestamp": 86400000, "gameId": "g", "questions": [{"questionId": i, "answerCorrect": True, "answerSpeed": 1.5} for i in ids]},
        {"eventTimestamp": "soon", "gameId": "h", "questions": "none"},
    ]
    rows = [("f", n, json.dumps(e)) for n, e in enumerate(events, 1)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "game_event_lines.parquet"))
    found = games.question_usage_export(spark, str(tmp_path)).collect()
    assert sorted((r.questionId for r in found), key=str) == sorted(ids, key=str)
    assert {(r.gameId, r.answerSpeed) for r in found} == {("g", 1.5)}


def test_reloading_a_dump_file_clears_its_old_rows(spark, tmp_path):
    path = "/lake/wikidumps/processed-2016-01/a.combined"

    def load(name: str, *values: str) -> tuple[set, set]:
        folder = str(tmp_path / name)
        rows = [(path, n, v) for n, v in enumerate(values, 1)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/pageview_lines.parquet")
        table = str(tmp_path / "table")
        pageviews.load_pageviews(spark, folder, table)
        kept = {r.name for r in pageviews.read_pageviews(spark, table).collect()}
        return kept, {r.value for r in pageviews.read_pageview_rejects(spark, table).collect()}

    assert load("first", "en Up 3 4", "en Down x 4") == ({"Up"}, {"en Down x 4"})
    assert load("corrected", "en Up 3 4", "en Down 5 4") == ({"Up", "Down"}, set())
    assert load("spoiled", "en Up x 4") == (set(), {"en Up x 4"})


def test_fast_answers_must_beat_both_limits(spark):
    questions = [{"questionId": "q", "answerCorrect": True, "answerSpeed": s} for s in (2.0, 2.0, 2.0, 2.0, 2.0)]
    quick = [{"questionId": "q", "answerCorrect": True, "answerSpeed": 0.45}] * 3
    rows = [
        ("f", n, json.dumps({"eventTimestamp": 1, "gameId": f"g{n}", "playerId": n, "gameType": "t", "score": 1, "questions": q}))
        for n, q in enumerate([questions, questions, quick], 1)
    ]
    events = gm.kept_events(gm.parse_events(spark.createDataFrame(rows, LINES)))
    # 0.45 s is below half a second, but not below a fifth of the median of 2 s
    assert gm.answer_speed_anomalies(events).count() == 0
