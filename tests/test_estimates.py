"""Estimating and document queries checked against exact Python computations at sf0.01."""

from __future__ import annotations

import csv
import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from lakeflows.operators.common import approx_distinct
from lakeflows.plans import games as game_plans
from lakeflows.plans import movies as movie_plans
from lakeflows.plans import pageviews as pv_plans
from lakeflows.plans import questions as q_plans
from lakeflows.plans import text as text_plans
from lakeflows.plans import trips as trip_plans
from tests.conftest import tables


def test_empty_text_counts_as_a_distinct_value(spark):
    rows = spark.createDataFrame([("a", ""), ("a", "x"), ("b", ""), ("c", None)], "k string, v string")
    assert {r.k: r.estimate for r in approx_distinct(rows, ["k"], "v").collect()} == {"a": 2, "b": 1, "c": 0}


def test_distinct_estimates_within_their_bounds(spark, data_root):
    tables_dir = tables(data_root, "0.01")
    raters = {r.movieid: r.raters_estimate for r in movie_plans.approx_distinct_raters(spark, tables_dir).collect()}
    exact = {r.movieid: r.raters for r in movie_plans.movie_rating_stats(spark, tables_dir).collect()}
    assert raters.keys() == exact.keys()
    for movie, n in exact.items():
        assert (raters[movie] == 0) if n == 0 else abs(raters[movie] - n) <= 0.15 * n

    pages = {(r.period, r.project): r.pages_estimate for r in pv_plans.approx_distinct_pages(spark, tables_dir).collect()}
    exact_pages = {(r.period, r.project): r.pages for r in pv_plans.project_monthly_views(spark, tables_dir).collect()}
    assert pages.keys() == exact_pages.keys()
    assert all(abs(pages[k] - n) <= 0.10 * n for k, n in exact_pages.items())

    words = text_plans.approx_distinct_words(spark, tables_dir).first()
    counts = text_plans.batch_word_count(spark, tables_dir).where(F.col("word") != "")
    exact_words = counts.count()
    assert abs(words.words_estimate - exact_words) <= 0.05 * exact_words
    assert words.tokens_total == counts.agg(F.sum("count")).first()[0]


def _rank_ok(value, values, q) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_quantiles_fall_within_their_rank_bounds(spark, data_root):
    tables_dir = tables(data_root, "0.01")
    unique = {}
    for r in trip_plans.trip_ingest(spark, tables_dir).orderBy("path", "line_no").collect():
        unique.setdefault(r.id, r)
    per_station = defaultdict(list)
    for r in unique.values():
        per_station[r.start_terminal].append(r.duration)
    for r in trip_plans.trip_duration_quantiles(spark, tables_dir).collect():
        values = per_station[r.start_terminal]
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(v, values, q)

    first = {}
    raw = spark.read.parquet(f"{tables_dir}/game_event_lines.parquet").orderBy("path", "line_no").collect()
    for r in raw:
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        ts = doc.get("eventTimestamp") if isinstance(doc, dict) else None
        if isinstance(ts, int) and not isinstance(ts, bool) and doc.get("gameId"):
            first.setdefault(doc["gameId"], doc)
    speeds = defaultdict(list)
    for doc in first.values():
        for q in doc.get("questions") or []:
            if isinstance(q, dict) and q.get("answerSpeed") is not None:
                speeds[doc.get("gameType")].append(float(q["answerSpeed"]))
    got = {r.gameType: r for r in game_plans.approx_answer_speed_quantiles(spark, tables_dir).collect()}
    for game_type, values in speeds.items():
        row = got[game_type]
        assert row.n == len(values)
        assert _rank_ok(row.p50_speed, values, 0.5) and _rank_ok(row.p90_speed, values, 0.9)


def test_question_documents_match_a_csv_parser(spark, data_root):
    tables_dir = tables(data_root, "0.01")
    lines = spark.read.parquet(f"{tables_dir}/question_lines.parquet").orderBy("path", "line_no").collect()
    files = defaultdict(list)
    for r in lines:
        files[r.path].append(r)
    expected = {}
    for path, rows in files.items():
        header = next(csv.reader([rows[0].value]))
        for r in rows[1:]:
            cells = next(csv.reader([r.value])) if r.value else []
            doc = {name: (cells[i] if i < len(cells) and cells[i] != "" else None) for i, name in enumerate(header)}
            expected[(path, r.line_no)] = doc
    got = {(r.path, r.line_no): json.loads(r.doc) for r in q_plans.question_index_export(spark, tables_dir).collect()}
    assert got == expected
    upserts = {r.doc_id: json.loads(r.doc) for r in q_plans.question_index_upsert(spark, tables_dir).collect()}
    assert upserts == {f"{p}#{n}": d for (p, n), d in expected.items()}
    fields = q_plans.question_fields_export(spark, tables_dir)
    assert fields.columns == ["questionName", "questionType", "questionStatus", "eventDate", "questionUsage"]
    assert sorted(map(tuple, fields.collect()), key=repr) == sorted(
        (tuple(d.get(c) for c in fields.columns) for d in expected.values()), key=repr
    )
    assert spark.table("question_fields").count() == len(expected)


def test_mixed_documents_equal_their_lines(spark, data_root):
    tables_dir = tables(data_root, "0.01")
    lines = spark.read.parquet(f"{tables_dir}/game_event_lines.parquet").collect()
    expected = {}
    for r in lines:
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(doc, dict):
            expected[(r.path, r.line_no)] = doc
    got = {(r.path, r.line_no): json.loads(r.doc) for r in game_plans.mixed_document_export(spark, tables_dir).collect()}
    assert got == expected


def test_typed_questions_match_python_rules(spark, data_root):
    import datetime as dt
    import re

    for tables_dir in (tables(data_root, "0.01"), f"{data_root}/odd"):
        lines = spark.read.parquet(f"{tables_dir}/question_lines.parquet").orderBy("path", "line_no").collect()
        files = defaultdict(list)
        for r in lines:
            files[r.path].append(r)
        kept, rejected = {}, set()
        for path, rows in files.items():
            header = next(csv.reader([rows[0].value]))
            for r in rows[1:]:
                cells = next(csv.reader([r.value])) if r.value else []
                doc = {name: (cells[i] if i < len(cells) and cells[i] != "" else None) for i, name in enumerate(header)}
                date, usage = doc.get("eventDate"), doc.get("questionUsage")
                parsed_date = None
                if date is not None:
                    try:
                        parsed_date = dt.date.fromisoformat(date) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) else None
                    except ValueError:
                        parsed_date = None
                parsed_usage = None
                if usage is not None and re.fullmatch(r"[+-]?[0-9]+", usage) and -2**63 <= int(usage) < 2**63:
                    parsed_usage = int(usage)
                if (date is not None and parsed_date is None) or (usage is not None and parsed_usage is None):
                    rejected.add((path, r.line_no))
                    continue
                kept[(path, r.line_no)] = (doc.get("questionName"), doc.get("questionType"), doc.get("questionStatus"),
                                           parsed_date, parsed_usage, doc.get("questionLang"))
        got = {(r.path, r.line_no): tuple(r)[2:] for r in q_plans.question_csv_ingest(spark, tables_dir).collect()}
        assert got == kept
        assert {(r.path, r.line_no) for r in q_plans.question_rejects(spark, tables_dir).collect()} == rejected


def test_inferred_question_types(spark, data_root):
    import datetime as dt

    tables_dir = tables(data_root, "0.01")
    inferred = q_plans.csv_scan_inferred(spark, tables_dir)
    assert dict(inferred.dtypes) == {
        "questionName": "string", "questionType": "string", "questionStatus": "string",
        "eventDate": "date", "questionUsage": "int",
    }
    text_rows = q_plans.question_fields_export(spark, tables_dir).collect()
    want = sorted(
        ((r.questionName, r.questionType, r.questionStatus,
          dt.date.fromisoformat(r.eventDate) if r.eventDate else None,
          int(r.questionUsage) if r.questionUsage else None) for r in text_rows),
        key=repr,
    )
    assert sorted(map(tuple, inferred.collect()), key=repr) == want


def _jvm_split(text: str, sep: str) -> list[str]:
    stripped = text.rstrip(sep)
    if text and not stripped:
        return []
    return stripped.split(sep)


def test_catalogue_summary_matches_python(spark, data_root):
    import re

    tables_dir = tables(data_root, "0.01")
    headers = bad = movies = 0
    genres = set()
    rows = spark.read.parquet(f"{tables_dir}/movie_lines.parquet").collect()
    for r in rows:
        fields = _jvm_split(r.value, ",")
        first = fields[0] if fields else None
        if first == "movieId":
            headers += 1
        elif first is None or not re.fullmatch(r"[+-]?[0-9]+", first) or not -2**31 <= int(first) < 2**31:
            bad += 1
        else:
            movies += 1
            genres.update(_jvm_split(fields[-1], "|"))
    got = movie_plans.movie_catalogue_summary(spark, tables_dir).first()
    assert (got.lines, got.header_lines, got.bad_lines, got.movie_lines, got.distinct_genres) == (
        len(rows), headers, bad, movies, len(genres)
    )
