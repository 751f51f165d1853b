"""Physical plans: broadcast lookups, bounded top-k, pruned scans and no Python UDFs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Observation

from lakeflows.plans import games, movies, pageviews, questions, text, trips
from tests.conftest import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def top_projects(spark, tables_dir):
    return pageviews.top_projects_counting_lines(spark, tables_dir, 10, Observation())


def test_trip_distances_broadcast_the_station_list(spark, data_root):
    plan = plan_text(trips.trip_distances(spark, tables(data_root, "0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_top_projects_is_a_take_ordered(spark, data_root):
    plan = plan_text(top_projects(spark, tables(data_root, "0.001")))
    assert "TakeOrderedAndProject" in plan


def test_top_pages_limit_each_project_before_the_shuffle(spark, data_root):
    plan = plan_text(pageviews.top_pages_per_project(spark, tables(data_root, "0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_text(top_projects(spark, tables(data_root, "0.001")))
    assert "ReadSchema: struct<path:string,value:string>" in plan
    plan = plan_text(movies.movie_rating_stats(spark, tables(data_root, "0.001")))
    assert "IsNotNull(movieid)" in plan


@pytest.mark.parametrize(
    "query",
    [
        trips.trip_distances, trips.station_activity, trips.top_routes, trips.unknown_terminal_trips,
        movies.movie_genre_report, movies.genre_rating_stats, movies.top_rated_per_genre,
        movies.rating_quality_report, movies.approx_rating_quantiles, movies.movie_reviews_report,
        top_projects, pageviews.movie_pageview_match, pageviews.pageview_domain_records,
        games.question_answer_stats, games.player_sessions, games.answer_speed_anomalies,
        questions.question_csv_ingest, text.batch_word_count, text.top_words,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_udfs(spark, data_root, query):
    plan = plan_text(query(spark, tables(data_root, "0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def _physical(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_each_line_is_parsed_once(spark, data_root):
    tables_dir = tables(data_root, "0.001")
    events = _physical(games.question_answer_stats(spark, tables_dir))
    assert events.count("parseJson") == 1
    csv = _physical(questions.question_csv_ingest(spark, tables_dir))
    assert csv.count("csvtostructs") + csv.count("from_csv") <= 2
    lines = _physical(trips.trip_ingest(spark, tables_dir))
    assert lines.count("split(") == 1
