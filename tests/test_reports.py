"""Quarantines and reports that jobs store beside their results."""

from __future__ import annotations

import glob

import pytest

from lakeflows.operators import questions as qs
from lakeflows.plans import classification, common, games, movies, pageviews, quality, questions, trips
from lakeflows.sources import read_line_table
from tests.conftest import normalized_rows, tables


@pytest.fixture
def stored(monkeypatch):
    """Folders of the reports and quarantines that a job stores, by name."""
    folders = {}
    for module in (classification, movies, pageviews, questions, trips):
        for kind in ("store_report", "store_rejects"):
            if hasattr(module, kind):
                real = getattr(common, kind)

                def keep(spark, df, name, real=real):
                    folders[name] = real(spark, df, name)
                    return folders[name]

                monkeypatch.setattr(module, kind, keep)
    return folders


@pytest.mark.parametrize(
    "job, rejects",
    [(trips.trip_ingest, trips.trip_rejects), (questions.question_csv_ingest, questions.question_rejects), (movies.movie_catalog_upsert, movies.movie_rejects)],
    ids=lambda f: f.__name__,
)
def test_jobs_store_their_quarantine(spark, data_root, stored, job, rejects):
    folder = tables(data_root, "0.01")
    job(spark, folder)
    assert normalized_rows(spark.read.parquet(stored[job.__name__]).collect()) == normalized_rows(rejects(spark, folder).collect())


def test_ratings_without_a_key_are_kept_aside(spark, data_root, stored):
    folder = tables(data_root, "0.01")
    movies.ratings_latest(spark, folder)
    aside = spark.read.parquet(stored["ratings_latest"])
    assert aside.count() == spark.read.parquet(f"{folder}/movie_ratings.parquet").where("userid is null or movieid is null").count() > 0


def test_reports_hold_the_counts(spark, data_root, stored):
    folder = tables(data_root, "0.01")
    movies.movie_genre_report(spark, folder)
    assert normalized_rows(spark.read.schema("lines long, header_lines long, bad_lines long, movie_lines long, distinct_genres long").json(stored["movie_genre_report"]).collect()) == normalized_rows(
        movies.movie_catalogue_summary(spark, folder).collect()
    )
    pageviews.pageview_top_projects(spark, folder)
    report = spark.read.json(stored["pageview_top_projects"]).first()
    assert report.invalid_lines == pageviews.pageview_rejects(spark, folder).count() < report.lines
    scored = classification.gbt_classifier_job(spark, folder)
    report = spark.read.json(stored["gbt_classifier_job"]).first()
    assert report.test_rows == scored.count() and report.test_error == pytest.approx(scored.where("label <> double(predictedLabel)").count() / report.test_rows)
    assert spark.read.json(stored["gbt_trees"]).count() == 10


def test_question_usage_is_one_file_with_a_header(spark, data_root):
    files = games.question_usage_export(spark, tables(data_root, "0.01")).inputFiles()
    assert len(files) == 1
    path = files[0].removeprefix("file://").removeprefix("file:")
    assert len(glob.glob(path.rsplit("/", 1)[0] + "/*.csv")) == 1
    with open(path, encoding="utf-8") as lines:
        assert lines.readline().strip() == "eventTimestamp,eventDate,gameId,questionId,answerCorrect,answerSpeed"


def test_files_with_only_a_header_count_in_the_quality_summary(spark, tmp_path, data_root):
    # Question files made up for the test: one has a good and a bad row, one only a header.
    header = ",".join(qs.QUESTION_FIELDS)
    rows = [("a.csv", 1, header), ("a.csv", 2, "q,t,s,2016-01-01,5"), ("a.csv", 3, "q,t,s,soon,5"), ("b.csv", 1, header)]
    for name in ("movie", "pageview", "station", "trip", "game_event"):
        read_line_table(spark, tables(data_root, "0.001"), f"{name}_lines").limit(5).write.parquet(f"{tmp_path}/{name}_lines.parquet")
    spark.createDataFrame(rows, "path string, line_no long, value string").write.parquet(f"{tmp_path}/question_lines.parquet")
    found = {row.source: tuple(row)[1:] for row in quality.source_quality_summary(spark, str(tmp_path)).collect()}
    assert found["question_lines"] == (4, 2, 1, 1)
