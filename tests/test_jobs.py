"""Jobs without reference SQL, checked against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeflows.operators import games as gm
from lakeflows.operators import movies as mv
from lakeflows.operators import pageviews as pv
from lakeflows.operators import questions as qs
from lakeflows.operators import ratings as rt
from lakeflows.operators import trips as tr
from lakeflows.plans import games as game_plans
from lakeflows.plans import movies as movie_plans
from lakeflows.sources import parse_libsvm_lines
from lakeflows.operators import classification as cl
from tests.conftest import normalized_rows, tables


def lines_df(spark, path, values):
    return spark.createDataFrame(
        [(path, i + 1, v) for i, v in enumerate(values)], "path string, line_no bigint, value string"
    )


def test_catalogue_lines_are_classified(spark):
    # Catalogue lines made up for the test, with headers, a bad id and blank lines.
    df = lines_df(spark, "/c/a.csv", [
        "movieId,title,genres",
        '1,"Harbor, The (1994)",Drama|Comedy|',
        "2,Paper Kites (1995),(no genres listed)\r",
        "tt003,Bad Id (2000),Drama",
        "",
        "   ",
        "4,Only Genre",
        "movieId,title,genres",
    ])
    parsed = mv.parse_catalogue(df)
    kinds = [r.kind for r in parsed.orderBy("line_no").collect()]
    assert kinds == ["header", "movie", "movie", "bad", "bad", "bad", "movie", "header"]
    movies = {r.movie_id: r for r in mv.catalogue_movies(parsed).collect()}
    assert movies[1].raw_title == '"Harbor The (1994)"' and movies[1].genres == ["Drama", "Comedy"]
    assert movies[2].genres == ["(no genres listed)\r"]
    assert movies[4].raw_title == "" and movies[4].genres == ["Only Genre"]
    summary = mv.catalogue_summary(parsed).first()
    assert (summary.lines, summary.header_lines, summary.bad_lines, summary.movie_lines) == (8, 2, 3, 3)
    assert summary.distinct_genres == 4


def test_catalogue_upsert_in_runs_equals_one_run(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/movie_lines.parquet")
    movies = mv.catalogue_movies(mv.parse_catalogue(lines))
    whole = mv.upsert_catalogue(movies)
    paths = sorted(r.path for r in movies.select("path").distinct().collect())
    cut = paths[len(paths) // 2] if len(paths) > 1 else None
    if cut is None:
        first, second = movies.where(F.col("line_no") <= 500), movies.where(F.col("line_no") > 500)
    else:
        first, second = movies.where(F.col("path") < cut), movies.where(F.col("path") >= cut)
    merged = mv.upsert_catalogue(second, existing=mv.upsert_catalogue(first))
    rerun = mv.upsert_catalogue(movies, existing=whole)
    assert normalized_rows(merged.collect()) == normalized_rows(whole.collect())
    assert normalized_rows(rerun.collect()) == normalized_rows(whole.collect())


def test_latest_ratings_merge_in_any_order(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/odd/movie_ratings.parquet")
    whole, aside = rt.latest_ratings(ratings)
    late = ratings.where(F.year("rated_at") >= 2016)
    early = ratings.where((F.year("rated_at") < 2016) | F.col("rated_at").isNull())
    backwards, _ = rt.latest_ratings(early, existing=rt.latest_ratings(late)[0])
    assert normalized_rows(backwards.collect()) == normalized_rows(whole.collect())
    pdf = ratings.toPandas().dropna(subset=["userid", "movieid"])
    assert whole.count() == len(pdf.drop_duplicates(subset=["userid", "movieid"]))
    assert aside.count() == ratings.where(F.col("userid").isNull() | F.col("movieid").isNull()).count()


def test_rating_problems_match_row_by_row_checks(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = movie_plans.rating_quality_report(spark, tables_dir).collect()
    ratings = spark.read.parquet(f"{tables_dir}/movie_ratings.parquet").collect()
    known = {r.movie_id for r in movie_plans.movie_catalog_upsert(spark, tables_dir).collect()}
    seen: dict = {}
    expected = []
    floor = dt.datetime(1995, 1, 1, tzinfo=dt.timezone.utc)
    for r in ratings:
        key = tuple(r)
        problems = []
        if r.userid is None: problems.append("null_user")
        if r.movieid is None: problems.append("null_movie")
        if r.movieid is not None and r.movieid not in known: problems.append("unknown_movie")
        if r.rating is None: problems.append("null_rating")
        if r.rating is not None and r.rating not in rt.VALID_RATINGS: problems.append("bad_rating")
        if r.rated_at is None: problems.append("null_time")
        if r.rated_at is not None and r.rated_at.astimezone(dt.timezone.utc) < floor: problems.append("bad_time")
        if seen.get(key): problems.append("duplicate")
        seen[key] = True
        if problems:
            expected.append((*r, problems))
    assert normalized_rows(got) == normalized_rows(expected)


def _sessions_by_hand(events: pd.DataFrame, gap: dt.timedelta):
    out = []
    for player, g in events.dropna(subset=["playerId"]).sort_values("event_time").groupby("playerId"):
        start = prev = None
        games = answers = 0
        for t, n in zip(g.event_time, g.n_questions):
            if prev is not None and t - prev > gap:
                out.append((int(player), start, prev, games, answers))
                start, games, answers = None, 0, 0
            start = t if start is None else start
            prev = t
            games += 1
            answers += int(n)
        out.append((int(player), start, prev, games, answers))
    return out


def test_player_sessions_match_a_sequential_scan(spark, data_root):
    tables_dir = tables(data_root, "0.01")
    kept = gm.kept_events(gm.parse_events(spark.read.parquet(f"{tables_dir}/game_event_lines.parquet")))
    # Events 20 minutes apart chain into one session across hour buckets.
    extra = spark.createDataFrame(
        [(f"made-up-{i}", 999_999, 1_451_606_400_000 + i * 20 * 60_000) for i in range(6)],
        "gameId string, playerId bigint, eventTimestamp bigint",
    ).select("gameId", "playerId", "eventTimestamp", F.lit(None).cast(gm.ANSWER_TYPE).alias("questions"),
             F.lit("/dt=2016-01-01/x.json").alias("path"))
    events = kept.select("gameId", "playerId", "eventTimestamp", "questions", "path")
    events = gm.with_event_columns(events.unionByName(extra))
    got = gm.player_sessions(events).collect()
    pdf = events.select("playerId", "event_time", "n_questions").toPandas()
    pdf["event_time"] = pd.to_datetime(pdf["event_time"])
    want = _sessions_by_hand(pdf, dt.timedelta(minutes=30))
    norm = lambda rows: sorted((int(a), pd.Timestamp(b).value, pd.Timestamp(c).value, int(d), int(e)) for a, b, c, d, e in rows)
    assert norm([tuple(r) for r in got]) == norm(want)
    assert any(r.playerId == 999_999 and r.games == 6 for r in got)


def test_kept_events_and_answers_match_python_json(spark, data_root):
    tables_dir = f"{data_root}/odd"
    raw = spark.read.parquet(f"{tables_dir}/game_event_lines.parquet").orderBy("path", "line_no").collect()
    first = {}
    for r in raw:
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        ts, gid = doc.get("eventTimestamp"), doc.get("gameId")
        if isinstance(ts, bool) or not isinstance(ts, (int, float)) or not gid:
            continue
        first.setdefault(str(gid), doc)
    kept = game_plans.game_event_ingest(spark, tables_dir).collect()
    assert sorted(r.gameId for r in kept) == sorted(first)
    stats = {r.questionId: r for r in game_plans.question_answer_stats(spark, tables_dir).collect()}
    counts: dict = {}
    for doc in first.values():
        for q in doc.get("questions") or []:
            if q.get("questionId") is not None:
                counts[q["questionId"]] = counts.get(q["questionId"], 0) + 1
    assert {k: v.answers for k, v in stats.items()} == counts


def test_dump_lines_parse_and_skip_files(spark):
    # Dump lines and file names made up for the test.
    df = spark.createDataFrame([
        ("/lake/wikidumps/processed-2016-01/a.combined", 1, "en Paper_Kites_(film) 12 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 2, "en.m Harbor_(1994_film) 5 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 3, "de.m.d Plain_Page 1 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 4, "fr.mw Echo_(TV) 2 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 5, "es A_(film)_(novel) 3 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 6, "en Bad 12a 100"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 7, "en Short 1"),
        ("/lake/wikidumps/processed-2016-01/a.combined", 8, "en Big 9999999999 1 extra"),
        ("/lake/wikidumps/root.combined", 1, "en Skipped 1 1"),
        ("/lake/wikidumps/processed-2016-01/archive/b.combined", 1, "en Skipped 1 1"),
        ("/lake/wikidumps/processed-2016-01/notes.txt", 1, "en Skipped 1 1"),
    ], "path string, line_no bigint, value string")
    parsed = pv.parse_dump_lines(df)
    views = pv.pageviews(parsed)
    assert views.count() == 6
    items = {r.title: r for r in pv.page_items(views).collect()}
    assert items["Paper Kites"].genres == ["film"] and items["Paper Kites"].source == "wiki-dump-2016-01"
    assert items["Harbor (1994 film)"].genres == [""] and items["Harbor (1994 film)"].mobile
    assert items["A (novel)"].genres == ["film"]
    assert not items["Plain Page"].mobile and not items["Echo (TV)"].mobile
    top = {r.project: r.views for r in pv.top_projects(views).collect()}
    assert top["en"] == 12 + 5 + 9999999999
    reasons = sorted(r.reason for r in pv.pageview_rejects(parsed).collect())
    assert reasons == ["fewer than four fields", "views is not a 64-bit integer"]
    inventory = {r.path: r for r in pv.dump_file_inventory(parsed).collect()}
    assert not inventory["/lake/wikidumps/root.combined"].scanned
    assert inventory["/lake/wikidumps/processed-2016-01/notes.txt"].period == "2016-01"


def test_question_documents_keep_their_own_header(spark):
    # Question export lines made up for the test, including a malformed date.
    a = lines_df(spark, "/q/x-00.csv", [
        "questionName,questionType,questionStatus,eventDate,questionUsage",
        '"Say ""Hi"", Joe",single,active,2016-01-02,7',
        " padded ,multi,,,",
        "short,single",
        "q1,single,active,2016-02-30,5",
    ])
    b = lines_df(spark, "/q/x-01.csv", [
        "questionName,questionType,questionStatus,eventDate,questionUsage,questionLang",
        "back\\slash,single,retired,2016-01-03,12345678901,de,extra",
    ])
    docs = qs.question_documents(a.unionByName(b))
    got = {(r.path, r.line_no): json.loads(r.doc) for r in docs.collect()}
    assert got[("/q/x-00.csv", 2)]["questionName"] == 'Say "Hi", Joe'
    assert got[("/q/x-00.csv", 3)] == {"questionName": " padded ", "questionType": "multi",
                                       "questionStatus": None, "eventDate": None, "questionUsage": None}
    assert got[("/q/x-00.csv", 4)]["questionStatus"] is None
    assert got[("/q/x-01.csv", 2)] == {"questionName": "back\\slash", "questionType": "single",
                                       "questionStatus": "retired", "eventDate": "2016-01-03",
                                       "questionUsage": "12345678901", "questionLang": "de"}
    table, rejects = qs.typed_questions(docs)
    assert [r.line_no for r in rejects.collect()] == [5]
    typed = {(r.path, r.line_no): r for r in table.collect()}
    assert typed[("/q/x-01.csv", 2)].questionUsage == 12345678901
    assert typed[("/q/x-00.csv", 2)].questionLang is None


def test_trip_distance_fixture(spark):
    # One trip between two stations, as in the historical distance check, plus unknown stations.
    trips = spark.createDataFrame(
        [(1, 1, 2), (2, 2, 1), (3, 1, 99), (4, 98, 99)], "id int, start_terminal int, end_terminal int"
    )
    stations = spark.createDataFrame(
        [(1, "Start", 42.178, -82.556), (2, "End", 42.229, -82.5528)], "id int, name string, lat double, lon double"
    )
    got = {r.id: r.distance for r in tr.trip_distances(trips, stations).collect()}
    assert got[1] == pytest.approx(3.542615227517951, rel=1e-12)
    assert got[2] == pytest.approx(3.542737214, rel=1e-9)
    assert got[3] == pytest.approx(5862.641646, rel=1e-9)
    assert got[4] == 0.0


def test_trip_lines_parse(spark):
    # Trip lines made up for the test, with zip-code variants and a bad duration.
    df = lines_df(spark, "/t/trips-2015-01.csv", [
        tr.TRIP_HEADER,
        "1,60,1/1/2015 1:00,A,5,1/1/2015 1:01,B,6,7,Subscriber,98101",
        "2,60,1/1/2015 1:00,A,5,1/1/2015 1:01,B,6,7,Subscriber,",
        "3,60,1/1/2015 1:00,A,5,1/1/2015 1:01,B,6,7,Subscriber,98101,extra",
        "4,412s,1/1/2015 1:00,A,5,1/1/2015 1:01,B,6,7,Subscriber,98101",
        tr.TRIP_HEADER,
    ])
    trips, rejects = tr.parse_trips(df)
    zips = {r.id: r.zip_code for r in trips.collect()}
    assert zips == {1: "98101", 2: None, 3: None}
    assert [r.reason for r in rejects.collect()] == ["duration is not an integer"]


def test_feature_categories_count_implicit_zeros(spark):
    # LIBSVM samples made up for the test.
    df = lines_df(spark, "/m/a.libsvm", [
        "# comment made up for the test",
        "1 1:1 2:0.5 4:3",
        "0.0 1:2 2:0.25",
        "",
        "1.0 2:0.75 3:1   ",
        "0 1:1 2:0.1 3:2",
        "1 1:3 2:0.2",
    ])
    samples = parse_libsvm_lines(df)
    assert samples.first().n_features == 4
    got = {(r.feature, r.value): r.category for r in cl.feature_category_maps(samples).collect()}
    assert got == {
        (0, 0.0): 0, (0, 1.0): 1, (0, 2.0): 2, (0, 3.0): 3,
        (2, 0.0): 0, (2, 1.0): 1, (2, 2.0): 2,
        (3, 0.0): 0, (3, 3.0): 1,
    }


def test_malformed_libsvm_line_fails(spark):
    # A deliberately malformed sample, made up for the test.
    df = lines_df(spark, "/m/b.libsvm", ["1 1:1", "1 x:2"])
    with pytest.raises(Exception):
        parse_libsvm_lines(df).collect()


def test_domain_record_chunks_keep_every_record(spark, data_root):
    from lakeflows.plans import pageviews as pv_plans

    tables_dir = tables(data_root, "0.01")
    whole = {r.domain: r.n_records for r in pv_plans.pageview_domain_records(spark, tables_dir).collect()}
    chunked = pv_plans.pageview_domain_record_chunks(spark, tables_dir, 50)
    totals = {r.domain: r.n for r in chunked.groupBy("domain").agg(F.sum("n_records").alias("n")).collect()}
    assert totals == whole
    assert chunked.agg(F.max("n_records")).first()[0] <= 50


def test_generic_table_jobs(spark):
    from lakeflows.operators import tables as tb

    # Rows made up for the test.
    df = spark.createDataFrame([(1, "a", None, 2.5), (2, None, True, None)], "id int, name string, ok boolean, x double")
    assert [json.loads(r.doc) for r in tb.rows_to_documents(df).orderBy("doc").collect()] == [
        {"id": 1, "name": "a", "ok": None, "x": 2.5},
        {"id": 2, "name": None, "ok": True, "x": None},
    ]
    maps = tb.rows_to_maps(df).select(F.to_json("fields").alias("j")).collect()
    assert {json.loads(r.j)["id"] for r in maps} == {1, 2}
    assert tb.select_columns(df, ["x", "id"]).columns == ["x", "id"]
    assert tb.row_count(df).first().rows == 2
    assert tb.union_all([df, df]).count() == 4
    lines = lines_df(spark, "/c/x.csv", ["movieId,title,genres", "1,A,B", "movieId,t,g"])
    assert tb.drop_headers(lines, first_field="movieId").count() == 1


def _check_heavy_hitters(got: dict, exact: dict, total: int, share: float, error: float) -> None:
    for key, n in exact.items():
        if n >= share * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= share / 2 * total
        assert abs(est - exact[key]) <= error * total


def test_frequent_words_bounds(spark, data_root):
    from lakeflows.plans import text as text_plans

    tables_dir = tables(data_root, "0.01")
    got = {r.word: r.count_estimate for r in text_plans.approx_top_words(spark, tables_dir).collect()}
    exact = {r.word: r["count"] for r in text_plans.batch_word_count(spark, tables_dir).collect() if r.word != ""}
    _check_heavy_hitters(got, exact, sum(exact.values()), 0.005, 0.0025)


def test_heavy_hitter_pages_bounds(spark, data_root):
    from lakeflows.plans import pageviews as pv_plans

    tables_dir = tables(data_root, "0.01")
    got = {(r.domain, r.name): r.views_estimate for r in pv_plans.approx_top_pages(spark, tables_dir).collect()}
    rows = pv_plans.pageview_ingest(spark, tables_dir).groupBy("domain", "name").agg(F.sum("views").alias("v")).collect()
    exact = {(r.domain, r.name): r.v for r in rows}
    _check_heavy_hitters(got, exact, sum(exact.values()), 0.001, 0.0005)


def test_frequent_words_with_more_words_than_the_sketch_tracks(spark):
    from lakeflows.operators.text import frequent_words

    # Skewed words made up for the test: a few heavy ones and a long tail, over many tasks.
    exact = {"hot": 3000, "warm": 900} | {f"tail{i}": 1 for i in range(6000)}
    lines = [(word,) for word, n in exact.items() for _ in range(n)]
    df = spark.createDataFrame(lines, "value string").repartition(7)
    got = {r.word: r.count_estimate for r in frequent_words(df, 0.1).collect()}
    _check_heavy_hitters(got, exact, 9900, 0.1, 0.1 / 4)
    assert "hot" in got


def test_fast_correct_answers_raise_triggers(spark):
    # Game events made up for the test: one game answered implausibly fast, the rest normal.
    def game(gid, speeds):
        questions = [{"questionId": f"q{i}", "answerCorrect": True, "answerSpeed": s} for i, s in enumerate(speeds)]
        return json.dumps({"eventTimestamp": 1451606400000, "gameId": gid, "playerId": 1,
                           "gameType": "quiz", "score": 10, "questions": questions})
    lines = [game(f"g{i}", [5.0 + i % 3, 6.0, 7.0, 8.0]) for i in range(20)]
    lines.append(game("fast", [0.2, 0.3, 0.25, 8.0]))
    df = lines_df(spark, "/games/dt=2016-01-01/e.json", lines)
    flagged = gm.answer_speed_anomalies(gm.kept_events(gm.parse_events(df))).collect()
    assert [r.gameId for r in flagged] == ["fast"]
    assert flagged[0].fast_correct == 3


def test_item_union_keeps_both_sources(spark, data_root):
    from lakeflows.plans import pageviews as pv_plans

    tables_dir = tables(data_root, "0.01")
    union = pv_plans.movie_items_union(spark, tables_dir)
    movies_n = movie_plans.movie_items_load(spark, tables_dir).count()
    pages_n = pv_plans.pageview_items_load(spark, tables_dir).count()
    assert union.count() == movies_n + pages_n
    sources = {r.source for r in union.select("source").distinct().collect()}
    assert "movie-lens" in sources and any(s.startswith("wiki-dump-") for s in sources)


def test_quality_summary_agrees_with_the_ingests(spark, data_root):
    from lakeflows.plans import pageviews as pv_plans
    from lakeflows.plans import quality
    from lakeflows.plans import questions as q_plans
    from lakeflows.plans import trips as trip_plans

    tables_dir = f"{data_root}/odd"
    rows = {r.source: r for r in quality.source_quality_summary(spark, tables_dir).collect()}
    for r in rows.values():
        assert r.lines == r.headers + r.valid + r.rejected
    assert rows["trip_lines"].valid == trip_plans.trip_ingest(spark, tables_dir).count()
    assert rows["pageview_lines"].valid == pv_plans.pageview_ingest(spark, tables_dir).count()
    assert rows["question_lines"].valid == q_plans.question_csv_ingest(spark, tables_dir).count()
    assert rows["movie_lines"].valid == movie_plans.clean_titles(spark, tables_dir).count()
    assert rows["game_event_lines"].lines == spark.read.parquet(f"{tables_dir}/game_event_lines.parquet").count()


def test_approx_distinct_is_exact_for_small_groups_and_close_for_large(spark):
    from lakeflows.operators.common import approx_distinct

    # Values made up for the test: one large group and many tiny ones.
    rows = [("big", f"v{i}") for i in range(20000)] + [(f"g{i}", f"v{j}") for i in range(300) for j in range(i % 7 + 1)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.estimate for r in approx_distinct(df, ["g"], "v").collect()}
    assert all(got[f"g{i}"] == i % 7 + 1 for i in range(300))
    assert abs(got["big"] - 20000) <= 0.05 * 20000
    total = approx_distinct(df, [], "v").first()
    assert abs(total.estimate - 20000) <= 0.05 * 20000


def test_station_upsert_in_runs_equals_one_run(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/station_lines.parquet")
    valid, _ = tr.parse_stations(lines)
    whole = tr.upsert_stations(valid)
    paths = sorted(r.path for r in valid.select("path").distinct().collect())
    first = valid.where(F.col("path") < paths[-1]) if len(paths) > 1 else valid.where(F.col("line_no") <= 100)
    second = valid.subtract(first)
    merged = tr.upsert_stations(second, existing=tr.upsert_stations(first))
    rerun = tr.upsert_stations(valid, existing=whole)
    assert normalized_rows(merged.collect()) == normalized_rows(whole.collect())
    assert normalized_rows(rerun.collect()) == normalized_rows(whole.collect())
