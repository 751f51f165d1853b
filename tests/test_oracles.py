"""Queries compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lakeflows.plans import classification, games, movies, pageviews, text, trips
from tests.conftest import assert_same_rows, duckdb_rows, tables

CASES = [
    (text.batch_word_count, text.WORD_COUNT_SQL, ["text_lines"]),
    (text.line_letter_counts, text.LETTER_LINE_COUNTS_SQL, ["text_lines"]),
    (text.lines_containing, text.LINES_WITH_THE_SQL, ["text_lines"]),
    (text.top_words, text.TOP_WORDS_SQL, ["text_lines"]),
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL, ["movie_ratings"]),
    (movies.user_rating_activity, movies.USER_RATING_ACTIVITY_SQL, ["movie_ratings"]),
    (movies.movie_genre_report, movies.GENRE_LINE_COUNTS_SQL, ["movie_lines"]),
    (pageviews.pageview_top_projects, pageviews.TOP_PROJECTS_SQL, ["pageview_lines"]),
    (pageviews.mobile_share_by_project, pageviews.MOBILE_SHARE_SQL, ["pageview_lines"]),
    (pageviews.project_monthly_views, pageviews.PROJECT_MONTHLY_VIEWS_SQL, ["pageview_lines"]),
    (pageviews.top_pages_per_project, pageviews.TOP_PAGES_PER_PROJECT_SQL, ["pageview_lines"]),
    (classification.label_index_map, classification.LABEL_INDEX_SQL, ["training_lines"]),
    (movies.movie_catalog_upsert, movies.CATALOG_UPSERT_SQL, ["movie_lines"]),
    (movies.movie_year_counts, movies.YEAR_COUNTS_SQL, ["movie_lines"]),
    (movies.movie_genre_pairs, movies.GENRE_PAIRS_SQL, ["movie_lines"]),
    (movies.movies_without_ratings, movies.MOVIES_WITHOUT_RATINGS_SQL, ["movie_lines", "movie_ratings"]),
    (movies.genre_rating_stats, movies.GENRE_RATING_STATS_SQL, ["movie_lines", "movie_ratings"]),
    (movies.top_rated_per_genre, movies.TOP_RATED_PER_GENRE_SQL, ["movie_lines", "movie_ratings"]),
    (movies.monthly_genre_ratings, movies.MONTHLY_GENRE_RATINGS_SQL, ["movie_lines", "movie_ratings"]),
    (movies.approx_rating_quantiles, movies.RATING_QUANTILES_SQL, ["movie_lines", "movie_ratings"]),
    (movies.rating_quality_report, movies.RATING_PROBLEMS_SQL, ["movie_lines", "movie_ratings"]),
    (movies.ratings_latest, movies.LATEST_RATINGS_SQL, ["movie_ratings"]),
    (movies.movie_reviews_report, movies.REVIEWS_REPORT_SQL, ["movie_lines", "movie_ratings"]),
    (movies.clean_titles, movies.CLEAN_TITLES_SQL, ["movie_lines"]),
    (movies.movie_items_load, movies.MOVIE_ITEMS_SQL, ["movie_lines"]),
    (movies.movie_items_in_id_range, movies.ITEMS_IN_ID_RANGE_SQL, ["movie_lines"]),
    (movies.movie_items_with_reviews, movies.ITEMS_WITH_REVIEWS_SQL, ["movie_lines", "movie_ratings"]),
    (pageviews.dump_file_inventory, pageviews.DUMP_FILE_INVENTORY_SQL, ["pageview_lines"]),
    (pageviews.preview_rows, pageviews.PREVIEW_ROWS_SQL, ["pageview_lines"]),
    (pageviews.pageview_items_load, pageviews.PAGE_ITEMS_SQL, ["pageview_lines"]),
    (pageviews.page_genre_views, pageviews.PAGE_GENRE_VIEWS_SQL, ["pageview_lines"]),
    (pageviews.movie_pageview_match, pageviews.MOVIE_PAGEVIEW_MATCH_SQL, ["pageview_lines", "movie_lines"]),
    (pageviews.movie_items_complete, pageviews.MOVIE_ITEMS_COMPLETE_SQL, ["pageview_lines", "movie_lines", "movie_ratings"]),
    (pageviews.movie_monthly_wiki_views, pageviews.MOVIE_MONTHLY_WIKI_VIEWS_SQL, ["pageview_lines", "movie_lines"]),
    (trips.station_daily_net_flow, trips.STATION_DAILY_NET_FLOW_SQL, ["trip_lines", "station_lines"]),
    (trips.last_arrival_before_trip, trips.LAST_ARRIVALS_SQL, ["trip_lines", "station_lines"]),
    (trips.bike_relocations, trips.BIKE_RELOCATIONS_SQL, ["trip_lines", "station_lines"]),
    (pageviews.trending_pages, pageviews.TRENDING_PAGES_SQL, ["pageview_lines"]),
    (trips.trip_speeds, trips.TRIP_SPEEDS_SQL, ["trip_lines", "station_lines"]),
    (pageviews.pageview_domain_records, pageviews.DOMAIN_RECORDS_SQL, ["pageview_lines"]),
    (games.player_sessions, games.PLAYER_SESSIONS_SQL, ["game_event_lines"]),
    (classification.training_ingest, classification.TRAINING_INGEST_SQL, ["training_lines"]),
    (classification.feature_category_maps, classification.FEATURE_CATEGORIES_SQL, ["training_lines"]),
    (games.game_event_ingest, games.GAME_EVENT_INGEST_SQL, ["game_event_lines"]),
    (games.late_delivery_report, games.LATE_DELIVERY_REPORT_SQL, ["game_event_lines"]),
    (games.question_answer_stats, games.QUESTION_ANSWER_STATS_SQL, ["game_event_lines"]),
    (games.daily_question_usage, games.DAILY_QUESTION_USAGE_SQL, ["game_event_lines"]),
    (games.player_game_stats, games.PLAYER_GAME_STATS_SQL, ["game_event_lines"]),
    (games.game_type_daily, games.GAME_TYPE_DAILY_SQL, ["game_event_lines"]),
    (games.event_week_year_dates, games.WEEK_YEAR_DATES_SQL, ["game_event_lines"]),
    (games.question_usage, games.QUESTION_USAGE_EXPORT_SQL, ["game_event_lines"]),
    (games.question_usage_export, games.QUESTION_USAGE_EXPORT_SQL, ["game_event_lines"]),
    (trips.trip_ingest, trips.TRIP_INGEST_SQL, ["trip_lines", "station_lines"]),
    (trips.station_upsert, trips.STATION_UPSERT_SQL, ["trip_lines", "station_lines"]),
    (trips.station_history, trips.STATION_HISTORY_SQL, ["trip_lines", "station_lines"]),
    (trips.trip_distances, trips.TRIP_DISTANCES_SQL, ["trip_lines", "station_lines"]),
    (trips.nearest_stations, trips.NEAREST_STATIONS_SQL, ["trip_lines", "station_lines"]),
    (trips.station_activity, trips.STATION_ACTIVITY_SQL, ["trip_lines", "station_lines"]),
    (trips.top_routes, trips.TOP_ROUTES_SQL, ["trip_lines", "station_lines"]),
    (trips.hourly_trip_profile, trips.HOURLY_TRIP_PROFILE_SQL, ["trip_lines", "station_lines"]),
    (trips.unknown_terminal_trips, trips.UNKNOWN_TERMINAL_TRIPS_SQL, ["trip_lines", "station_lines"]),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("query, sql, names", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, sf, query, sql, names):
    tables_dir = tables(data_root, sf) if sf != "odd" else f"{data_root}/odd"
    assert_same_rows(query(spark, tables_dir), duckdb_rows(tables_dir, sql, names))
