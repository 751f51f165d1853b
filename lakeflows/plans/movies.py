"""Movie catalogue and rating queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.operators import movies as mv
from lakeflows.operators import recommendations as rec
from lakeflows.operators import ratings as rt
from lakeflows.plans.common import lines, start, store_rejects, store_report, table
from lakeflows.session import new_output_dir, shared_root
from lakeflows.sinks import merge_stored, write_parquet


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.parse_catalogue(lines(spark, tables_dir, "movie_lines"))


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mv.upsert_catalogue(mv.catalogue_movies(_parsed(spark, tables_dir)))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "movie_ratings")


def movie_genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines listing each genre (headers and bad lines dropped).

    The numbers of movie lines, distinct genres, headers and bad lines are stored as a report.
    """
    start(spark)
    parsed = _parsed(spark, tables_dir)
    store_report(spark, mv.catalogue_summary(parsed), "movie_genre_report")
    return mv.genre_line_counts(mv.catalogue_movies(parsed))


def movie_catalogue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, headers, bad lines, kept movie lines and distinct genres of the catalogue."""
    start(spark)
    return mv.catalogue_summary(_parsed(spark, tables_dir))


def movie_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines whose id is not a 32-bit integer, with path, line number and reason."""
    start(spark)
    return mv.catalogue_rejects(_parsed(spark, tables_dir))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year, display title and slug of every catalogue line, case kept."""
    start(spark)
    return mv.title_parts(mv.catalogue_movies(_parsed(spark, tables_dir)))


def load_movie_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the catalogue items as a Parquet dataset (replacing one at ``out_dir``); returns its path."""
    out_dir = out_dir or new_output_dir(spark, "movie_items")
    items = mv.movie_items(mv.catalogue_movies(_parsed(spark, tables_dir)))
    write_parquet(items, out_dir, mode="overwrite")
    return out_dir


def movie_items_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised catalogue items, stored as Parquet and read back from the stored dataset."""
    start(spark)
    return spark.read.parquet(load_movie_items(spark, tables_dir))


def movie_items_in_id_range(spark: SparkSession, tables_dir: str, low: int = 715, high: int = 740) -> DataFrame:
    """Stored catalogue items with ``low < id < high`` (both bounds exclusive), read back from the dataset."""
    return mv.items_in_id_range(movie_items_load(spark, tables_dir), low, high)


def movie_reviews_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per (movieid, title) by SQL over the named tables ``movies`` and ``ratings``."""
    start(spark)
    movies = mv.catalogue_movies(_parsed(spark, tables_dir)).select(
        F.col("movie_id").alias("movieid"), F.col("raw_title").alias("title")
    )
    return rt.reviews_per_movie(spark, movies, _ratings(spark, tables_dir))


def movie_items_with_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items with their review counts; items nobody reviewed are dropped."""
    start(spark)
    items = spark.read.parquet(load_movie_items(spark, tables_dir))
    return rt.attach_review_counts(items, _ratings(spark, tables_dir))


def movie_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored movie table keyed by id, each id holding its last catalogue line; bad lines go to a quarantine folder."""
    start(spark)
    parsed = _parsed(spark, tables_dir)
    movies = mv.catalogue_movies(parsed)
    store_rejects(spark, mv.catalogue_rejects(parsed), "movie_catalog_upsert")
    folder = new_output_dir(spark, "movie_catalogue")
    return merge_stored(spark, folder, lambda existing: mv.upsert_catalogue(movies, existing))


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies each user has not rated and should like best.

    Learned from all current ratings.  The error on a held-out 30%, beside that of
    predicting the mean, is stored as a report.
    """
    start(spark)
    log = _ratings(spark, tables_dir)
    ratings = rec.usable_ratings(rt.latest_ratings(log)[0])
    catalogue = _catalogue(spark, tables_dir).select(F.col("movie_id").cast("long").alias("movieid"), "title")
    store_report(spark, rec.held_out_error(ratings), "movie_recommendations")
    found = rec.recommend_movies(rec.fit_rating_model(ratings), catalogue, log, k)
    return found.join(catalogue, "movieid").select("userid", "rank", F.col("movieid").cast("int").alias("movie_id"), "title", "predicted_rating")


def recommendation_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicted ratings on a held-out 30%, beside that of always predicting the mean."""
    start(spark)
    return rec.held_out_error(rec.usable_ratings(rt.latest_ratings(_ratings(spark, tables_dir))[0]))


def movies_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of movies that many users like together, with the number of those users."""
    start(spark)
    shared_root(spark)
    latest, _ = rt.latest_ratings(_ratings(spark, tables_dir))
    return rt.sets_liked_together(rt.liked_movies(latest).checkpoint())


def movie_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per release year, and those that list genres."""
    start(spark)
    return mv.year_counts(_catalogue(spark, tables_dir))


def movie_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies listing each pair of different genres together."""
    start(spark)
    return mv.genre_pairs(_catalogue(spark, tables_dir))


def movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies that no rating row refers to."""
    start(spark)
    return rt.movies_without_ratings(_catalogue(spark, tables_dir), _ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, distinct raters, mean, range and first and last rating time per rated movie."""
    start(spark)
    return rt.movie_rating_stats(_ratings(spark, tables_dir))


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user rating volume, distinct movies, mean rating, active period and active days."""
    start(spark)
    return rt.user_rating_activity(_ratings(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume, rated movies, distinct raters and mean rating per catalogue genre."""
    start(spark)
    genres = mv.movie_genres(_catalogue(spark, tables_dir))
    return rt.genre_rating_stats(_ratings(spark, tables_dir), genres)


def top_rated_per_genre(spark: SparkSession, tables_dir: str, k: int = 10, min_ratings: int = 20) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with at least ``min_ratings`` ratings."""
    start(spark)
    catalogue = _catalogue(spark, tables_dir)
    return rt.top_rated_per_genre(
        _ratings(spark, tables_dir), catalogue, mv.movie_genres(catalogue), k, min_ratings
    )


def monthly_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rating volume, distinct raters and mean rating per genre."""
    start(spark)
    genres = mv.movie_genres(_catalogue(spark, tables_dir))
    return rt.monthly_genre_ratings(_ratings(spark, tables_dir), genres)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile rating per genre."""
    start(spark)
    genres = mv.movie_genres(_catalogue(spark, tables_dir))
    return rt.rating_quantiles_per_genre(_ratings(spark, tables_dir), genres)


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, for dashboards."""
    start(spark)
    return rt.approx_distinct_raters(_ratings(spark, tables_dir))


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows failing basic checks, naming every failed check."""
    start(spark)
    return rt.rating_problems(_ratings(spark, tables_dir), _catalogue(spark, tables_dir))


def ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table of each user's current rating of each movie; rows with a null key go to a quarantine folder."""
    start(spark)
    ratings = _ratings(spark, tables_dir)
    store_rejects(spark, rt.latest_ratings(ratings)[1], "ratings_latest")
    folder = new_output_dir(spark, "latest_ratings")
    latest = merge_stored(spark, folder, lambda existing: rt.latest_ratings(ratings, existing)[0])
    return latest.select("userid", "movieid", "rating", "rated_at")


# Reference SQL (DuckDB dialect, tables as views under their names) for checking the jobs.

# Rating summary per non-null movie id, every row counted as given.
MOVIE_RATING_STATS_SQL = """
SELECT movieid, count(*) AS rows, count(rating) AS ratings, count(DISTINCT userid) AS raters,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM movie_ratings
WHERE movieid IS NOT NULL
GROUP BY movieid
"""

# Rating activity per non-null user, with distinct UTC rating days.
USER_RATING_ACTIVITY_SQL = """
SELECT userid, count(*) AS rows, count(DISTINCT movieid) AS movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated,
       count(DISTINCT CAST(timezone('UTC', rated_at) AS DATE)) AS active_days
FROM movie_ratings
WHERE userid IS NOT NULL
GROUP BY userid
"""

# Catalogue lines listing each genre: lines split on commas (trailing empty fields
# dropped), headers and lines without a 32-bit integer id dropped, genres split on pipes.
GENRE_LINE_COUNTS_SQL = """
WITH split AS (
  SELECT CASE WHEN length(value) > 0 AND length(rtrim(value, ',')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM movie_lines
), movies AS (
  SELECT f[-1] AS last_field
  FROM split
  WHERE len(f) > 0 AND f[1] <> 'movieId'
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
)
SELECT genre, count(*) AS movies
FROM (
  SELECT unnest(CASE WHEN length(last_field) > 0 AND length(rtrim(last_field, '|')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(last_field, '|'), '|') END) AS genre
  FROM movies
)
GROUP BY genre
"""

# Catalogue lines split like the jobs do, and the movie table (last line per id).
_CATALOGUE_CTE = """
WITH movie_split AS (
  SELECT path, line_no,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ',')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM movie_lines
), movie_rows AS (
  SELECT path, line_no, CAST(f[1] AS INTEGER) AS movie_id,
         array_to_string(f[2:len(f) - 1], '') AS title,
         CASE WHEN length(f[-1]) > 0 AND length(rtrim(f[-1], '|')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(f[-1], '|'), '|') END AS genres
  FROM movie_split
  WHERE len(f) > 0 AND f[1] <> 'movieId'
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
), catalogue AS (
  SELECT * FROM movie_rows
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) = 1
), movie_genres AS (
  SELECT DISTINCT movie_id, unnest(genres) AS genre FROM catalogue
)
"""

# The movie table keyed by id.
CATALOG_UPSERT_SQL = _CATALOGUE_CTE + """
SELECT movie_id, title, genres, path AS source_path, line_no AS source_line FROM catalogue
"""

# Movies per release year and those listing genres.
YEAR_COUNTS_SQL = _CATALOGUE_CTE + """
SELECT CASE WHEN regexp_extract(title, '\\(([0-9]{4})\\)', 1) = '' THEN 0
            ELSE CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS INTEGER) END AS year,
       count(*) AS movies,
       count(*) FILTER (WHERE genres <> ['(no genres listed)']) AS with_genres
FROM catalogue
GROUP BY 1
"""

# Movies listing each pair of different genres.
GENRE_PAIRS_SQL = _CATALOGUE_CTE + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM movie_genres a JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

# Catalogue movies no rating refers to.
MOVIES_WITHOUT_RATINGS_SQL = _CATALOGUE_CTE + """
SELECT movie_id, title FROM catalogue
WHERE movie_id NOT IN (SELECT movieid FROM movie_ratings WHERE movieid IS NOT NULL)
"""

# Ratings, rated movies, raters and mean rating per genre.
GENRE_RATING_STATS_SQL = _CATALOGUE_CTE + """
SELECT g.genre, count(*) AS ratings, count(DISTINCT r.movieid) AS movies,
       count(DISTINCT r.userid) AS raters, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN movie_genres g ON r.movieid = g.movie_id
WHERE r.rating IS NOT NULL
GROUP BY g.genre
"""

# The ten best-rated movies of each genre among movies with at least 20 ratings.
TOP_RATED_PER_GENRE_SQL = _CATALOGUE_CTE + """
, per_movie AS (
  SELECT movieid, count(*) AS ratings, avg(rating) AS mean_rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movieid HAVING count(*) >= 20
)
SELECT g.genre,
       CAST(row_number() OVER (PARTITION BY g.genre ORDER BY p.mean_rating DESC, p.ratings DESC, c.movie_id)
            AS INTEGER) AS rank,
       c.movie_id, c.title, p.ratings, p.mean_rating
FROM per_movie p
JOIN movie_genres g ON p.movieid = g.movie_id
JOIN catalogue c ON c.movie_id = g.movie_id
QUALIFY rank <= 10
"""

# Monthly ratings, raters and mean rating per genre.
MONTHLY_GENRE_RATINGS_SQL = _CATALOGUE_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', r.rated_at)) AS DATE) AS month, g.genre,
       count(*) AS ratings, count(DISTINCT r.userid) AS raters, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN movie_genres g ON r.movieid = g.movie_id
WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL
GROUP BY 1, 2
"""

# Rating quantiles per genre: the value at rank ceil(q * n).
RATING_QUANTILES_SQL = _CATALOGUE_CTE + """
, vals AS (
  SELECT g.genre, r.rating FROM movie_ratings r JOIN movie_genres g ON r.movieid = g.movie_id
  WHERE r.rating IS NOT NULL
), ranked AS (
  SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) AS rk,
         count(*) OVER (PARTITION BY genre) AS n
  FROM vals
)
SELECT genre, max(n) AS n,
       max(rating) FILTER (WHERE rk = ceil(0.5 * n)) AS p50_rating,
       max(rating) FILTER (WHERE rk = ceil(0.9 * n)) AS p90_rating
FROM ranked GROUP BY genre
"""

# Rating rows failing checks, with every failed check in order.
RATING_PROBLEMS_SQL = _CATALOGUE_CTE + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid, rating, rated_at) AS copy
  FROM movie_ratings
), checked AS (
  SELECT n.userid, n.movieid, n.rating, n.rated_at,
         list_filter([
           CASE WHEN n.userid IS NULL THEN 'null_user' END,
           CASE WHEN n.movieid IS NULL THEN 'null_movie' END,
           CASE WHEN n.movieid IS NOT NULL AND c.movie_id IS NULL THEN 'unknown_movie' END,
           CASE WHEN n.rating IS NULL THEN 'null_rating' END,
           CASE WHEN n.rating IS NOT NULL AND n.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                THEN 'bad_rating' END,
           CASE WHEN n.rated_at IS NULL THEN 'null_time' END,
           CASE WHEN n.rated_at < TIMESTAMPTZ '1995-01-01 00:00:00+00' THEN 'bad_time' END,
           CASE WHEN n.copy > 1 THEN 'duplicate' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM numbered n LEFT JOIN catalogue c ON n.movieid = c.movie_id
)
SELECT * FROM checked WHERE len(problems) > 0
"""

# Each user's current rating of each movie.
LATEST_RATINGS_SQL = """
SELECT userid, movieid, rating, rated_at FROM movie_ratings
WHERE userid IS NOT NULL AND movieid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid, movieid
                           ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""

# Reviews per (movieid, title) over the inner join of catalogue lines and ratings.
REVIEWS_REPORT_SQL = _CATALOGUE_CTE + """
SELECT count(r.userid) AS reviews, m.movie_id AS movieid, m.title
FROM movie_rows m JOIN movie_ratings r ON m.movie_id = r.movieid
GROUP BY m.movie_id, m.title
"""

# Title rules step by step on the raw title (``t``): year, cleaned title and slug.
_TITLE_STEPS = """
, y AS (
  SELECT *, regexp_extract(t, '\\(([0-9]{{4}})\\)', 1) AS ytext FROM {source}
), s1 AS (
  SELECT *, CASE WHEN ytext <> '' AND CAST(ytext AS INTEGER) > 0
                 THEN regexp_replace(replace(replace(t, '(' || ytext || ')', ''), '"', ''),
                                     '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
                 ELSE t END AS c1
  FROM y
), s2 AS (
  SELECT *, CASE WHEN instr(c1, '(') > 1
                 THEN regexp_replace(substr(c1, 1, instr(c1, '(') - 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
                 ELSE c1 END AS c2
  FROM s1
), s3 AS (
  SELECT *, regexp_replace(
              CASE WHEN ends_with(c2, ' The')
                   THEN 'The ' || regexp_replace(c2[1:length(c2) - 4], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
                   ELSE c2 END,
              '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS clean,
         CASE WHEN ytext = '' THEN 0 ELSE CAST(ytext AS INTEGER) END AS year
  FROM s2
), titled AS (
  SELECT *, replace(regexp_replace(clean, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ', '-') AS slug FROM s3
)
"""

# Year, display title and slug of every catalogue line, case kept.
CLEAN_TITLES_SQL = _CATALOGUE_CTE + """
, raw AS (SELECT path, line_no, movie_id, title AS raw_title, title AS t FROM movie_rows)
""" + _TITLE_STEPS.format(source="raw") + """
SELECT path, line_no, movie_id, raw_title, year, clean AS title, slug FROM titled
"""

# Catalogue items: the lower-cased title cleaned, its slug and year.  Lower-casing follows
# the JVM, which turns a capital I with dot above (U+0130) into i and a combining dot.
MOVIE_ITEMS_SQL = _CATALOGUE_CTE + """
, raw AS (SELECT path, line_no, movie_id, genres, lower(replace(title, chr(304), 'i' || chr(775))) AS t
            FROM movie_rows)
""" + _TITLE_STEPS.format(source="raw") + """
SELECT 'movie-lens' AS source, movie_id AS id, clean AS title, slug AS ftitle, year,
       CAST(0 AS BIGINT) AS views, genres, '' AS domain, false AS mobile, CAST(0 AS BIGINT) AS reviews,
       CAST(0.0 AS DOUBLE) AS rating
FROM titled
"""

# Items with their review counts; unreviewed items drop out.
ITEMS_WITH_REVIEWS_SQL = _CATALOGUE_CTE + """
, raw AS (SELECT path, line_no, movie_id, genres, lower(replace(title, chr(304), 'i' || chr(775))) AS t
            FROM movie_rows)
""" + _TITLE_STEPS.format(source="raw") + """
, counts AS (
  SELECT movieid, count(*) AS reviews FROM movie_ratings
  WHERE userid IS NOT NULL AND movieid IS NOT NULL GROUP BY movieid
)
SELECT 'movie-lens' AS source, movie_id AS id, clean AS title, slug AS ftitle, year,
       CAST(0 AS BIGINT) AS views, genres, '' AS domain, false AS mobile, c.reviews, CAST(0.0 AS DOUBLE) AS rating
FROM titled JOIN counts c ON titled.movie_id = c.movieid
"""

# Catalogue items with 715 < id < 740.
ITEMS_IN_ID_RANGE_SQL = "SELECT * FROM (" + MOVIE_ITEMS_SQL + ") WHERE id > 715 AND id < 740"
