"""Rating log jobs: per-movie, per-user and per-genre statistics, quality checks, merges.

The rating log (``userid, movieid, rating, rated_at``) is skewed: a few users rate
very much and the most popular movies take a large share of all rows.  Every
statistic here is therefore reduced per movie (or per movie and user) with
partial aggregation before it meets the catalogue, so no join or shuffle moves
the raw rows of a hot movie to one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflows.functions import utc_date_of_timestamp
from lakeflows.operators.common import approx_distinct, join_hot_keys, last_by_key, top_k_per_group

# Valid ratings: 0.5 to 5.0 in steps of one half.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
# Ratings before this instant (1995-01-01T00:00:00Z, in epoch microseconds) are implausible.
EARLIEST_PLAUSIBLE_MICROS = 788_918_400_000_000
# Quality checks in report order.
RATING_CHECKS = (
    "null_user", "null_movie", "unknown_movie", "null_rating",
    "bad_rating", "null_time", "bad_time", "duplicate",
)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Volume, distinct raters, mean, range and first and last rating time per movie."""
    return (
        ratings.where(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(
            F.count("*").alias("rows"),
            F.count("rating").alias("ratings"),
            F.count_distinct("userid").alias("raters"),
            F.avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rated_at").alias("first_rated"),
            F.max("rated_at").alias("last_rated"),
        )
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Volume, distinct movies, mean rating, active period and active days per user."""
    return (
        ratings.where(F.col("userid").isNotNull())
        .groupBy("userid")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("movieid").alias("movies"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_rated"),
            F.max("rated_at").alias("last_rated"),
            F.count_distinct(utc_date_of_timestamp(F.col("rated_at"))).alias("active_days"),
        )
    )


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())


def genre_rating_stats(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings, rated movies, distinct raters and mean rating per genre.

    ``genres`` holds distinct ``(movie_id, genre)`` pairs.  A rating counts once
    for every genre of its movie.
    """
    rated = _rated(ratings)
    per_movie = rated.groupBy("movieid").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    volume = (
        per_movie.join(genres, per_movie.movieid == genres.movie_id)
        .groupBy("genre")
        .agg(
            F.sum("n").alias("ratings"),
            F.count("*").alias("movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )
    movie_raters = rated.where(F.col("userid").isNotNull()).select("movieid", "userid").distinct()
    raters = (
        join_hot_keys(movie_raters, genres.withColumnRenamed("movie_id", "movieid"), "movieid", ["userid"])
        .groupBy("genre")
        .agg(F.count_distinct("userid").alias("raters"))
    )
    return volume.join(raters, "genre", "left").select(
        "genre", "ratings", "movies", F.coalesce("raters", F.lit(0)).alias("raters"), "mean_rating"
    )


def top_rated_per_genre(
    ratings: DataFrame, catalogue: DataFrame, genres: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with ``min_ratings`` ratings."""
    per_movie = (
        _rated(ratings)
        .groupBy("movieid")
        .agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    eligible = (
        per_movie.join(genres, per_movie.movieid == genres.movie_id)
        .join(catalogue.select("movie_id", "title"), "movie_id")
        .select("genre", "movie_id", "title", "ratings", "mean_rating")
    )
    ranked = top_k_per_group(
        eligible,
        ["genre"],
        [F.desc("mean_rating"), F.desc("ratings"), F.asc("movie_id")],
        k,
    )
    return ranked.select("genre", "rank", "movie_id", "title", "ratings", "mean_rating")


def monthly_genre_ratings(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean rating per UTC month and genre."""
    rated = _rated(ratings).where(F.col("rated_at").isNotNull()).withColumn(
        "month", F.trunc(utc_date_of_timestamp(F.col("rated_at")), "month")
    )
    per_movie = rated.groupBy("month", "movieid").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    volume = (
        per_movie.join(genres, per_movie.movieid == genres.movie_id)
        .groupBy("month", "genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    )
    movie_raters = (
        rated.where(F.col("userid").isNotNull()).select("month", "movieid", "userid").distinct()
    )
    raters = (
        join_hot_keys(movie_raters, genres.withColumnRenamed("movie_id", "movieid"), "movieid", ["userid"])
        .groupBy("month", "genre")
        .agg(F.count_distinct("userid").alias("raters"))
    )
    return volume.join(raters, ["month", "genre"], "left").select(
        "month", "genre", "ratings", F.coalesce("raters", F.lit(0)).alias("raters"), "mean_rating"
    )


def rating_quantiles_per_genre(
    ratings: DataFrame, genres: DataFrame, quantiles=(0.5, 0.9)
) -> DataFrame:
    """Rating quantiles per genre, from a histogram of rating values.

    Ratings take few distinct values, so each genre reduces to a histogram of
    ``(rating, count)``; the quantile is the smallest value whose cumulative
    count reaches ``ceil(q * n)``.  The result is exact (well within any
    approximate-quantile bound) and no task ever holds more than one genre's
    distinct values.
    """
    counts = _rated(ratings).groupBy("movieid", "rating").agg(F.count("*").alias("c"))
    hist = (
        counts.join(genres, counts.movieid == genres.movie_id)
        .groupBy("genre", "rating")
        .agg(F.sum("c").alias("c"))
    )
    upto = Window.partitionBy("genre").orderBy("rating").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("genre")
    cumulative = hist.select(
        "genre",
        "rating",
        F.sum("c").over(upto).alias("cum"),
        F.sum("c").over(whole).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("rating"))).alias(
            f"p{int(round(q * 100))}_rating"
        )
        for q in quantiles
    ]
    return cumulative.groupBy("genre").agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per movie."""
    rated = ratings.where(F.col("movieid").isNotNull())
    return approx_distinct(rated, ["movieid"], "userid", estimate="raters_estimate")


def rating_problems(ratings: DataFrame, catalogue_ids: DataFrame) -> DataFrame:
    """Rating rows failing basic checks, with the names of every failed check.

    Equal rows are grouped first (a partial aggregate), checked once per group
    and expanded back to one output row per failing input row; of ``n`` equal
    rows, ``n - 1`` also fail ``duplicate``.  ``catalogue_ids`` holds the
    catalogue's ``movie_id`` values.
    """
    cols = ["userid", "movieid", "rating", "rated_at"]
    groups = ratings.groupBy(*cols).agg(F.count("*").alias("copies"))
    known = catalogue_ids.select(F.col("movie_id").cast("bigint").alias("movieid")).distinct()
    checked = join_hot_keys(groups, known.withColumn("known", F.lit(True)), "movieid", ["userid", "rated_at"], "left")
    flags = [
        (F.col("userid").isNull(), "null_user"),
        (F.col("movieid").isNull(), "null_movie"),
        (F.col("movieid").isNotNull() & F.col("known").isNull(), "unknown_movie"),
        (F.col("rating").isNull(), "null_rating"),
        (F.col("rating").isNotNull() & ~F.col("rating").isin(*VALID_RATINGS), "bad_rating"),
        (F.col("rated_at").isNull(), "null_time"),
        (F.unix_micros("rated_at") < EARLIEST_PLAUSIBLE_MICROS, "bad_time"),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in flags]), lambda x: x.isNotNull()
    )
    with_failed = checked.select(*cols, "copies", failed.alias("failed"))
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_no")
    expanded = with_failed.where((F.size("failed") > 0) | (F.col("copies") > 1)).select(
        *cols, "failed", copy_no
    )
    problems = F.when(
        F.col("copy_no") > 1, F.concat("failed", F.array(F.lit("duplicate")))
    ).otherwise(F.col("failed"))
    return expanded.select(*cols, problems.alias("problems")).where(F.size("problems") > 0)


def latest_ratings(ratings: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Each user's current rating of each movie, and the rows set aside.

    The current row is the greatest by ``rated_at`` then ``rating``, nulls
    lowest.  ``existing`` is an earlier result; the merge is a maximum, so
    batches merged in any order, or merged twice, give the same table.
    Returns ``(table, set_aside)`` where ``set_aside`` holds rows with a null key.
    """
    cols = ["userid", "movieid", "rating", "rated_at"]
    keyed = F.col("userid").isNotNull() & F.col("movieid").isNotNull()
    rows = ratings.where(keyed).select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    table = last_by_key(rows, ["userid", "movieid"], ["rated_at", "rating"], ["rating", "rated_at"])
    return table, ratings.where(~keyed)


def reviews_per_movie(spark: SparkSession, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reviews per catalogue movie by SQL over the named tables ``movies`` and ``ratings``.

    A review is a joined rating row with a user, duplicates included.  Ratings
    are reduced per movie before the join, which multiplies them by the number
    of catalogue lines of the movie exactly as a row-level join would.
    """
    movies.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
    return spark.sql(REVIEWS_PER_MOVIE_SQL)


REVIEWS_PER_MOVIE_SQL = """
WITH per_movie AS (
  SELECT movieid, count(userid) AS reviews
  FROM ratings
  WHERE movieid IS NOT NULL
  GROUP BY movieid
)
SELECT CAST(sum(r.reviews) AS BIGINT) AS reviews, m.movieid, m.title
FROM movies m
JOIN per_movie r ON m.movieid = r.movieid
GROUP BY m.movieid, m.title
"""


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows joined to catalogue titles on ``movieid`` (inner; null ids excluded).

    ``movies`` holds ``movieid, title``; an unrated movie and a rating of an
    unknown movie both drop out.
    """
    rated = ratings.where(F.col("movieid").isNotNull())
    return rated.join(movies, "movieid")


def attach_review_counts(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Replace each item's review placeholder with its count of rated rows; unreviewed items drop out."""
    counts = (
        ratings.where(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.count("*").alias("n_reviews"))
    )
    joined = items.join(counts, items.id == counts.movieid)
    return joined.select(
        *[F.col("n_reviews").alias("reviews") if c == "reviews" else F.col(c) for c in items.columns]
    )


def complete_items(items: DataFrame, film_views: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue items with their wiki views, review count and mean rating in place of the placeholders.

    Every item stays, with zeros where nothing is known.  ``film_views`` holds ``slug, wiki_views``.
    """
    rated = ratings.where(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.count("userid").alias("n_reviews"), F.avg("rating").alias("mean_rating")
    )
    joined = items.join(film_views, items.ftitle == film_views.slug, "left").join(rated, items.id == rated.movieid, "left")
    filled = {"views": "wiki_views", "reviews": "n_reviews", "rating": "mean_rating"}
    return joined.select(*[F.coalesce(F.col(filled[c]), items[c]).alias(c) if c in filled else items[c] for c in items.columns])


def liked_movies(latest: DataFrame, least: float = 4.0) -> DataFrame:
    """``userid, movieid`` of current ratings from ``least`` to 5.0."""
    return latest.where(F.col("rating").between(least, 5.0)).select("userid", "movieid")


def sets_liked_together(liked: DataFrame, min_users: int = 3, one_in: int = 200) -> DataFrame:
    """Sets of two or more movies that at least ``min_users`` users, and one in ``one_in`` of all, like together.

    Found by frequent-pattern growth, which mines the sets that end in each movie apart from
    the others.  Movies that too few users like are dropped first: each of the rest is
    liked by one in ``one_in`` users, so they are few, and so is what one user can hold.
    ``liked`` is read several times.
    """
    spark = liked.sparkSession
    users = liked.select("userid").distinct().count()
    needed = max(min_users, -(-users // one_in))
    popular = liked.groupBy("movieid").count().where(F.col("count") >= needed)
    held = liked.join(popular, "movieid", "left_semi").groupBy("userid").agg(F.collect_set("movieid").alias("movies"))
    held = held.where(F.size("movies") > 1).persist()
    holders = held.count()
    if holders < needed:
        held.unpersist()
        return spark.createDataFrame([], "movies array<bigint>, users bigint")
    growth = FPGrowth(
        itemsCol="movies",
        minSupport=(needed - 0.5) / holders,  # half a user less, so that rounding cannot change the number
        numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sets = growth.fit(held).freqItemsets.where(F.size("items") > 1)
    return sets.select(F.array_sort("items").alias("movies"), F.col("freq").alias("users"))


def movies_without_ratings(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no rating row refers to."""
    rated = ratings.where(F.col("movieid").isNotNull()).select("movieid").distinct()
    return catalogue.join(rated, catalogue.movie_id == rated.movieid, "left_anti").select(
        "movie_id", "title"
    )
