"""Movie catalogue jobs: parse catalogue lines, normalise titles, count genres.

Catalogue files hold lines ``movieId,title,genres`` written without CSV quoting
rules, so a line is split on every comma (trailing empty fields dropped), the
first field is the id, the last the pipe-separated genre list and the fields
between, joined with nothing, the title.  A title holding commas therefore
loses them and keeps its quotes; this is how every downstream report has read
the catalogue.

Header lines (first field ``movieId``) are dropped wherever they occur; lines
whose first field is not an optionally signed decimal 32-bit integer are bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.functions import clean_title, jvm_split, parse_int32, title_slug, title_year, with_split
from lakeflows.operators.common import count_where, last_by_key

HEADER_FIRST_FIELD = "movieId"
CATALOGUE_SOURCE = "movie-lens"
NO_GENRES = "(no genres listed)"

# Columns of the item table shared by catalogue items and wiki page items.
ITEM_COLUMNS = (
    "source", "id", "title", "ftitle", "year", "views", "genres",
    "domain", "mobile", "reviews", "rating",
)


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Classify catalogue lines as ``header``, ``bad`` or ``movie`` and split movie fields."""
    fields = F.col("_f")
    first = F.get(fields, 0)
    movie_id = parse_int32(first)
    kind = (
        F.when(first == HEADER_FIRST_FIELD, F.lit("header"))
        .when(movie_id.isNull(), F.lit("bad"))
        .otherwise(F.lit("movie"))
    )
    middle = F.slice(fields, 2, F.greatest(F.size(fields) - 2, F.lit(0)))
    return with_split(lines, "value", ",", "_f").select(
        "path",
        "line_no",
        "value",
        kind.alias("kind"),
        movie_id.alias("movie_id"),
        F.array_join(middle, "").alias("raw_title"),
        jvm_split(F.try_element_at(fields, F.lit(-1)), "|").alias("genres"),
    )


def catalogue_movies(parsed: DataFrame) -> DataFrame:
    """Movie lines: ``path, line_no, movie_id, raw_title, genres``; repeats kept."""
    return parsed.where(F.col("kind") == "movie").select(
        "path", "line_no", "movie_id", "raw_title", "genres"
    )


def catalogue_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine of bad catalogue lines with the reason."""
    return parsed.where(F.col("kind") == "bad").select(
        "path", "line_no", "value", F.lit("id is not a 32-bit integer").alias("reason")
    )


def genre_line_counts(movies: DataFrame) -> DataFrame:
    """Catalogue lines listing each genre; a genre listed twice on a line counts twice."""
    return (
        movies.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("movies"))
    )


def catalogue_summary(parsed: DataFrame) -> DataFrame:
    """One row: lines read, header lines, bad lines, movie lines and distinct genres.

    Computed in one pass: each line is exploded into its genres (at least one
    row per line), and a line is counted on its first row.
    """
    is_movie = F.col("kind") == "movie"
    exploded = parsed.select(
        "kind", F.posexplode_outer(F.when(is_movie, F.col("genres"))).alias("pos", "genre")
    )
    first_row = F.coalesce(F.col("pos") == 0, F.lit(True))
    return exploded.agg(
        count_where(first_row).alias("lines"),
        count_where(first_row & (F.col("kind") == "header")).alias("header_lines"),
        count_where(first_row & (F.col("kind") == "bad")).alias("bad_lines"),
        count_where(first_row & is_movie).alias("movie_lines"),
        F.count_distinct("genre").alias("distinct_genres"),
    )


def title_parts(movies: DataFrame) -> DataFrame:
    """Release year, display title and slug of each catalogue line, case kept."""
    title = clean_title("raw_title")
    return movies.select(
        "path",
        "line_no",
        "movie_id",
        "raw_title",
        title_year("raw_title").alias("year"),
        title.alias("title"),
        title_slug(title).alias("slug"),
    )


def movie_items(movies: DataFrame, keep_position: bool = False) -> DataFrame:
    """Normalised catalogue items: lower-cased title cleaned, slug, year, genres.

    The title is lower-cased before cleaning, so the trailing-article rule never
    fires here (``harbor the``).  Counters and wiki fields are placeholders.
    """
    lowered = F.lower("raw_title")
    title = clean_title(lowered)
    position = ["path", "line_no"] if keep_position else []
    return movies.select(
        *position,
        F.lit(CATALOGUE_SOURCE).alias("source"),
        F.col("movie_id").alias("id"),
        title.alias("title"),
        title_slug(title).alias("ftitle"),
        title_year(lowered).alias("year"),
        F.lit(0).cast("bigint").alias("views"),
        "genres",
        F.lit("").alias("domain"),
        F.lit(False).alias("mobile"),
        F.lit(0).cast("bigint").alias("reviews"),
        F.lit(0.0).alias("rating"),
    )


def items_in_id_range(items: DataFrame, low: int, high: int) -> DataFrame:
    """Items with ``low < id < high``; both bounds exclusive."""
    return items.where((F.col("id") > low) & (F.col("id") < high))


def upsert_catalogue(movies: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge catalogue lines into a movie table keyed by id; the last line wins.

    Lines are ordered by ``path`` then ``line_no``.  ``existing`` is a previous
    result of this function; because the merge keeps the greatest line per id,
    merging files in several runs (later files sorting after earlier ones) or
    rerunning on the same files gives the same table as one run.
    """
    candidates = movies.select(
        "movie_id",
        F.col("raw_title").alias("title"),
        "genres",
        F.col("path").alias("source_path"),
        F.col("line_no").alias("source_line"),
    )
    if existing is not None:
        candidates = existing.select(*candidates.columns).unionByName(candidates)
    return last_by_key(
        candidates,
        ["movie_id"],
        ["source_path", "source_line"],
        ["title", "genres", "source_path", "source_line"],
    )


def movie_genres(catalogue: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` pairs of the movie table."""
    return catalogue.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))


def genre_pairs(catalogue: DataFrame) -> DataFrame:
    """Movies listing each unordered pair of different genres, ``genre_a < genre_b``.

    Pairs are formed inside each movie's own (distinct, sorted) genre list, so
    the work per movie is bounded by the length of its line.
    """
    genres = F.array_sort(F.array_distinct("genres"))
    pairs = F.flatten(
        F.transform(
            genres,
            lambda a, i: F.transform(
                F.slice(genres, i + 2, F.size(genres)),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        catalogue.select(F.explode(pairs).alias("pair"))
        .groupBy(F.col("pair.genre_a").alias("genre_a"), F.col("pair.genre_b").alias("genre_b"))
        .agg(F.count("*").alias("movies"))
    )


def year_counts(catalogue: DataFrame) -> DataFrame:
    """Movies per release year (0 for none) and those with a genre list."""
    listed = ~F.coalesce(
        (F.size("genres") == 1) & (F.get(F.col("genres"), 0) == NO_GENRES), F.lit(False)
    )
    return (
        catalogue.select(title_year("title").alias("year"), listed.alias("listed"))
        .groupBy("year")
        .agg(F.count("*").alias("movies"), count_where(F.col("listed")).alias("with_genres"))
    )
