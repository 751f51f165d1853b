"""Wiki page-count dump queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeflows.operators import movies as mv
from lakeflows.operators import pageviews as pv
from lakeflows.operators.ratings import complete_items
from lakeflows.operators.similarity import similar_texts
from lakeflows.plans.common import lines, start, store_report, table
from lakeflows.session import new_output_dir, shared_root
from lakeflows.sinks import write_parquet, write_partitions_replacing

PAGEVIEW_TABLE_SCHEMA = (
    "path string, line_no bigint, domain string, project string, mobile boolean, "
    "name string, views bigint, size bigint, period string, file_key string"
)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.parse_dump_lines(lines(spark, tables_dir, "pageview_lines"))


def _pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.pageviews(_parsed(spark, tables_dir))


def pageview_top_projects(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` projects with the most views over every monthly dump folder.

    The numbers of lines read and of invalid ones are counted in the same pass and stored as a report.
    """
    start(spark)
    counts = Observation("dump lines")
    folder = new_output_dir(spark, "top_projects")
    write_parquet(top_projects_counting_lines(spark, tables_dir, k, counts), folder)
    store_report(spark, spark.createDataFrame([counts.get]), "pageview_top_projects")
    return spark.read.parquet(folder)


def top_projects_counting_lines(spark: SparkSession, tables_dir: str, k: int, counts: Observation) -> DataFrame:
    """The ``k`` projects with the most views; computing them also counts ``lines`` and ``invalid_lines``."""
    invalid = F.count_if(F.col("reason").isNotNull()).alias("invalid_lines")
    scanned = _parsed(spark, tables_dir).where("scanned").observe(counts, F.count("*").alias("lines"), invalid)
    return pv.top_projects(pv.pageviews(scanned), k)


def dump_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file under the dump root: scanned or not, its period, lines and valid lines."""
    start(spark)
    return pv.dump_file_inventory(_parsed(spark, tables_dir))


def pageview_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid lines of scanned dump files, with the reason."""
    start(spark)
    return pv.pageview_rejects(_parsed(spark, tables_dir))


def pageview_domain_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed record gathered under its full domain, sorted by path, name and views."""
    start(spark)
    return pv.domain_records(_pageviews(spark, tables_dir))


def pageview_domain_record_chunks(spark: SparkSession, tables_dir: str, chunk_lines: int = 10_000) -> DataFrame:
    """Every parsed record under its full domain, one row per ``chunk_lines`` lines of a file."""
    start(spark)
    return pv.domain_record_chunks(_pageviews(spark, tables_dir), chunk_lines)


def pageview_items_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid dump line as a wiki movie item (period, genre tag, title, slug, views)."""
    start(spark)
    return pv.page_items(_pageviews(spark, tables_dir))


def load_pageviews(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Write valid dump lines into a page-view table partitioned by period and file.

    Each dump file is its own partition inside its period, and partitions are
    overwritten dynamically: reloading a file replaces that file's rows and
    leaves the rest of the table as it was.  Every file read also leaves one row
    that holds only its path, so that its old rows go even if it has no new ones.  Invalid lines are written to a
    quarantine table beside it.  Returns the loaded rows as computed.
    """
    parsed = _parsed(spark, tables_dir)
    loaded = pv.pageviews(parsed)
    files = parsed.where("scanned").select("path").distinct()

    def replace(rows: DataFrame, markers: DataFrame, folder: str, partition_by: list[str]) -> None:
        marked = rows.unionByName(markers, allowMissingColumns=True).withColumn("file_key", F.sha1("path"))
        write_partitions_replacing(marked, folder, partition_by)

    replace(loaded, files.withColumn("period", pv.dump_period(F.col("path"))), table_dir, ["period", "file_key"])
    replace(pv.pageview_rejects(parsed), files, table_dir + "_quarantine", ["file_key"])
    return loaded


def read_pageviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a table written by :func:`load_pageviews`."""
    return spark.read.schema(PAGEVIEW_TABLE_SCHEMA).parquet(table_dir).where("line_no IS NOT NULL").select(*pv.PAGEVIEW_COLUMNS)


def read_pageview_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the quarantine written beside a table by :func:`load_pageviews`."""
    schema = "path string, line_no bigint, value string, reason string, file_key string"
    return spark.read.schema(schema).parquet(table_dir + "_quarantine").where("line_no IS NOT NULL").drop("file_key")


def pageview_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed page-view table, written partitioned by period, invalid lines quarantined."""
    start(spark)
    return load_pageviews(spark, tables_dir, new_output_dir(spark, "pageviews"))


def project_monthly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, views, mobile views and distinct pages per dump period and project."""
    start(spark)
    return pv.project_monthly_views(_pageviews(spark, tables_dir))


def mobile_share_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each project's views that come from its mobile domain."""
    start(spark)
    return pv.mobile_share(_pageviews(spark, tables_dir))


def top_pages_per_project(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each project over all periods."""
    start(spark)
    return pv.top_pages_per_project(_pageviews(spark, tables_dir), k)


def trending_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pages of each project whose views grew most from one month to the next."""
    start(spark)
    return pv.trending_pages(_pageviews(spark, tables_dir), k)


def page_genre_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, lines and distinct titles per page genre tag."""
    start(spark)
    return pv.page_genre_views(pv.page_items(_pageviews(spark, tables_dir)))


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per dump period and project."""
    start(spark)
    return pv.approx_distinct_pages(_pageviews(spark, tables_dir))


def add_page_sketches(spark: SparkSession, dump_lines: DataFrame, folder: str) -> DataFrame:
    """Store a sketch of the pages of each dump file in ``dump_lines`` and return all stored sketches.

    Only these lines are read: each file has its own partition, and adding it again replaces it.
    """
    sketches = pv.page_sketches(pv.parse_dump_lines(dump_lines)).withColumn("file_key", F.sha1("path"))
    write_partitions_replacing(sketches, folder, ["file_key"])
    return spark.read.schema(sketches.schema).parquet(folder).drop("file_key")


def page_reach_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different pages viewed per project and month, year and overall, estimated from stored sketches of the dump files."""
    start(spark)
    folder = new_output_dir(spark, "page_sketches")
    return pv.page_reach(add_page_sketches(spark, lines(spark, tables_dir, "pageview_lines"), folder))


def approx_top_pages(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Pages holding at least ``share`` of all views, with their views."""
    start(spark)
    return pv.heavy_hitter_pages(_pageviews(spark, tables_dir), share)


def movie_items_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue items and wiki page items in one Parquet dataset, read back."""
    start(spark)
    catalogue = mv.movie_items(mv.catalogue_movies(mv.parse_catalogue(lines(spark, tables_dir, "movie_lines"))))
    wiki = pv.page_items(_pageviews(spark, tables_dir))
    out = new_output_dir(spark, "movie_items_union")
    write_parquet(catalogue.unionByName(wiki), out)
    return spark.read.parquet(out)


def _catalogue_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = mv.catalogue_movies(mv.parse_catalogue(lines(spark, tables_dir, "movie_lines")))
    return pv.latest_catalogue_items(mv.movie_items(movies, keep_position=True))


def _film_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.film_page_views(_catalogue_items(spark, tables_dir), pv.page_items(_pageviews(spark, tables_dir)))


def movie_pageview_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki film-page views attached to catalogue movies by matching slugs."""
    start(spark)
    return pv.movie_page_match(_film_matches(spark, tables_dir))


def movie_items_complete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The finished movie table: every catalogue item with its wiki views, review count and mean rating.

    Stored as a Parquet dataset, replacing one at ``out_dir``, and read back.
    """
    start(spark)
    out_dir = out_dir or new_output_dir(spark, "movie_items_complete")
    items = _catalogue_items(spark, tables_dir)
    items = items.select("source", *[c for c in items.columns if c != "source"])
    views = pv.film_views_by_slug(pv.page_items(_pageviews(spark, tables_dir)))
    write_parquet(complete_items(items, views, table(spark, tables_dir, "movie_ratings")), out_dir, mode="overwrite")
    return spark.read.parquet(out_dir)


def fuzzy_title_match(spark: SparkSession, tables_dir: str, percent: int = 70) -> DataFrame:
    """Wiki film pages whose title shares ``percent`` of its letter triples with a catalogue movie's."""
    start(spark)
    shared_root(spark)
    items = _catalogue_items(spark, tables_dir).select("id", "ftitle").checkpoint()
    pages = pv.film_pages(_pageviews(spark, tables_dir)).checkpoint()
    similar = similar_texts(items.select(F.col("ftitle").alias("text")), pages.select(F.col("page_slug").alias("text")), percent)
    found = items.join(similar, F.col("ftitle") == F.col("left_text")).join(pages, F.col("right_text") == F.col("page_slug"))
    return found.select("id", "ftitle", "page_slug", "similarity", "wiki_views")


def movie_monthly_wiki_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki film-page views and distinct domains per catalogue movie and dump period."""
    start(spark)
    return pv.movie_monthly_views(_film_matches(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of every file under the dump root."""
    start(spark)
    return pv.preview_rows(lines(spark, tables_dir, "pageview_lines"), n)


# Reference SQL (DuckDB dialect, tables as views under their names) for checking the jobs.

# Valid lines of dump files one folder below the root, with project and mobile flag.
_DUMP_LINES_CTE = """
WITH split AS (
  SELECT path, line_no,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM pageview_lines
  WHERE regexp_full_match(path, '/lake/wikidumps/[^/]+/[^/]*\\.combined')
), valid AS (
  SELECT path, line_no, f[1] AS domain, split_part(f[1], '.', 1) AS project,
         ends_with(f[1], '.m') AS mobile, f[2] AS name, CAST(f[3] AS BIGINT) AS views,
         coalesce(regexp_extract(path, '[0-9]{4}-[0-9]{2}'), '') AS found_period
  FROM split
  WHERE len(f) >= 4
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)
"""

# The ten projects with the most views.
TOP_PROJECTS_SQL = _DUMP_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY views DESC, project) AS INTEGER) AS rank, project, views
FROM (SELECT project, CAST(sum(views) AS BIGINT) AS views FROM valid GROUP BY project)
QUALIFY rank <= 10
"""

# Views and mobile share per project.
MOBILE_SHARE_SQL = _DUMP_LINES_CTE + """
SELECT project, CAST(sum(views) AS BIGINT) AS views,
       CAST(coalesce(sum(views) FILTER (WHERE mobile), 0) AS BIGINT) AS mobile_views,
       CASE WHEN sum(views) <> 0
            THEN coalesce(sum(views) FILTER (WHERE mobile), 0) / sum(views) END AS mobile_share
FROM valid
GROUP BY project
"""

# Lines, views, mobile views and distinct page names per period and project.
PROJECT_MONTHLY_VIEWS_SQL = _DUMP_LINES_CTE + """
SELECT CASE WHEN found_period = '' THEN 'none' ELSE found_period END AS period, project,
       count(*) AS lines, CAST(sum(views) AS BIGINT) AS views,
       CAST(coalesce(sum(views) FILTER (WHERE ends_with(domain, '.m')), 0) AS BIGINT) AS mobile_views,
       count(DISTINCT name) AS pages
FROM valid
GROUP BY 1, 2
"""

# The ten most viewed pages of each project.
TOP_PAGES_PER_PROJECT_SQL = _DUMP_LINES_CTE + """
SELECT project, CAST(row_number() OVER (PARTITION BY project ORDER BY views DESC, name) AS INTEGER) AS rank,
       name, views
FROM (SELECT project, name, CAST(sum(views) AS BIGINT) AS views FROM valid GROUP BY project, name)
QUALIFY rank <= 10
"""

# The ten pages of each month and project that grew most since the month before.
TRENDING_PAGES_SQL = _DUMP_LINES_CTE + """
, sums AS (
  SELECT CAST(found_period || '-01' AS DATE) AS month, project, name, CAST(sum(views) AS BIGINT) AS views
  FROM valid WHERE regexp_full_match(found_period, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL
), grown AS (
  SELECT s.month, s.project, s.name, s.views, coalesce(b.views, 0) AS previous_views
  FROM sums s LEFT JOIN sums b
    ON b.project = s.project AND b.name = s.name AND b.month = s.month - INTERVAL 1 MONTH
  WHERE s.month - INTERVAL 1 MONTH IN (SELECT month FROM sums)
)
SELECT strftime(month, '%Y-%m') AS period, project,
       CAST(row_number() OVER (PARTITION BY month, project ORDER BY views - previous_views DESC, name) AS INTEGER) AS rank,
       name, views, previous_views, views - previous_views AS growth
FROM grown WHERE views > previous_views
QUALIFY rank <= 10
"""

# Every file with its scan flag, period, lines and valid lines.
DUMP_FILE_INVENTORY_SQL = """
WITH split AS (
  SELECT path,
         CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS f
  FROM pageview_lines
)
SELECT path,
       regexp_full_match(path, '/lake/wikidumps/[^/]+/[^/]*\\.combined') AS scanned,
       CASE WHEN coalesce(regexp_extract(path, '[0-9]{4}-[0-9]{2}'), '') = '' THEN 'none'
            ELSE regexp_extract(path, '[0-9]{4}-[0-9]{2}') END AS period,
       count(*) AS lines,
       count(*) FILTER (WHERE len(f) >= 4
         AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) AS valid_lines
FROM split
GROUP BY path
"""

# The first three lines of every file.
PREVIEW_ROWS_SQL = """
SELECT path, line_no, value FROM pageview_lines
QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) <= 3
"""

# Wiki items of valid dump lines: genre tag, title and slug from the page name.
_PAGE_ITEMS_CTE = _DUMP_LINES_CTE + """
, tagged AS (
  SELECT *, regexp_extract(name, '_\\(([a-z]*)\\)', 1) AS genre FROM valid
), items AS (
  SELECT 'wiki-dump-' || CASE WHEN found_period = '' THEN 'none' ELSE found_period END AS source,
         regexp_replace(replace(name, '_(' || genre || ')', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS bare,
         views, genre, domain, mobile
  FROM tagged
)
"""

# Every valid dump line as a wiki movie item.
PAGE_ITEMS_SQL = _PAGE_ITEMS_CTE + """
SELECT source, 0 AS id, replace(bare, '_', ' ') AS title, replace(bare, '_', '-') AS ftitle, 0 AS year,
       views, [genre] AS genres, domain, mobile, CAST(0 AS BIGINT) AS reviews, CAST(0.0 AS DOUBLE) AS rating
FROM items
"""

# Views, lines and distinct titles per page genre tag.
PAGE_GENRE_VIEWS_SQL = _PAGE_ITEMS_CTE + """
SELECT genre, CAST(sum(views) AS BIGINT) AS views, count(*) AS lines,
       count(DISTINCT replace(bare, '_', ' ')) AS titles
FROM items GROUP BY genre
"""


def _film_matches_sql() -> str:
    """Catalogue items (one per id) joined to wiki ``[film]`` items by slug."""
    from lakeflows.plans.movies import _CATALOGUE_CTE, _TITLE_STEPS

    return (
        _CATALOGUE_CTE
        + _PAGE_ITEMS_CTE.replace("WITH split AS", ", split AS", 1)
        + """
, raw AS (
  SELECT path, line_no, movie_id, lower(replace(title, chr(304), 'i' || chr(775))) AS t FROM movie_rows
)"""
        + _TITLE_STEPS.format(source="raw")
        + """
, catalogue_items AS (
  SELECT movie_id AS id, slug AS ftitle FROM titled
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) = 1
), films AS (
  SELECT source, lower(replace(replace(bare, '_', '-'), chr(304), 'i' || chr(775))) AS slug, views, domain, mobile
  FROM items WHERE genre = 'film'
), matches AS (
  SELECT c.id, c.ftitle, f.source, f.views, f.domain, f.mobile
  FROM catalogue_items c JOIN films f ON f.slug = c.ftitle
)
"""
    )


# Wiki film-page views per catalogue movie.
MOVIE_PAGEVIEW_MATCH_SQL = _film_matches_sql() + """
SELECT id, ftitle, count(*) AS wiki_lines, CAST(sum(views) AS BIGINT) AS wiki_views,
       CAST(coalesce(sum(views) FILTER (WHERE mobile), 0) AS BIGINT) AS mobile_views,
       count(DISTINCT source) AS periods
FROM matches GROUP BY id, ftitle
"""

# Every catalogue item with wiki views, reviews and mean rating filled in.
MOVIE_ITEMS_COMPLETE_SQL = _film_matches_sql() + """
, whole_items AS (
  SELECT t.movie_id AS id, t.clean, t.slug, t.year, m.genres
  FROM titled t JOIN movie_rows m USING (path, line_no)
  QUALIFY row_number() OVER (PARTITION BY t.movie_id ORDER BY path DESC, line_no DESC) = 1
)
SELECT 'movie-lens' AS source, i.id, clean AS title, i.slug AS ftitle, year,
       CAST(coalesce((SELECT sum(views) FROM films f WHERE f.slug = i.slug), 0) AS BIGINT) AS views,
       genres, '' AS domain, false AS mobile,
       (SELECT count(userid) FROM movie_ratings r WHERE r.movieid = i.id) AS reviews,
       coalesce((SELECT avg(rating) FROM movie_ratings r WHERE r.movieid = i.id), 0.0) AS rating
FROM whole_items i
"""

# Wiki film-page views and distinct domains per catalogue movie and period.
MOVIE_MONTHLY_WIKI_VIEWS_SQL = _film_matches_sql() + """
SELECT id, substr(source, 11) AS period, CAST(sum(views) AS BIGINT) AS views,
       count(DISTINCT domain) AS domains
FROM matches GROUP BY 1, 2
"""

# Every valid record gathered under its full domain.
DOMAIN_RECORDS_SQL = _DUMP_LINES_CTE + """
SELECT domain, count(*) AS n_records,
       list({'path': path, 'name': name, 'mobile': mobile, 'views': views} ORDER BY path, name, views) AS records
FROM valid GROUP BY domain
"""
