"""Wiki page-count dump jobs: scan monthly dump folders, parse lines, rank projects and pages.

Dump lines read ``domain name views size`` separated by single spaces.  The
monthly scan reads only ``<root>/<folder>/<file>.combined``: files directly
under the root, deeper archives and notes beside the dumps are skipped.  A line
is valid with at least four fields whose third (views) and fourth (size) are
64-bit decimal integers; further fields are ignored.

The project is the domain up to its first dot (``en``, ``en.m`` and ``en.m.d``
all belong to ``en``); a domain is mobile when it ends in ``.m``.  The period
of a file is the first ``dddd-dd`` in its path, else ``none``.

Page views are heavily skewed (the ``en`` domain alone holds a tenth of all
lines), so every ranking aggregates per key first and limits per task before
any shuffle that would gather a whole project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.functions import first_match_or, jvm_trim, parse_int64, with_split
from lakeflows.operators.common import approx_distinct, count_where, last_by_key, top_k, top_k_per_group
from lakeflows.sources import files_one_level_below

DUMP_ROOT = "/lake/wikidumps"
DUMP_SUFFIX = ".combined"
PERIOD_PATTERN = "[0-9]{4}-[0-9]{2}"
CALENDAR_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
WIKI_SOURCE_PREFIX = "wiki-dump-"
#: A page sketch keeps up to 2^12 hashes (32 kB), for a standard error of 1.6%.
REACH_SKETCH_BITS = 12
PAGEVIEW_COLUMNS = ("path", "line_no", "period", "domain", "project", "mobile", "name", "views", "size")


def dump_period(path):
    """First ``dddd-dd`` anywhere in the path, else ``none``."""
    return first_match_or(path, PERIOD_PATTERN, "none")


def parse_dump_lines(lines: DataFrame, root: str = DUMP_ROOT) -> DataFrame:
    """Every line with its file's scan flag and period, parsed fields and a rejection reason."""
    f = F.col("_f")
    n = F.size(f)
    views = parse_int64(F.get(f, 2))
    size = parse_int64(F.get(f, 3))
    reason = (
        F.when(n < 4, F.lit("fewer than four fields"))
        .when(views.isNull(), F.lit("views is not a 64-bit integer"))
        .when(size.isNull(), F.lit("size is not a 64-bit integer"))
    )
    domain = F.get(f, 0)
    return with_split(lines, "value", " ", "_f").select(
        "path",
        "line_no",
        "value",
        files_one_level_below(F.col("path"), root, DUMP_SUFFIX).alias("scanned"),
        dump_period(F.col("path")).alias("period"),
        domain.alias("domain"),
        F.substring_index(domain, ".", 1).alias("project"),
        domain.endswith(".m").alias("mobile"),
        F.get(f, 1).alias("name"),
        views.alias("views"),
        size.alias("size"),
        reason.alias("reason"),
    )


def pageviews(parsed: DataFrame) -> DataFrame:
    """Valid lines of scanned dump files, repeats kept."""
    return parsed.where(F.col("scanned") & F.col("reason").isNull()).select(*PAGEVIEW_COLUMNS)


def pageview_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines of scanned dump files with the reason; skipped files go nowhere."""
    return parsed.where(F.col("scanned") & F.col("reason").isNotNull()).select(
        "path", "line_no", "value", "reason"
    )


def views_by_project(pv: DataFrame) -> DataFrame:
    """64-bit view totals per project (``en``, ``en.m`` and ``en.m.d`` merge)."""
    return pv.groupBy("project").agg(F.sum("views").alias("views"))


def top_projects(pv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` projects with the most views, ties by project name."""
    return top_k(views_by_project(pv), [F.desc("views"), F.asc("project")], k).select("rank", "project", "views")


def dump_file_inventory(parsed: DataFrame) -> DataFrame:
    """Every file under the root: scanned or not, period, lines and valid lines."""
    return parsed.groupBy("path").agg(
        F.first("scanned").alias("scanned"),
        F.first("period").alias("period"),
        F.count("*").alias("lines"),
        count_where(F.col("reason").isNull()).alias("valid_lines"),
    )


def domain_records(pv: DataFrame) -> DataFrame:
    """Every record gathered under its full domain, sorted by path, name and views.

    All of a domain's records end up in one row, as consumers of this table
    expect.  The sorting is done per (domain, file) in parallel; the per-domain
    step only orders the files by path and concatenates their sorted lists,
    so no single task sorts a hot domain's records.
    """
    record = F.struct(F.col("path"), F.col("name"), F.col("mobile"), F.col("views"))
    per_file = pv.groupBy("domain", "path").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list(record)).alias("recs")
    )
    files_in_order = F.array_sort(F.collect_list(F.struct("path", "recs")))
    return per_file.groupBy("domain").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.flatten(F.transform(files_in_order, lambda f: f["recs"])).alias("records"),
    )


def domain_record_chunks(pv: DataFrame, chunk_lines: int = 10_000) -> DataFrame:
    """Every record gathered under its full domain, one row per ``chunk_lines`` lines of a file.

    ``chunk`` counts the line ranges of the file from 0.  A row holds at most
    ``chunk_lines`` records however hot its domain is, and no record is lost; records
    are sorted by path, name and views.
    """
    record = F.struct(F.col("path"), F.col("name"), F.col("mobile"), F.col("views"))
    chunk = F.floor((F.col("line_no") - 1) / chunk_lines)
    return pv.groupBy("domain", "path", chunk.alias("chunk")).agg(
        F.count("*").alias("n_records"), F.array_sort(F.collect_list(record)).alias("records")
    )


def page_items(pv: DataFrame) -> DataFrame:
    """Wiki movie items: page genre tag, title and slug from the page name.

    The genre is the first ``_(tag)`` holding only ``a-z``; every copy of it is
    deleted from the name (every ``_()`` when there is none), the rest trimmed,
    and underscores become spaces in the title and hyphens in the slug.
    """
    genre = F.regexp_extract("name", r"_\(([a-z]*)\)", 1)
    bare = jvm_trim(F.replace(F.col("name"), F.concat(F.lit("_("), genre, F.lit(")")), F.lit("")))
    return pv.select(
        F.concat(F.lit(WIKI_SOURCE_PREFIX), F.col("period")).alias("source"),
        F.lit(0).alias("id"),
        F.translate(bare, "_", " ").alias("title"),
        F.translate(bare, "_", "-").alias("ftitle"),
        F.lit(0).alias("year"),
        "views",
        F.array(genre).alias("genres"),
        "domain",
        "mobile",
        F.lit(0).cast("bigint").alias("reviews"),
        F.lit(0.0).alias("rating"),
    )


def project_monthly_views(pv: DataFrame) -> DataFrame:
    return pv.groupBy("period", "project").agg(
        F.count("*").alias("lines"),
        F.sum("views").alias("views"),
        F.coalesce(F.sum(F.when(F.col("domain").endswith(".m"), F.col("views"))), F.lit(0))
        .cast("bigint")
        .alias("mobile_views"),
        F.count_distinct("name").alias("pages"),
    )


def mobile_share(pv: DataFrame) -> DataFrame:
    agg = pv.groupBy("project").agg(
        F.sum("views").alias("views"),
        F.coalesce(F.sum(F.when(F.col("mobile"), F.col("views"))), F.lit(0)).cast("bigint").alias("mobile_views"),
    )
    return agg.withColumn(
        "mobile_share",
        F.when(F.col("views") != 0, F.col("mobile_views").cast("double") / F.col("views")),
    )


def top_pages_per_project(pv: DataFrame, k: int = 10) -> DataFrame:
    pages = pv.groupBy("project", "name").agg(F.sum("views").alias("views"))
    ranked = top_k_per_group(pages, ["project"], [F.desc("views"), F.asc("name")], k)
    return ranked.select("project", "rank", "name", "views")


def trending_pages(pv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages of each period and project whose views grew most since the month before.

    Only calendar months count, and only those whose month before has any row.  Every
    monthly sum is dealt to its own month and to the next, so one aggregate compares both.
    """
    sums = pv.where(F.col("period").rlike(CALENDAR_MONTH)).groupBy("period", "project", "name").agg(F.sum("views").alias("n"))
    following = F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1), "yyyy-MM").alias("period")
    none = F.lit(None).cast("bigint")
    dealt = F.inline(F.array(
        F.struct("period", F.col("n").alias("views"), none.alias("before")),
        F.struct(following, none.alias("views"), F.col("n").alias("before")),
    ))
    # calendar months of four-digit years: at most 120,000 rows
    reported = F.broadcast(sums.select("period").distinct().select(following))
    compared = (
        sums.select("project", "name", dealt)
        .groupBy("period", "project", "name")
        .agg(F.sum("views").alias("views"), F.coalesce(F.sum("before"), F.lit(0)).alias("previous_views"))
        .where("views is not null")
        .join(reported, "period", "left_semi")
        .withColumn("growth", F.col("views") - F.col("previous_views"))
        .where("growth > 0")
    )
    ranked = top_k_per_group(compared, ["period", "project"], [F.desc("growth"), F.asc("name")], k)
    return ranked.select("period", "project", "rank", "name", "views", "previous_views", "growth")


def page_genre_views(items: DataFrame) -> DataFrame:
    return (
        items.select(F.get(F.col("genres"), 0).alias("genre"), "views", "title")
        .groupBy("genre")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("lines"),
            F.count_distinct("title").alias("titles"),
        )
    )


def approx_distinct_pages(pv: DataFrame) -> DataFrame:
    """Estimated distinct page names per period and project."""
    return approx_distinct(pv, ["period", "project"], "name", estimate="pages_estimate")


def page_sketches(parsed: DataFrame) -> DataFrame:
    """One sketch of the pages viewed per dump file and project.

    A file without a valid line leaves a row without a project, so that reloading it can
    replace what it held before.  Names are hashed first, since a sketch skips empty text.
    """
    valid = F.col("reason").isNull()
    return parsed.where("scanned").groupBy("path", "period", F.when(valid, F.col("project")).alias("project")).agg(
        F.theta_sketch_agg(F.when(valid, F.xxhash64("name")), REACH_SKETCH_BITS).alias("pages")
    )


def page_reach(sketches: DataFrame) -> DataFrame:
    """Estimated number of different pages per project and month, year and overall, from the sketches of files."""
    year = F.when(F.col("period") != "none", F.substring("period", 1, 4))
    spans = F.array_compact(F.array(F.col("period"), year, F.lit("all")))
    reach = F.theta_sketch_estimate(F.theta_union_agg("pages", REACH_SKETCH_BITS)).cast("double")
    return (
        sketches.where("project IS NOT NULL")
        .select("project", F.explode(spans).alias("span"), "pages")
        .groupBy("project", "span")
        .agg(reach.alias("pages_estimate"))
    )


def film_views_by_slug(wiki_items: DataFrame) -> DataFrame:
    """Views of all ``[film]`` pages per slug: ``slug, wiki_views``."""
    films = wiki_items.where(F.col("genres") == F.array(F.lit("film")))
    return films.groupBy(F.lower("ftitle").alias("slug")).agg(F.sum("views").cast("bigint").alias("wiki_views"))


def heavy_hitter_pages(pv: DataFrame, share: float = 0.001) -> DataFrame:
    """Pages ``(domain, name)`` holding at least ``share`` of all views, with their views.

    Views are summed per page in each task before the shuffle, so the sums are exact.
    """
    pages = pv.groupBy("domain", "name").agg(F.sum("views").alias("views_estimate"))
    total = pages.select(F.sum("views_estimate")).scalar()
    return pages.where(F.col("views_estimate") >= total * share)


def film_pages(pv: DataFrame) -> DataFrame:
    """Views of each title that has a film page, over all domains: ``page_slug, wiki_views``.

    A film page's name ends in a bracket that ends in ``film)``; the slug is what comes before it.
    """
    name = F.lower("name")
    slug = F.replace(F.regexp_extract(name, r"(?s)\A(.*)_\(", 1), F.lit("_"), F.lit("-"))
    films = pv.where(name.contains("_(") & name.endswith("film)"))
    return films.groupBy(slug.alias("page_slug")).agg(F.sum("views").cast("bigint").alias("wiki_views"))


def film_page_views(catalogue_items: DataFrame, wiki_items: DataFrame) -> DataFrame:
    """Wiki ``[film]`` page items joined to catalogue items by slug.

    ``catalogue_items`` hold one item per id.  Wiki items are first reduced per
    ``(slug, source, domain, mobile)``, so the join carries partial sums rather
    than every dump line of a popular film.
    """
    films = wiki_items.where(F.col("genres") == F.array(F.lit("film")))
    reduced = films.groupBy(
        F.lower("ftitle").alias("slug"), "source", "domain", "mobile"
    ).agg(F.count("*").alias("lines"), F.sum("views").alias("views"))
    return catalogue_items.select("id", "ftitle").join(
        reduced, catalogue_items.ftitle == reduced.slug
    )


def movie_page_match(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id", "ftitle").agg(
        F.sum("lines").cast("bigint").alias("wiki_lines"),
        F.sum("views").cast("bigint").alias("wiki_views"),
        F.coalesce(F.sum(F.when(F.col("mobile"), F.col("views"))), F.lit(0)).cast("bigint").alias("mobile_views"),
        F.count_distinct("source").alias("periods"),
    )


def movie_monthly_views(matches: DataFrame) -> DataFrame:
    period = F.expr(f"substring(source, {len(WIKI_SOURCE_PREFIX) + 1})")
    return matches.groupBy("id", period.alias("period")).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count_distinct("domain").alias("domains"),
    )


def latest_catalogue_items(items_with_position: DataFrame) -> DataFrame:
    """One catalogue item per id: the item of the id's last line by path, then line_no."""
    values = [c for c in items_with_position.columns if c not in ("id", "path", "line_no")]
    return last_by_key(items_with_position, ["id"], ["path", "line_no"], values)


def preview_rows(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` first lines (smallest ``line_no``) of every file."""
    ranked = top_k_per_group(lines, ["path"], [F.asc("line_no")], n, rank="_r")
    return ranked.select("path", "line_no", "value")
