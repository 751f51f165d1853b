"""Data-quality summary across the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflows.operators import games as gm
from lakeflows.operators import movies as mv
from lakeflows.operators import pageviews as pv
from lakeflows.operators import questions as qs
from lakeflows.operators import trips as tr
from lakeflows.operators.quality import quality_row
from lakeflows.plans.common import lines, start


def source_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, header lines, valid records and rejected lines for every raw source."""
    start(spark)
    movies = mv.parse_catalogue(lines(spark, tables_dir, "movie_lines"))
    dumps = pv.parse_dump_lines(lines(spark, tables_dir, "pageview_lines")).where("scanned")
    stations = tr.classify_station_lines(lines(spark, tables_dir, "station_lines"))
    trips = tr.classify_trip_lines(lines(spark, tables_dir, "trip_lines"))
    events = gm.parse_events(lines(spark, tables_dir, "game_event_lines"))
    question_lines = lines(spark, tables_dir, "question_lines")
    typed, _ = qs.typed_questions(qs.question_documents(question_lines))
    question_row = (
        question_lines.groupBy("path")
        .agg(F.count("*").alias("n"))
        .agg(
            F.lit("question_lines").alias("source"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
            F.count("*").alias("headers"),
            typed.agg(F.count("*")).scalar().alias("valid"),
        )
        .withColumn("rejected", F.col("lines") - F.col("headers") - F.col("valid"))
    )
    rows = [
        quality_row("movie_lines", movies, F.col("kind") == "header", F.col("kind") == "movie"),
        quality_row("pageview_lines", dumps, F.lit(False), F.col("reason").isNull()),
        quality_row("station_lines", stations, F.col("is_header"), F.col("reason").isNull() & ~F.col("is_header")),
        quality_row("trip_lines", trips, F.col("is_header"), F.col("reason").isNull() & ~F.col("is_header")),
        quality_row("game_event_lines", events, F.lit(False), F.col("valid")),
        question_row,
    ]
    return reduce(DataFrame.unionByName, rows)
