"""Column expressions: JVM splitting and trimming, numbers, titles, dates, distance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeflows.functions import (
    clean_title,
    jvm_split,
    jvm_trim,
    legacy_week_year_date,
    parse_int32,
    parse_int64,
    title_slug,
    title_year,
    trip_distance_miles,
    utc_date_from_millis,
    week_year,
)


def one(spark, column, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(column.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a b a", ["a", "b", "a"]),
        (" a", ["", "a"]),
        ("a ", ["a"]),
        ("", [""]),
        (" ", []),
        ("a  b", ["a", "", "b"]),
        ("a\tb c", ["a\tb", "c"]),
    ],
)
def test_split_drops_trailing_empty_tokens(spark, line, tokens):
    assert one(spark, jvm_split(F.col("v"), " "), line) == tokens


def test_split_on_pipe_is_literal(spark):
    assert one(spark, jvm_split(F.col("v"), "|"), "Action|Comedy|") == ["Action", "Comedy"]
    assert one(spark, jvm_split(F.col("v"), "|"), "|") == []


def test_trim_strips_control_characters(spark):
    assert one(spark, jvm_trim(F.col("v")), "\t a b \x01\n") == "a b"


@pytest.mark.parametrize(
    "text, value",
    [("7", 7), ("+7", 7), ("-12", -12), (" 7", None), ("7 ", None), ("1e3", None), ("", None),
     ("2147483647", 2147483647), ("2147483648", None), ("12a", None)],
)
def test_int32_text(spark, text, value):
    assert one(spark, parse_int32(F.col("v")), text) == value


def test_int64_text(spark):
    assert one(spark, parse_int64(F.col("v")), "4294967296") == 4294967296
    assert one(spark, parse_int64(F.col("v")), "-") is None


# Catalogue titles made up for the test, one per title shape.
@pytest.mark.parametrize(
    "raw, year, title, slug",
    [
        ("Paper Kites (1995)", 1995, "Paper Kites", "Paper-Kites"),
        ('"Harbor The (1994)"', 1994, "The Harbor", "The-Harbor"),
        ('"Blue Gate The (Porte bleue La) (1998)"', 1998, "The Blue Gate", "The-Blue-Gate"),
        ("(12) Winters (2009)", 2009, "(12) Winters", "(12)-Winters"),
        ('"No Year Here"', 0, '"No Year Here"', '"No-Year-Here"'),
        ("Twice (1984) (2001)", 1984, "Twice", "Twice"),
        ("Serial (2007-)", 0, "Serial", "Serial"),
        ("Two  Spaces (1990)", 1990, "Two  Spaces", "Two--Spaces"),
        ('"Zero Year (0000)"', 0, '"Zero Year', '"Zero-Year'),
    ],
)
def test_title_rules(spark, raw, year, title, slug):
    df = spark.createDataFrame([(raw,)], "v string")
    cleaned = clean_title(F.col("v"))
    row = df.select(title_year("v").alias("y"), cleaned.alias("t"), title_slug(cleaned).alias("s")).first()
    assert (row.y, row.t, row.s) == (year, title, slug)


def test_lower_cased_titles_keep_the_article_at_the_end(spark):
    assert one(spark, clean_title(F.lower(F.col("v"))), '"Harbor The (1994)"') == "harbor the"


def test_distance_golden_value(spark):
    df = spark.createDataFrame([(42.178, -82.556, 42.229, -82.5528)], "a double, b double, c double, d double")
    d = df.select(trip_distance_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert d == pytest.approx(3.542615227517951, rel=1e-12)


def test_distance_is_not_symmetric(spark):
    df = spark.createDataFrame([(42.229, -82.5528, 42.178, -82.556)], "a double, b double, c double, d double")
    d = df.select(trip_distance_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert d == pytest.approx(3.542737214, rel=1e-9)


def test_week_year_dates(spark):
    df = spark.createDataFrame([(1451304000000,), (1451606400000,), (1420070400000,)], "ms bigint")
    rows = df.select(
        utc_date_from_millis(F.col("ms")).alias("d")
    ).select("d", week_year(F.col("d")).alias("wy"), legacy_week_year_date(F.col("d")).alias("ld")).collect()
    assert rows[0].d == dt.date(2015, 12, 28) and rows[0].ld == dt.date(2016, 12, 28)
    assert rows[1].d == dt.date(2016, 1, 1) and rows[1].wy == 2016
    assert rows[2].d == dt.date(2015, 1, 1) and rows[2].ld == dt.date(2015, 1, 1)


def test_dates_from_millis_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, utc_date_from_millis(F.col("v")), 1451606400000, "bigint") == dt.date(2016, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
