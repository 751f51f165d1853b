"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so the expressions stay inside whole-stage code generation.
"""

from lakeflows.functions.strings import (
    JVM_BLANKS,
    first_match_or,
    is_decimal_number,
    jvm_split,
    jvm_trim,
    parse_decimal_number,
    parse_int32,
    parse_int64,
    with_split,
)
from lakeflows.functions.titles import clean_title, title_year, title_slug
from lakeflows.functions.geo import trip_distance_miles
from lakeflows.functions.dates import (
    legacy_week_year_date,
    parse_trip_time,
    utc_date_from_millis,
    utc_date_of_timestamp,
    week_year,
)

__all__ = [
    "JVM_BLANKS",
    "first_match_or",
    "is_decimal_number",
    "jvm_split",
    "jvm_trim",
    "parse_decimal_number",
    "parse_int32",
    "parse_int64",
    "with_split",
    "clean_title",
    "title_year",
    "title_slug",
    "trip_distance_miles",
    "legacy_week_year_date",
    "parse_trip_time",
    "utc_date_from_millis",
    "utc_date_of_timestamp",
    "week_year",
]
