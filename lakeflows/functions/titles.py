"""Movie title normalisation: release year, display title and slug.

A catalogue title such as ``Blue Gate The (Porte bleue La) (1998)`` carries the
release year in parentheses, alternate names in further parentheses and a
trailing article.  The rules, applied in order:

1. If the title holds a year greater than 0 (four digits that alone fill a
   pair of parentheses), delete every copy of that ``(year)`` and every double
   quote, then trim.
2. If a ``(`` occurs after the first character, cut at the first ``(`` and trim.
3. If the text ends with `` The`` (case-sensitive), move that article to the
   front.
4. Trim.

Trimming strips U+0000 to U+0020 (see :func:`jvm_trim`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeflows.functions.strings import jvm_trim

_YEAR_IN_PARENS = r"\(([0-9]{4})\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_text(title: Column) -> Column:
    return F.regexp_extract(title, _YEAR_IN_PARENS, 1)


def title_year(title: Column | str) -> Column:
    """The first four-digit number that alone fills a pair of parentheses, else 0."""
    year = _year_text(_col(title))
    return F.when(year == "", F.lit(0)).otherwise(year.cast("int"))


def clean_title(title: Column | str) -> Column:
    """Display title: year and alternate names removed, trailing article moved."""
    title = _col(title)
    year = _year_text(title)
    step1 = F.when(
        F.coalesce(year.try_cast("int"), F.lit(0)) > 0,
        jvm_trim(
            F.replace(
                F.replace(title, F.concat(F.lit("("), year, F.lit(")")), F.lit("")),
                F.lit('"'),
                F.lit(""),
            )
        ),
    ).otherwise(title)
    step2 = F.when(
        F.instr(step1, "(") > 1, jvm_trim(F.substring_index(step1, "(", 1))
    ).otherwise(step1)
    step3 = F.when(
        step2.endswith(" The"),
        F.concat(F.lit("The "), jvm_trim(F.regexp_replace(step2, " The\\z", ""))),
    ).otherwise(step2)
    return jvm_trim(step3)


def title_slug(title: Column | str) -> Column:
    """Trim, then turn each space into a hyphen; runs of spaces give runs of hyphens."""
    return F.translate(jvm_trim(_col(title)), " ", "-")
