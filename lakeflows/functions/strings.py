"""String splitting, trimming and number validation with JVM text semantics.

The raw files were written and first processed by JVM programs, so the lake's
conventions follow ``String.split`` and ``String.trim``:

* ``split`` drops trailing empty fields, keeps leading and inner ones, returns
  ``[""]`` for an empty string and ``[]`` for a string made only of delimiters.
  Spark's ``split`` keeps trailing empties, so :func:`jvm_split` strips trailing
  delimiters first.
* ``trim`` strips every character from U+0000 to U+0020; Spark's ``trim`` only
  strips spaces, so :func:`jvm_trim` passes that character set to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020, the set removed by a JVM String.trim().
JVM_BLANKS = "".join(chr(code) for code in range(0x21))

# An optionally signed run of ASCII digits with nothing around it.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional fraction, no exponent.
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_regex(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return "\\Q" + text + "\\E"


_REGEX_META = ".$|()[{^?*+\\"


def _split_pattern(delimiter: str) -> str:
    """A Java regex for a literal delimiter; one-character delimiters get the form that
    ``String.split`` handles without the regex engine."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_META else delimiter
    return _literal_regex(delimiter)


def _strip_trailing(c: Column, delimiter: str) -> Column:
    if len(delimiter) == 1:
        return F.rtrim(c, F.lit(delimiter))
    return F.regexp_replace(c, f"(?:{_literal_regex(delimiter)})+\\z", "")


def jvm_split(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty fields like the JVM."""
    c = _col(c)
    stripped = _strip_trailing(c, delimiter)
    only_delimiters = (F.length(c) > 0) & (F.length(stripped) == 0)
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(
        F.split(stripped, _split_pattern(delimiter))
    )


def with_split(df: DataFrame, source: str, delimiter: str, into: str) -> DataFrame:
    """Add ``into``: :func:`jvm_split` of column ``source``, computed once per row.

    The array is produced by a one-element ``explode`` rather than a projection,
    so filters on fields parsed from it (validity checks) stay above it instead
    of being pushed down with the split expression copied into them.
    """
    return df.select("*", F.explode(F.array(jvm_split(source, delimiter))).alias(into))


def jvm_trim(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 at both ends."""
    return F.btrim(_col(c), F.lit(JVM_BLANKS))


def parse_int32(c: Column | str) -> Column:
    """The value of an optionally signed decimal 32-bit integer without blanks, else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """The value of an optionally signed decimal 64-bit integer without blanks, else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def is_decimal_number(c: Column | str) -> Column:
    return _col(c).rlike(_DECIMAL_TEXT)


def parse_decimal_number(c: Column | str) -> Column:
    """A plain decimal number (``-122.3``, ``47``, ``.5``) as a double, else null."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def first_match_or(c: Column | str, pattern: str, default: str) -> Column:
    """The first match of ``pattern`` anywhere in the text, else ``default``."""
    found = F.regexp_extract(_col(c), pattern, 0)
    return F.when(found == "", F.lit(default)).otherwise(found)
