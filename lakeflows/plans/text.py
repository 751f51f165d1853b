"""Text folder queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeflows.operators import text as tx
from lakeflows.plans.common import lines, start


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines(spark, tables_dir, "text_lines")


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token of the text folder, split on single spaces."""
    start(spark)
    return tx.word_counts(_lines(spark, tables_dir))


def line_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines containing a lower-case a, a lower-case b, and all lines, in one pass."""
    start(spark)
    return tx.lines_with_letters(_lines(spark, tables_dir), ("a", "b"))


def lines_containing(spark: SparkSession, tables_dir: str, text: str = "the") -> DataFrame:
    """Lines holding ``text`` as a literal, case-sensitive substring (a distributed grep)."""
    start(spark)
    return tx.lines_containing(_lines(spark, tables_dir), text)


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words."""
    start(spark)
    return tx.top_words(_lines(spark, tables_dir), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size and the exact number of non-empty tokens."""
    start(spark)
    return tx.vocabulary_size(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all non-empty tokens, with their counts."""
    start(spark)
    return tx.frequent_words(_lines(spark, tables_dir), share)


# Reference SQL (DuckDB dialect, tables as views under their names) for checking the jobs.

# Tokens split on single spaces with trailing empty tokens dropped; counted per token.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (
  SELECT unnest(CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
GROUP BY word
"""

# Lines containing a lower-case a, a lower-case b, and all lines.
LETTER_LINE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b,
       count(*) AS total_lines
FROM text_lines
"""

# Lines holding the literal substring 'the'.
LINES_WITH_THE_SQL = """
SELECT path, line_no, value FROM text_lines WHERE contains(value, 'the')
"""

# The 20 most frequent non-empty tokens.
TOP_WORDS_SQL = """
WITH counts AS (
  SELECT word, count(*) AS count
  FROM (
    SELECT unnest(CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM text_lines
  )
  WHERE word <> ''
  GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts
QUALIFY rank <= 20
"""
