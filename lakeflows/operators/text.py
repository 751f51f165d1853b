"""Text folder jobs: word counts, matching lines, frequent words, vocabulary size.

Lines are split on the single space character the way the original word
counts did: trailing empty tokens are dropped, leading and inner ones kept, so
an empty line gives one empty token and a line of only spaces gives none.
Tabs, punctuation, case and non-ASCII characters are part of a token.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.functions import with_split
from lakeflows.operators.common import approx_distinct, count_where, top_k


def tokens(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (``word``), with the ``keep`` columns of its line."""
    return with_split(lines, "value", " ", "_tokens").select(*keep, F.explode("_tokens").alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    return tokens(lines).groupBy("word").agg(F.count("*").alias("count"))


def line_match_counts(lines: DataFrame, substrings: dict[str, str]) -> DataFrame:
    """In one pass: for each ``name: text``, the lines containing ``text`` (case-sensitive),
    and all lines.  A line counts once per substring however often it holds it."""
    return lines.agg(
        *[count_where(F.col("value").contains(text)).alias(name) for name, text in substrings.items()],
        F.count("*").alias("total_lines"),
    )


def lines_with_letters(lines: DataFrame, letters: Sequence[str] = ("a", "b")) -> DataFrame:
    """Lines containing each letter (case-sensitive) and all lines."""
    return line_match_counts(lines, {f"lines_with_{ch}": ch for ch in letters})


def lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Lines holding ``text`` as a literal, case-sensitive substring."""
    return lines.where(F.col("value").contains(text)).select("path", "line_no", "value")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by the token."""
    counts = word_counts(lines).where(F.col("word") != "")
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Estimated distinct non-empty tokens (by a theta sketch) and their exact number."""
    words = tokens(lines).where(F.col("word") != "").withColumn("_all", F.lit(0))
    distinct = approx_distinct(words, ["_all"], "word", estimate="words_estimate")
    total = words.groupBy("_all").agg(F.count("*").alias("tokens_total"))
    return distinct.join(total, "_all").select("words_estimate", "tokens_total")


def frequent_words(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Non-empty tokens making up at least ``share`` of all non-empty tokens.

    One pass with a frequent-items sketch per task: counts are at most ``share / 8`` of
    all tokens too high, so no word below half the share is reported.
    """
    tracked = math.ceil(32 / share)
    sketch = F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {tracked})")
    words = tokens(lines).where(F.col("word") != "")
    found = words.agg(sketch.alias("top"), F.count("*").alias("total")).select("total", F.inline("top"))
    frequent = found.where(F.col("count") >= F.col("total") * share)
    return frequent.select(F.col("item").alias("word"), F.col("count").alias("count_estimate"))
