"""Quality rules on text statistics, and robust outliers among those that pass.

Fixed rules reject texts that are too short or mostly repeated.  The others are held
against the texts of their own language and source: the minimum covariance determinant
gives the centre and the spread of the tightest half of them, so up to half of a group
may be junk, and texts far from the centre by Mahalanobis distance are rejected.  Everything is a DataFrame
expression, so no step leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflows.session import broadcast_if_small, shared_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Dimensions of the transformed vector with the standard deviation that is always granted:
#: clean texts often hold no symbol or repeated line at all, which would leave no spread.
GRANTED_SPREAD = {
    "word_length": 0.06,
    "symbol_share": 0.025,
    "capital_share": 0.04,
    "duplicate_line_share": 0.15,
    "repeat_word_share": 0.15,
}
SUBSET_SHARE = 0.5
#: The covariance of the inner half of a normal distribution in five dimensions, times this, is the whole one's.
SUBSET_CORRECTION = 1.914
MAX_CONCENTRATION_STEPS = 10
#: Squared distance within which 97.5% of such a distribution lie, and the correction for them.
INNER_SQUARED_DISTANCE, INNER_CORRECTION = 12.83, 1.056
#: The chi-square distribution with five degrees of freedom exceeds this once in a million.
MAX_SQUARED_DISTANCE = 35.9
MAX_BROADCAST_GROUPS = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows found twice or more, the first included."""
    last = F.size(words) - 3
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(windows: Column) -> Column:
        """Sort windows by hash, keep the places of equal neighbours, and add up what they cover."""
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(r: Column) -> Column:
            same = F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return _let(ranked, lambda r: _let(places(r), total))

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))

    return F.when(last < 1, 0).otherwise(_let(hashes, counted))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over the words, lines and characters of each whole text.

    Returns the columns ``keep`` of ``docs`` with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines`` and
    ``n_repeat_words``.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        *keep,
        text.alias("whole_text"),
        F.filter(F.split(text, WHITE_SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )

    def count(characters: str) -> Column:
        return (F.length("whole_text") - F.length(F.translate("whole_text", characters, ""))).cast("long")

    return parts.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        count(CAPITALS).alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def _vector() -> dict[str, Column]:
    """The statistics as shares, under transforms that even out their spread."""

    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return {
        "word_length": F.log(F.greatest(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), F.lit(1.0))),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }


NAMES = list(GRANTED_SPREAD)


def _moments(rows: DataFrame, correction: float) -> DataFrame:
    """Centre of each group and the Cholesky factor of its covariance, one row per group."""
    pairs = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
    out = rows.groupBy("stratum").agg(
        *[F.avg(c).alias(f"centre_{i}") for i, c in enumerate(NAMES)],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"cov_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        spread = F.col(f"cov_{i}_{j}") * correction
        if i == j:
            spread += GRANTED_SPREAD[NAMES[i]] ** 2
        for k in range(j):
            spread -= F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        # the granted spread keeps the diagonal above zero
        out = out.withColumn(f"root_{i}_{j}", F.sqrt(spread) if i == j else spread / F.col(f"root_{j}_{j}"))
    return out.select("stratum", *[f"centre_{i}" for i in range(len(NAMES))], *[f"root_{i}_{j}" for i, j in pairs])


def _with_distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Add ``squared_distance``, the Mahalanobis distance of each row from its group's centre."""
    out = rows.join(broadcast_if_small(moments, MAX_BROADCAST_GROUPS), "stratum", "left")
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"centre_{i}")
        for j in range(i):
            rest -= F.col(f"root_{i}_{j}") * F.col(f"z_{j}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"root_{i}_{i}"))
    distance = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(NAMES))), F.lit(0.0))
    return out.select(*rows.columns, distance.alias("squared_distance"))


def covariance_determinant_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each ``stratum`` of vectors.

    Starts from the medians, then repeats until no determinant falls any more: measure
    all distances, keep the nearest half, and take their mean and covariance.  The last
    step takes them over all rows that lie near by this measure, which uses more of the
    clean ones.  Groups of any size take the same steps; the granted spread rules where a
    group has few rows or no spread of its own.
    """
    medians = rows.groupBy("stratum").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"centre_{i}") for i, c in enumerate(NAMES)])
    roots = {
        f"root_{i}_{j}": F.lit(GRANTED_SPREAD[c] if i == j else 0.0) for i, c in enumerate(NAMES) for j in range(i + 1)
    }
    moments = medians.withColumns(roots).checkpoint()
    size = sum((F.log(f"root_{i}_{i}") for i in range(len(NAMES))), F.lit(0.0))
    for step in range(MAX_CONCENTRATION_STEPS):
        measured = _with_distance(rows, moments)
        limits = measured.groupBy("stratum").agg(F.percentile_approx("squared_distance", SUBSET_SHARE, 1000).alias("limit"))
        nearest = measured.join(broadcast_if_small(limits, MAX_BROADCAST_GROUPS), "stratum").where("squared_distance <= limit")
        before, moments = moments, _moments(nearest, SUBSET_CORRECTION).checkpoint()
        sizes = before.select("stratum", size.alias("before")).join(moments.select("stratum", size.alias("after")), "stratum")
        # the first step leaves the starting values, which are no estimate
        if step and sizes.where("after < before - 0.01").isEmpty():
            break
    near = _with_distance(rows, moments).where(F.col("squared_distance") <= INNER_SQUARED_DISTANCE)
    inner = _moments(near, INNER_CORRECTION)
    # a group keeps its last estimate if no row lies near it
    return inner.unionByName(moments.join(inner, "stratum", "left_anti")).checkpoint()


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored.  Returns ``doc_id``, the counts of :func:`text_statistics`,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    three-word windows), ``squared_distance`` (null if base_failed) and ``kept``.  Null
    languages and sources form groups of their own.  Only documents that pass the
    fixed rules shape the estimates.
    """
    shared_root(docs.sparkSession)
    stratum = F.concat_ws("\x01", F.coalesce("lang", F.lit("\x02")), F.coalesce("source", F.lit("\x02"))).alias("stratum")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    counted = (
        text_statistics(docs.select("doc_id", "text", stratum), ["doc_id", "stratum"])
        .withColumn("base_failed", failed)
        .withColumns(_vector())
        .checkpoint()
    )
    passed = counted.where("not base_failed").select("stratum", *NAMES)
    measured = _with_distance(counted, covariance_determinant_estimates(passed))
    distance = F.when(~F.col("base_failed"), F.col("squared_distance"))
    return measured.withColumn("squared_distance", distance).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "squared_distance",
        F.coalesce(distance <= MAX_SQUARED_DISTANCE, F.lit(False)).alias("kept"),
    )
