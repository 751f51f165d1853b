"""Keyed reductions and rankings shared by the domain jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def last_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key holding ``values`` of the row greatest by ``order``.

    ``max_by`` is a partial aggregate, so each task reduces its rows before the
    shuffle and a hot key never gathers its raw rows in one place.  Being a
    maximum, the result does not depend on how the input is split into batches.
    """
    picked = F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{v}").alias(v) for v in values])


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key holding ``values`` of the row least by ``order``."""
    picked = F.min_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{v}").alias(v) for v in values])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a gap-free ``rank`` from 1.

    Planned as a take-ordered (each task keeps its own best ``k``), so only
    ``k`` rows per task reach the final ordering.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k without gaps.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner", parts: int = 32
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup`` on ``key`` with the rows of each key in ``parts`` shuffle groups.

    Rows of a key are spread by a hash of ``spread_by`` and the lookup is copied to every
    group.  The copies are never broadcast: Spark's size estimate counts only one of them,
    and all together may not fit into the driver.  ``how`` is ``inner`` or ``left``.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(parts))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    return (
        rows.withColumn("_part", part)
        .join(lookup.withColumn("_part", copies).hint("merge"), [key, "_part"], how)
        .drop("_part")
    )


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as a 64-bit count."""
    return F.count(F.when(condition, F.lit(1)))


def approx_distinct(df: DataFrame, groups: Sequence[str], column: str, estimate: str = "estimate") -> DataFrame:
    """Distinct ``column`` values per group, from one theta sketch per group.

    A sketch keeps up to 2^14 hashes: counts below that are exact, larger ones are
    within about 1%.  With no ``groups`` the result is one row.  Values are hashed first,
    since a sketch skips empty text.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    count = F.theta_sketch_estimate(F.theta_sketch_agg(hashed, 14)).cast("double").alias(estimate)
    return df.groupBy(*groups).agg(count) if groups else df.agg(count)
