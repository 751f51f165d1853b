"""Mix sources to target weights by replicating documents a Poisson number of times.

A source of weight ``w`` should fill the share ``w`` of the output's bytes.  Dividing
the bytes wanted by the bytes at hand gives the source's repetition rate, and each of
its documents is written a Poisson number of times with that mean.  The number comes
from a hash of the document's id, so a repeated task draws it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflows.session import broadcast_if_small

#: Sources whose rates are broadcast; with more, the join shuffles both sides.
MAX_BROADCAST_SOURCES = 100_000
#: exp(-mean) stays a normal number up to here; a larger mean is drawn in equal parts.
MAX_PART_MEAN = 200.0


def uniform_from_hash(*keys: Column) -> Column:
    """A number between 0 and 1, both excluded, fixed by the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / F.lit(float(1 << 52))


def poisson_from_uniform(mean: Column, uniform: Column) -> Column:
    """Invert the Poisson distribution: how many of its cumulative sums lie below ``uniform``.

    The sums are taken up to 12 standard deviations past the mean, where what is
    left is below the resolution of ``uniform``.
    """
    last = F.ceil(mean + F.sqrt(mean) * 12 + 20)
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        more = F.when(state["sum"] < uniform, 1).otherwise(0)
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), (state["n"] + more).alias("n"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), last), start, step, lambda state: state["n"])


def poisson_copies(mean: Column, key: Column, seed: int) -> Column:
    """A Poisson number of that mean, fixed by ``key`` and ``seed``."""
    parts = F.greatest(F.ceil(mean / MAX_PART_MEAN), F.lit(1).cast("long"))

    def draw(total: Column, part: Column) -> Column:
        return total + poisson_from_uniform(mean / parts, uniform_from_hash(key, part, F.lit(seed)))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), parts), F.lit(0).cast("long"), draw)


def source_bytes(docs: DataFrame) -> DataFrame:
    """Bytes of text per source, a null source included."""
    return docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit("")))).alias("bytes"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights proportional to a power of the sources' sizes, which lifts small sources."""
    return sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 7) -> DataFrame:
    """Replicate documents so that sources fill their target shares, in random order.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has one row
    ``(source, weight)`` for each source wanted.  The expected output holds
    ``epochs`` times the bytes of the wanted sources.  Returns all columns of
    ``docs``, each document as often as drawn: some never, some many times.
    Null matches null as a source.  A source without a weight, or with a null,
    zero or negative one, is left out, as is one that holds no text.  Rows are dealt
    to partitions and sorted in them by a hash of id and copy.
    """
    wanted = (
        weights.where("weight > 0")
        .select(F.col("source").alias("wanted_source"), "weight")
        .join(source_bytes(docs).where("bytes > 0"), F.expr("wanted_source <=> source"))
    )
    bytes_per_weight = wanted.select(F.sum("bytes") / F.sum("weight")).scalar() * epochs
    rates = wanted.select(
        F.struct("wanted_source").alias("mixing_key"),
        (F.col("weight") * bytes_per_weight / F.col("bytes")).alias("mixing_rate"),
    )
    rates = broadcast_if_small(rates, MAX_BROADCAST_SOURCES)
    # one column for the whole row, whatever its columns are called
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("mixed_row"))
    copies = poisson_copies(F.col("mixing_rate"), F.col("mixed_row.doc_id"), seed)
    order = F.xxhash64("mixed_row.doc_id", "mixing_copy", F.lit(seed))
    dealt = (
        rows.join(rates, F.struct(F.col("mixed_row.source").alias("wanted_source")) == F.col("mixing_key"))
        .withColumn("mixing_copies", copies)
        .where("mixing_copies > 0")
        .withColumn("mixing_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mixing_copies"))))
        .withColumn("mixing_order", order)
    )
    return dealt.repartition("mixing_order").sortWithinPartitions("mixing_order").select("mixed_row.*")
