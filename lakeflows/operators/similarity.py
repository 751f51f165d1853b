"""Join texts that are nearly the same, by the three-letter pieces they share.

Two sets with a similarity of at least t share one of their rarest pieces: of n pieces,
the n - ceil(t n) + 1 rarest suffice.  Only texts that meet in one of those, and are of
similar size, are compared, so frequent pieces do not bring together all texts that have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflows.session import broadcast_if_small

#: Pieces whose counts are broadcast to the texts; with more, both are shuffled.
MAX_BROADCAST_PIECES = 2_000_000


def pieces(text: Column | str) -> Column:
    """The distinct runs of three characters of a text between two hyphens; none for an empty text."""
    padded = F.concat(F.lit("-"), text, F.lit("-"))
    starts = F.when(F.length(padded) > 2, F.sequence(F.lit(1), F.length(padded) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(padded, at, F.lit(3))))


def similar_texts(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """Pairs of a text of ``left`` and one of ``right`` that share at least ``percent`` of their pieces.

    Both have a column ``text``; null and repeated texts are ignored.  Returns ``left_text``,
    ``right_text`` and ``similarity``, the shared pieces as a share of all pieces of both.
    """
    sides = [side.select("text").where("text is not null").distinct() for side in (left, right)]
    listed = [side.select("text", F.explode(pieces("text")).alias("piece")) for side in sides]
    counts = listed[0].union(listed[1]).groupBy("piece").agg(F.count("*").alias("texts"))
    counts = broadcast_if_small(counts, MAX_BROADCAST_PIECES)
    rarest_first = Window.partitionBy("text").orderBy("texts", "piece")

    def rare_pieces(side: DataFrame, name: str) -> DataFrame:
        ranked = side.join(counts, "piece").select("text", "piece", F.row_number().over(rarest_first).alias("rank"), F.count("*").over(Window.partitionBy("text")).alias("size"))
        needed = F.expr(f"size - ({percent} * size + 99) div 100 + 1")
        return ranked.where(F.col("rank") <= needed).select("piece", F.col("text").alias(f"{name}_text"), F.col("size").alias(f"{name}_size"))

    close = (F.col("left_size") * 100 >= F.col("right_size") * percent) & (F.col("right_size") * 100 >= F.col("left_size") * percent)
    pairs = rare_pieces(listed[0], "left").join(rare_pieces(listed[1], "right"), "piece").where(close).select("left_text", "right_text", "left_size", "right_size").distinct()
    shared = F.size(F.array_intersect(pieces("left_text"), pieces("right_text")))
    found = pairs.select("left_text", "right_text", F.explode(F.array(shared)).alias("shared"), (F.col("left_size") + F.col("right_size")).alias("both"))
    union = F.col("both") - F.col("shared")
    return found.where(F.col("shared") * 100 >= union * percent).select("left_text", "right_text", (F.col("shared") / union).alias("similarity"))
