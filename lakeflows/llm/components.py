"""Connected components of an edge table, by repeated contraction.

Every vertex moves to its neighbour of lowest priority (or stays), where the
priority is a hash of the id; edges between merged vertices vanish.  A star or a
clique collapses in two rounds and a chain loses a fixed share of its vertices in
each, so the number of rounds grows with the logarithm of the longest path.  The
tables stay distributed; only "is any edge left" comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of ``edges (src, dst)``.

    Returns ``(id, component_id)`` with the smallest id of the component.  Loops,
    repeated edges and edges with a null end are ignored; an empty table gives no
    rows.  Each round is written to the session's checkpoint folder, so a lost
    executor repeats one round at most.
    """
    shared_root(edges.sparkSession)
    left = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    vertices = _both_ways(left).select(F.col("src").alias("id")).distinct()
    moves = []
    while not left.isEmpty():
        move = _lowest_neighbour(left).checkpoint()
        moves.append(move)
        left = (
            left.join(move.select(F.col("id").alias("src"), F.col("to").alias("a")), "src")
            .join(move.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
            .where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    roots = vertices.withColumn("root", F.col("id"))
    for move in moves:
        roots = roots.join(move.withColumnRenamed("id", "root"), "root", "left").select(
            "id", F.coalesce("to", "root").alias("root")
        )
    roots = roots.checkpoint()
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "root").select("id", "component_id")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """For each vertex, the one of lowest priority among itself and its neighbours."""
    def priority(c: str):
        return F.struct(F.xxhash64(c).alias("priority"), F.col(c).alias("id"))

    nearest = _both_ways(edges).groupBy("src").agg(F.min(priority("dst")).alias("near"))
    return nearest.select(F.col("src").alias("id"), F.least(F.col("near"), priority("src"))["id"].alias("to"))
