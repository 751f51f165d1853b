"""A uniform shuffle into shards of exact sizes, by a communication matrix.

In a uniform shuffle, how many rows of a block go to each shard follows a
hypergeometric distribution.  These counts are drawn first, for all blocks and
shards.  Then each block permutes its rows and deals them by its counts, and each
shard permutes what it has received.  Every order of the rows is equally likely, the
shard sizes are exact, and no step needs all rows in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeflows.llm.source_mixing import uniform_from_hash


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _number(value) -> Column:
    return F.lit(value).cast("double")


def hypergeometric(total: Column, good: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` rows, taken from ``total`` without return, are among the ``good``.

    Inverts the distribution at ``uniform``.  Its terms are listed from the most
    likely count upwards and then downwards, up to 12 standard deviations away.
    """
    setting = F.struct(
        total.alias("t"),
        good.alias("g"),
        draws.alias("d"),
        uniform.alias("u"),
        F.floor((draws + 1) * (good + 1) / (total + 2)).cast("double").alias("mode"),
        F.greatest(_number(0), draws - (total - good)).alias("low"),
        F.least(draws, good).alias("high"),
        F.ceil(F.sqrt(draws * good / total * (total - good) / total) * 12 + 20).cast("double").alias("width"),
    )

    def draw(s: Column) -> Column:
        def up(k: Column) -> Column:  # the term of k over that of k - 1
            return (s["g"] - k + 1) * (s["d"] - k + 1) / (k * (s["t"] - s["g"] - s["d"] + k))

        def down(k: Column) -> Column:  # the term of k over that of k + 1
            return (k + 1) * (s["t"] - s["g"] - s["d"] + k + 1) / ((s["g"] - k) * (s["d"] - k))

        above = F.sequence(F.lit(0).cast("long"), F.least(s["high"] - s["mode"], s["width"]).cast("long"))
        below = F.sequence(F.lit(0).cast("long"), F.least(s["mode"] - s["low"], s["width"]).cast("long"))

        def mass(steps: Column, sign: int, ratio: Callable[[Column], Column]) -> Column:
            def add(state: Column, i: Column) -> Column:
                p = F.when(i == 0, _number(1)).otherwise(state["p"] * ratio(s["mode"] + i * sign))
                return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"))

            start = F.struct(_number(1).alias("p"), _number(0).alias("sum"))
            return F.aggregate(steps, start, add, lambda state: state["sum"])

        def find(left: Column, steps: Column, sign: int, ratio: Callable[[Column], Column]) -> Column:
            def walk(state: Column, i: Column) -> Column:
                p = F.when(i == 0, _number(1)).otherwise(state["p"] * ratio(s["mode"] + i * sign))
                here = (state["k"] < 0) & (state["left"] < p)
                return F.struct(
                    p.alias("p"),
                    (state["left"] - p).alias("left"),
                    F.when(here, s["mode"] + i * sign).otherwise(state["k"]).alias("k"),
                )

            start = F.struct(_number(1).alias("p"), left.alias("left"), _number(-1).alias("k"))
            return F.aggregate(steps, start, walk, lambda state: state["k"])

        def pick(m: Column) -> Column:
            point = s["u"] * (m["up"] + m["down"] - 1)
            # the most likely count opens both lists, so the second starts one term later
            lower = find(point - m["up"] + 1, below, -1, down)
            return F.when(point < m["up"], find(point, above, 1, up)).otherwise(lower)

        masses = F.struct(mass(above, 1, up).alias("up"), mass(below, -1, down).alias("down"))
        return _let(masses, lambda m: _let(pick(m), lambda k: F.when(k < 0, s["mode"]).otherwise(k)))

    return _let(setting, draw)


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Draw how many rows each block sends to each shard.

    ``sizes`` has one row ``(block, n)`` per block.  Returns ``block`` and ``ends``:
    for each shard, how many of the block's rows go to it or to an earlier one.
    Shard sizes differ by one row at most.  There are as many rows as blocks, whatever
    the size of the data, so they are drawn in one expression.
    """
    long0 = F.lit(0).cast("long")
    numbers = F.sequence(long0, F.lit(shards - 1).cast("long"))
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"), F.sum("n").alias("rows"))
    room = F.transform(
        numbers, lambda j: (F.floor(F.col("rows") / shards) + F.when(j < F.col("rows") % shards, 1).otherwise(0)).cast("double")
    )
    listed = listed.where("rows > 0").select("blocks", room.alias("room"))

    def deal(state: Column, block: Column) -> Column:
        """Deal one block to the room that earlier blocks have left."""
        rooms = state["room"]
        start = F.struct(
            block["n"].cast("double").alias("left"),
            F.aggregate(rooms, _number(0), lambda a, b: a + b).alias("total"),
            F.array().cast("array<double>").alias("sent"),
        )

        def send(s: Column, j: Column) -> Column:
            free = F.element_at(rooms, (j + 1).cast("int"))
            chance = uniform_from_hash(block["block"], j, F.lit(seed))
            drawn = F.when((s["left"] == 0) | (free == 0), _number(0)).otherwise(
                hypergeometric(s["total"], free, s["left"], chance)
            )
            return _let(
                drawn,
                lambda k: F.struct(
                    (s["left"] - k).alias("left"), (s["total"] - free).alias("total"), F.concat(s["sent"], F.array(k)).alias("sent")
                ),
            )

        row = F.aggregate(numbers, start, send, lambda s: s["sent"])
        return _let(
            row,
            lambda sent: F.struct(
                F.zip_with(rooms, sent, lambda a, b: a - b).alias("room"), F.concat(state["rows"], F.array(sent)).alias("rows")
            ),
        )

    start = F.struct(F.col("room"), F.array().cast("array<array<double>>").alias("rows"))
    drawn = listed.select("blocks", F.aggregate("blocks", start, deal, lambda state: state["rows"]).alias("sent"))
    pairs = drawn.select(F.explode(F.arrays_zip("blocks", "sent")).alias("x"))
    ends = F.transform(
        numbers,
        lambda j: F.aggregate(F.slice("x.sent", F.lit(1), (j + 1).cast("int")), _number(0), lambda a, b: a + b).cast("long"),
    )
    return pairs.select(F.col("x.blocks.block").alias("block"), ends.alias("ends"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11, blocks: int | None = None) -> DataFrame:
    """Deal all rows into ``shards`` shards by a uniform shuffle.

    ``docs`` needs ``doc_id``.  Returns its columns with ``shard`` (0 to shards - 1)
    and ``slot`` (position in the shard, from 0 without gaps); a column of ``docs``
    with one of these names is replaced.  Shard sizes differ by one row at most.
    Other columns may hold anything.  Rows that repeat an id, or have none, are dealt
    like others but start in one block.  ``blocks`` sets how many parts are permuted on
    their own; it defaults to the session's shuffle partitions.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("shard", "slot")
    # one column for the whole row, whatever its columns are called
    rows = docs.select(F.col("doc_id").alias("shuffle_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("shuffled_row"))
    key = F.col("shuffle_key")

    def dealt(rows: DataFrame, matrix: DataFrame, ties: list[Column]) -> DataFrame:
        """Permute each block, send its rows to shards, and name the part of the shard they go to."""
        order = Window.partitionBy("shuffle_block").orderBy(F.xxhash64(key, F.lit(seed + 1)), key, *ties)
        return (
            rows.withColumn("shuffle_block", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)))
            .withColumn("shuffle_rank", F.row_number().over(order))
            .join(F.broadcast(matrix), F.col("shuffle_block") == F.col("block"))
            .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("shuffle_rank"))))
            .withColumn("shuffle_part", F.pmod(F.xxhash64(key, F.lit(seed + 2)), F.lit(blocks)))
            .drop("block", "ends", "shuffle_rank", "shuffle_block")
        )

    ids = rows.select("shuffle_key")
    sizes = ids.groupBy(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks)).alias("block")).agg(F.count("*").alias("n"))
    matrix = communication_matrix(sizes, shards, seed).checkpoint()
    parts = dealt(ids, matrix, []).groupBy("shard", "shuffle_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("shuffle_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("shard").alias("to_shard"),
        F.col("shuffle_part").alias("to_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"),
    )
    ties = [F.xxhash64("shuffled_row")]
    order = Window.partitionBy("shard", "shuffle_part").orderBy(F.xxhash64(key, F.lit(seed + 3)), key, *ties)
    return (
        dealt(rows, matrix, ties)
        .withColumn("shuffle_rank", F.row_number().over(order))
        .join(F.broadcast(parts), (F.col("shard") == F.col("to_shard")) & (F.col("shuffle_part") == F.col("to_part")))
        .withColumn("slot", F.col("part_start") + F.col("shuffle_rank") - 1)
        .select("shuffled_row.*", "shard", "slot")
    )
