"""Streaming jobs over game events: play sessions and triggers for implausibly fast answers.

Event files arrive in path order.  A game counts with its first line by path, then
line_no, however often and late it is delivered again.  The state store keeps that first
line's figures for every game, so no batch reads what earlier ones have stored; a game is
new if its first line lies in a file after all files of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflows.operators import games as gm
from lakeflows.sinks import merge_stored
from lakeflows.streaming.jobs import read_batches, start_batches, write_batch

PIECES = "playerId bigint, session_start timestamp, session_end timestamp, games bigint, answers bigint, batch_id bigint"
SPEEDS = "gameType string, delivered_date date, answers bigint, total_speed double, batch_id bigint"
TRIGGERS = (
    "gameId string, playerId bigint, gameType string, delivered_date date, answers bigint, "
    "mean_speed double, baseline_speed double, batch_id bigint"
)


def _start_new_games(
    events: DataFrame, columns: Sequence[str], table: str, checkpoint: str, handle: Callable[[DataFrame, int], None], **trigger
) -> StreamingQuery:
    """Give ``handle`` the games that each micro-batch delivers first, with ``gameId`` and ``columns``.

    ``<table>_files`` records the last file of each batch.  ``handle`` must replace what
    it wrote for the same batch before, since a batch may be replayed.
    """
    spark = events.sparkSession
    first = F.min_by(F.struct(*columns), F.struct("path", "line_no"))
    games = events.groupBy("gameId").agg(first.alias("game"), F.min("path").alias("first_path"), F.max("path").alias("last_path"))

    def handle_new(batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id:
            before = spark.read.schema("last_path string").parquet(f"{table}_files/batch_id={batch_id - 1}").first()[0]
        batch = batch.persist()
        new = batch if before is None else batch.where(F.col("first_path") > before)
        handle(new.select("gameId", "game.*"), batch_id)
        last = batch.agg(F.greatest(F.max("last_path"), F.lit(before).cast("string")).alias("last_path"))
        write_batch(last, batch_id, f"{table}_files")
        batch.unpersist()

    return start_batches(games, handle_new, checkpoint, output_mode="update", **trigger)


def _events(lines: DataFrame) -> DataFrame:
    return gm.with_event_columns(gm.parse_events(lines).where("valid"))


def start_session_pieces(lines: DataFrame, table: str, checkpoint: str, gap_minutes: int = 30, **trigger) -> StreamingQuery:
    """Write the new games of each batch to ``table``, added up by player and time slot.

    :func:`update_sessions` merges them into the stored sessions.
    """

    def handle(games: DataFrame, batch_id: int) -> None:
        write_batch(gm.session_pieces(games, gap_minutes), batch_id, table)

    return _start_new_games(_events(lines), ["playerId", "event_time", "n_questions"], table, checkpoint, handle, **trigger)


def update_sessions(spark: SparkSession, table: str, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Merge the batches of :func:`start_session_pieces` since the last update into the sessions stored at ``folder``.

    Late games extend a session, open one, or join two.  Without new batches nothing
    changes.  ``batch_id`` in the stored table is the last batch merged.
    """
    pieces = read_batches(spark, table, PIECES)

    def merge(existing: DataFrame | None) -> DataFrame:
        last = pieces.agg(F.max("batch_id")).first()[0]
        rows = pieces
        if existing is not None:
            done = existing.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
            rows = existing.unionByName(pieces.where(F.col("batch_id") > done))
        return gm.joined_sessions(rows, gap_minutes).withColumn("batch_id", F.lit(last).cast("bigint"))

    return merge_stored(spark, folder, merge)


def start_answer_triggers(
    lines: DataFrame, table: str, checkpoint: str, min_answers: int = 5, share: float = 0.5, **trigger
) -> StreamingQuery:
    """Append a trigger to ``table`` for each new game answered implausibly fast.

    A game's correct, timed answers count: at least ``min_answers``, with a mean speed
    below ``share`` of the baseline, which is the mean over all games of the same type
    delivered on earlier dates.  ``<table>_speeds`` has the sums per batch, type and date.
    """
    spark = lines.sparkSession
    timed = F.filter("questions", lambda q: q.answerCorrect & q.answerSpeed.isNotNull())
    speeds = F.transform(timed, lambda q: q.answerSpeed)
    events = _events(lines).select(
        "gameId", "path", "line_no", "playerId", "gameType", "delivered_date",
        F.coalesce(F.size(speeds), F.lit(0)).cast("bigint").alias("answers"),
        F.coalesce(F.aggregate(speeds, F.lit(0.0), lambda total, speed: total + speed), F.lit(0.0)).alias("total_speed"),
    )
    by_date = Window.partitionBy("gameType").orderBy("delivered_date").rowsBetween(Window.unboundedPreceding, -1)

    def handle(games: DataFrame, batch_id: int) -> None:
        dated = games.where("answers > 0 and delivered_date is not null")
        write_batch(
            dated.groupBy("gameType", "delivered_date").agg(F.sum("answers").alias("answers"), F.sum("total_speed").alias("total_speed")),
            batch_id,
            f"{table}_speeds",
        )
        # one row per type and date
        days = (
            read_batches(spark, f"{table}_speeds", SPEEDS)
            .where(F.col("batch_id") <= batch_id)
            .groupBy("gameType", "delivered_date")
            .agg(F.sum("answers").alias("n"), F.sum("total_speed").alias("total"))
        )
        baselines = days.select(
            F.col("gameType").alias("type"), F.col("delivered_date").alias("date"),
            (F.sum("total").over(by_date) / F.sum("n").over(by_date)).alias("baseline_speed"),
        )
        fast = dated.where(F.col("answers") >= min_answers).withColumn("mean_speed", F.col("total_speed") / F.col("answers"))
        found = fast.join(baselines, F.col("gameType").eqNullSafe(F.col("type")) & (F.col("delivered_date") == F.col("date")))
        found = found.where(F.col("mean_speed") < share * F.col("baseline_speed"))
        write_batch(found.drop("type", "date", "total_speed"), batch_id, table)

    columns = ["playerId", "gameType", "delivered_date", "answers", "total_speed"]
    return _start_new_games(events, columns, table, checkpoint, handle, **trigger)
