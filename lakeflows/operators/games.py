"""Quiz game-end event jobs: ingest, per-question and per-player statistics, sessions.

Events arrive as JSON Lines in ``dt=YYYY-MM-DD`` folders.  Some events are
delivered twice (usually in another file) and some land in a folder days after
their own date, so every statistic is computed over the events kept by
:func:`kept_events`: one per ``gameId``, its first line by path, then line_no.

Lines are parsed into ``VARIANT`` values; typed fields are read with
``try_variant_get`` so one odd field (a string score, a malformed question)
becomes null without discarding the rest of the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflows.functions import legacy_week_year_date, utc_date_from_millis, week_year
from lakeflows.operators.common import count_where, first_by_key, join_hot_keys
from lakeflows.sources.json_lines import is_json_object, parse_json_lines

EVENT_FIELDS = (
    ("eventTimestamp", "bigint"),
    ("gameId", "string"),
    ("playerId", "bigint"),
    ("gameType", "string"),
    ("score", "bigint"),
    ("appVersion", "string"),
)
ANSWER_TYPE = "array<struct<questionId:string,answerCorrect:boolean,answerSpeed:double,hintUsed:boolean>>"
_NUMERIC_VARIANT = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_DELIVERY_DATE = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
INGEST_COLUMNS = (
    "gameId", "playerId", "gameType", "score", "eventTimestamp", "event_time",
    "event_date", "delivered_date", "late", "n_questions",
)


def _answers(doc: Column) -> Column:
    """The ``questions`` array with typed elements; null when missing or not an array."""
    items = F.try_variant_get(doc, "$.questions", "array<variant>")
    return F.transform(
        items,
        lambda q: F.struct(
            F.try_variant_get(q, "$.questionId", "string").alias("questionId"),
            F.try_variant_get(q, "$.answerCorrect", "boolean").alias("answerCorrect"),
            F.try_variant_get(q, "$.answerSpeed", "double").alias("answerSpeed"),
            F.try_variant_get(q, "$.hintUsed", "boolean").alias("hintUsed"),
        ),
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Every line with its typed event fields and validity flags.

    ``has_time``: a JSON object with a numeric ``eventTimestamp``;
    ``valid``: additionally a non-empty ``gameId``.
    """
    parsed = parse_json_lines(lines)
    doc = F.col("doc")
    ts_type = F.schema_of_variant(F.variant_get(doc, "$.eventTimestamp", "variant"))
    has_time = is_json_object(doc) & F.coalesce(ts_type.rlike(_NUMERIC_VARIANT), F.lit(False))
    fields = [F.try_variant_get(doc, f"$.{name}", kind).alias(name) for name, kind in EVENT_FIELDS]
    reason = (
        F.when(doc.isNull(), F.lit("not valid JSON"))
        .when(~is_json_object(doc), F.lit("not a JSON object"))
        .when(~has_time, F.lit("eventTimestamp missing or not a number"))
    )
    typed = parsed.select("path", "line_no", "value", has_time.alias("has_time"), *fields,
                          _answers(doc).alias("questions"), reason.alias("reason"))
    has_game = F.coalesce(F.length("gameId") > 0, F.lit(False))
    return typed.withColumn("valid", F.col("has_time") & has_game).withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(~has_game, F.lit("gameId missing or empty")))
    )


def malformed_lines(events: DataFrame) -> DataFrame:
    """Quarantine: lines that are not an event object with a timestamp and a game id, with the reason."""
    return events.where(~F.col("valid")).select("path", "line_no", "value", "reason")


def kept_events(events: DataFrame) -> DataFrame:
    """One event per ``gameId``: its first line by path, then line_no, with derived columns."""
    values = [name for name, _ in EVENT_FIELDS if name != "gameId"] + ["questions", "path"]
    first = first_by_key(events.where("valid"), ["gameId"], ["path", "line_no"], values)
    return with_event_columns(first)


def with_event_columns(events: DataFrame) -> DataFrame:
    """Add event instant and date, delivery date, lateness and question count."""
    delivered = F.regexp_extract("path", _DELIVERY_DATE, 1)
    event_date = utc_date_from_millis(F.col("eventTimestamp"))
    delivered_date = F.to_date(F.try_to_timestamp(F.nullif(delivered, F.lit("")), F.lit("yyyy-MM-dd")))
    return events.select(
        "*",
        F.timestamp_millis("eventTimestamp").alias("event_time"),
        event_date.alias("event_date"),
        delivered_date.alias("delivered_date"),
        (delivered_date > event_date).alias("late"),
        F.coalesce(F.array_size("questions"), F.lit(0)).alias("n_questions"),
    )


def late_deliveries(events: DataFrame) -> DataFrame:
    """Per delivery folder date: valid event lines delivered, how many came late and by how much.

    Every delivery counts, redeliveries included, because lateness describes the
    feed rather than the games.
    """
    delivered = with_event_columns(events.where("valid").select(
        "eventTimestamp", "questions", "path", F.lit(None).cast("string").alias("gameId")
    ))
    days_late = F.datediff(F.col("delivered_date"), F.col("event_date"))
    return (
        delivered.where(F.col("delivered_date").isNotNull())
        .groupBy("delivered_date")
        .agg(
            F.count("*").alias("lines"),
            count_where(F.col("late")).alias("late_lines"),
            F.max(F.when(F.col("late"), days_late)).alias("max_days_late"),
            F.avg(F.when(F.col("late"), days_late)).alias("mean_days_late"),
        )
    )


def answers(events: DataFrame) -> DataFrame:
    """One row per element of the events' questions arrays, with the event's keys."""
    return events.select(
        "gameId", "playerId", "gameType", "eventTimestamp", "event_time", "event_date",
        F.explode("questions").alias("q"),
    ).select("*", "q.questionId", "q.answerCorrect", "q.answerSpeed").drop("q")


def question_answer_stats(events: DataFrame) -> DataFrame:
    correct = count_where(F.col("answerCorrect"))
    wrong = count_where(~F.col("answerCorrect"))
    return (
        answers(events)
        .where(F.col("questionId").isNotNull())
        .groupBy("questionId")
        .agg(
            F.count("*").alias("answers"),
            correct.alias("correct"),
            wrong.alias("wrong"),
            count_where(F.col("answerCorrect").isNull()).alias("unknown"),
            F.avg("answerSpeed").alias("mean_speed"),
            F.max("answerSpeed").alias("max_speed"),
            F.count_distinct("gameId").alias("games"),
        )
        .withColumn(
            "accuracy",
            F.when(
                (F.col("correct") + F.col("wrong")) > 0,
                F.col("correct") / (F.col("correct") + F.col("wrong")),
            ),
        )
        .select("questionId", "answers", "correct", "wrong", "unknown", "accuracy",
                "mean_speed", "max_speed", "games")
    )


def daily_question_usage(events: DataFrame) -> DataFrame:
    return (
        answers(events)
        .where(F.col("questionId").isNotNull())
        .groupBy(F.col("event_date").alias("day"), "questionId")
        .agg(
            F.count("*").alias("answers"),
            count_where(F.col("answerCorrect")).alias("correct"),
            F.avg("answerSpeed").alias("mean_speed"),
        )
    )


def player_game_stats(events: DataFrame) -> DataFrame:
    correct_in_game = F.aggregate(
        F.coalesce(F.col("questions"), F.array().cast(ANSWER_TYPE)),
        F.lit(0).cast("bigint"),
        lambda acc, q: acc + F.when(q.answerCorrect, 1).otherwise(0),
    )
    return (
        events.where(F.col("playerId").isNotNull())
        .groupBy("playerId")
        .agg(
            F.count("*").alias("games"),
            F.sum("n_questions").cast("bigint").alias("answers"),
            F.sum(correct_in_game).cast("bigint").alias("correct"),
            F.sum("score").cast("bigint").alias("total_score"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count_distinct("gameType").alias("game_types"),
        )
    )


def game_type_daily(events: DataFrame) -> DataFrame:
    return events.groupBy(F.col("event_date").alias("day"), "gameType").agg(
        F.count("*").alias("games"),
        F.count_distinct("playerId").alias("players"),
        F.avg("n_questions").alias("mean_questions"),
        count_where(F.col("late")).alias("late_games"),
    )


def week_year_dates(events: DataFrame) -> DataFrame:
    """Calendar date and legacy week-based-year date of every timestamped line, repeats kept."""
    dated = events.where("has_time").select(
        "path", "line_no", "eventTimestamp", utc_date_from_millis(F.col("eventTimestamp")).alias("event_date")
    )
    return dated.select(
        "*",
        week_year(F.col("event_date")).alias("week_year"),
        legacy_week_year_date(F.col("event_date")).alias("legacy_date"),
    )


def player_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Play sessions: maximal runs of a player's games at most ``gap_minutes`` apart."""
    return joined_sessions(session_pieces(events, gap_minutes), gap_minutes)


def session_pieces(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Games of each player added up by time slots of ``gap_minutes``.

    Games within one slot always belong to one session, so very active players are
    reduced by a partial aggregate.  Returns ``playerId, session_start, session_end,
    games, answers``, which :func:`joined_sessions` makes sessions of.
    """
    slot = F.floor(F.unix_micros("event_time") / (gap_minutes * 60_000_000))
    return (
        events.where("playerId is not null")
        .groupBy("playerId", slot.alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("games"),
            F.sum("n_questions").cast("bigint").alias("answers"),
        )
        .drop("slot")
    )


def joined_sessions(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join pieces of sessions, or whole ones, that overlap or lie at most ``gap_minutes`` apart."""
    by_start = Window.partitionBy("playerId").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(before) > gap_minutes * 60_000_000
    numbered = pieces.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("playerId", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("games").cast("bigint").alias("games"),
            F.sum("answers").cast("bigint").alias("answers"),
        )
        .drop("session")
    )


def answer_speed_quantiles(events: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate answer-speed quantiles per game type (null type kept) with an exact count."""
    speeds = answers(events).where(F.col("answerSpeed").isNotNull())
    agg = speeds.groupBy("gameType").agg(
        F.count("*").alias("n"), F.percentile_approx("answerSpeed", list(quantiles), accuracy).alias("q")
    )
    return agg.select(
        "gameType", "n",
        *[F.col("q")[i].alias(f"p{int(round(q * 100))}_speed") for i, q in enumerate(quantiles)],
    )


def answer_speed_anomalies(
    events: DataFrame,
    fast_share: float = 0.2,
    floor_seconds: float = 0.5,
    min_fast: int = 3,
    accuracy: int = 1_000,
) -> DataFrame:
    """Games with implausibly fast correct answers.

    An answer is suspiciously fast when it is correct and quicker than both
    ``floor_seconds`` and ``fast_share`` of its question's median speed over
    all games.  A game is flagged when it has at least ``min_fast`` such
    answers or when they make up at least half of its timed answers.
    """
    ans = answers(events).where(F.col("questionId").isNotNull())
    medians = ans.groupBy("questionId").agg(
        F.percentile_approx("answerSpeed", 0.5, accuracy).alias("median_speed")
    )
    limit = F.least(F.lit(floor_seconds), F.col("median_speed") * F.lit(fast_share))
    scored = join_hot_keys(ans, medians, "questionId", ["gameId"]).withColumn(
        "fast", F.col("answerCorrect") & (F.col("answerSpeed") < limit)
    )
    games = scored.groupBy("gameId", "playerId", "gameType", "event_time").agg(
        count_where(F.col("answerSpeed").isNotNull()).alias("timed_answers"),
        count_where(F.col("fast")).alias("fast_correct"),
        F.min("answerSpeed").alias("fastest"),
    )
    share = F.col("fast_correct") / F.col("timed_answers")
    flagged = games.where((F.col("fast_correct") >= min_fast) | ((F.col("timed_answers") > 0) & (share >= 0.5)))
    reason = F.when(F.col("fast_correct") >= min_fast, F.lit("many fast correct answers")).otherwise(
        F.lit("mostly fast correct answers")
    )
    return flagged.select(
        "gameId", "playerId", "gameType", "event_time", "timed_answers", "fast_correct",
        share.alias("fast_share"), "fastest", reason.alias("trigger"),
    )


def json_documents(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects, each as a document with exactly its own keys and values."""
    parsed = parse_json_lines(lines)
    return parsed.where(is_json_object(F.col("doc"))).select(
        "path", "line_no", F.to_json("doc").alias("doc")
    )
