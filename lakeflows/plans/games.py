"""Quiz game-event queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from lakeflows.operators import games as gm
from lakeflows.plans.common import lines, start
from lakeflows.session import new_output_dir
from lakeflows.sinks import write_bulk_files, write_csv, write_parquet
from lakeflows.sources.json_lines import infer_json_schema, is_json_object, parse_json_lines

INGEST_SCHEMA = (
    "gameId string, playerId bigint, gameType string, score bigint, eventTimestamp bigint, "
    "event_time timestamp, delivered_date date, late boolean, n_questions int, event_date date"
)

# Answer rows of every event line, through the named view of inferred events.
QUESTION_USAGE_SQL = """
SELECT eventTimestamp,
       date_from_unix_date(CAST(floor(eventTimestamp / 86400000) AS INT)) AS eventDate,
       gameId,
       CAST(q.questionId AS STRING) AS questionId,
       CAST(q.answerCorrect AS BOOLEAN) AS answerCorrect,
       CAST(q.answerSpeed AS DOUBLE) AS answerSpeed
FROM game_events
LATERAL VIEW explode(questions) answered AS q
"""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gm.parse_events(lines(spark, tables_dir, "game_event_lines"))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gm.kept_events(_events(spark, tables_dir))


def load_game_events(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Write kept events partitioned by event date, and malformed lines to a quarantine.

    Returns the kept events as computed (the table's content).
    """
    events = _events(spark, tables_dir)
    kept = gm.kept_events(events).select(*gm.INGEST_COLUMNS)
    write_parquet(kept, table_dir, partition_by=["event_date"])
    write_parquet(gm.malformed_lines(events), table_dir + "_quarantine")
    return kept


def read_game_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a table written by :func:`load_game_events`."""
    return spark.read.schema(INGEST_SCHEMA).parquet(table_dir).select(*gm.INGEST_COLUMNS)


def game_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept events, written partitioned by event date with malformed lines quarantined."""
    start(spark)
    return load_game_events(spark, tables_dir, new_output_dir(spark, "game_events"))


def game_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines that are not an event object with a timestamp and a game id."""
    start(spark)
    return gm.malformed_lines(_events(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid event lines per delivery date, with the late ones and how many days late they were."""
    start(spark)
    return gm.late_deliveries(_events(spark, tables_dir))


def question_answer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, answer speed and reach of every question over the kept (first-delivered) games."""
    start(spark)
    return gm.question_answer_stats(_kept(spark, tables_dir))


def daily_question_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, correct answers and mean speed per UTC event day and question."""
    start(spark)
    return gm.daily_question_usage(_kept(spark, tables_dir))


def player_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player games, answers, correct answers, score and active period over kept games."""
    start(spark)
    return gm.player_game_stats(_kept(spark, tables_dir))


def game_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily games, players, mean questions and late deliveries per game type."""
    start(spark)
    return gm.game_type_daily(_kept(spark, tables_dir))


def event_week_year_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date and legacy week-based-year date of every timestamped event line."""
    start(spark)
    return gm.week_year_dates(_events(spark, tables_dir))


def player_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Play sessions: each player's games split where more than ``gap_minutes`` pass between games."""
    start(spark)
    return gm.player_sessions(_kept(spark, tables_dir), gap_minutes)


def approx_answer_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile answer speed per game type."""
    start(spark)
    return gm.answer_speed_quantiles(_kept(spark, tables_dir))


def answer_speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger rows for games with implausibly fast correct answers."""
    start(spark)
    return gm.answer_speed_anomalies(_kept(spark, tables_dir))


def question_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows of every event line, read with fixed types and queried by SQL;
    a field of another type is null."""
    start(spark)
    docs = parse_json_lines(lines(spark, tables_dir, "game_event_lines")).where(is_json_object(F.col("doc")))
    answer = {"questionId": "string", "answerCorrect": "boolean", "answerSpeed": "double"}
    events = docs.select(
        F.try_variant_get("doc", "$.eventTimestamp", "bigint").alias("eventTimestamp"),
        F.try_variant_get("doc", "$.gameId", "string").alias("gameId"),
        F.transform(
            F.try_variant_get("doc", "$.questions", "array<variant>"),
            lambda q: F.struct(*[F.try_variant_get(q, f"$.{name}", kind).alias(name) for name, kind in answer.items()]),
        ).alias("questions"),
    )
    events.createOrReplaceTempView("game_events")
    return spark.sql(QUESTION_USAGE_SQL)


QUESTION_USAGE_SCHEMA = (
    "eventTimestamp bigint, eventDate date, gameId string, questionId string, "
    "answerCorrect boolean, answerSpeed double"
)


def inferred_question_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`question_usage`, read with the nested schema that covers all events.

    If the fields it needs are missing from some schema, or hold values of several kinds,
    they are read with fixed types instead.
    """
    start(spark)
    docs = parse_json_lines(lines(spark, tables_dir, "game_event_lines")).where(is_json_object(F.col("doc")))
    schema = infer_json_schema(docs)
    fields = {field.name: field.dataType for field in StructType.fromDDL(schema).fields}
    answer = getattr(fields.get("questions"), "elementType", None)
    plain = all(isinstance(fields.get(name), AtomicType) for name in ("eventTimestamp", "gameId"))
    if not plain or not isinstance(answer, StructType) or not {"questionId", "answerCorrect", "answerSpeed"} <= set(answer.names):
        return question_usage(spark, tables_dir)
    docs.select(F.try_variant_get("doc", "$", schema).alias("event")).select("event.*").createOrReplaceTempView("game_events")
    return spark.sql(QUESTION_USAGE_SQL)


def question_usage_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows written as one CSV file with a header into a new folder, read back from it."""
    out = new_output_dir(spark, "question_usage")
    write_csv(inferred_question_usage(spark, tables_dir), out)
    # Only an unquoted empty cell is null, and that needs a null value no text holds.
    reader = spark.read.schema(QUESTION_USAGE_SCHEMA).option("header", True).option("escape", '"')
    return reader.option("multiLine", True).option("nullValue", "\u0001").csv(out)


def mixed_document_export(spark: SparkSession, tables_dir: str, resource: str = "spark") -> DataFrame:
    """Schemaless event documents written as bulk index files (generated ids), then returned."""
    start(spark)
    docs = gm.json_documents(lines(spark, tables_dir, "game_event_lines"))
    write_bulk_files(docs, new_output_dir(spark, "mixed_documents"), resource)
    return docs


# Reference SQL (DuckDB dialect, tables as views under their names) for checking the jobs.

# Event lines that are JSON objects with a numeric timestamp, and kept events
# (a non-empty game id, first line by path then line_no).
_EVENTS_CTE = """
WITH docs AS (
  SELECT path, line_no, CASE WHEN json_valid(value) THEN value END AS j FROM game_event_lines
), timed AS (
  SELECT path, line_no, j,
         CAST(json_extract(j, '$.eventTimestamp') AS BIGINT) AS eventTimestamp,
         json_extract_string(j, '$.gameId') AS gameId
  FROM docs
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.eventTimestamp') IN ('UBIGINT', 'BIGINT')
), kept AS (
  SELECT path, line_no, j, eventTimestamp, gameId,
         TRY_CAST(json_extract(j, '$.playerId') AS BIGINT) AS playerId,
         json_extract_string(j, '$.gameType') AS gameType,
         TRY_CAST(json_extract(j, '$.score') AS BIGINT) AS score,
         epoch_ms(eventTimestamp) AS event_time,
         CAST(epoch_ms(eventTimestamp) AS DATE) AS event_date,
         TRY_CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivered_date,
         CAST(coalesce(json_array_length(j, '$.questions'), 0) AS INTEGER) AS n_questions
  FROM timed
  WHERE coalesce(gameId, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY gameId ORDER BY path, line_no) = 1
), answers AS (
  SELECT gameId, playerId, gameType, event_date, unnest(json_extract(j, '$.questions[*]')) AS q FROM kept
), typed_answers AS (
  SELECT gameId, playerId, gameType, event_date, json_extract_string(q, '$.questionId') AS questionId,
         TRY_CAST(json_extract(q, '$.answerCorrect') AS BOOLEAN) AS answerCorrect,
         TRY_CAST(json_extract(q, '$.answerSpeed') AS DOUBLE) AS answerSpeed
  FROM answers
)
"""

# Kept events with their derived columns.
GAME_EVENT_INGEST_SQL = _EVENTS_CTE + """
SELECT gameId, playerId, gameType, score, eventTimestamp, event_time, event_date, delivered_date,
       delivered_date > event_date AS late, n_questions
FROM kept
"""

# Per-question answer statistics over kept events.
QUESTION_ANSWER_STATS_SQL = _EVENTS_CTE + """
SELECT questionId, count(*) AS answers,
       count(*) FILTER (WHERE answerCorrect) AS correct,
       count(*) FILTER (WHERE NOT answerCorrect) AS wrong,
       count(*) FILTER (WHERE answerCorrect IS NULL) AS unknown,
       CASE WHEN count(answerCorrect) > 0
            THEN count(*) FILTER (WHERE answerCorrect) / count(answerCorrect) END AS accuracy,
       avg(answerSpeed) AS mean_speed, max(answerSpeed) AS max_speed, count(DISTINCT gameId) AS games
FROM typed_answers
WHERE questionId IS NOT NULL
GROUP BY questionId
"""

# Answers, correct answers and mean speed per event day and question.
DAILY_QUESTION_USAGE_SQL = _EVENTS_CTE + """
SELECT event_date AS day, questionId, count(*) AS answers,
       count(*) FILTER (WHERE answerCorrect) AS correct, avg(answerSpeed) AS mean_speed
FROM typed_answers
WHERE questionId IS NOT NULL
GROUP BY 1, 2
"""

# Per-player totals over kept events.
PLAYER_GAME_STATS_SQL = _EVENTS_CTE + """
, correct_per_game AS (
  SELECT gameId, count(*) FILTER (WHERE answerCorrect) AS correct FROM typed_answers GROUP BY gameId
)
SELECT k.playerId, count(*) AS games, sum(k.n_questions) AS answers,
       coalesce(sum(c.correct), 0) AS correct, sum(k.score) AS total_score,
       min(k.event_time) AS first_event, max(k.event_time) AS last_event,
       count(DISTINCT k.gameType) AS game_types
FROM kept k LEFT JOIN correct_per_game c ON k.gameId = c.gameId
WHERE k.playerId IS NOT NULL
GROUP BY k.playerId
"""

# Daily games, players, mean questions and late games per game type.
GAME_TYPE_DAILY_SQL = _EVENTS_CTE + """
SELECT event_date AS day, gameType, count(*) AS games, count(DISTINCT playerId) AS players,
       avg(n_questions) AS mean_questions, count(*) FILTER (WHERE delivered_date > event_date) AS late_games
FROM kept
GROUP BY 1, 2
"""

# Calendar and legacy week-based-year dates of every timestamped line.
WEEK_YEAR_DATES_SQL = _EVENTS_CTE + """
SELECT path, line_no, eventTimestamp, d AS event_date, CAST(year(d + CAST(6 - dayofweek(d) AS INTEGER)) AS INTEGER) AS week_year,
       make_date(year(d + CAST(6 - dayofweek(d) AS INTEGER)), month(d), day(d)) AS legacy_date
FROM (SELECT path, line_no, eventTimestamp, CAST(epoch_ms(eventTimestamp) AS DATE) AS d FROM timed)
"""

# Answer rows of every event line (repeats kept).
QUESTION_USAGE_EXPORT_SQL = """
WITH docs AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS j FROM game_event_lines
), answers AS (
  SELECT TRY_CAST(json_extract(j, '$.eventTimestamp') AS BIGINT) AS eventTimestamp,
         json_extract_string(j, '$.gameId') AS gameId,
         unnest(json_extract(j, '$.questions[*]')) AS q
  FROM docs WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT eventTimestamp, CAST(epoch_ms(eventTimestamp) AS DATE) AS eventDate, gameId,
       json_extract_string(q, '$.questionId') AS questionId,
       TRY_CAST(json_extract(q, '$.answerCorrect') AS BOOLEAN) AS answerCorrect,
       TRY_CAST(json_extract(q, '$.answerSpeed') AS DOUBLE) AS answerSpeed
FROM answers
"""

# Play sessions: runs of a player's kept games at most 30 minutes apart.
PLAYER_SESSIONS_SQL = _EVENTS_CTE + """
, gaps AS (
  SELECT playerId, event_time, n_questions,
         CASE WHEN lag(event_time) OVER (PARTITION BY playerId ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY playerId ORDER BY event_time) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_session
  FROM kept WHERE playerId IS NOT NULL
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY playerId ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT playerId, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS games,
       sum(n_questions) AS answers
FROM numbered GROUP BY playerId, session
"""

# Valid event lines per delivery date with late counts and lateness in days.
LATE_DELIVERY_REPORT_SQL = _EVENTS_CTE + """
, delivered AS (
  SELECT CAST(epoch_ms(eventTimestamp) AS DATE) AS event_date,
         TRY_CAST(regexp_extract(path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivered_date
  FROM timed WHERE coalesce(gameId, '') <> ''
)
SELECT delivered_date, count(*) AS lines,
       count(*) FILTER (WHERE delivered_date > event_date) AS late_lines,
       max(date_diff('day', event_date, delivered_date)) FILTER (WHERE delivered_date > event_date) AS max_days_late,
       avg(date_diff('day', event_date, delivered_date)) FILTER (WHERE delivered_date > event_date) AS mean_days_late
FROM delivered WHERE delivered_date IS NOT NULL
GROUP BY delivered_date
"""
