"""Streaming play sessions, answer triggers and the learning classifier across restarts and batch sizes."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeflows.operators import games as gm
from lakeflows.streaming import games, learning
from lakeflows.streaming.sources import read_line_record_stream

MINUTE = 60_000
START = 1_450_000_000_000


def game(game_id: str, player: int | None, minute: float, speeds: tuple = (4.0,), kind: str = "duel") -> str:
    """An event line made up for the tests."""
    questions = [{"questionId": "q", "answerCorrect": True, "answerSpeed": speed} for speed in speeds]
    return json.dumps({"eventTimestamp": int(START + minute * MINUTE), "gameId": game_id, "playerId": player, "gameType": kind, "questions": questions})


SESSION_FILES = [
    [game("a", 1, 0), game("b", 1, 20), game("c", 2, 0), "not json"],
    [game("d", 1, 70), game("a", 1, 0), game("x", None, 5)],
    [game("e", 1, 45), game("d", 7, 500)],  # e joins both sessions of player 1; d is a copy with other values
    [game("f", 1, 100), game("g", 2, -30)],
]
#: Player, start and end in minutes, games and answers.
SESSIONS = {(1, 0, 100, 5, 5), (2, -30, 0, 2, 2)}

SLOW, FAST = (5.0,) * 6, (1.0,) * 6
TRIGGER_FILES = [
    [game("a", 1, 0, FAST), game("b", 1, 0, SLOW)],
    [game("c", 1, 0, FAST), game("d", 1, 0, SLOW), game("e", 1, 0, FAST[:4]), game("other", 1, 0, FAST, "quiz")],
    [game("c", 1, 0, FAST), game("f", 1, 0, (1.45,) * 5)],
]


def land(folder: str, files: list[list[str]], first: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for seq, lines in enumerate(files, first):
        path = f"/lake/games/player_game_end/dt=2016-01-{seq + 1:02d}/part.json"
        target = os.path.join(folder, f"part-{seq:05d}.parquet")
        pq.write_table(pa.table({"path": [path] * len(lines), "line_no": range(1, len(lines) + 1), "value": lines}), target)
        os.utime(target, (1_000_000_000 + 10 * seq, 1_000_000_000 + 10 * seq))


@pytest.mark.parametrize("files_per_batch, cut", [(1, 2), (4, 4), (3, 1)])
def test_late_games_join_stored_sessions(spark, files_per_batch, cut):
    root = tempfile.mkdtemp(prefix="sessions-")
    landing, pieces, stored, progress = (os.path.join(root, name) for name in ("in", "pieces", "sessions", "progress"))
    for first, files in ((0, SESSION_FILES[:cut]), (cut, SESSION_FILES[cut:]), (4, [])):
        land(landing, files, first)
        stream = read_line_record_stream(spark, landing, max_files_per_trigger=files_per_batch)
        games.start_session_pieces(stream, pieces, progress).awaitTermination()
        table = games.update_sessions(spark, pieces, stored)
    found = {(row.playerId, *((x.timestamp() * 1000 - START) / MINUTE for x in (row.session_start, row.session_end)), row.games, row.answers) for row in table.collect()}
    assert found == SESSIONS


def test_session_pieces_join_across_slots(spark):
    rows = [(1, m * 60) for m in (0, 29, 31, 61, 92, 200)] + [(2, 0)]
    events = spark.createDataFrame(rows, "playerId long, second long").selectExpr("playerId", "timestamp_seconds(second) as event_time", "1 as n_questions")
    found = [(row.playerId, row.games) for row in gm.player_sessions(events).orderBy("playerId", "session_start").collect()]
    assert found == [(1, 4), (1, 1), (1, 1), (2, 1)]
