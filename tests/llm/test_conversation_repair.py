"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from lakeflows.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, audit string, block string"
SAID = ["Yes.", "Why?", "no end", " \t", "", "So it is!  ", "Yes.", None]


def cheapest(roles: list[str], dropped: list[bool], truncated: list[bool]) -> tuple[int, str]:
    """Least (cost, audit) over all edits, by recursion over the suffixes."""

    @cache
    def best(at: int, said: str, inserts: int) -> tuple[float, str]:
        options = [(0.0, "")] if at == len(roles) and said in ("", "a") else []

        def edit(letter: str, cost: float, rest: tuple[float, str]) -> None:
            options.append((cost + rest[0], letter + rest[1]))

        follower = "a" if said == "u" else "u"
        if inserts < 3:
            edit("I", 3, best(at, follower, inserts + 1))
        if at < len(roles):
            edit("D", 4, best(at + 1, said, 0))
            if not dropped[at]:
                extra = 3 * truncated[at]
                edit("R", 3 + extra, best(at + 1, follower, 0))
                if roles[at] == follower or roles[at] == "s" and not said:
                    edit("K", extra, best(at + 1, roles[at], 0))
        return min(options, default=(float("inf"), ""))

    return best(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    """Report and repaired lines of one conversation of (turn, role, text) without ties in turn but equal rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, roles, dropped, truncated = set(), [], [], []
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        text = text or ""
        fault = None
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        roles.append((role or " ")[0])
        dropped.append(fault in ("blank", "duplicate"))
        truncated.append(fault == "truncated")
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest(roles, dropped, truncated)
    lines, said, at = [], "", 0
    for edit in audit:
        follower = "assistant" if said == "user" else "user"
        if edit != "I":
            _, role, text = rows[at]
            at += 1
        if edit != "D":
            said = role if edit == "K" else follower
            lines.append(f"{said}:{'' if edit == 'I' else text}")
    return gaps, *counts.values(), illegal, cost, audit, lines


@pytest.fixture(params=[4096, 3])
def block_turns(request, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", request.param)


def test_repairs_equal_a_search_over_all_edits(spark, block_turns):
    rng = random.Random(8)
    conversations = {}
    for conv_id in range(150):
        rows = []
        for turn in range(rng.randint(1, 9)):
            if rng.random() < 0.9:
                row = (turn, rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(SAID) if rng.random() < 0.5 else f"Line {turn}.")
                rows += [row] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.2:
            rows.append((None, "user", "No number."))
        if rows:
            conversations[conv_id] = rows
    table = spark.createDataFrame([(c, *row, "x", "y") for c, rows in conversations.items() for row in rows], TURNS).repartition(4)
    audits = conversation_repair.audit_conversations(table)
    repaired = conversation_repair.repair_conversations(table, audits)
    lines: dict[int, list[str]] = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    got = {row.conv_id: (*row[1:], lines.get(row.conv_id, [])) for row in audits.collect()}
    assert got == {c: expected(rows) for c, rows in conversations.items()}
    digests = {row.conv_id: row.repaired_sha256 for row in conversation_repair.repaired_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}


def test_no_turns_and_null_columns(spark):
    empty = spark.createDataFrame([], TURNS)
    audits = conversation_repair.audit_conversations(empty)
    assert audits.collect() == [] and conversation_repair.repair_conversations(empty, audits).collect() == []
    odd = spark.createDataFrame([(None, 1, "user", "Lost.", "", ""), (1, None, None, None, "", ""), (2, None, None, "Hm.", "", "")], TURNS)
    assert [tuple(row) for row in conversation_repair.audit_conversations(odd).orderBy("conv_id").collect()] == [
        (1, 0, 1, 0, 0, 0, 4, "D"),
        (2, 0, 0, 0, 0, 0, 4, "D"),
    ]
