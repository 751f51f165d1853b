"""Repair conversations by the cheapest edits, and of these the ones with the least audit.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each edit has an initial: D(elete), I(nsert), K(eep), R(erole);
the initials in order are the audit.

A conversation is cut into blocks of turn numbers, so that a long one spreads over many
tasks.  In each block, a backward pass finds the cost from every node (a place between
turns, and the role said last) to every way out.  The nodes are then ranked along their
optimal edits by prefix doubling: from the pointers that skip 1 edit come those that skip
2, 4, 8 and so on, and with them the length of each audit and its letters.  Optimal edits
from one node have different initials, so the least audit always takes the least of them.
Blocks are joined in order by cost and audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.key_groups import whole_keys

#: Turn numbers in one block of a conversation.
BLOCK_TURNS = 4096

DELETE, INSERT, KEEP, REROLE = b"DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

#: What was said last: nothing, then the initials s, u and a.  A repaired conversation ends in one of ENDS.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
ROLES = ("", "system", "user", "assistant")
#: The role that an inserted or changed turn gets, by what was said last.
FOLLOWER = np.array([USER, USER, ASSISTANT, USER])
#: What is said last after a turn of each role (s, u, a, other) is kept; -1 where it must not be.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
_NEVER = 1 << 50

_SPACE = r"\x20\x09-\x0D"


def _turn_order(turn: str = "turn") -> Column:
    """Null turns come first."""
    return F.coalesce(turn, F.lit(-(2**63))).alias("turn_order")


def _classified(turns: DataFrame) -> DataFrame:
    """One narrow row for each turn, with its role and first fault, in blocks and in order."""
    text = F.coalesce("text", F.lit(""))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        _turn_order(),
        F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(text).alias("digest"),
        (F.instr(F.lit("sua"), initial) - 1).cast("int").alias("initial"),
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{_SPACE}]*\z")).alias("truncated"),
    ).withColumn("initial", F.when((F.col("initial") < 0) | (F.col("role") == ""), 3).otherwise(F.col("initial")))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("turn_order").alias("turn_order"), F.lit(True).alias("first"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62))).alias("block")
    return (
        rows.join(first, ["conv_id", "role", "digest", "turn_order"], "left")
        .select("*", block, F.xxhash64("conv_id", block).alias("meeting"))
        .repartition("meeting")
        .sortWithinPartitions("meeting", "conv_id", "block", "turn_order", "role", "digest")
    )


def _costs(row_of: np.ndarray, ends: np.ndarray, initial: np.ndarray, dropped: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Least cost from (level, said last) to each way out, by a backward pass over all blocks side by side.

    A block of n turns has n + 1 levels; ``row_of`` gives the turn after a level, and
    ``ends`` the last level of each block.
    """
    costs = np.full((len(row_of), 4, 4), _NEVER)
    lengths = np.diff(ends, prepend=-1)
    at = ends
    for back in range(int(lengths.max())):
        if back:
            at = ends[lengths > back] - back
            row, later = row_of[at], costs[at + 1]
            penalty = np.where(dropped[row], _NEVER, extra[row])[:, None, None]
            after = KEPT[:, initial[row]].T
            kept = np.where(after[:, :, None] < 0, _NEVER, np.take_along_axis(later, np.maximum(after, 0)[:, :, None], 1))
            changed = later[:, FOLLOWER] + REROLE_COST
            best = np.minimum(later + DELETE_COST, np.minimum(kept, changed) + penalty)
        else:
            best = np.where(np.eye(4, dtype=bool), 0, np.full((len(at), 4, 4), _NEVER))
        for _ in range(2):  # more than two inserts in a row lead back to where they began
            best = np.minimum(best, best[:, FOLLOWER] + INSERT_COST)
        costs[at] = np.minimum(best, _NEVER)
    return costs


def _first_edits(costs: np.ndarray, row_of: np.ndarray, last: np.ndarray, initial, dropped, extra) -> tuple[np.ndarray, np.ndarray]:
    """Least initial of the optimal edits of each node, and the node it leads to.

    Nodes are numbered as in ``costs`` laid flat.  The end of a path has initial 0 and leads to itself.
    """
    own = np.arange(costs.size).reshape(costs.shape)
    level = np.arange(len(costs))
    later = np.minimum(level + 1, len(costs) - 1)
    penalty = np.where(dropped[row_of], _NEVER, extra[row_of])[:, None, None]
    after = KEPT[:, initial[row_of]].T
    kept = np.maximum(after, 0)[:, :, None]
    inner = ~last[:, None, None]
    options = [
        (DELETE, inner, DELETE_COST + costs[later], own[later]),
        (INSERT, True, INSERT_COST + costs[:, FOLLOWER], own[:, FOLLOWER]),
        (KEEP, inner & (after >= 0)[:, :, None], penalty + np.take_along_axis(costs[later], kept, 1), np.take_along_axis(own[later], kept, 1)),
        (REROLE, inner, REROLE_COST + penalty + costs[later][:, FOLLOWER], own[later][:, FOLLOWER]),
    ]
    edits, leads_to = np.zeros(costs.shape, np.uint8), own.copy()
    for edit, allowed, cost, target in options:
        taken = (edits == 0) & allowed & (cost == costs) & (costs < _NEVER)
        edits[taken], leads_to[taken] = edit, target[taken]
    return edits.ravel(), leads_to.ravel()


def _audits(edits: np.ndarray, leads_to: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the audits from ``starts`` in a row, and where each begins, by doubled pointers."""
    jumps, length = [leads_to], (edits > 0).astype(np.int64)
    while (edits[jumps[-1]] > 0).any():
        length = length + length[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    offsets = np.concatenate([[0], np.cumsum(length[starts])])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], length[starts])
    node = np.repeat(starts, length[starts])
    for k, jump in enumerate(jumps):
        moved = np.flatnonzero(place >> k == 1)
        node[moved] = jump[node[moved - (1 << k)]]
    return edits[node], offsets


def solve_blocks(sizes: np.ndarray, initial: np.ndarray, dropped: np.ndarray, truncated: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Least cost and least audit of each block for all 16 pairs of (said last before, said last after).

    ``sizes`` has the turns of each block; the other arrays have a value for each turn:
    the number of its role (s, u, a, other), whether it must go, and whether it is truncated.
    """
    ends = np.cumsum(sizes + 1) - 1
    last = np.zeros(int(ends[-1]) + 1, bool)
    last[ends] = True
    row_of = np.minimum(np.cumsum(~last) - ~last, max(len(initial) - 1, 0))
    extra = truncated * TRUNCATED_COST
    costs = _costs(row_of, ends, initial, dropped, extra)
    edits, leads_to = _first_edits(costs, row_of, last, initial, dropped, extra)
    starts = ((ends - sizes)[:, None] * 16 + np.arange(16)).ravel()
    letters, offsets = _audits(edits, leads_to, starts)
    audits = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters.tobytes()))
    return costs[ends - sizes].reshape(-1, 16), audits


_BLOCKS = (
    "conv_id long, block long, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long,"
    " illegal long, first_initial int, last_initial int, costs array<long>, audits array<string>"
)


def _block_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, costs and audits of each block, from rows in the order of :func:`_classified`."""
    for batch in whole_keys(batches):
        if not len(batch):
            continue
        columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in ("conv_id", "block", "turn_order", "digest", "initial", "blank", "truncated")}
        role = batch.column("role").dictionary_encode().indices.to_numpy()
        same = np.ones(len(batch), bool)
        same[0] = False
        new_block = ~same
        for name in ("conv_id", "block"):
            new_block[1:] |= np.diff(columns[name]) != 0
        for values in (columns["turn_order"], columns["digest"], role):
            same[1:] &= values[1:] == values[:-1]
        starts = np.flatnonzero(new_block)
        new_turn = new_block.copy()
        new_turn[1:] |= np.diff(columns["turn_order"]) != 0
        new_turn &= batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        blank, initial = columns["blank"], columns["initial"].astype(np.int64)
        duplicate = ~blank & (batch.column("first").is_null().to_numpy(zero_copy_only=False) | (same & ~new_block))
        truncated = ~blank & ~duplicate & columns["truncated"]
        illegal = ~new_block
        illegal[1:] &= ~np.isin(initial[:-1] * 4 + initial[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
        sizes = np.diff(np.append(starts, len(batch)))
        costs, audits = solve_blocks(sizes, initial, blank | duplicate, truncated)
        stops = starts + sizes - 1
        sixteen = np.arange(len(starts) + 1, dtype=np.int32) * 16
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(columns["conv_id"][starts]),
                pa.array(columns["block"][starts]),
                batch.column("turn").take(starts),
                batch.column("turn").take(stops),
                *(pa.array(np.add.reduceat(x.astype(np.int64), starts)) for x in (new_turn, blank, duplicate, truncated, illegal)),
                *(pa.array(initial[at].astype(np.int32)) for at in (starts, stops)),
                pa.ListArray.from_arrays(sixteen, costs.ravel()),
                pa.ListArray.from_arrays(sixteen, audits),
            ],
            names=[field.split()[0] for field in _BLOCKS.split(",")],
        )


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _joined_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation, from its blocks in order."""
    now: dict | None = None
    for batch in batches:
        done = []
        for block in batch.to_pylist():
            if now is None or now["conv_id"] != block["conv_id"]:
                if now:
                    done.append(_report(now))
                now = {"conv_id": block["conv_id"], "first": None, "last": None, "initial": None, "counts": [0] * 5}
                now["ways"] = {NOTHING: (0, "")}
            now["first"] = block["first_turn"] if now["first"] is None else now["first"]
            now["last"] = block["last_turn"] if block["last_turn"] is not None else now["last"]
            names = ("turns", "blank", "duplicate", "truncated", "illegal")
            now["counts"] = [n + block[name] for n, name in zip(now["counts"], names)]
            if now["initial"] is not None:
                now["counts"][4] += (now["initial"], block["first_initial"]) not in ((0, 1), (1, 2), (2, 1))
            now["initial"] = block["last_initial"]
            ways: dict[int, tuple[int, str]] = {}
            for said, (cost, audit) in now["ways"].items():
                for then in range(4):
                    more = block["costs"][4 * said + then]
                    if more < _NEVER and (then not in ways or cost + more <= ways[then][0]):
                        way = (cost + more, audit + block["audits"][4 * said + then])
                        ways[then] = min(way, ways.get(then, way))
            now["ways"] = ways
        yield pa.RecordBatch.from_pylist(done, _REPORT_SCHEMA)
    if now:
        yield pa.RecordBatch.from_pylist([_report(now)], _REPORT_SCHEMA)


_REPORT_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, REPORT.split(","))])


def _report(found: dict) -> dict:
    turns, *counts = found["counts"]
    cost, audit = min(found["ways"][end] for end in ENDS if end in found["ways"])
    gaps = 0 if found["first"] is None else found["last"] - found["first"] + 1 - turns
    return dict(zip(_REPORT_SCHEMA.names, (found["conv_id"], gaps, *counts, cost, audit)))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows without a ``conv_id``
    are ignored, as are other columns.  Turns count in the order of ``turn``, null first,
    and rows with the same one by role.  A turn is blank without a visible character,
    else a duplicate if role and text occurred before, else truncated if it does not end
    in a full stop, question mark or exclamation mark.  Null texts and roles are empty ones.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that must not
    follow each other), ``cost`` and ``audit``.  Deleting costs 4, and blank and duplicate
    turns must go; inserting an empty turn or changing a role costs 3; a truncated turn
    that stays costs 3 more.
    """
    blocks = _classified(turns.where("conv_id is not null")).mapInArrow(_block_reports, _BLOCKS)
    in_order = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return in_order.mapInArrow(_joined_blocks, REPORT)


REPAIRED = "conv_id long, place long, edit string, role string, text string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns as the audit that comes before each conversation's turns leaves them."""
    conversation, audit, at, place, said = None, "", 0, 0, NOTHING
    for batch in batches:
        rows: list[tuple] = []

        def insert() -> None:
            nonlocal at, place, said
            while at < len(audit) and audit[at] == "I":
                said = int(FOLLOWER[said])
                rows.append((conversation, place, "I", ROLES[said], ""))
                at, place = at + 1, place + 1

        for conv_id, edits, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                conversation, audit, at, place, said = conv_id, edits, 0, 0, NOTHING
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                said = int(FOLLOWER[said]) if edit == "R" else "sua".index(role[0]) + 1
                rows.append((conv_id, place, edit, ROLES[said] if edit == "R" else role, text))
                place += 1
            insert()
        columns = [pa.array(c) for c in zip(*rows)] if rows else []
        if columns:
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in REPAIRED.split(", ")])


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair.

    ``audits`` comes from :func:`audit_conversations` over the same ``turns``.  Returns
    ``conv_id``, ``place`` (from 0), ``edit`` (I, K or R), ``role`` and ``text``.  All
    turns of a conversation are in one partition and in order; they stream through it, so
    that its length does not matter.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(None).cast("string").alias("audit"),
        _turn_order(),
        F.coalesce("role", F.lit("")).alias("role"),
        text,
    )
    no = F.lit(None).cast("string")
    heads = audits.select("conv_id", "audit", F.lit(None).cast("long").alias("turn_order"), no.alias("role"), no.alias("text"))
    return (
        heads.union(rows)
        .withColumn("digest", F.xxhash64("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn_order", "role", "digest")
        .mapInArrow(_edited, REPAIRED)
    )


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation, from :func:`repair_conversations`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    if state:
                        done.append({"conv_id": conversation, "repaired_sha256": state.hexdigest()})
                    conversation, state = conv_id, hashlib.sha256()
                    state.update(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": state.hexdigest()}], schema)

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")
