"""Repairs the order of roles in conversations by the cheapest edits.

A repaired conversation is empty or has an optional system turn and then turns of
user and assistant in pairs. What the rest of a conversation costs depends only
on the role written last, so it is a vector of four numbers; without their common
part there are few such vectors. For every block of four turns a table tells how
it changes each vector. Conversations are solved from the end, one lookup per
block; blocks are then expanded turn by turn to choose the edits.

Long conversations are cut into parts that are looked up in parallel and joined
through their tables, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.common import stored

# The role written last, and the role that an inserted or renamed turn gets after it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
LEGAL = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1

# Turns as the tables see them: nothing, one that must go, or an initial of the role, whole or truncated.
NOTHING, UNWANTED = 0, 1
INITIALS = "sua"
SYMBOLS = 2 + 2 * (len(INITIALS) + 1)
BLOCK_TURNS = 4

BLANKS = " \t\n\v\f\r"
PART_TURNS = 4_096
PART_CHARS = 1_000_000


def symbol(initial: str, truncated: bool) -> int:
    kind = INITIALS.index(initial) if initial and initial in INITIALS else len(INITIALS)
    return 2 + 2 * kind + truncated


def _with_insertions(costs: list[float]) -> tuple:
    """``costs`` where turns may be inserted first; three steps lead through all roles."""
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[FOLLOWING[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_insertions([0, float("inf"), float("inf"), 0])


def _edits(turn: int, role: int, rest: tuple) -> Iterator[tuple[float, str, int]]:
    """(cost with what follows, edit, role written last) of every edit of one turn."""
    yield DELETE_COST + rest[role], "D", role
    if turn != UNWANTED:
        kind, truncated = divmod(turn - 2, 2)
        kept = LEGAL.get((f"{INITIALS}-"[kind], role))
        if kept is not None:
            yield truncated * TRUNCATED_COST + rest[kept], "K", kept
        yield RENAME_COST + truncated * TRUNCATED_COST + rest[FOLLOWING[role]], "R", FOLLOWING[role]


def _before(turn: int, rest: tuple) -> tuple:
    """Costs from before ``turn``, given those from behind it."""
    return _with_insertions([min(cost for cost, _, _ in _edits(turn, role, rest)) for role in range(4)])


def _first_edits(turn: int, role: int, rest: tuple) -> tuple[str, int]:
    """The cheapest edits up to and including ``turn``, ties in favour of the alphabet, and the role then written last."""
    costs, edits = _before(turn, rest), ""
    while True:
        found = [(edit, after) for cost, edit, after in _edits(turn, role, rest) if cost == costs[role]]
        if INSERT_COST + costs[FOLLOWING[role]] == costs[role]:
            found.append(("I", FOLLOWING[role]))
        edit, role = min(found)
        edits += edit
        if edit != "I":
            return edits, role


class Tables(NamedTuple):
    """``left``, ``cost`` and ``last`` of each block and vector behind it; ``last`` also by the role before it.

    ``left`` is the vector before the block and ``cost`` what both vectors leave out.
    ``turn_left``, ``turn_last`` and ``edits`` tell the same of single turns.
    """

    vectors: list[tuple]
    left: np.ndarray
    cost: np.ndarray
    last: np.ndarray
    turn_left: list[list[int]]
    turn_last: list[list[list[int]]]
    edits: list[list[list[str]]]


@lru_cache(maxsize=1)
def tables() -> Tables:
    numbers = {AT_END: 0}
    vectors = [AT_END]
    left, cost, last, edits = ([[] for _ in range(SYMBOLS)] for _ in range(4))
    for rest in vectors:  # grows while new vectors are found
        number = numbers[rest]
        for turn in range(SYMBOLS):
            costs = rest if turn == NOTHING else _before(turn, rest)
            common = min(costs)
            vector = tuple(c - common for c in costs)
            if vector not in numbers:
                numbers[vector] = len(vectors)
                vectors.append(vector)
            first = [("", q) if turn == NOTHING else _first_edits(turn, q, rest) for q in range(4)]
            left[turn].append(numbers[vector])
            cost[turn].append(common)
            edits[turn].append([e for e, _ in first])
            last[turn].append([q for _, q in first])
        assert len(left[0]) == number + 1
    one_left, one_cost, one_last = np.array(left), np.array(cost, np.int64), np.array(last)
    count = len(vectors)
    all_left, all_cost = np.arange(count)[None], np.zeros((1, count), np.int64)
    all_last = np.tile(np.arange(4), (1, count, 1))
    for _ in range(BLOCK_TURNS):
        # Puts every turn before every block so far.
        new_last = np.take_along_axis(all_last[None].repeat(SYMBOLS, 0), one_last[:, all_left], 3)
        all_cost = (all_cost + one_cost[:, all_left]).reshape(-1, count)
        all_left, all_last = one_left[:, all_left].reshape(-1, count), new_last.reshape(-1, count, 4)
    return Tables(vectors, all_left, all_cost, all_last, left, last, edits)


def blocks(turns: list[int]) -> list[int]:
    """Numbers of the blocks that ``turns`` consist of; the first is filled up with nothing."""
    found, number = [], 0
    for i, turn in enumerate(turns, -len(turns) % BLOCK_TURNS + 1):
        number = number * SYMBOLS + turn
        if i % BLOCK_TURNS == 0:
            found.append(number)
            number = 0
    return found


def trace(turns: list[int], role: int = START, behind: int = 0, ends: bool = True) -> tuple[int, list[str], int]:
    """Cost, edits of every turn and the role written last, after ``role`` and before the vector ``behind``.

    Where the conversation ``ends``, the last item holds the turns inserted behind it.
    """
    t = tables()
    numbers, rights, cost = blocks(turns), [], 0
    right = behind
    for number in reversed(numbers):
        rights.append(right)
        cost += int(t.cost[number, right])
        right = int(t.left[number, right])
    cost += t.vectors[right][role]
    edits = []
    at = -(-len(turns) % BLOCK_TURNS)
    for right in reversed(rights):
        own = turns[max(at, 0) : at + BLOCK_TURNS]
        inner = [right]
        for turn in own[:0:-1]:
            inner.append(t.turn_left[turn][inner[-1]])
        for turn, vector in zip(own, reversed(inner), strict=True):
            edits.append(t.edits[turn][vector][role])
            role = t.turn_last[turn][vector][role]
        at += BLOCK_TURNS
    if not ends:
        return cost - t.vectors[behind][role], edits, role
    return cost, [*edits, "I" * (AT_END[role] // INSERT_COST)], role


def repaired(edits: list[str], roles: list[str], texts: list[str], role: int = START) -> list[dict]:
    """The turns that ``edits`` leave, as written after ``role``."""
    turns = []
    for i, own in enumerate(edits):
        for edit in own:
            if edit == "K":
                role = LEGAL[roles[i][0], role]
                turns.append({"role": roles[i], "text": texts[i]})
            elif edit != "D":
                role = FOLLOWING[role]
                turns.append({"role": NAMES[role], "text": "" if edit == "I" else texts[i]})
    return turns


FAULTS = ("blank", "duplicate", "truncated")


def examine(roles: list[str], texts: list[str], repeated: list[int]) -> tuple[list[int], dict]:
    """The turns as the tables see them, and the number of turns with each first fault.

    ``repeated`` are the places of turns that an earlier part of the conversation holds.
    """
    seen, turns, counts = set(), [], dict.fromkeys(FAULTS, 0)
    repeated = set(repeated)
    for i, (role, text) in enumerate(zip(roles, texts, strict=True)):
        stripped = text.rstrip(BLANKS)
        fault = None
        if not stripped:
            fault = "blank"
        elif i in repeated or (role, text) in seen:
            fault = "duplicate"
        elif stripped[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append(UNWANTED if fault in ("blank", "duplicate") else symbol(role[:1], fault == "truncated"))
    return turns, counts


def _illegal(roles: list[str]) -> int:
    initials = [r[:1] for r in roles]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def conversation_parts(rows: DataFrame, part_turns: int = PART_TURNS, part_chars: int = PART_CHARS) -> DataFrame:
    """Turns of each conversation in order, as one row of arrays, or several if it is long.

    ``whole`` tells that a part is surely a whole conversation. Turns are ordered by
    number, role and text. Null roles and texts count as empty.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in order[2:]))
    schema = T.StructType([
        rows.schema["conv_id"],
        *T.StructType.fromDDL("part long, whole boolean, turns array<long>, roles array<string>, texts array<string>").fields,
    ])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        done, own, chars, kind = [], None, 0, None

        def flush() -> pa.RecordBatch:
            columns = {name: [part[name] for part in done] for name in schema.names}
            types = [kind, pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), types, strict=True)], schema.names)

        held = 0
        for batch in batches:
            kind = batch.column(0).type
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                new = own is None or own["conv_id"] != conv_id
                if new or len(own["turns"]) >= part_turns or chars >= part_chars:
                    if own is not None:
                        own["whole"] = own["whole"] and new
                        done.append(own)
                        held += chars
                    # The first conversation of a task may have begun in the one before.
                    own = {"conv_id": conv_id, "part": number, "whole": new and own is not None, "turns": [], "roles": [], "texts": []}
                    number, chars = number + 1, 0
                    if held >= part_chars:
                        yield flush()
                        done, held = [], 0
                own["turns"].append(turn)
                own["roles"].append(role)
                own["texts"].append(text)
                chars += len(text)
        if own is not None:
            own["whole"] = False
            done.append(own)
            yield flush()

    # The beginnings of the texts part even the turns of one number, and keep the sampled keys short.
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    return stored(ranges.sortWithinPartitions(*order).mapInArrow(collect, schema), "conversations")


REPAIRED = (
    "part long, whole boolean, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role:string,text:string>>"
)
CONTEXT = "role int, behind int, ends boolean, gaps_before long, illegal_before long"


def _repair_parts(parts: DataFrame) -> DataFrame:
    """The repair of each part, given what stands before and behind it."""
    schema = T.StructType([parts.schema["conv_id"], *T.StructType.fromDDL(REPAIRED).fields])
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    counts = ("gaps", *FAULTS, "illegal", "cost")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.drop_columns(["conv_id"]).to_pylist():
                turns, faults = examine(row["roles"], row["texts"], row["repeated"])
                cost, edits, _ = trace(turns, row["role"], row["behind"], row["ends"])
                numbers = {n for n in row["turns"] if n is not None}
                found.append({
                    **faults,
                    "part": row["part"],
                    "whole": row["whole"],
                    "gaps": row["gaps_before"] + (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0),
                    "illegal": row["illegal_before"] + _illegal(row["roles"]),
                    "cost": cost,
                    "audit": "".join(edits),
                    "repaired": repaired(edits, row["roles"], row["texts"], row["role"]),
                })
            types = {"part": pa.int64(), "whole": pa.bool_(), "audit": pa.string(), "repaired": pa.list_(turn)}
            types |= dict.fromkeys(counts, pa.int64())
            columns = [pa.array([f[name] for f in found], types[name]) for name in schema.names[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], schema.names)

    return parts.mapInArrow(repair, schema)


def _repeated_turns(parts: DataFrame) -> DataFrame:
    """(part, repeated): places of the turns that an earlier part of the same conversation holds."""
    turns = parts.select("conv_id", "part", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn"))
    # JSON leaves out a null conv_id, so such rows are compared too.
    turns = turns.select("part", "place", F.sha2(F.to_json(F.struct("conv_id", "turn")).cast("binary"), 256).alias("turn"))
    first = turns.groupBy("turn").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    later = turns.join(first, "turn").where("part > first")
    return later.groupBy("part").agg(F.collect_list("place").alias("repeated"))


def _contexts(parts: DataFrame) -> DataFrame:
    """What stands before and behind each part, from one short summary per part."""
    conv = parts.schema["conv_id"]
    summary = "part long, left array<int>, last array<int>, first_role string, last_role string, low long, high long"
    schema = T.StructType([conv, *T.StructType.fromDDL(summary).fields])
    small = {"left": pa.list_(pa.int32()), "last": pa.list_(pa.int32()), "first_role": pa.string(), "last_role": pa.string()}
    kinds = {"part": pa.int64(), **small, "low": pa.int64(), "high": pa.int64()}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tables()
        for batch in batches:
            found = []
            for row in batch.drop_columns(["conv_id"]).to_pylist():
                numbers = blocks(examine(row["roles"], row["texts"], row["repeated"])[0])
                rights, right = [], np.arange(len(t.vectors))
                for number in reversed(numbers):
                    rights.append(right)
                    right = t.left[number, right]
                last = np.tile(np.arange(4), (len(right), 1))
                for number, behind in zip(numbers, reversed(rights), strict=True):
                    last = np.take_along_axis(t.last[number, behind], last, 1)
                known = [n for n in row["turns"] if n is not None]
                found.append({
                    "part": row["part"],
                    "left": right.tolist(),
                    "last": last.ravel().tolist(),
                    "first_role": row["roles"][0][:1],
                    "last_role": row["roles"][-1][:1],
                    "low": min(known, default=None),
                    "high": max(known, default=None),
                })
            columns = [pa.array([f[name] for f in found], kind) for name, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], schema.names)

    def join(parts: pa.Table) -> pa.Table:
        rows = parts.drop_columns(["conv_id"]).sort_by("part").to_pylist()
        behind = 0
        for i, row in enumerate(reversed(rows)):
            row |= {"behind": behind, "ends": i == 0}
            behind = row["left"][behind]
        role, high, initial = START, None, None
        for row in rows:
            row["role"] = role
            role = row["last"][4 * row["behind"] + role]
            row["illegal_before"] = int(initial is not None and _illegal([initial, row["first_role"]]))
            row["gaps_before"] = max(0, row["low"] - high - 1) if high is not None and row["low"] is not None else 0
            initial, high = row["last_role"], row["high"] if row["high"] is not None else high
        fields = [("part", pa.int64()), ("role", pa.int32()), ("behind", pa.int32()), ("ends", pa.bool_())]
        fields += [("gaps_before", pa.int64()), ("illegal_before", pa.int64())]
        return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in fields})

    return parts.mapInArrow(summarise, schema).groupBy("conv_id").applyInArrow(join, f"part long, {CONTEXT}")


def repair_conversations(rows: DataFrame, part_turns: int = PART_TURNS, part_chars: int = PART_CHARS) -> DataFrame:
    """Repaired turns of every conversation of ``rows`` (conv_id, turn, role, text), with faults, cost and edits.

    A conversation is one row, or several in the order of ``part``, of which the
    counts add up and the turns follow each other. Edits are K (keep), D (delete),
    I (insert) and R (rename the role). Blank turns and repeated ones must go;
    truncated ones cost more to keep. Other columns are ignored.
    """
    parts = conversation_parts(rows, part_turns, part_chars)
    alone = {"role": START, "behind": 0, "ends": True, "gaps_before": 0, "illegal_before": 0}
    whole = parts.where("whole").withColumns({
        "repeated": F.array().cast("array<int>"),
        **{name: F.lit(value) for name, value in alone.items()},
    })
    cut = parts.where("not whole")
    cut = cut.join(_repeated_turns(cut), "part", "left").withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>")))
    cut = cut.join(_contexts(cut), "part")
    return _repair_parts(whole.unionByName(cut))


def conversation_reports(parts: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: all counts, the edits and a checksum of the repaired turns.

    The checksum is the SHA-256 of ``role:text`` lines. It can only be computed in
    order, so the parts of a long conversation pass through one task, one at a time.
    """
    line = lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    lines = parts.withColumn("lines", F.transform("repaired", line)).drop("repaired")
    whole = lines.where("whole").withColumn("repaired_sha256", F.sha2(F.array_join("lines", "\n").cast("binary"), 256))
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    sums = names[1:-2]
    schema = whole.select(*names).schema

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = digest = kind = None

        def finished() -> pa.RecordBatch:
            values = [own["conv_id"], *(own[s] for s in sums), "".join(own["audit"]), digest.hexdigest()]
            types = [kind, *[pa.int64()] * len(sums), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            kind = batch.column("conv_id").type
            for row in batch.to_pylist():
                if own is None or own["conv_id"] != row["conv_id"]:
                    if own is not None:
                        yield finished()
                    own, digest = {"conv_id": row["conv_id"], "audit": [], "any": False, **dict.fromkeys(sums, 0)}, hashlib.sha256()
                for name in sums:
                    own[name] += row[name]
                own["audit"].append(row["audit"])
                for text in row["lines"]:
                    digest.update((("\n" if own["any"] else "") + text).encode())
                    own["any"] = True
        if own is not None:
            yield finished()

    cut = lines.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.select(*names).unionByName(cut.mapInArrow(join, schema))
