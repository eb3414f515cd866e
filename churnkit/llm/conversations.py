"""Repair the turn structure of conversations.

Every conversation is brought to the form that chat training expects: an
optional system turn, then pairs of a user's turn and an assistant's. Blank
and repeated turns go; others are kept, given another role, deleted or
completed by an empty turn, whichever repairs the whole conversation at the
least cost.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What each edit costs; a turn that stays although it breaks off costs BROKEN_OFF more.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5
#: Roles that an edit may give, by their initials.
ROLES = {"u": "user", "a": "assistant"}
#: Pairs of initials of neighbouring turns that a sound conversation has.
SOUND_PAIRS = ("su", "ua", "au")

_SPACE = " \t\n\x0b\x0c\r"

# The role grammar, read from the last turn to the first:
#   dialogue: nothing | pairs | pairs system      pairs: pair | pairs pair      pair: assistant user
_SHIFTS = {("end", "a"), ("pairs", "a"), ("a", "u"), ("pairs", "s")}
_COMPLETE = ("end", "pairs", "s")


@functools.cache
def _pushed(stack: tuple[str, ...], role: str) -> tuple[str, ...] | None:
    """The parser's stack after a role is shifted and what it completes is reduced."""
    if (stack[-1], role) not in _SHIFTS:
        return None
    stack = (*stack, role)
    if stack[-2:] == ("a", "u"):
        stack = (*stack[:-2], "pairs")
    if stack[-2:] == ("pairs", "pairs"):
        stack = stack[:-1]
    return stack


def plan_edits(turns: Iterable[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest edits for the (role initial, fault) pairs of one conversation, LAST turn first.

    Returns their cost and, FIRST turn first, each edit with the initial of the
    turn's role after it. Among equally cheap plans the one whose edits read
    least in ASCII wins.

    A generalised LR parser follows all edits at once. Stacks with equal tops
    have the same future and are merged into the one of least (cost, edits).
    Edits are compared by their first letters and by the rank of what follows,
    so a conversation takes a few bytes per turn.
    """
    moves: list[tuple] = []
    numbers: dict[tuple, int] = {}
    tops = ["end", "a", "pairs", "s"]
    trace = array("H")

    def close(found: dict[str, tuple]) -> dict[str, tuple]:
        """Add insertions before this place, then rank the edits that each top stands for."""
        todo = sorted(found.values())
        while todo:
            cost, letters, rank, stack, edits, after = todo.pop(0)
            if found[stack[-1]][:3] != (cost, letters, rank):
                continue
            for role in ROLES:
                if pushed := _pushed(stack, role):
                    new = (cost + COSTS[INSERT], INSERT + letters, rank, pushed, ((INSERT, role), *edits), after)
                    if pushed[-1] not in found or new < found[pushed[-1]]:
                        found[pushed[-1]] = new
                        todo = sorted([*todo, new])
        order = {key: k for k, key in enumerate(sorted({best[1:3] for best in found.values()}))}
        for top in tops:
            best = found.get(top)
            move = best and best[4:]
            trace.append(numbers.setdefault(move, len(numbers)))
            if len(moves) < len(numbers):
                moves.append(move)
        return {top: (best[0], order[best[1:3]], best[3]) for top, best in found.items()}

    stacks = close({"end": (0, "", 0, ("end",), (), None)})
    for role, fault in turns:
        found: dict[str, tuple] = {}
        for top, (cost, rank, stack) in stacks.items():
            options = [(COSTS[DELETE], DELETE, "", stack)]
            if fault not in ("blank", "duplicate"):
                extra = BROKEN_OFF if fault == "truncated" else 0
                options.append((COSTS[KEEP] + extra, KEEP, role, _pushed(stack, role)))
                options += [(COSTS[REROLE] + extra, REROLE, new, _pushed(stack, new)) for new in ROLES]
            for price, edit, new_role, pushed in options:
                if pushed:
                    new = (cost + price, edit, rank, pushed, ((edit, new_role),), top)
                    if pushed[-1] not in found or new < found[pushed[-1]]:
                        found[pushed[-1]] = new
        stacks = close(found)

    cost, _, stack = min(stacks[top] for top in _COMPLETE if top in stacks)
    plan, top = [], stack[-1]
    for start in range(len(trace) - len(tops), -1, -len(tops)):
        edits, top = moves[trace[start + tops.index(top)]]
        plan += edits
    return cost, plan


def edited_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, each with its fault and edit.

    ``turns`` has conv_id, turn, role and text; a missing role or text counts as
    empty, missing turn numbers come first, and equal ones are ordered by role
    and text. ``fault`` is the first that applies: ``blank``, ``duplicate``
    (role and text occurred before), ``truncated`` (no full stop, question or
    exclamation mark at the end) or empty. ``edit`` is K(eep), R(erole),
    D(elete) or I(nsert). ``new_role`` is null for deleted turns; inserted ones
    have an empty text and neither turn nor role. An empty table gives no rows,
    and other columns are left out.

    Rows stay sorted within a task, whole conversations together. A conversation
    is streamed twice through its task, first its faults from the last turn on,
    then its texts, so its length is not bound by memory.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    whole = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    trimmed = F.rtrim("text", F.lit(_SPACE))
    faults = F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    ordered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(whole)) \
        .select("conv_id", "turn", "role", faults.alias("fault"), "text", "place",
                F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")) \
        .withColumn("text", F.when(F.col("with_text"), F.col("text"))) \
        .sortWithinPartitions("conv_id", "with_text", F.when(F.col("with_text"), F.col("place")).otherwise(-F.col("place")))

    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    columns = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role", "cost"]
    return ordered.select("conv_id", "turn", "role", "text", "fault", "with_text").mapInArrow(
        lambda batches: _in_batches(_edited(_rows(batches)), columns),
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, fault string, "
        "edit string, new_role string, cost bigint")


def _edited(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(rows, lambda row: row["conv_id"]):
        parts = groupby(conversation, lambda row: row["with_text"])
        _, marks = next(parts)
        _, plan = plan_edits((row["role"][:1], row["fault"]) for row in marks)
        edits = iter(plan)
        _, texts = next(parts)
        for row in texts:
            for edit, role in edits:
                if edit != INSERT:
                    break
                yield conv_id, None, None, "", "", edit, ROLES[role], COSTS[edit]
            cost = COSTS[edit] + (BROKEN_OFF if row["fault"] == "truncated" and edit != DELETE else 0)
            new_role = {KEEP: row["role"], DELETE: None}.get(edit, ROLES.get(role))
            yield conv_id, row["turn"], row["role"], row["text"], row["fault"], edit, new_role, cost
        for edit, role in edits:
            yield conv_id, None, None, "", "", edit, ROLES[role], COSTS[edit]


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id in ``conversations``: what was wrong in ``turns`` and how it was repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` neighbouring turns whose roles don't
    follow each other, ``cost`` and ``audit`` tell the edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Conversations without turns have zeros and the digest of nothing.
    """
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    numbers = columns[1:7]
    kind = turns.schema["conv_id"].dataType.simpleString()
    found = edited_turns(turns).mapInArrow(
        lambda batches: _in_batches(_reported(_rows(batches)), columns),
        f"conv_id {kind}, {', '.join(f'{c} bigint' for c in numbers)}, audit string, repaired_sha256 string")
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left") \
        .fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(columns)


def _reported(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(rows, lambda row: row["conv_id"]):
        faults = dict.fromkeys(["blank", "duplicate", "truncated", ""], 0)
        first = last = before = None
        different = illegal = cost = 0
        audit, digest, line_end = bytearray(), hashlib.sha256(), b""
        for row in conversation:
            audit += row["edit"].encode()
            cost += row["cost"]
            if row["edit"] != INSERT:
                faults[row["fault"]] += 1
                illegal += before is not None and before + row["role"][:1] not in SOUND_PAIRS
                before = row["role"][:1]
                if row["turn"] is not None and row["turn"] != last:
                    first, last, different = row["turn"] if first is None else first, row["turn"], different + 1
            if row["edit"] != DELETE:
                digest.update(line_end + f"{row['new_role']}:{row['text']}".encode())
                line_end = b"\n"
        gaps = 0 if first is None else last - first + 1 - different
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
               audit.decode(), digest.hexdigest())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _in_batches(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches whose column types Spark's schema settles."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pydict(dict(zip(columns, map(list, zip(*held)))))
            held = []
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(columns, map(list, zip(*held)))))
