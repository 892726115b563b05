"""Repair of conversations so that user and assistant take turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user turn and an assistant turn.  Turns can be kept, given the other role or
deleted, and empty ones inserted; each edit has a cost, and the cheapest repair
of a conversation is found by depth-first branch and bound.

The search sees one letter for each turn.  Turns stream through the tasks in
the order of their conversations, first without their texts, to decide, and
then the texts that stay, so that no text has to wait for the end of its
conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_WHITE_SPACE = " \t\n\x0b\f\r"
#: Where a repaired conversation can stand: nothing yet, after the system turn, after a user, after an assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where a kept turn leads, by where it stands and its role's initial.
_KEPT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
#: Where a turn of the fitting role leads.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Most that it costs to end soundly from anywhere: two insertions, after a lone system turn.
_ENDING = 2 * INSERT
#: Rows of one Arrow batch that a task hands on.
_ROWS = 20_000


def _bounds(turns: str) -> array:
    """For each turn and standing, what the turns from there on cost at least: their cost if any ending were sound."""
    bounds = array("q", bytes(32 * (len(turns) + 1)))
    after = (0, 0, 0, 0)
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        extra = TRUNCATED if turn.isupper() else 0
        own = []
        for standing in range(4):
            least = after[standing] + DELETE
            if turn != "x":
                least = min(least, after[_NEXT[standing]] + REROLE + extra)
                kept = _KEPT.get((standing, turn.lower()))
                if kept is not None:
                    least = min(least, after[kept] + extra)
            own.append(least)
        user, assistant = min(own[_USER], own[_ASSISTANT] + INSERT), min(own[_ASSISTANT], own[_USER] + INSERT)
        after = (min(own[_NOTHING], user + INSERT), min(own[_SYSTEM], user + INSERT), user, assistant)
        bounds[4 * i : 4 * i + 4] = array("q", after)
    return bounds


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones that with the smallest string of edits.

    ``turns`` has the initial of each turn's role, ``-`` for an unknown role,
    in upper case where the turn is truncated, and ``x`` where it has to go.
    The edits are K (keep), R (change the role), D (delete) and I (insert).

    Edits are tried in alphabetical order, so of two equally cheap ways to the
    same place the first one found is the one to keep.
    """
    bounds = _bounds(turns)
    reached = array("q", [1 << 62]) * len(bounds)
    cost_to_beat, repair = bounds[_NOTHING] + _ENDING + 1, ""
    path: list[str] = []
    stack = [(0, 0, _NOTHING, 0, "")]
    while stack:
        depth, i, standing, cost, edit = stack.pop()
        del path[max(depth - 1, 0) :]
        if depth:
            path.append(edit)
        place = 4 * i + standing
        if cost >= reached[place] or cost + bounds[place] >= cost_to_beat:
            continue
        reached[place] = cost
        if i == len(turns) and standing in (_NOTHING, _ASSISTANT):
            cost_to_beat, repair = cost, "".join(path)
            continue
        # The last one pushed is tried first.
        if i < len(turns):
            turn = turns[i]
            extra = TRUNCATED if turn.isupper() else 0
            if turn != "x":
                stack.append((depth + 1, i + 1, _NEXT[standing], cost + REROLE + extra, "R"))
                kept = _KEPT.get((standing, turn.lower()))
                if kept is not None:
                    stack.append((depth + 1, i + 1, kept, cost + extra, "K"))
        stack.append((depth + 1, i, _NEXT[standing], cost + INSERT, "I"))
        if i < len(turns):
            stack.append((depth + 1, i + 1, standing, cost + DELETE, "D"))
    return cost_to_beat, repair


#: Most conversations are short and alike.
_short_repair = lru_cache(maxsize=1 << 16)(cheapest_repair)

_PLAN = (
    "conv_id bigint, position bigint, edit string, new_role string, role string, text_hash bigint, gaps bigint,"
    " blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
_PLAN_COLUMNS = [c.split()[0] for c in _PLAN.split(",")]


def _planned(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """A line for each turn of the repaired conversation, then one that sums it up."""
    letters, roles, hashes = [], [], array("q")
    seen, counts = set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, before, n_turns, first, last = 0, None, 0, None, None
    for _, turn, role, text_hash, blank, truncated in rows:
        fault = "blank" if blank else "duplicate" if (role, text_hash) in seen else "truncated" if truncated else None
        seen.add((role, text_hash))
        if fault:
            counts[fault] += 1
        initial = role[:1]
        letter = initial if initial in ("s", "u", "a") else "-"
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if turn is not None and turn != last:
            n_turns, last = n_turns + 1, turn
            first = turn if first is None else first
        # An unknown role has no upper case.
        letters.append("x" if fault in ("blank", "duplicate") else letter if fault is None else "O" if letter == "-" else letter.upper())
        roles.append(role)
        hashes.append(text_hash)
    word = "".join(letters)
    cost, audit = _short_repair(word) if len(word) <= 16 else cheapest_repair(word)
    i, position, user_next = 0, 0, True
    for edit in audit:
        if edit != "D":
            fitting = "user" if user_next else "assistant"
            if edit == "I":
                yield conv_id, position, edit, fitting, None, None, *[None] * 7
            else:
                yield conv_id, position, edit, roles[i] if edit == "K" else fitting, roles[i], hashes[i], *[None] * 7
            # A system turn stays first, and a user follows.
            if not (edit == "K" and roles[i][:1] == "s"):
                user_next = not user_next
            position += 1
        i += edit != "I"
    gaps = last - first + 1 - n_turns if n_turns else 0
    yield conv_id, None, None, None, None, None, gaps, *counts.values(), illegal, cost, audit


def _batches(rows: Iterator[tuple], columns: list[str], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), types)], columns)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), types)], columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = pa.schema([(c, pa.string() if c in ("edit", "new_role", "role", "audit") else pa.int64()) for c in _PLAN_COLUMNS])
    lines = (line for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]) for line in _planned(conv_id, rows))
    return _batches(lines, _PLAN_COLUMNS, types)


def _filled(turns: DataFrame) -> DataFrame:
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    filled = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
    return filled.withColumn("text_hash", F.xxhash64("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns (conv_id, turn, role, text)``, as a stored table.

    Rows with a ``position`` are the turns that the repaired conversation has;
    those without one sum up a conversation.  ``repaired_turns`` and
    ``conversation_faults`` read them.
    """
    said = F.rtrim(F.col("text"), F.lit(_WHITE_SPACE))
    narrow = _filled(turns).select(
        "conv_id", "turn", "role", "text_hash",
        (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.substring("text", 1, 40).alias("begins"),
    )
    ordered = narrow.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "begins", "text_hash"
    )
    return stored(ordered.drop("begins").mapInArrow(_plans, _PLAN))


def conversation_faults(plan: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in the turn numbers, turns by fault, roles out of turn, ``cost`` and ``audit``."""
    return plan.where("position is null").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text, edit``."""
    lines = plan.where("position is not null")
    # Of equal turns of a conversation only one is ever kept.
    texts = _filled(turns).dropDuplicates(["conv_id", "role", "text_hash"]).select(
        F.struct("conv_id", "role", "text_hash").alias("key"), "text"
    )
    kept = lines.where("edit <> 'I'").withColumn("key", F.struct("conv_id", "role", "text_hash"))
    with_text = kept.join(texts, kept["key"].eqNullSafe(texts["key"]))
    columns = ["conv_id", "position", F.col("new_role").alias("role"), "text", "edit"]
    return with_text.select(columns).unionByName(lines.where("edit = 'I'").withColumn("text", F.lit("")).select(columns))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashes() -> Iterator[tuple]:
        for conv_id, lines in groupby(_rows(batches), key=lambda r: r[0]):
            state = hashlib.sha256()
            for i, (_, line) in enumerate(lines):
                state.update(f"\n{line}".encode() if i else line.encode())
            yield conv_id, state.hexdigest()

    return _batches(hashes(), ["conv_id", "sha256"], pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines; conversations without a turn are absent."""
    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return ordered.mapInArrow(_hashed, "conv_id bigint, sha256 string")


def _zero_if_none(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Returns one row per ``conv_id`` of ``turns (conv_id, turn, role, text)``:
    ``gaps, blank, duplicate, truncated, illegal, cost, audit`` and
    ``repaired_sha256``, which names the repaired content.  Turns are taken by
    ``turn``, nulls first, ties by role and text.  The first of these faults
    counts: ``blank`` (white space only), ``duplicate`` (an earlier turn says
    the same in the same role) and ``truncated`` (does not end in ``.``, ``!``
    or ``?``).  A null role or text counts as one space, turns without a
    ``conv_id`` form one conversation, and other columns are ignored.
    ``conversations (conv_id)`` may name more of them, also some without a
    turn: these need no edits.
    """
    plan = plan_repairs(turns)
    hashes = fingerprints(repaired_turns(turns, plan)).withColumnRenamed("conv_id", "hashed_id")
    faults = conversation_faults(plan)
    out = faults.join(hashes, faults["conv_id"].eqNullSafe(hashes["hashed_id"]), "left").drop("hashed_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("named_id")).distinct()
        out = named.join(out, F.col("named_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("named_id", "conv_id")
    nothing = hashlib.sha256().hexdigest()
    return out.select(
        "conv_id",
        *map(_zero_if_none, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
