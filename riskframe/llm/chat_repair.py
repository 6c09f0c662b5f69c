"""Repairing the turns of damaged conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns are kept, given another role or deleted, and
empty ones are inserted, each at a price. The cheapest repair comes from
weighted CYK parsing. A symbol of the grammar, ``from -> to``, stands for a
stretch of turns that leads from one state of the conversation to another:

    a -> c  =  a -> b  b -> c         two neighbouring spans
    a -> b  =  one turn, edited, and any turns inserted after it

A span's cell holds the cheapest (cost, audit) of every symbol, where the audit
lists the edits' initials. Spans are combined bottom-up by length. With these
symbols all splits of a span give the same cell, so spans double in length
instead of trying every split, and the work grows with the length and not its
cube. It also lets blocks of a very long conversation be parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import written
from riskframe.llm.ranking import group_key, key_value, ranked

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
#: Turns of a conversation that one call parses.
BLOCK = 4096
#: States: nothing yet, after a system turn, after a user turn, after an answer.
START, SYSTEM, USER, ANSWERED = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ANSWERED: USER}, "a": {USER: ANSWERED}}
#: The faults of a turn, as the second character of its code; the first is the role's initial (``-`` for unknown ones).
SOUND, CUT, BLANK, REPEATED = ".", "t", "b", "d"
Cell = tuple[tuple[int, str] | None, ...]


def _at(start: int, end: int) -> int:
    return start * 4 + end


def _cheapest(*options: tuple[int, int, int, str]) -> Cell:
    """A cell from (from, to, cost, audit) options."""
    cell: list[tuple[int, str] | None] = [None] * 16
    for start, end, cost, audit in options:
        held = cell[_at(start, end)]
        if held is None or (cost, audit) < held:
            cell[_at(start, end)] = (cost, audit)
    return tuple(cell)


def _combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    The smallest audit of the whole consists of the smallest audits of its
    parts: among equally dear audits of one span none begins with another,
    since what follows could only be insertions, which cost more.
    """
    options = []
    for i, first in enumerate(left):
        if first:
            start, middle = divmod(i, 4)
            options += [(start, end, first[0] + second[0], first[1] + second[1])
                        for end, second in enumerate(right[middle * 4:middle * 4 + 4]) if second]
    return _cheapest(*options)


def _insertions() -> Cell:
    """The closure of inserting user and assistant turns: none, one or two lead to every state that can be reached."""
    none = [(state, state, 0, "") for state in range(4)]
    one = [(start, end, INSERT, "I") for role in "ua" for start, end in STEPS[role].items()]
    single = _cheapest(*none, *one)
    return _combined(single, single)


INSERTED = _insertions()


@lru_cache(maxsize=None)
def _turn(code: str) -> Cell:
    """The cell of one turn (20 codes exist)."""
    role, fault = code
    if fault in (BLANK, REPEATED):
        options = []
    else:
        extra = TRUNCATED if fault == CUT else 0
        options = [(start, end, KEEP + extra, "K") for start, end in STEPS.get(role, {}).items()]
        options += [(start, end, REROLE + extra, "R") for other in "ua" for start, end in STEPS[other].items()]
    return _combined(_cheapest(*options, *[(state, state, DELETE, "D") for state in range(4)]), INSERTED)


@lru_cache(maxsize=1 << 14)
def span_cell(codes: str) -> Cell:
    """The cell of a run of turns, two characters each; spans double in length with each pass."""
    cells = [_turn(codes[i:i + 2]) for i in range(0, len(codes), 2)]
    return _merged(cells)


def _merged(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [_combined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def cheapest_repair(cells: list[Cell]) -> tuple[int, str]:
    """The cost and audit of a whole conversation, given the cells of its blocks."""
    whole = _combined(INSERTED, _merged(cells))
    return min(found for found in (whole[_at(START, START)], whole[_at(START, ANSWERED)]) if found)


def repaired_roles(codes: str, audit: str) -> Iterator[tuple[int | None, str | None, str]]:
    """What each turn after the repair is: its place before (null if inserted), its new role (null if kept) and its edit."""
    state, place = START, 0
    for edit in audit:
        if edit != "D":
            system = edit == "K" and codes[2 * place] == "s"
            state = SYSTEM if system else ANSWERED if state == USER else USER
            role = None if edit == "K" else "user" if state == USER else "assistant"
            yield None if edit == "I" else place, role, edit
        place += edit != "I"


def _illegal(codes: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = codes[::2]
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def _coded(turns: DataFrame) -> DataFrame:
    """The code of each turn: its role's initial and its first fault."""
    first = turns.groupBy("key", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("content")).agg(F.min("place").alias("place")) \
        .select("key", "place", F.lit(True).alias("new"))
    text = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    known = turns.select("key", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
                         (text == "").alias("blank"), F.right(text, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), REPEATED).when(~F.col("ended"), CUT).otherwise(SOUND)
    return known.join(first, ["key", "place"], "left").select("key", "place", F.concat("role", fault).alias("code"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of all conversations, and their turns afterwards.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are read
    by turn, null first, then role and text; null roles and texts are one
    space. The first table has a row for each conversation: conv_id, gaps (turn
    numbers missing between the first and the last), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles may
    not follow each other), cost and audit (K keep, R another role, D delete, I
    insert). The second has conv_id, position, role, text and edit.

    Blank and repeated turns are always deleted; keeping a truncated one costs
    extra. Other columns are ignored, and an empty table gives two empty ones.
    Texts are never gathered; a conversation's audits are, with about a
    dozen bytes for each of its turns.
    """
    spaced = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = ranked(turns.select(group_key("conv_id").alias("key"), F.col("turn").cast("long").alias("turn"), spaced("role"), spaced("text")),
                  "key", ["turn", "role", "text"], "chat-turns")
    blocks = _coded(rows).groupBy("key", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("codes"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [span_cell(codes) for codes in batch["codes"]]
            batch["costs"] = [[c and c[0] for c in cell] for cell in cells]
            batch["audits"] = [[c and c[1] for c in cell] for cell in cells]
            yield batch

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, parts in zip(batch["key"], batch["parts"]):
                codes = "".join([p["codes"] for p in parts])
                cost, audit = cheapest_repair([
                    tuple(None if a is None else (int(c), a) for c, a in zip(p["costs"], p["audits"])) for p in parts])
                faults = codes[1::2]
                found.append((key, faults.count(BLANK), faults.count(REPEATED), faults.count(CUT), _illegal(codes), cost, audit, codes))
            yield pd.DataFrame(found, columns=["key", *counts, "audit", "codes"])

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = ((key, position, *turn) for key, codes, audit in zip(batch["key"], batch["codes"], batch["audit"])
                     for position, turn in enumerate(repaired_roles(codes, audit)))
            for some in batched(turns, 50_000):
                yield pd.DataFrame(some, columns=["key", "position", "place", "new_role", "edit"]).astype({"place": "Int64"})

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    parsed = written(
        blocks.mapInPandas(parse, "key string, block long, codes string, costs array<int>, audits array<string>")
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("block", "codes", "costs", "audits"))).alias("parts"))
        .mapInPandas(finish, f"key string, {', '.join(f'{c} long' for c in counts)}, audit string, codes string"), "chat-repairs")
    conversation = key_value("key", turns.schema["conv_id"].dataType.simpleString()).alias("conv_id")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = rows.groupBy("key").agg(F.coalesce(missing, F.lit(0)).alias("gaps")).join(parsed, "key").select(conversation, "gaps", *counts, "audit")
    kept = parsed.select("key", "codes", "audit").mapInPandas(outline, "key string, position long, place long, new_role string, edit string")
    repaired = kept.join(rows, ["key", "place"], "left").select(
        conversation, "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return report, repaired


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, by conv_id.

    Turns are read in order of position and hashed as they come, so that a
    task holds only a batch of them. A conversation is hashed by one task.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, role, text in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text"))):
                if next_key != key:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield rows(done)
        if state:
            yield rows([(key, state.hexdigest())])

    def rows(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=pa.string()) for i in range(2)], names=["key", "sha256"])

    ordered = turns.select(group_key("conv_id").alias("key"), "position", "role", "text").repartition("key").sortWithinPartitions("key", "position")
    return ordered.mapInArrow(hashed, "key string, sha256 string") \
        .select(key_value("key", turns.schema["conv_id"].dataType.simpleString()).alias("conv_id"), "sha256")
