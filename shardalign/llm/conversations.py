"""Repair the structure of conversations at the lowest cost.

A sound conversation alternates between user and assistant, may open with a
system turn and ends with the assistant.  Turns that are blank or repeat an
earlier one must go, and turns cut off in mid-sentence count against keeping them.

Each turn becomes a symbol of its role's initial and its fault, and equal
symbols in a row become one run.  What a run does to the cost of every state is a
matrix in min-plus algebra; its binary powers are computed once and carry the
costs across a run of any length.  With the costs known everywhere, the choices
are unrolled into an audit: one letter for each edit, in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.llm.tables import stored

# Costs of the edits Keep, Rerole, Delete and Insert, and of not deleting a truncated turn.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of a conversation so far: nothing yet, after the system turn, after a user turn, after an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# The state that an added or renamed turn leads to, and that turn's role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What is still to be added behind the last turn, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)

LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\f\r"

Costs = tuple[int, int, int, int]
NEVER = 1 << 40


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state: letter, cost and the state that follows.

    ``symbol`` is the role's initial and a letter for the fault: blank,
    duplicate, truncated, or ``-`` for none.
    """
    initial, fault = symbol
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        if (state, initial) in KEPT:
            yield "K", extra, KEPT[state, initial]
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """The cheapest way from each state to each other over ``2 ** k`` turns of one symbol."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))
    rows = []
    for state in range(4):
        costs, at = [NEVER] * 4, state
        for added in range(4):
            for _, cost, after in _edits(symbol, at):
                costs[after] = min(costs[after], added * INSERT + cost)
            at = NEXT[at]
        rows.append(tuple(costs))
    return tuple(rows)


def _before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(step + rest for step, rest in zip(row, after)) for row in matrix)


def costs_before(symbol: str, length: int, after: Costs) -> Costs:
    """Costs to the end from each state before a run, given those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = _before(power(symbol, k), after)
    return after


@lru_cache(maxsize=20_000)
def _choices(symbol: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The letters for ``2 ** k`` turns and the state behind them; of equally cheap letters the first in the alphabet."""
    if k:
        middle = _before(power(symbol, k - 1), after)
        first, state = _choices(symbol, k - 1, state, _level(middle))
        second, state = _choices(symbol, k - 1, state, after)
        return first + second, state
    letters, before = "", _before(power(symbol, 0), after)
    while True:
        ways = [(letter, follows) for letter, cost, follows in _edits(symbol, state) if cost + after[follows] == before[state]]
        if INSERT + before[NEXT[state]] == before[state]:
            ways.append(("I", -1))
        letter, follows = min(ways)
        letters += letter
        if letter != "I":
            return letters, follows
        state = NEXT[state]


def _level(costs: Costs) -> Costs:
    """Costs relative to the lowest, so that equal situations are found again."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Lowest cost of repairing the turns that ``runs`` (symbol, length) stand for, and its audit."""
    behind = [AT_END]
    for symbol, length in reversed(runs):
        behind.append(costs_before(symbol, length, behind[-1]))
    cost, state, audit = behind.pop()[BEGIN], BEGIN, []
    for symbol, length in runs:
        after = behind.pop()
        for k in reversed(range(length.bit_length())):
            if length >> k & 1:
                length -= 1 << k
                letters, state = _choices(symbol, k, state, _level(costs_before(symbol, length, after)))
                audit.append(letters)
    return cost, "".join(audit) + "I" * (AT_END[state] // INSERT)


# ---------------------------------------------------------------------------
# On tables

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
STRETCH = "place bigint, lowest bigint, highest bigint, turns bigint, symbols array<string>, lengths array<bigint>"
# Turns that are handed on together.
BATCH_TURNS = 2_000


def _arrow(schema: str, id_type: pa.DataType) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string()), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([("conv_id", id_type), *((name, kinds[kind]) for name, kind in map(str.split, schema.split(", ")))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: str, id_type: pa.DataType, size: int = BATCH_TURNS) -> Iterator[pa.RecordBatch]:
    kinds, held = _arrow(schema, id_type), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], schema=kinds)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], schema=kinds)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each conversation's turns in one partition; a long conversation has turns in several."""

    def stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            symbols, lengths, first, lowest, highest, turns = [], [], None, None, None, 0
            for _, turn, symbol, place in own:
                first = place if first is None else first
                if turn is not None and turn != highest:
                    lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
                if symbols and symbols[-1] == symbol:
                    lengths[-1] += 1
                else:
                    symbols.append(symbol)
                    lengths.append(1)
            yield conv_id, first, lowest, highest, turns, symbols, lengths

    first = next(batches, None)
    if first is not None:
        yield from _batches(stretches(_rows(_chain(first, batches))), STRETCH, first.schema.field(0).type)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each conversation and find its cheapest edits."""

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            runs, lowest, highest, turns = [], None, None, 0
            for _, _, low, high, n, symbols, lengths in own:
                if low is not None:
                    turns += n - (low == highest)
                    lowest, highest = low if lowest is None else lowest, high
                runs += zip(symbols, lengths)
            count = {fault: sum(n for symbol, n in runs if symbol[1] == fault) for fault in "bdt"}
            illegal = sum(n - 1 for _, n in runs) + sum(a[0][0] + b[0][0] not in LEGAL for a, b in zip(runs, runs[1:]))
            gaps = 0 if lowest is None else highest - lowest + 1 - turns
            yield conv_id, gaps, count["b"], count["d"], count["t"], illegal, *cheapest_edits(runs)

    first = next(batches, None)
    if first is not None:
        yield from _batches(reports(_rows(_chain(first, batches))), REPORT, first.schema.field(0).type)


def _named(turns: DataFrame) -> DataFrame:
    """The turns with a hash of role and text, by which equal ones are found and turns of one number are ordered."""
    return turns.select("conv_id", "turn", "role", "text", F.xxhash64("role", F.isnull("role"), "text").alias("name"))


def structure_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and cheapest repair.

    Turns are taken by number, those without one first; turns of the same
    number stand in a fixed order with equal ones side by side.  Each turn has at
    most one fault: ``blank`` (nothing but white space, or null), else
    ``duplicate`` (role and text of an earlier turn), else ``truncated`` (no
    closing ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles cannot follow each other.  ``audit`` has a
    letter for each edit (Keep, Rerole, Delete, Insert).  A null role can only be
    renamed or deleted.  Other columns are ignored; an empty table gives no rows.

    No text is shuffled.  The turns of a long conversation are collapsed by many
    tasks; only their runs meet in one.
    """
    # Texts shrink to their last character before anything is shuffled.
    ends = _named(turns).withColumn("end", F.coalesce(F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.lit(""))).drop("text")
    seen = F.row_number().over(Window.partitionBy("conv_id", "name").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "b").when(seen, "d").when(~F.col("end").isin(*".!?"), "t").otherwise("-")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    narrow = ends.select("conv_id", "turn", "name", F.concat(initial, fault).alias("symbol"))
    # Of equal turns the one that is no duplicate comes first.
    order = ["conv_id", "turn", "name", F.substring("symbol", 2, 1) == "d"]
    ordered = stored(narrow, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.select("conv_id", "turn", "symbol", F.monotonically_increasing_id().alias("place"))
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    stretches = placed.mapInArrow(_collapse, f"{key}, {STRETCH}")
    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_report, f"{key}, {REPORT}")


REPAIRED = "position bigint, role string, text string"


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns."""

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            letters, state, position = iter(next(own)[1] or ""), BEGIN, 0

            def added() -> Iterator[tuple]:
                nonlocal state, position
                for letter in letters:
                    if letter != "I":
                        return letter
                    state = NEXT[state]
                    yield conv_id, position, ROLES[state], ""
                    position += 1

            for _, _, role, text in own:
                letter = yield from added()
                if letter == "D":
                    continue
                state = KEPT[state, role[0]] if letter == "K" else NEXT[state]
                yield conv_id, position, role if letter == "K" else ROLES[state], text
                position += 1
            yield from added()

    first = next(batches, None)
    if first is not None:
        yield from _batches(turns(_rows(_chain(first, batches))), REPAIRED, first.schema.field(0).type)


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position`` (from 0), ``role`` and ``text``, in order within each partition.

    ``reports`` is :func:`structure_reports` of the same ``turns``.  Texts are
    shuffled once and stream past their conversation's audit.
    """
    audits = reports.select("conv_id", "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
                            F.lit(False).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"), F.lit(0).cast("bigint").alias("name"))
    rows = _named(turns).withColumns({"is_turn": F.lit(True), "audit": F.lit(None).cast("string")})
    both = audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "name")
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_rebuild, f"{key}, {REPAIRED}")


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            digest = sha256()
            for _, position, role, text in own:
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    first = next(batches, None)
    if first is not None:
        yield from _batches(digests(_rows(_chain(first, batches))), "repaired_sha256 string", first.schema.field(0).type)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``; ``repaired`` comes from :func:`repaired_turns`."""
    return repaired.mapInArrow(_hash, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Reports and digests of all ``conversations`` (``conv_id``), also of those without any turn left."""
    reports = stored(structure_reports(turns), "reports")
    digests = conversation_digests(repaired_turns(turns, reports))
    known = conversations.select("conv_id").distinct().join(reports, "conv_id", "left").join(digests, "conv_id", "left")
    empty = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return known.fillna(empty | {"audit": "", "repaired_sha256": sha256().hexdigest()})
