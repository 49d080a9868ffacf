"""Conversation repair against a search through all edits.  All turns are made up for the tests."""

import random
from hashlib import sha256
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from shardalign.llm import conversations as C

SYMBOLS = [initial + fault for initial in "sua?" for fault in "-tbd"]


def by_search(symbols: list[str]) -> tuple[int, str]:
    """The cheapest edits, and the first of them in the alphabet, among all that give a sound conversation."""
    limit = 3 * len(symbols)
    found = []

    def go(at: int, roles: str, cost: int, letters: str) -> None:
        if cost > limit or "ss" in roles or "uu" in roles or "aa" in roles or roles.startswith("a") or "us" in roles or "as" in roles or "sa" in roles:
            return
        if at == len(symbols) and roles[-1:] in ("", "a"):
            found.append((cost, letters))
        for role in "ua":
            go(at, roles + role, cost + 2, letters + "I")
        if at < len(symbols):
            initial, fault = symbols[at]
            go(at + 1, roles, cost + 3, letters + "D")
            if fault not in "bd":
                extra = fault == "t"
                if initial != "?":
                    go(at + 1, roles + initial, cost + extra, letters + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + 2 + extra, letters + "R")

    go(0, "", 0, "")
    return min(found)


def runs(symbols: list[str]) -> list[tuple[str, int]]:
    return [(symbol, len([*own])) for symbol, own in groupby(symbols)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(SYMBOLS), max_size=5))
def test_edits_are_the_cheapest_and_first(symbols):
    assert C.cheapest_edits(runs(symbols)) == by_search(symbols)


def test_long_runs_cost_the_same_as_their_turns():
    symbols = ["u-"] * 1000 + ["at"] * 37 + ["s-"] * 3 + ["ub"] * 5000 + ["a-"]
    whole, single = C.cheapest_edits(runs(symbols)), C.cheapest_edits([(s, 1) for s in symbols])
    assert whole == single
    assert sum(letter != "I" for letter in whole[1]) == len(symbols)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """Report and repaired turns of each conversation, turn by turn; rows of one number must be equal."""
    found = {}
    for conv_id, own in groupby(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)), key=lambda r: r[0]):
        turns, seen, symbols = [*own], set(), []
        for _, _, role, text in turns:
            core = (text or "").strip(" \t\n\x0b\x0c\r")
            fault = "b" if not core else "d" if (role, text) in seen else "-" if core[-1] in ".!?" else "t"
            seen.add((role, text))
            symbols.append((role or "?")[0].replace("t", "?") + fault)
        numbers = {t for _, t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        cost, audit = C.cheapest_edits(runs(symbols))
        repaired, rest = [], iter(turns)
        for letter in audit:
            last = repaired[-1][0] if repaired else ""
            other = "assistant" if last.startswith("u") else "user"
            role, text = (other, "") if letter == "I" else next(rest)[2:]
            if letter != "D":
                repaired.append((role if letter == "K" else other, text))
        counts = [sum(s[1] == fault for s in symbols) for fault in "bdt"]
        digest = sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        found[conv_id] = (gaps, *counts, illegal, cost, audit, digest)
    return found


def test_reports_and_repaired_turns_of_odd_conversations(spark):
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No", " \n", "", None, "Why?", "é 漢字。", "Well! \t", "x " * 3000]
    rows = []
    for conv_id in range(60):
        for turn in range(draw.randint(1, 9)):
            row = (conv_id, turn * draw.choice([1, 1, 2]) if draw.random() < 0.95 else None, draw.choice(roles), draw.choice(texts))
            if (row[0], row[1]) not in {(r[0], r[1]) for r in rows}:
                rows += [row] * draw.choice([1, 1, 1, 2])
    # One conversation holds most turns.
    rows += [(99, turn, "user" if turn % 3 else "assistant", f"Turn {turn % 700}.") for turn in range(3000)]
    df = spark.createDataFrame([(*r, "own") for r in rows], "conv_id bigint, turn bigint, role string, text string, symbol string")
    got = C.repair_summary(df.repartition(7), df).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == 61


def test_conversations_without_turns(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hello.")], "conv_id bigint, turn bigint, role string, text string")
    got = C.repair_summary(df.where("false"), df).collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())]
    assert C.repair_summary(df.where("false"), df.where("false")).count() == 0
