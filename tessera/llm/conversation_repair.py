"""Repair of conversations whose turns do not alternate, repeat, break off or say nothing.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. The cheapest edits that make one of what is there are found
as Hirschberg does it: the costs of reaching each of four states by the middle of the
conversation meet the costs of finishing from there, the best crossing splits the
problem in two, and each half is solved alike. Nothing but two cost vectors and the
edits themselves is kept, however long a conversation is.

Edits are letters: K keeps a turn, R gives it the role that is due, D deletes it,
I inserts an empty turn. Of equally cheap edits the first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import complete_runs, digests_of_runs
from tessera.session import ship_package

RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What the last turn was; a conversation may end where it began or after an assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that is due after each state, and where a kept turn leads by its role's first letter.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: A turn's kind is three times the place of its first letter here plus its condition.
LETTERS = "sua?"
SOUND, CUT_OFF, UNWANTED = range(3)


def _moves(letter: str, condition: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take one turn from each state to each other."""
    moves: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, edits, cost = start, "", 0
        for _ in STATES:
            ways = [(state, DELETE, "D")]
            if condition != UNWANTED:
                ways.append((DUE[state], RETYPE + TRUNCATED * (condition == CUT_OFF), "R"))
                if (state, letter) in KEPT:
                    ways.append((KEPT[state, letter], TRUNCATED * (condition == CUT_OFF), "K"))
            for end, more, edit in ways:
                moves[start, end] = min(moves.get((start, end), (inf, "")), (cost + more, edits + edit))
            state, edits, cost = DUE[state], edits + "I", cost + INSERT
    return moves


MOVES = [_moves(letter, condition) for letter in LETTERS for condition in (SOUND, CUT_OFF, UNWANTED)]


@lru_cache(maxsize=100_000)
def _step(costs: tuple, ranks: tuple, kind: int) -> tuple[float, tuple, tuple]:
    """One turn further: what the cheapest state costs more, and all states' costs above it and ranks."""
    best = [(inf, 0, "")] * 4
    for (start, end), (cost, edits) in MOVES[kind].items():
        best[end] = min(best[end], (costs[start] + cost, ranks[start], edits))
    least = min(best)[0]
    order = sorted((rank, edits) for cost, rank, edits in best if cost < inf)
    return least, tuple(b[0] - least for b in best), tuple(order.index(b[1:]) if b[0] < inf else 4 for b in best)


def _forward(kinds: bytes, start: int) -> tuple[float, tuple, tuple]:
    """The cost of the cheapest state after these turns, every state's cost above it, and the ASCII order of their edits.

    No such edits are the beginning of others, since all end with the last turn's own letter.
    """
    total, costs, ranks = 0, tuple(0 if s == start else inf for s in STATES), (0, 0, 0, 0)
    for kind in kinds:
        more, costs, ranks = _step(costs, ranks, kind)
        total += more
    return total, costs, ranks


@lru_cache(maxsize=100_000)
def _step_back(costs: tuple, kind: int) -> tuple:
    before = [min(cost + costs[end] for (s, end), (cost, _) in MOVES[kind].items() if s == start) for start in STATES]
    return tuple(b - min(before) for b in before)


def _backward(kinds: bytes, end: int) -> tuple:
    """What finishing in one state costs from each, above the cheapest."""
    costs = tuple(0 if s == end else inf for s in STATES)
    for kind in reversed(kinds):
        costs = _step_back(costs, kind)
    return costs


def _edits(kinds: bytes, start: int, end: int) -> str:
    if len(kinds) == 1:
        return MOVES[kinds[0]][start, end][1]
    first, second = kinds[:len(kinds) // 2], kinds[len(kinds) // 2:]
    _, costs, ranks = _forward(first, start)
    rest = _backward(second, end)
    crossing = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
    return _edits(first, start, crossing) + _edits(second, crossing, end)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given the kinds of its turns."""
    if not kinds:
        return 0, ""
    total, costs, ranks = _forward(kinds, START)
    end = min(STATES, key=lambda s: (costs[s] + INSERT * len(CLOSING[s]), ranks[s]))
    return int(total + costs[end] + INSERT * len(CLOSING[end])), _edits(kinds, START, end) + CLOSING[end]


@lru_cache(maxsize=20_000)
def _known_edits(kinds: bytes) -> tuple[int, str]:
    return cheapest_edits(kinds)


def _in_order(turns: DataFrame) -> DataFrame:
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def _letter(role: Column) -> Column:
    """The place in LETTERS of a role's first letter, the last one for all others."""
    return F.coalesce(F.nullif(F.instr(F.lit(LETTERS), F.nullif(F.substring(role, 1, 1), F.lit(""))), F.lit(0)) - 1, F.lit(len(LETTERS) - 1))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty. Turns are ordered by number, null first, then role and text.

    gaps counts missing turn numbers. Of each turn the first fault counts:
    blank (nothing but white space), duplicate (role and text as in an earlier turn) or
    truncated (no full stop, exclamation or question mark at the end). illegal
    counts neighbours whose roles may not follow each other. cost and audit are those of the
    edits: blank and duplicate turns must go, and a truncated one that stays costs extra.
    """
    ship_package(turns.sparkSession)
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    signs = _in_order(turns).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), _letter(F.col("role")).alias("letter"),
        (said == "").alias("blank"), F.right(said, F.lit(1)).isin(*".!?").alias("ended"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in complete_runs(batches, "conv_id"):
            if not table.num_rows:
                continue
            turn, known = table["turn"].fill_null(0).to_numpy(), table["turn"].is_valid().to_numpy()
            letter, blank, ended = (table[c].to_numpy() for c in ("letter", "blank", "ended"))
            repeated = pd.DataFrame({c: table[c].to_numpy() for c in ("conv_id", "a", "b")}).duplicated().to_numpy() & ~blank
            truncated = ~ended & ~blank & ~repeated
            kinds = (3 * letter + np.where(blank | repeated, UNWANTED, np.where(truncated, CUT_OFF, SOUND))).astype(np.uint8)
            legal = np.isin(4 * letter[:-1] + letter[1:], [1, 6, 9])  # su, ua, au
            rows = []
            for start, end in pairwise(edges):
                numbers = turn[start:end][known[start:end]]
                gaps = int(numbers[-1] - numbers[0]) + 1 - len(np.unique(numbers)) if len(numbers) else 0
                rows.append((table["conv_id"][start].as_py(), gaps, *(int(f[start:end].sum()) for f in (blank, repeated, truncated)),
                             int((~legal[start:end - 1]).sum()), *(_known_edits if end - start < 100 else cheapest_edits)(kinds[start:end].tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return signs.mapInArrow(audit, ", ".join(f"{n} long" for n in names[:-1]) + ", audit string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain or are added when each conversation's ``audit`` is carried out.

    Returns conv_id, the old turn number (null if inserted), the edit, role and
    text. A conversation's turns follow each other, in order, in one partition.
    Texts are streamed, not gathered.
    """
    ship_package(turns.sparkSession)
    orders = audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    said = turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = orders.union(said).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, state = None, "", 0, START
        for batch in batches:
            mended: list[tuple] = []

            def insert() -> None:
                nonlocal at, state
                while edits[at:at + 1] == "I":
                    at, state = at + 1, DUE[state]
                    mended.append((conv, None, "I", ROLES[state], ""))

            for conv_id, is_turn, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    conv, edits, at, state = conv_id, text, 0, START
                    insert()
                    continue
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = KEPT[state, role[0]]
                elif edit == "R":
                    state = DUE[state]
                    role = ROLES[state]
                if edit != "D":
                    mended.append((conv_id, turn, edit, role, text))
                insert()
            if mended:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*mended), types)], ["conv_id", "turn", "edit", "role", "text"])

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return both.mapInArrow(carry_out, "conv_id long, turn long, edit string, role string, text string")


def repair_report(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with repaired_sha256, the hash of the repaired conversation's ``role:text`` lines."""
    lines = repaired_turns(turns, audits).select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return audits.join(digests_of_runs(lines, "\n"), "conv_id", "left").withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
