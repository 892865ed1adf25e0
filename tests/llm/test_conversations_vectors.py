"""Conversation repair, the prefix trie and vector search against brute force.

All conversations and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.conversation_repair import audit_conversations, repaired_turns, repair_report
from tessera.llm.prefix_trie import prefix_trie, subtree_sums
from tessera.llm.vector_search import nearest_vectors

TURNS = "conv_id long, turn int, role string, text string, edit string, part long"


def damaged_turns() -> list[tuple]:
    pick = random.Random(5)
    rows = [(conv, pick.choice([None, *range(6)]), pick.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"]),
             pick.choice(["yes.", "no!", "why?", "cut off", " \n", None, "end. \t", "é."]), "clash", 1)
            for conv in range(150) for _ in range(pick.randint(1, 9))]
    return rows + [(1000, n, ("user", "assistant")[n % 2], f"turn {n}.", "clash", 1) for n in range(3000)] + [rows[0]] * 3


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and result by Dijkstra's search over (turns used, last role)."""
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, said = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, edits, list(said)
        role = due[state]
        heapq.heappush(queue, (cost + 2, edits + "I", at, role[0], (*said, f"{role}:")))
        if at < len(turns):
            old, text = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state, said))
            if text.strip() and turns[at] not in turns[:at]:
                extra = text.strip()[-1] not in ".!?"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, role[0], (*said, f"{role}:{text}")))
                if old[:1] == role[0] or (old[:1] == "s" and state == ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, old[0], (*said, f"{old}:{text}")))


def test_repairs_are_the_cheapest(spark):
    turns = spark.createDataFrame(damaged_turns(), TURNS).repartition(5)
    found = {r.conv_id: r for r in repair_report(turns, audit_conversations(turns)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in damaged_turns():
        by_conv[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == by_conv.keys()
    for conv, said in by_conv.items():
        if conv < 1000:
            cost, edits, lines = cheapest([s[1:] for s in sorted(said)])
            assert (found[conv].cost, found[conv].audit) == (cost, edits)
            assert found[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1000].audit == "K" * 3000


def test_repairs_of_an_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repaired_turns(turns, audit_conversations(turns)).count() == 0


def test_subtree_sums_of_deep_and_wide_forests():
    random_ = np.random.default_rng(3)
    for parent in (np.arange(-1, 4999), np.repeat([-1, 0], [1, 4999]), np.array([int(random_.integers(-1, i)) for i in range(3000)])):
        weight, values = np.ones(len(parent), dtype=np.int64), random_.integers(0, 9, (len(parent), 2))
        sums = values.copy()
        for node in range(len(parent) - 1, -1, -1):
            if parent[node] >= 0:
                weight[parent[node]] += weight[node]
                sums[parent[node]] += sums[node]
        assert np.array_equal(subtree_sums(parent, weight, values), sums)


@pytest.mark.parametrize("part_weight", [65_536, 4, 40])
def test_trie_equals_brute_force(spark, part_weight):
    pick = random.Random(8)
    rows = [(conv, turn, pick.choice(["user", None]), pick.choice(["a", "é", None]), "clash", 1) for conv in range(120) for turn in range(pick.randint(1, 6))]
    rows += [(conv, turn, "user", f"copied {turn}", "clash", 1) for conv in range(200, 260) for turn in range(12)]
    convs, members, trie = defaultdict(tuple), defaultdict(list), {}
    for conv, _, role, text, *_ in rows:
        convs[conv] += ((role or "", text or ""),)
    convs[-7] = ()  # a conversation without turns
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
    for node in members:
        below = [n for n in members if n[:len(node)] == node]
        ends = [c for c in members[node] if len(convs[c]) == len(node)]
        trie[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = {tuple(r[:2]): tuple(r[2:]) for r in prefix_trie(turns, ids, part_weight).collect()}
    assert found == trie


def test_trie_of_an_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def exact_neighbours(vectors: dict[int, list], query: int, k: int) -> list[tuple]:
    distances = [(float(np.sqrt(((np.array(v) - np.array(vectors[query])) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(distances)[:k]


def test_search_finds_nearly_all_neighbours(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(30, 16)) * 3
    vectors = {i: (centres[i % 30] + random_.normal(size=16)).tolist() for i in range(6000)}
    rows = spark.createDataFrame([(i, v, 1, 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, leaf int, rank int")
    found = defaultdict(list)
    for r in nearest_vectors(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert len(found) == 120 and all(len(f) == 10 and f == sorted(f) for f in found.values())
    hits = sum(len({i for _, i in f} & {i for _, i in exact_neighbours(vectors, q, 10)}) for q, f in found.items())
    assert hits >= 0.9 * 1200


def test_search_with_odd_vectors(spark):
    good = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [3.0, 4.0]}
    odd = [(5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, [1.0, 2.0, 3.0]), (1, [1.0, 0.0]), (None, [1.0, 1.0])]
    rows = spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.score, r.vec_id) for r in nearest_vectors(rows, F.lit(True)).collect()}
    assert found == {(q, n): pair for q in good for n, pair in enumerate(exact_neighbours(good, q, 10), 1)}
    assert nearest_vectors(rows.where("vec_id > 4"), F.lit(True)).count() <= 0
    assert nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
