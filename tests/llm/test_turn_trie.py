"""The conversation trie against a plain one, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from frostline.llm import turn_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, id int"


def plain_trie(rows, members=()):
    """Nodes by listing every beginning of every conversation."""
    convs = defaultdict(list, {c: [] for c in members})
    for conv, turn, role, text, *_ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items() if c is not None}
    starting, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            starting[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    nodes = []
    for node, inside in starting.items():
        below = [x for x in starting if x[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        nodes.append(
            (
                min(inside),
                len(node),
                min(starting[node[:-1]]) if node else None,
                len(inside),
                len(children[node]),
                sum(not children[x] for x in below),
                sum((len(starting[x]) - 1) * len(x[-1][1]) for x in below if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("longest", [2, 8, 13])
def test_nodes_match_a_plain_trie(spark, longest):
    rng = random.Random(longest)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, longest)):
            rows.append((conv * 7, turn, rng.choice(["user", "assistant"]), "hi" * rng.randint(0, 1), "x", 1))
    got = turn_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3))
    assert found(got) == plain_trie(rows)


def test_odd_turns_and_conversations_without_turns(spark):
    rows = [
        (1, None, None, None, None, None),
        (1, 0, "user", "hello", None, None),
        (1, 0, "user", "hello", None, None),  # the same turn twice
        (2, 5, "", "", None, None),
        (3, 0, "user", "naïve 😀 " * 500, None, None),
        (None, 0, "user", "of no conversation", None, None),
        (-4, 0, "use", "rhello", None, None),  # not the turn of role "user" and text "hello"
    ]
    turns = spark.createDataFrame(rows, TURNS)
    members = spark.createDataFrame([(9,), (1,), (9,), (None,)], "conv_id long")
    assert found(turn_trie.prefix_trie(turns, members)) == plain_trie(rows, [9])
    assert found(turn_trie.prefix_trie(turns.limit(0), members.where("conv_id = 9"))) == plain_trie([], [9])
    assert found(turn_trie.prefix_trie(turns.limit(0))) == []


def test_many_copies_spread_over_rows(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "IDS_A_ROW", 10)
    rows = [(conv, 0, "user", "the same", None, None) for conv in range(95, 130)]
    assert found(turn_trie.prefix_trie(spark.createDataFrame(rows, TURNS))) == plain_trie(rows)
