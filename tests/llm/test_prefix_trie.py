"""Shared beginnings of conversations against a trie of dictionaries. All turns are made up here."""

import hashlib
import random

from shelfledger.llm.prefix_trie import build_trie, trie_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows in the order of COLUMNS from {conv_id: [(role, text), ...]}."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}

    def subtree(node):
        return [node, *(x for c in children[node] for x in subtree(c))]

    rows = []
    for node, ids in members.items():
        below = subtree(node)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, rows=None):
    rows = rows or [(i, t, *turn, "clash", 0) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int")
    every = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie_digests(build_trie(turns.repartition(5), every)).select(*COLUMNS).collect()), key=str)


def test_same_as_trie_of_dictionaries(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(("user", "assistant")), rng.choice(("", "yes", "no\tno", "one two  three")))
    conversations = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(-3, 150)}
    conversations |= {i: [("user", "same words"), ("assistant", "again")] for i in range(1000, 1200)}
    conversations[5000] = [("user", f"turn {i}") for i in range(300)]
    conversations[5001] = conversations[5000][:299]
    assert found(spark, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", None, None, 1), (1, 3, None, "b", None, 1), (1, 3, None, "a", None, 1), (None, 1, "user", "x", None, 1),
            (2, 7, "user", "", None, 1), (2, 7, "user", "", None, 1)]
    conversations = {1: [("user", ""), ("", "a"), ("", "b")], 2: [("user", ""), ("user", "")]}
    assert found(spark, conversations, rows) == plain_trie(conversations)


def test_conversations_without_turns_and_empty_table(spark):
    assert found(spark, {4: [], 3: []}, [(None, 1, "user", "x", None, 1)]) == plain_trie({4: [], 3: []})
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_digests(build_trie(none)).count() == 0
