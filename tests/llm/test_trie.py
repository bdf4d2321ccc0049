"""The prefix trie against counting every opening of every conversation.  All turns here are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from sunvault.llm import trie


def expected(conversations):
    """Nodes by smallest member and depth, from a dictionary of texts by conversation."""
    members, endings, saved, leaves = defaultdict(list), defaultdict(set), Counter(), Counter()
    for conv, texts in conversations.items():
        endings[tuple(texts)].add(conv)
        for depth in range(len(texts) + 1):
            members[tuple(texts[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    for node, convs in members.items():
        spared = (len(convs) - 1) * len(node[-1].split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += spared
            leaves[node[:depth]] += not children[node]
    return {
        (min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], endings.get(n, set()))
        for n, m in members.items()
    }


@pytest.mark.parametrize("shard", [1_000_000, 40, 7])
def test_all_openings(spark, shard):
    rng = random.Random(shard)
    texts = ["yes", "no and no", "", "so it is then", "a b c d e f"]
    conversations = {c: [rng.choice(texts[: 2 + d % 4]) for d in range(rng.randrange(8))] for c in range(700)}
    # One opening is common, some conversations are long, and many are copies of one.
    conversations |= {c: ["hello", *conversations[c - 1000]] for c in range(1000, 1500)}
    conversations |= {c: ["x"] * (c - 1900) for c in range(2000, 2010)} | {c: ["hello", "yes"] for c in range(3000, 3400)}
    rows = [(c, t, "user", text, 0) for c, texts in conversations.items() for t, text in enumerate(texts)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 0)], "conv_id long, turn int, role string, text string, depth int").repartition(5)
    paths = trie.conversation_paths(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    ended = defaultdict(set)
    for row in paths.collect():
        ended[row["ending"]].add(row["conv_id"])
    got = {
        (r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], ended.get(r["ending"], set()))
        for r in trie.prefix_trie(paths, shard).collect()
    }
    assert got == expected(conversations)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 1, "user", "one"), (1, 1, "user", "one"), (2, 0, "", ""), (2, 5, "user", "one")]
    nodes = trie.prefix_trie(trie.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    assert {(r["conv_id"], r["depth"]): r["n_convs"] for r in nodes} == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(trie.conversation_paths(turns)).collect() == []
