"""The conversation trie compared with one built from nested dictionaries."""

import hashlib
import random
from collections import defaultdict

from creditlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, parent int"


def brute_force(conversations):
    """(conv_id, depth) -> the other columns, from lists of (role, text)."""
    members, children, out = defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))

    def visit(path):
        below = [visit(c) for c in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved, leaves = saved + sum(s for s, _ in below), sum(n for _, n in below) or 1
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        out[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None, len(members[path]), len(below), leaves, saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
        return saved, leaves

    visit(())
    return out


def trie(spark, conversations):
    """Result of the operator, with two columns whose names it uses inside."""
    rows = [(c, i, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()}


def test_random_conversations(spark):
    # Made up for the test: short texts that often coincide, so siblings part at every place of a block.
    draw = random.Random(8)
    conversations = {}
    for conv in range(150):
        base = conversations[draw.randrange(conv)] if conv else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "bc", "déf"])) for _ in range(draw.randrange(7))]
        conversations[conv * 700_001] = conversations[conv] = base[:draw.randrange(len(base) + 1)] + own
    assert trie(spark, conversations) == brute_force(conversations)


def test_copies_a_long_conversation_and_one_without_turns(spark):
    long = [("user", f"turn {i}") for i in range(900)]
    conversations = {9: long, 3: long[:897], 5: long[:200] + [("user", "other")], 7: []} | {i: long[:6] for i in range(20, 320)}
    assert trie(spark, conversations) == brute_force(conversations)


def test_order_and_missing_values(spark):
    rows = [(1, 5, "a", "late", "", 0), (1, None, None, None, "", 0), (1, 2, "a", "x", "", 0), (1, 2, "a", "x", "", 0),
            (None, 1, "a", "x", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {(r.conv_id, r.depth): r.n_leaves for r in prefix_trie(turns).collect()}
    assert got == {(1, d): 1 for d in range(5)}
    assert prefix_trie(turns.where("false")).count() == 0
