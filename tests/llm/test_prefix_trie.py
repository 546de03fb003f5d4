import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from lullwatch.llm.prefix_trie import SlotTable, prefix_trie, turn_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(conversations):
    """The trie over ``{conversation: turns}``, built from whole prefixes."""
    members, children = defaultdict(list), defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_whole_prefixes(spark):
    # Made-up conversations that often start alike; a third are copies of one, one has no turns, one is long.
    draw = random.Random(3)
    conversations = {i: [(draw.choice(["user", "assistant"]), draw.choice(["", "hi", "hello\n", "é 漢字"]))
                         for _ in range(draw.randrange(1, 6))] for i in range(600)}
    conversations |= {i: conversations[0] for i in range(0, 600, 3)}
    conversations[-5], conversations[700] = [("user", "again")] * 300, []
    rows = [(i, place, *turn, 1) for i, turns in conversations.items() for place, turn in enumerate(turns)]
    turns = turn_digests(spark.createDataFrame(rows, SCHEMA).repartition(5))
    silent = spark.createDataFrame([(700, None, None, None)], "conv_id long, turn long, digest binary, chars long")
    found = [tuple(row) for row in prefix_trie(turns.unionByName(silent), shard_conversations=40).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_null_and_repeated_turns(spark):
    rows = [(1, None, None, "first", 0), (1, 2, "user", None, 0), (1, 2, "user", None, 0), (None, 1, "user", "nobody's", 0)]
    found = {tuple(row) for row in prefix_trie(turn_digests(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found == expected({1: [("", "first"), ("user", ""), ("user", "")]})
    assert prefix_trie(turn_digests(spark.createDataFrame([], SCHEMA))).count() == 0


def test_slots_are_dense_and_tell_strangers_apart():
    digests = np.random.default_rng(5).integers(0, 1 << 63, (5000, 2), np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
