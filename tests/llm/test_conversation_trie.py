"""The prefix trie against one built turn by turn. The conversations are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from stationlab.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """The trie's rows from ``{conv_id: [(role, text), ...]}``, by visiting every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                     sum(not children[x] for x in below(node)),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_turns", [1, 2, 4, 50])
def test_trie_equals_one_built_turn_by_turn(spark, block_turns):
    draw = random.Random(block_turns)
    texts = ["", "a", "bb", "über", "\U0001f600"]
    conversations = {i: [(draw.choice(["user", ""]), draw.choice(texts[:1 + i % 5])) for _ in range(draw.randrange(8))]
                     for i in range(-5, 150)}
    conversations |= {i: conversations[7] for i in range(1000, 3500)}  # many copies
    conversations |= {i: conversations[9] + [("user", "x" * (i % 3))] * 60 for i in range(4000, 4006)}
    rows = [(i, turn or None, role or None, text or None, "mine") for i, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "mine")], TURNS).repartition(7)
    ids = spark.createDataFrame([(i,) for i in conversations] * 2, "conv_id long")
    got = prefix_trie(turns, ids, block_turns)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_repeated_and_tied_turns(spark):
    rows = [(1, 3, "user", "a", ""), (1, 3, "user", "a", ""), (1, None, "user", "b", ""), (2, 0, "user", "b", "")]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, got), key=str) == expected({1: [("user", "b"), ("user", "a"), ("user", "a")], 2: [("user", "b")]})
    tied = [[(1, 0, "user", text, ""), (1, 0, "user", other, "")] for text, other in ("ab", "ba")]
    assert len({str(sorted(map(tuple, prefix_trie(spark.createDataFrame(t, TURNS)).collect()), key=str)) for t in tied}) == 1


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
