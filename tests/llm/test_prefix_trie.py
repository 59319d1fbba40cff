"""The prefix trie against one that gathers the members of every prefix in a dictionary."""

import random
from collections import defaultdict

import pytest

from rillet.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def trie_by_dictionary(turns: dict[int, list[tuple[str, str]]]) -> tuple[set, dict]:
    members = defaultdict(list)
    for conv in sorted(turns):
        for d in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        if prefix:
            saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1].split())
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    nodes = {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p])
        for p, m in members.items()
    }
    ends = {(m[0], len(p)): [c for c in m if len(turns[c]) == len(p)] for p, m in members.items()}
    return nodes, {node: ids for node, ids in ends.items() if ids}


def found(spark, turns: dict[int, list[tuple[str, str]]]) -> tuple[set, dict]:
    rows = [(c, i, role, text or None, "x") for c, own in turns.items() for i, (role, text) in enumerate(own)]
    nodes, ends = prefix_trie(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in turns], "conv_id long")
    )
    lists = defaultdict(list)
    for row in ends.orderBy("part").collect():
        lists[row.conv_id, row.depth] += row.ends
    rows = [tuple(r) for r in nodes.collect()]
    assert len(rows) == len(set(rows))
    return set(rows), dict(lists)


@pytest.mark.parametrize("seed", range(4))
def test_trie_of_made_up_conversations(spark, seed):
    # One conversation in three is the same; others part from it at some turn, end early or have no turns.
    pick = random.Random(seed)
    common = [(pick.choice(["user", "assistant"]), "word " * pick.randint(0, 4)) for _ in range(6)]
    turns = {}
    for conv in pick.sample(range(-50, 1000), 200):
        kept = common[: pick.choice([6, 6, 6, pick.randint(0, 6)])]
        turns[conv] = kept + [("user", f"{pick.randrange(3)} more") for _ in range(pick.choice([0, 0, 1, 3]))]
    assert found(spark, turns) == trie_by_dictionary(turns)


def test_one_long_conversation_and_one_without_turns(spark):
    turns = {5: [("user", str(i)) for i in range(3000)], 7: [("user", str(i)) for i in range(2999)], 6: []}
    assert found(spark, turns) == trie_by_dictionary(turns)


def test_only_conversations_without_turns(spark):
    assert found(spark, {3: [], 1: []}) == ({(1, 0, None, 2, 0, 1, 0)}, {(1, 0): [1, 3]})


def test_rows_without_order_role_text_or_id(spark):
    # Null turns come first, null equals empty, repeated rows are repeated turns, and rows without an id are left out.
    rows = [(1, 2, "b", "y"), (1, None, None, None), (2, 1, "", ""), (2, 1, "", ""), (None, 1, "a", "z")]
    nodes, _ = prefix_trie(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert {tuple(r)[:5] for r in nodes.collect()} == {(1, 0, None, 2, 1), (1, 1, 1, 2, 2), (1, 2, 1, 1, 0), (2, 2, 1, 1, 0)}


def test_empty_table(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
