"""The prefix trie against one built in plain Python; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from riskspark.llm.prefix_trie import member_digests, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth string"


def plain_trie(conversations):
    """Return {(smallest member, depth): (parent, members, children, leaves, saved bytes, ids that end there)}."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}

    def visit(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = visit(child)
            leaves, saved = leaves + more[0], saved + more[1]
        parent = min(members[node[:-1]]) if node else None
        ids = ",".join(map(str, sorted(ends[node])))
        found[min(members[node]), len(node)] = (parent, len(members[node]), len(children[node]), leaves, saved, ids)
        return leaves, saved

    if members:
        visit(())
    return found


def check(spark, conversations, block=8):
    rows = [(c, i, *t, "x", "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), block)
    digests = {bytes(r.node): r.sha256 for r in member_digests(trie.ends, 4).collect()}
    nodes = trie.nodes.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes,
                                  digests.get(bytes(r.node), hashlib.sha256().hexdigest())) for r in nodes}
    wanted = {k: (*v[:5], hashlib.sha256(v[5].encode()).hexdigest()) for k, v in plain_trie(conversations).items()}
    assert len(nodes) == len(got) and got == wanted


@pytest.mark.parametrize("block", [1, 3, 8])
def test_equals_a_plain_trie(spark, block):
    draw = random.Random(block)
    said = [("user", "hi"), ("assistant", "hi"), ("user", "é"), ("", "")]
    conversations = {c: [draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 7, 8, 9, 16, 20]))] for c in range(-5, 60)}
    conversations |= {100 + i: conversations[7] for i in range(30)}  # copies
    check(spark, conversations, block)


def test_conversations_that_branch_off_each_other(spark):
    """Each one leaves the one before it a turn later, which makes as many steps from the last to the first."""
    check(spark, {i: [("user", "on")] * i + [("user", "off")] * 2 for i in range(40)})


def test_long_and_silent_conversations(spark):
    check(spark, {3: [], 4: [("user", str(i % 7)) for i in range(400)], 5: [("user", str(i % 7)) for i in range(300)]})
    check(spark, {3: []})


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "x", "x"), (1, 0, None, None, "x", "x"), (1, 0, None, None, "x", "x"), (None, 0, "user", "lost", "x", "x")]
    found = {r.depth: (r.n_convs, r.saved_bytes) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 0), 3: (1, 0)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0
