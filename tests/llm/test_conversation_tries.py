"""The tree of beginnings against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from vitalwatch.llm.conversation_tries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, id int"


def plain_trie(conversations):
    """{beginning: row} of conversations given as {id: [(role, text), ...]}."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {node: [other for other in members if other and other[:-1] == node] for node in members}

    def below(node):
        return [node, *[n for child in children[node] for n in below(child)]]

    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
         sum(not children[n] for n in below(node)), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, own in members.items()
    }


def test_every_beginning_is_counted_like_in_a_plain_tree(spark):
    draw, conversations = random.Random(4), {7000: []}
    for conv_id in range(400):
        shape = draw.choice("abcdefgh")
        turns = [(("user", "assistant")[i % 2], f"{shape if i < 3 else draw.choice('xyé')}{i}" * (i + 1)) for i in range(draw.randrange(7))]
        conversations[conv_id * 13 % 6007] = turns
    conversations |= {i: [("user", "hello"), ("assistant", "")] for i in range(8000, 8600)}
    rows = [(c, None if not t else t * 2, role, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA).repartition(6)
    found = conversation_trie(table, ids).collect()
    wanted = plain_trie(conversations)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_roles_and_texts_stay_apart_and_no_table_gives_no_tree(spark):
    rows = [(1, 0, "ab", "c", "", 0), (2, 0, "a", "bc", "", 0), (3, 0, None, None, "", 0), (3, 0, None, None, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in conversation_trie(table).collect()) == [(1, 0, 3), (1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 2, 1)]
    assert conversation_trie(table.limit(0)).count() == 0
