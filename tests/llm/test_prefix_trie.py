"""The prefix trie against one built from whole texts in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from crosswalk.llm import prefix_trie
from crosswalk.llm.queries import prefix_trie_report

TURNS = "conv_id long, turn long, role string, text string, node string"
HEADS = "conv_id long, base_id long, head_turns long"


def rebuilt(turns, heads):
    own = {}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(rows)] for conv, rows in own.items()}
    given = {conv: (base, taken) for conv, base, taken in heads}
    return {c: own.get(given.get(c, (c, 0))[0], [])[: given.get(c, (c, 0))[1]] + rows[given.get(c, (c, 0))[1] :] for c, rows in own.items()}


def trie_by_hand(turns, heads):
    whole = rebuilt(turns, heads)
    members = {}
    for conv, path in whole.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = []
    for prefix, convs in members.items():
        below = [q for q in members if q[: len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(whole[c]) == len(prefix))
        out.append(
            (
                min(convs),
                len(prefix),
                min(members[prefix[:-1]]) if prefix else None,
                len(convs),
                len(children[prefix]),
                sum(not children[q] for q in below),
                sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out)


def chats(draw, size):
    """Made-up chats over few texts, so that beginnings are shared."""
    turns = []
    for conv in range(size):
        for turn in range(draw.choice([1, 2, 3, 9])):
            text = draw.choice(["hé", "hé", "yes", "", None, "no no"])
            turns.append((conv * 7, draw.choice([turn, turn, None]), draw.choice(["user", "user", None]), text, "clash"))
    turns += [(None, 1, "user", "lost", "x"), turns[3], turns[3]]
    heads = [(conv * 7, draw.choice([0, 7, 14, 3, conv * 7]), draw.randrange(6)) for conv in range(0, size, 2)]
    return turns, heads


@pytest.mark.parametrize("prime", [prefix_trie.PRIME, 31])
def test_trie_matches_one_of_whole_texts(spark, monkeypatch, prime):
    # With the small prime, chance collisions must be noticed and undone.
    monkeypatch.setattr(prefix_trie, "ENDS_PER_ROW", 3)
    turns, heads = chats(random.Random(5), 60)
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS).repartition(4), spark.createDataFrame(heads, HEADS), prime=prime)
    found = trie.nodes.join(prefix_trie.ends_digests(trie.ends), "node", "left").drop("node", "turn_conv_id", "turn_number")
    none = hashlib.sha256(b"").hexdigest()
    assert sorted((*r[:-1], r[-1] or none) for r in found.collect()) == trie_by_hand(turns, heads)


def test_references_lead_to_the_last_turn(spark):
    turns = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (5, 0, "user", "x", ""), (5, 1, "user", "c", "")]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(5, 1, 1)], HEADS))
    assert sorted(r[1:3] + r[-2:] for r in trie.nodes.where("depth > 0").collect()) == [(1, 1, 1, 1), (1, 2, 1, 2), (5, 2, 5, 2)]


def test_no_conversations(spark):
    assert prefix_trie_report(spark.createDataFrame([], TURNS), spark.createDataFrame([], HEADS)).collect() == []
    assert len(prefix_trie.prefix_trie(spark.createDataFrame([(1, None, None, None, None)], TURNS)).nodes.collect()) == 2
