"""The trie of conversation openings against one built in memory, over invented chat turns."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starwright.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(conversations):
    """{(smallest conversation, depth): (parent, members, children, leaves, saved words, who ends here)}"""
    members, children, totals, out = defaultdict(list), defaultdict(set), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    for p in sorted(members, key=len, reverse=True):
        below = [totals[x] for x in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        totals[p] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
        out[min(members[p]), len(p)] = (
            min(members[p[:-1]]) if p else None, len(members[p]), len(below), *totals[p],
            sorted(c for c in members[p] if conversations[c] == p))
    return out


def test_nodes_match_a_trie_in_memory(spark, monkeypatch):
    monkeypatch.setattr(trie, "_TOGETHER", 4)
    rng = random.Random(2)
    said = [("user", "hi there"), ("user", ""), ("", "hi there"), ("a", "b\tc d"), ("ab", "\n c d"), (None, None)]
    rows, conversations = [], {}
    for c in range(3, 70):
        turns = [said[0]] * 21 if c == 9 else [said[0], said[3]] if c % 3 == 0 else [
            rng.choice(said) for _ in range(rng.randrange(0, 7))]
        conversations[c] = tuple((r or "", t or "") for r, t in turns)
        rows += [(c, None if i == 0 else 10 * i, r, t, "x", 1) for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)], TURNS), ids)
    hashes = {(r.node, r.depth): r.ends_sha256 for r in trie.ids_sha256(ends).collect()}
    want = plain_trie(conversations)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()} == {k: v[:-1] for k, v in want.items()}
    assert hashes == {k: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest()
                      for k, v in want.items() if v[-1]}


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    nodes, ends = trie.prefix_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert sorted(map(tuple, ends.select("conv_id", "node", "depth").collect())) == [(2, 2, 0), (4, 2, 0)]
    nodes, ends = trie.prefix_trie(turns, turns.select("conv_id"))
    assert nodes.collect() == [] and ends.collect() == []


def test_equal_turn_numbers_follow_role_and_text(spark):
    turns = spark.createDataFrame([(1, 5, "b", "x", "", 0), (1, 5, "a", "z", "", 0), (1, 5, "a", "y", "", 0),
                                   (1, None, "c", "x", "", 0)], TURNS)
    placed = trie.number_turns(turns).orderBy("place").select("place", F.concat("role", "text")).collect()
    assert [tuple(r) for r in placed] == [(1, "cx"), (2, "ay"), (3, "az"), (4, "bx")]
