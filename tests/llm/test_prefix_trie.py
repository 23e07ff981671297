"""The conversation trie against a plain one built from all beginnings. All chat turns are made up for the test."""

import random
from hashlib import sha256

import numpy as np
import pytest

from recoforge.llm import prefix_trie


def plain_trie(rows):
    """Figures of each node of a trie that holds every beginning in a dictionary."""
    members = {}
    for conv, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns)))
    children, found, inside = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves = sum(inside[b][0] for b in below) or 1
        saved = sum(inside[b][1] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        inside[node] = leaves, saved
        parent = min(members[node[:-1]])[0] if node else None
        over = sorted(c for c, length in members[node] if length == len(node))
        found[min(members[node])[0], len(node)] = (parent, len(members[node]), len(below), leaves, saved, over)
        if node:
            children.setdefault(node[:-1], []).append(node)
    return found


def collected(trie):
    over = {}
    for r in sorted(trie.ends.collect(), key=lambda r: r.ids[0]):
        over.setdefault((r.conv_id, r.depth), []).extend(r.ids)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, over.get((r.conv_id, r.depth), []))
            for r in trie.nodes.collect()}


TURNS = "conv_id long, turns array<struct<role string, text string>>"


@pytest.mark.parametrize("rows_in_shard", [3, 1000])
def test_equals_a_plain_trie_also_across_shards(spark, rows_in_shard):
    rng = random.Random(3)
    texts = ["hello", "what is üñí?", "", None, "a longer answer " * 4]
    some = lambda: [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
    rows = [(i, some()) for i in range(120)]
    common = rows[7][1] + [("user", "go on")]
    rows += [(200 + i, common) for i in range(60)] + [(300, common * 40), (301, common * 40), (302, None), (303, [("user", "x")] * 90)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows_in_shard)
    try:
        trie = prefix_trie.build(spark.createDataFrame(rows, TURNS).repartition(3))
        found = collected(trie)
        digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.digests(trie.ends).collect()}
    finally:
        spark.conf.set(name, before)
    assert found == plain_trie(rows)
    assert digests == {k: sha256(",".join(map(str, v[-1])).encode()).hexdigest() for k, v in found.items() if v[-1]}


def test_empty_table_and_rows_without_id(spark):
    assert collected(prefix_trie.build(spark.createDataFrame([], TURNS))) == {}
    rows = spark.createDataFrame([(None, [("user", "hi")]), (4, []), (4, [])], TURNS)
    assert collected(prefix_trie.build(rows)) == {(4, 0): (None, 2, 0, 1, 0, [4, 4])}


def test_find_close_matches_a_stack():
    rng = np.random.default_rng(1)
    for depth in (1, 5, 3000):
        opening, open_, left = [], 0, 5000
        while left or open_:
            go = left and (open_ == 0 or (open_ < depth and rng.random() < 0.6))
            opening.append(bool(go))
            open_ += 1 if go else -1
            left -= bool(go)
        stack, close = [], {}
        for i, go in enumerate(opening):
            if go:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.array(sorted(close))
        assert prefix_trie.Parentheses(np.array(opening)).find_close(at).tolist() == [close[i] for i in at]
