"""The conversation trie against a brute-force version."""

import hashlib
from collections import Counter, defaultdict

from searchboard.llm import prefix_trie

TURNS = "array<struct<role: string, text: string>>"


def brute_force(conversations):
    said = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in conversations]
    members, children, out = defaultdict(list), defaultdict(set), Counter()
    for i, turns in said:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def figures(node):
        below = [figures(c) for c in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(i) for i, n in sorted(members[node]) if n == len(node))
        above = min(members[node[:-1]])[0] if node else None
        out[(min(members[node])[0], len(node), above, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())] += 1
        return leaves, saved

    if said:
        figures(())
    return out


def test_trie_equals_brute_force(spark):
    # Made-up turns: shared openings, equal and empty conversations, nulls, and ids that sort differently as numbers and text.
    a, b, c = ("user", "hello"), ("assistant", "grüß dich"), ("user", "")
    rows = [(5, [a, b, c]), (40, [a, b]), (9, [a, b]), (10, [a, b]), (5000, [a, b]), (7, [a, ("assistant", None)]), (8, [a, ("assistant", "")]),
            (11, []), (12, None), (13, [(None, None)]), (14, [("u", "serhello")]), (15, [a, b, c, a, b, c, a, b, c]), (16, [b])]
    table = spark.createDataFrame(rows, f"conv_id long, turns {TURNS}").selectExpr("*", "'mine' AS depth", "'mine' AS mark")
    assert Counter(map(tuple, prefix_trie.prefix_nodes(table).collect())) == brute_force(rows)


def test_long_conversations_take_no_more_jobs(spark):
    # Made-up turns: conversations that part after more and more common turns, and one that ends on the way of others.
    common = [("user", f"turn {i}") for i in range(150)]
    rows = [(i, common[: 15 * i] + [("assistant", f"end {i}")]) for i in range(10)] + [(10, common), (11, common[:70])]
    context = spark.sparkContext
    context.setJobGroup("long-conversations", "the trie of long conversations")
    try:
        found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, f"conv_id long, turns {TURNS}")).collect()
    finally:
        for name in ("spark.jobGroup.id", "spark.job.description"):
            context.setLocalProperty(name, None)
    assert Counter(map(tuple, found)) == brute_force(rows)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("long-conversations")) < 50


def test_no_conversations_have_no_root(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], f"conv_id long, turns {TURNS}")).isEmpty()
