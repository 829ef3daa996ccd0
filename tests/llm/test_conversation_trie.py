import hashlib
import random
from collections import defaultdict

from lodestar.llm.conversation_trie import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")


def brute_force(convs):
    """The trie's rows from a dictionary of every beginning."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(convs):
    found = [(conv, place, *turn) for conv, turns in convs.items() for place, turn in enumerate(turns)]
    return found + [(conv, None, None, None) for conv in convs]


def found(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return sorted((tuple(r[c] for c in COLUMNS) for r in conversation_trie(turns).collect()), key=str)


def test_matches_brute_force_over_many_parts(spark):
    # Made-up turns from a small set, so that conversations share beginnings of every length.
    draw = random.Random(3)
    turns = [("user", "hi"), ("assistant", "héllo 😀"), ("user", ""), ("system", "x" * 9)]
    convs = {i * 7 % 401: [draw.choice(turns[:draw.randint(1, 4)]) for _ in range(draw.randint(0, 6))]
             for i in range(160)}
    convs |= {1000 + i: [turns[1]] * 3 for i in range(90)}  # one group of equal conversations
    convs |= {2000 + i: [turns[1]] * (20 + i) for i in range(5)}  # long ones, each going on from the last
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found(spark, rows_of(convs)) == brute_force(convs)
        for parts in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert found(spark, rows_of(convs)) == brute_force(convs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_nulls_and_rows_without_a_conversation(spark):
    rows = [(5, None, "user", "a"), (5, 0, None, "b"), (4, 0, "user", "a"), (4, 1, "", "b"), (None, 1, "user", "z"),
            (6, 3, "user", None)]
    convs = {5: [("user", "a"), ("", "b")], 4: [("user", "a"), ("", "b")], 6: [("user", "")]}
    assert found(spark, rows) == brute_force(convs)


def test_only_conversations_without_turns_and_none_at_all(spark):
    assert found(spark, [(3, None, None, None), (2, None, None, None)]) == brute_force({2: [], 3: []})
    assert found(spark, []) == []
