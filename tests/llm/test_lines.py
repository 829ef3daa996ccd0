import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodestar.llm import lines, links
from lodestar.llm.rows import row_key, stored
from lodestar.llm.words import edit_distance, edit_distances, similar, similar_pairs, word_hashes


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@given(st.text("abü", max_size=12), st.text("abü", max_size=12))
def test_edit_distance(a, b):
    assert edit_distance(a, b) == slow_distance(a, b)
    if a != b:
        assert similar(a, b, 0.8) == (slow_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9)


@given(st.lists(st.tuples(st.text("abü", max_size=20), st.text("abü", max_size=20)), max_size=12),
       st.sampled_from([1, 5, 8_000]))
def test_distances_of_many_pairs_at_once(pairs, block):
    assert edit_distances(pairs, block) == [slow_distance(a, b) for a, b in pairs]
    different = [(a, b) for a, b in pairs if a != b]
    assert similar_pairs(different, 0.8) == [similar(a, b, 0.8) for a, b in different]


@given(st.lists(st.tuples(st.text("abü漢😀", max_size=90), st.text("abü漢😀", max_size=90), st.integers(0, 300)), max_size=8))
def test_distances_up_to_a_limit(cases):
    """Within the limit they are exact; a distance over it is only known to be over."""
    limits = [limit for _, _, limit in cases]
    for (a, b, limit), found in zip(cases, edit_distances([(a, b) for a, b, _ in cases], limits=limits)):
        assert min(found, limit + 1) == min(slow_distance(a, b), limit + 1)


@given(st.lists(st.sampled_from(["a", "bc", "def", ""]), min_size=1, max_size=7),
       st.lists(st.sampled_from(["a", "bc", "def", ""]), min_size=1, max_size=7), st.sampled_from([0.3, 0.5, 0.8]))
def test_similar_lines_of_words(a, b, least):
    a, b = " ".join(a), " ".join(b)
    assert a == b or similar(a, b, least) == (slow_distance(a, b) <= (1 - least) * max(len(a), len(b)) + 1e-9)


def test_lines_that_nearly_repeat_stay_once(spark):
    draw = random.Random(3)

    def line(n=40):
        return " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))

    common, own = line(), [line() for _ in range(6)]
    words = common.split()
    changed = " ".join(words[:-1] + [words[-1][:-1] + "z"])
    rows = [
        (2, f"{own[0]}\n{common}\n{own[1]}", "x"),
        (1, f"{own[2]}\n{common.upper()}!", "x"),        # the same but for case and punctuation; the smallest id
        (3, f"{own[3]}\n\nshort line\n{common}\n{common}", "x"),
        (4, common, "x"),                                # nothing is left of it
        (5, "short line", "x"), (6, "", "x"), (7, None, "x"),
        (8, f"{own[4]} 17\n{own[5]}", "x"), (9, f"{own[4]} 23", "x"),  # equal but for digits
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    out = lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {
        2: f"{own[0]}\n{own[1]}", 1: rows[1][1], 3: f"{own[3]}\n\nshort line", 5: "short line", 6: "", 7: None,
        8: rows[7][1]}
    # One changed letter in forty words: linked when the fingerprints are as close as asked.
    pair = spark.createDataFrame([(1, common), (2, f"{changed}\n{own[0]}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(pair, max_bits=30).collect()} == {1: common, 2: own[0]}


def test_different_lines_with_equal_words_stay(spark):
    """Word order is not in the fingerprint; the edit check tells the lines apart."""
    a = [c * n for n in range(3, 7) for c in "abcde"]
    docs = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(reversed(a)))], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).count() == 2


@pytest.mark.parametrize("tile", [16_384, 8])
def test_one_line_of_each_group_stays_when_a_family_is_split(spark, monkeypatch, tile):
    """The same words in other orders share a fingerprint; small swaps link them, also over several steps."""
    monkeypatch.setattr(lines, "TILE", tile)
    monkeypatch.setattr(links, "TILE", tile)
    draw = random.Random(11)
    words = [c * n for n in range(2, 8) for c in "abcdef"]
    texts = []
    for _ in range(3):
        draw.shuffle(words)
        for _ in range(15):
            at = draw.randrange(len(words) - 1)
            words[at], words[at + 1] = words[at + 1], words[at]
            texts.append(" ".join(words))
    texts = list(dict.fromkeys(texts))
    near = [[j for j, b in enumerate(texts) if a == b or similar(a, b, 0.8)] for a in texts]
    first = list(range(len(texts)))
    for _ in texts:  # the smallest place spreads along the links
        first = [min(first[j] for j in some) for some in near]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in lines.drop_repeated_lines(docs).collect()} == set(first)
    assert 1 < len(set(first)) < len(texts)


def test_a_common_word_does_not_chain_unrelated_lines(spark):
    draw = random.Random(2)
    texts = [" ".join(["extraordinarily", *("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(7))])
             for _ in range(10_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    distinct = lines.distinct_lines(lines.read_lines(docs.select("*", row_key().alias("key"))))
    assert distinct.count() == len(texts)
    families = lines.line_families(distinct, lines.MAX_BITS, lines.SIMILARITY)
    assert all(r["count"] <= 10 for r in families.groupBy("family").count().collect())


def test_no_documents(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    words = [b"a", b"ab", b"ba", "é".encode(), b"x" * 300, b"a", b"ab"]
    alone = [word_hashes([word]).tobytes() for word in words]
    assert [row.tobytes() for row in word_hashes(words, block=3)] == alone
    assert len(set(alone)) == len(set(words))
    assert word_hashes([]).shape == (0, 8)


def test_similar_lines_are_found_with_the_usual_settings(spark):
    """Made-up lines of 5 to 80 words, each again with one word in twelve changed, removed or added."""
    draw = random.Random(5)
    known = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 10))) for _ in range(3000)]
    pairs = []
    while len(pairs) < 300:
        words = draw.choices(known, k=draw.randint(5, 80))
        other = list(words)
        for _ in range(max(1, len(words) // 12)):
            at = draw.randrange(len(other))
            other[at:at + 1] = draw.choice([[], [draw.choice(known)], [other[at], draw.choice(known)]])
        a, b = " ".join(words), " ".join(other)
        if len(other) >= 5 and a != b and similar(a, b, 0.8):
            pairs.append((a, b))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(a for pair in pairs for a in pair)],
                                 "doc_id long, text string")
    left = {r.doc_id for r in lines.drop_repeated_lines(docs).collect()}
    assert left >= set(range(0, 600, 2))
    assert len(left) <= 300 + 9  # at most 3 % are missed


def test_stored_rows_leave_no_shuffle_files(spark):
    rows = spark.range(1000).repartition(3, "id")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return disk.getAllFiles().mkString(" ").count("shuffle_")

    before, end = files(), time.monotonic() + 10
    numbers = stored(rows, "numbers")
    while files() > before and time.monotonic() < end:
        time.sleep(0.1)
    assert files() <= before
    assert numbers.count() == 1000
