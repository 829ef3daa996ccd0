import random

from lodestar.llm import repeats
from lodestar.llm.repeats import without_repeats


def brute_force(texts, length):
    """For each text the places of bytes inside a stretch that also starts elsewhere."""
    seen = {}
    for number, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i:i + length], []).append((number, i))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for number, i in places:
                gone[number].update(range(i, i + length))
    return gone


def check(spark, texts, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    raw = [(t or "").encode() for t in texts]
    want = brute_force(raw, length)
    for row in without_repeats(docs.repartition(3), length).collect():
        text, gone = raw[row.doc_id], want[row.doc_id]
        assert {i for span in row.removed for i in range(span.start, span.stop)} == gone, row.doc_id
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_long_texts_in_pieces(monkeypatch):
    draw = random.Random(8)
    texts = ["".join(draw.choice("abc") for _ in range(n)).encode() for n in (0, 39, 40, 41, 500, 96, 97, 98, 136, 137, 138)]
    texts += [b"a" * 400, b"ab" * 200]
    want = sorted(zip(*(x.tolist() for x in repeats.marked_runs(texts, 40))))
    for piece in (97, 98, 41):
        monkeypatch.setattr(repeats, "PIECE", piece)
        assert sorted(zip(*(x.tolist() for x in repeats.marked_runs(texts, 40)))) == want


def test_matches_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))) for _ in range(50)]
    passages = [" ".join(draw.choice(words) for _ in range(draw.randint(5, 60))) for _ in range(25)]
    texts = [draw.choice([" ", ""]).join(draw.choice(passages)[draw.randint(0, 30):] for _ in range(draw.randint(1, 6)))
             for _ in range(80)]
    texts += [texts[0], texts[1][:-1], "ab" * 150, "a" * 90, "a" * 300, None, "", "b" * 40, "b" * 39 + "c", "c" + "b" * 40]
    check(spark, texts, 40)


def test_repeated_rows_and_one_long_text(spark):
    text = " ".join(f"w{i * i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:250] + "?" + text[251:]), (3, "short")],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, len(r.kept)) for r in without_repeats(docs).collect())
    assert found == [(1, 0), (1, 0), (2, 1), (3, 5)]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
