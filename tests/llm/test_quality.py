import random
import re

from lodestar.llm import quality


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_brute_force():
    draw = random.Random(6)
    for _ in range(500):
        text = "".join(draw.choices(["a", "é#", "b|", " ", " ", "\n", "\t", "\x1c"], k=draw.randint(0, 90)))
        assert quality.text_counts(text.encode())[:5] == slow_counts(text)


def test_null_empty_and_few_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, None, None, "x"), (2, "", "en", None), (3, good, None, None), (3, good, None, None), (4, "a b " * 20, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality.keep_good_documents(docs).collect()] == [3, 3]


def test_outliers_go_from_large_and_small_groups(spark):
    """Made-up prose, with texts full of capitals, symbols or stutters among it; the groups have 1 to 1500 documents."""
    draw = random.Random(8)
    known = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 10))) for _ in range(2000)]

    def prose():
        words = draw.choices(known, k=draw.randint(60, 200))
        return " ".join(w + "." if draw.random() < 0.1 else w.capitalize() if draw.random() < 0.1 else w for w in words)

    odd = [lambda: prose().upper(), lambda: " ".join(w + "#|" for w in prose().split()),
           lambda: " ".join(w + " " + w for w in prose().split())]
    groups = {("en", "web"): 1500, ("en", "books"): 150, ("en", "mail"): 4, ("en", None): 0, ("de", "web"): 30}
    rows, outliers = [], set()
    for (lang, source), size in groups.items():
        rows += [(len(rows) + i, prose(), lang, source) for i in range(size)]
        for make in odd[:1 if size < 30 else 3]:
            outliers.add(len(rows))
            rows.append((len(rows), make(), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: r for r in quality.judged_documents(docs).collect()}
    assert not any(r.base_failed for r in judged.values())
    assert {i for i, r in judged.items() if not r.kept} == outliers


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, row_key int")
    assert quality.keep_good_documents(docs).collect() == []
    assert quality.keep_good_documents(docs).columns == docs.columns
