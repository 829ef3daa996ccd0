import hashlib
import random
import re

import pytest

from lodestar.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            want = words(item)
            size = min(10, len(want))
            runs = {tuple(want[i:i + size]) for i in range(len(want) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in runs:
                    hit.update(range(i, i + size))
                    ids.add(item_id)
        ids = sorted(map(str, ids - {None}))
        out.append((doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("short_items", [False, True])
def test_hits_match_brute_force(spark, tmp_path, short_items):
    draw = random.Random(4)
    vocabulary = ["the", "Of", "É", "né", "x1", "a", "b", "c", "dd", "42"] + [f"w{i}" for i in range(40)]

    def text(n):
        return " ".join(draw.choices(vocabulary, k=n))

    items = [(i, text(draw.randint(10, 40))) for i in range(12)] + [(12, "a " * 15), (12, None), (13, "")]
    if short_items:
        items += [(20, "Dd, 42!"), (21, "w3"), (22, text(9)), (None, "w5 w6 w7")]
    docs = [(1, None), (2, ""), (3, "a " * 40), (4, items[0][1]), (4, items[0][1]), (None, items[1][1].upper())]
    for i in range(10, 60):
        item = words(items[draw.randrange(12)][1])
        start, size = draw.randrange(len(item)), draw.choice([5, 9, 10, 11, 30])
        docs.append((i, f"{text(draw.randint(0, 30))}\n{'; '.join(item[start:start + size])} {text(5)}"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontaminate.document_contamination(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == slow(docs, items)


def test_words_of_odd_texts(spark):
    texts = [None, "", " ,;", "a", "--A b-", "Z9z\n[Q]^_`{r}~\x00\x7f", "ÉTÉ É a İI ΣΑΣ \u212a K", "语言 ABC\u00a0D", "\u2028"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", decontaminate.words().alias("words"))
    assert {r.text: r.words for r in found.collect()} == {t: words(t) for t in texts}
    # Building a match for every word takes several times as long as splitting the text.
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    checked = decontaminate.checked_documents(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert {r.doc_id: r.n_words for r in checked.collect()} == {i: len(words(t)) for i, t in enumerate(texts)}
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (found, checked)]
    assert not any("regexp_extract_all" in plan or "regexp_count" in plan for plan in plans)


def test_only_clean_documents_stay(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"So {item}", 7), (2, "clean", 8), (None, None, 9)],
                                 "doc_id long, text string, words int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.words for r in decontaminate.drop_contaminated(docs, items).collect()) == [8, 9]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 3
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0
