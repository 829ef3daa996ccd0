import math
import random
from collections import Counter

import pytest

from lodestar.llm import licenses, lm_score

PLAIN = {"a b": "ab", "b": "b", "a b a": "aba", "b c": "bc"}


def test_every_place_of_a_phrase_is_found():
    draw = random.Random(1)
    scanner = licenses.LicenseScanner(PLAIN, {"long": "c a b c c a", "other": "a a b"})
    for _ in range(400):
        text = draw.choices("abcx", k=draw.randint(0, 25))
        n_words, spans = scanner.scan("! ".join(text).upper().encode())
        want = {(label, i, i + len(p.split())) for p, label in PLAIN.items()
                for i in range(len(text)) if text[i:i + len(p.split())] == p.split()}
        found = [s[:3] for s in spans if s[0] in PLAIN.values()]
        assert n_words == len(text) and len(found) == len(want) and set(found) == want


def test_matching_statistics_are_the_longest_common_runs():
    draw = random.Random(2)
    texts = [[bytes([draw.choice(b"abc")]) for _ in range(12)] for _ in range(4)]
    runs = {tuple(t[i:j]) for t in texts for i in range(12) for j in range(i + 1, 13)}
    automaton = licenses.SuffixAutomaton(texts)
    own = [bytes([draw.choice(b"abcd")]) for _ in range(300)]
    found = {place: size for place, _, size in automaton.matches(own)}
    for end in range(300):
        longest = max((n for n in range(1, 13) if n <= end + 1 and tuple(own[end + 1 - n:end + 1]) in runs), default=0)
        assert found.get(end, 0) == longest


def test_notices_with_small_changes(spark):
    mit = licenses.TEMPLATES["mit-text"]
    rows = [(1, f"Foo. {mit.replace('charge', 'cost')} bar"), (2, "Licensed under the Apache License, Version 2.0."),
            (3, None), (4, ""), (5, "The license of the software is free of charge")]
    found = {r.doc_id: r for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: sorted(s.label for s in r.spans) for i, r in found.items()} == {
        1: ["mit-text"], 2: ["apache", "apache-2.0"], 3: [], 4: [], 5: []}
    assert 0.8 <= found[1].spans[0].coverage < 1 and found[1].spans[0].start == 1


def test_parts_of_whole_licences():
    """The later half of each licence, one word in fifty changed, between made-up words."""
    texts = licenses.license_texts()
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES, texts)
    for label, text in texts.items():
        own = licenses.words(text.encode())
        part = [b"zzz" if i % 50 == 49 else word for i, word in enumerate(own[len(own) // 2:])]
        spans = [s for s in scanner.scan(b" ".join([b"xx yy"] * 9 + part + [b"xx"] * 9))[1] if s[0] == label]
        assert max(s[2] - s[1] for s in spans) >= 0.9 * len(part), label
        assert 0.4 < max(s[3] for s in spans) <= 0.5 + 1 / len(own) or label in licenses.TEMPLATES, label
    notice = (b"you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
              b"the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    assert "gpl-3.0" in {s[0] for s in scanner.scan(notice)[1]}


def test_held_out_texts_score_by_their_kind(spark):
    """Made-up texts of two kinds; only half of the wanted kind is marked."""
    draw = random.Random(3)
    kinds = [[f"{c}{i}" for i in range(200)] + ["the", "of"] * 40 for c in "ab"]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=60)), i % 4 == 0) for i in range(400)]
    rows += [(1000, None, None), (1001, " ", True)]
    scores = {r.doc_id: r.score for r in lm_score.cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id long, text string, good boolean"), "good").collect()}
    assert scores.pop(1000) is None and scores.pop(1001) is None
    assert min(scores[i] for i in range(2, 400, 4)) > max(scores[i] for i in range(1, 400, 2))


def test_words_do_not_share_counts(spark):
    """Made-up texts without a common word: all marked ones are equally likely, and so are all others."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(1500)), i % 2 == 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(8)
    found = lm_score.cross_entropy_difference(docs, "good").collect()
    assert len(found) == 300
    assert len({(r.doc_id % 2, round(r.target_loss, 9), round(r.background_loss, 9)) for r in found}) == 2


def brute_force(texts, marks):
    """Losses of each text by two models that are counted anew without it."""
    lists = [(t or "").lower().split() for t in texts]
    vocabulary = len({w for x in lists for w in x})
    wanted, everything = (sum(len(x) for x, m in zip(lists, marks) if m or not only) for only in (True, False))
    found = []
    for i, own in enumerate(lists):
        losses = []
        for only in (True, False):
            counted = [x for j, x in enumerate(lists) if j != i and x and (marks[j] or not only)]
            pairs = Counter((a, b) for x in counted for a, b in zip([None, *x], x))
            words = Counter(w for x in counted for w in x)
            before = Counter(a for x in counted for a in [None, *x[:-1]])
            scale = 1 if only or not wanted else wanted / everything
            total = 0.0
            for a, b in zip([None, *own], own):
                alone = (words[b] * scale + 20 / vocabulary) / (words.total() * scale + 20)
                total -= math.log((pairs[a, b] * scale + 20 * alone) / (before[a] * scale + 20))
            losses.append(total / len(own) if own else None)
        found.append((len(own), *losses))
    return found


@pytest.mark.parametrize("frequent", [lm_score.FREQUENT, 1.0])
def test_losses_match_models_counted_without_the_text(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT", frequent)
    draw = random.Random(7)
    texts = [" ".join(draw.choices(["The", "the", "of", *"abcdefghij"], k=draw.randint(0, 12))) for _ in range(60)]
    texts += [None, "once", texts[5], texts[5]]
    marks = [draw.random() < 0.4 for _ in texts]
    rows = [(i, t, m or None, 3) for i, (t, m) in enumerate(zip(texts, marks))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, good boolean, number int").repartition(3)
    found = sorted(lm_score.cross_entropy_difference(docs, "good").collect())
    for r, want in zip(found, brute_force(texts, marks), strict=True):
        assert tuple(r)[1:4] == pytest.approx(want)


def test_marked_and_unmarked_texts_of_a_kind_score_alike(spark):
    """Made-up texts of two kinds, with words of their own; half of the wanted kind is marked."""
    draw = random.Random(3)
    kinds = [[f"{c}{i}" for i in range(300)] for c in "ab"]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=50) + [f"own{i}x{j}" for j in range(30)]), i % 4 == 0) for i in range(400)]
    scores = {r.doc_id: r.score for r in lm_score.cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id long, text string, good boolean"), "good").collect()}
    marked, held_out, other = ([scores[i] for i in range(400) if i % 4 in k] for k in ((0,), (2,), (1, 3)))
    mean = [sum(x) / len(x) for x in (marked, held_out, other)]
    assert abs(mean[0] - mean[1]) < 0.05 * (mean[1] - mean[2])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, good boolean")
    assert lm_score.cross_entropy_difference(docs, "good").count() == 0
    assert licenses.license_spans(docs).count() == 0
