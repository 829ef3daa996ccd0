"""The pipeline as a whole, over a small corpus made up for the test."""

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from lodestar.llm.packing import default_tokenizer


def test_planted_documents_go_and_clean_ones_stay_whole(spark, scratch):
    draw = random.Random(5)

    def line(words):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words))

    clean = {i: "\n".join(line(25).capitalize() + "." for _ in range(4)) for i in range(100, 250)}
    item, shared = line(14), line(30)
    short_lines = [line(4) for _ in range(120)]
    texts = clean | {
        1: f"{shared}\n{line(30)}", 2: f"{shared}\n{line(30)}",                   # one line in both
        3: "\n".join(short_lines), 4: "\n".join([*short_lines[:-1], line(4)]),    # near copies
        5: f"{line(20)} {item.upper()} {line(20)}",                               # a test item inside
        6: line(9), 7: "again and " * 40, 8: None,                                # too short, repetitive, missing
        9: " ".join("".join(draw.choices("#$%&*|<>", k=7)) for _ in range(150)),  # an outlier among its peers
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, scratch).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    ids = {doc: b"".join(part for _, part in sorted(found)) for doc, found in pieces.items()}
    tokenizer = Tokenizer.from_file(default_tokenizer())

    def encoded(text):
        return b"".join(i.to_bytes(4, "little") for i in [*tokenizer.encode(text, add_special_tokens=False).ids, 2])

    near = set(ids) & {3, 4}
    assert set(ids) == set(clean) | {1, 2} | near and len(near) == 1
    assert all(ids[doc] == encoded(text) for doc, text in clean.items())
    whole = {doc: ids[doc] == encoded(texts[doc]) for doc in (1, 2)}
    assert sorted(whole.values()) == [False, True]
    cut = min(whole, key=whole.get)
    assert ids[cut] == encoded(texts[cut].split("\n")[1])
