import os
import random
import zlib

import numpy as np
import pytest

from lodestar.llm import packing


@pytest.mark.parametrize("length", [1, 2, 63, 64, 255, 257, 1365, 1366, 2048, 2100, 3839, 3840, 4000, 4096, 9000])
def test_cuts_cover_the_document_and_fit_their_slots(length):
    pieces = list(packing.cuts(length))
    assert sum(pieces) == length
    assert all(0 < p <= 4096 and packing.slots(p) * p <= 4096 for p in pieces)
    assert len(pieces) <= length // 4096 + 5


def test_every_id_is_packed_once_with_little_padding(spark):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    texts = [" ".join(draw.choices(["heron", "The", "lake,", "1984", "naïve", "\n"], k=draw.choice([1, 30, 900, 9000])))
             for _ in range(150)] + ["", None, "again", "again"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = packing.packed(docs.repartition(5), packing.default_tokenizer(), 2).collect()
    library = Tokenizer.from_file(packing.default_tokenizer())
    for doc_id, text in enumerate(texts):
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == want
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(want) // 4 for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(sequences.values()) <= 4096
    assert sum(sequences.values()) > 0.97 * 4096 * (len(sequences) - 1)


def test_no_documents(spark):
    assert "TOKENIZER_DIR" in os.environ
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(docs, packing.default_tokenizer(), 2).count() == 0
