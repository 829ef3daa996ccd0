import os
import zlib

import numpy as np
import pytest

from lodestar.llm import token_counts, token_files
from lodestar.llm.packing import default_tokenizer
from lodestar.llm.tokens import TextEncoder

# Made up for the test: special strings, odd white space, signs of several scripts.
TEXTS = ["", None, "a  b \n\n c", "don't <|endoftext|> <|ENDOFTEXT|> stop.", "Été à Genève !　ok", "ΑΣ ΣΑΣ",
         "x\0y z", "line one.\nLine two, again.\n", "same text", "same text", "long word " * 3000, "a\x1cb \x1c c"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("n", [1, 63, 5_000, 400_000])
def test_blocks_decode_to_the_same_ids(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 9).astype("<u4") % 50_257
    table = token_files.frequencies(ids)
    block = token_files.encode_block(ids, *table)
    assert (token_files.decode_block(block, *table) == ids).all()
    last = len(block["checksums"]) // 4 - 1
    size = token_files.CHECKPOINT_STEPS * block["lanes"]
    assert (token_files.decode_block(block, *table, checkpoint=last) == ids[last * size:]).all()
    block["checksums"] = bytes(len(block["checksums"]))
    with pytest.raises(ValueError):
        token_files.decode_block(block, *table)


def test_token_files_give_back_all_documents_in_order(spark, scratch, library, monkeypatch):
    docs = spark.createDataFrame([(99 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0, path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start, encode = 0, library("byte_bpe_50k.json").encode
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
        assert row.start == start
        start += len(row.ids) // 4
    assert zlib.crc32(rows[0].ids) > 0


def test_counts_are_the_library_s_and_only_new_texts_are_tokenized(spark, scratch, library):
    cache, encode = f"{scratch}/counts", library("word_bpe_49k.json").encode
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for part, distinct in ((docs.where("doc_id < 9"), 8), (docs, 10), (docs, 10)):  # null and empty are one text
        counts = token_counts.token_counts(part, default_tokenizer(), cache)
        want = {(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(TEXTS[:part.count()])}
        assert {tuple(r) for r in counts.select("doc_id", "n_bytes", "n_tokens").collect()} == want
        assert spark.read.parquet(cache).count() == distinct


def test_encoder_gives_the_library_s_ids_for_any_mixture_of_signs(library):
    parts = ["a", "B", "é", "é", "1", ".", ",", "'s", "'", "!", "<|endoftext|>", "<|", "|>", " ", " ", "\n", "\n\n", "  ",
             "\t", " ", "≠", "\0", "中文", "don't", "END", "$5%", "#x", "\v", "_"]
    chosen = np.random.default_rng(5)
    texts = ["".join(chosen.choice(parts, chosen.integers(0, 14))) for _ in range(5_000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = library(name)
        found = TextEncoder(tokenizer.to_str()).encode([t.encode() for t in texts])
        for text, ids in zip(texts, found, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_usual_vocabularies_are_coded_without_a_search_for_each_id(monkeypatch):
    ids = np.random.default_rng(3).integers(0, 50_000, 20_000).astype("<u4")
    wide = ids * np.uint32(80_000)  # too sparse for a table, so these are searched
    for some in (ids, wide):
        table = token_files.frequencies(some)
        assert (token_files.decode_block(token_files.encode_block(some, *table), *table) == some).all()
    monkeypatch.setattr(np, "searchsorted", None)
    table = token_files.frequencies(ids)
    assert (token_files.decode_block(token_files.encode_block(ids, *table), *table) == ids).all()
