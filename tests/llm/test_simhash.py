import random

import numpy as np
import pytest
import xxhash

from lodestar.llm import links, simhash
from lodestar.llm.links import connected_components, near_fingerprints


def slow_fingerprint(text: str, size: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    """Smallest member of each node's group, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO\tthree", "a b c d e f a b c d", "É é " * 9, "x " * 300])
def test_fingerprint_matches_bit_counts(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == slow_fingerprint(text, 4)


def test_components_match_brute_force(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(7, i) for i in range(400, 460)]
    found = connected_components(spark.createDataFrame([*edges, (None, 3), (5, 5)], "a long, b long"))
    want = groups(edges, {n for e in edges if e[0] != e[1] for n in e})
    assert {r.node: r.component for r in found.collect()} == want


@pytest.mark.parametrize("tile", [16_384, 8])
def test_every_close_pair_of_fingerprints_is_linked(spark, monkeypatch, tile):
    monkeypatch.setattr(links, "TILE", tile)
    monkeypatch.setattr(links, "SHORT", 16)
    draw = random.Random(9)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for centre in prints[:3]:  # dense groups, and chains of small steps
        prints += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for _ in range(120)]
    prints = list({p - 2**64 if p >> 63 else p for p in prints} | {0, -1})
    array = np.array(prints).view(np.uint64)
    close = np.argwhere(np.bitwise_count(array[:, None] ^ array) <= 4)
    pairs = [(prints[i], prints[j]) for i, j in close if i < j]
    found = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    assert {r.node: r.component for r in found.collect()} == groups(pairs, {n for p in pairs for n in p})


def test_documents_with_nulls_repeats_and_extra_columns(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (None, text, 5),
            (1, "something else entirely here", 6), (None, "alone with no id at all", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 8), (8, 8), (None, 3), (1, 1), (None, None)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_key for r in kept.collect()) == [2, 4, 6, 7]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
