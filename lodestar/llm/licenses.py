"""License scan: parts of licence texts in documents, found with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.rows import slices, utf8
from lodestar.sources.tables import read_table

# Names whose every occurrence counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices by which the licences are applied, as their authors publish them.
TEMPLATES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "cc-by": "licensed under CC BY 4.0",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
    "cc-by-sa": "licensed under CC BY-SA 4.0",
}
# Words of a match that counts towards a template, and the share of a template that names it.
MIN_MATCH = 3
MIN_COVERAGE = 0.8
# Words of a whole licence text that are reported however long the text is, and the most changed words in a row.
MIN_PART = 20
MAX_GAP = 10

_TO_WORDS = bytes(i if i >= 128 or chr(i).isdigit() or 97 <= i <= 122 else i + 32 if 65 <= i <= 90 else 32
                  for i in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_TO_WORDS).split()


class SuffixAutomaton:
    """All runs of words of several texts; its size is linear in theirs."""

    def __init__(self, texts: list[list[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]  # text to the ends of all occurrences
        for number, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, word)
                state = last
                while state > 0:
                    self.places[state].setdefault(number, []).append(place + 1)
                    state = self.link[state]

    def _add(self, length: int, step: dict, link: int, places: dict) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.places.append(places)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of runs ending in ``word`` after ``state``, apart from longer ones in ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target],
                         {number: list(ends) for number, ends in self.places[target].items()})
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new = self._add(self.length[last] + 1, {}, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.step[last][word])
        return new

    def matches(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each word that ends a match: its place, and the state and length of the longest one."""
        first = self.step[0]
        state = size = 0
        before = -1
        for place in np.flatnonzero(np.fromiter(map(first.__contains__, text), bool, len(text))).tolist():
            word = text[place]
            if place != before + 1:
                state = size = 0
            while word not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            state, size, before = self.step[state][word], size + 1, place
            yield place, state, size


def license_texts() -> dict[str, str]:
    """The bundled licences in full, by label."""
    return {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


class LicenseScanner:
    """Finds phrases, templates and parts of whole licences in texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], whole: dict[str, str] | None = None):
        # Apart from the templates: a longer match in a whole licence would hide that of a template.
        self.whole = [(label, words(text.encode())) for label, text in (whole or {}).items()]
        self.whole_automaton = SuffixAutomaton([text for _, text in self.whole])
        self.labels = [*phrases.values(), *templates]
        texts = [words(t.encode()) for t in (*phrases, *templates.values())]
        self.sizes, self.n_phrases = [len(t) for t in texts], len(phrases)
        self.automaton = SuffixAutomaton(texts)
        # Phrases that end in a state: its own and those of its suffixes.
        self.ends: list[list[int]] = []
        for state in range(len(self.automaton.step)):
            found, at = [], state
            while at > 0:
                found += [p for p in range(self.n_phrases) if self.sizes[p] in self.automaton.places[at].get(p, ())
                          and self.automaton.length[self.automaton.link[at]] < self.sizes[p] <= self.automaton.length[at]]
                at = self.automaton.link[at]
            self.ends.append(found)

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int, float]]]:
        """Number of words, and (label, start, stop, coverage) of phrases and templates."""
        own = words(text)
        matches = list(self.automaton.matches(own))
        spans = [(self.labels[p], place + 1 - self.sizes[p], place + 1, 1.0)
                 for place, state, size in matches for p in self.ends[state] if self.sizes[p] <= size]
        spans += self._chains(_longest(matches))
        parts = self._parts(_longest(self.whole_automaton.matches(own)))
        return len(own), spans + [p for p in parts if not any(
            s[0] == p[0] and s[1] <= p[1] and p[2] <= s[2] for s in spans)]

    def _parts(self, long: Iterator[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Parts of whole licences: matches with at most ``MAX_GAP`` other words between them, here and there."""
        chains: dict[tuple[int, int], tuple[int, int, int]] = {}  # licence and place in it: first word, last word, covered
        found = []

        def close(before: int) -> None:
            for key in [k for k, chain in chains.items() if chain[1] < before]:
                start, stop, covered = chains.pop(key)
                if covered >= min(MIN_PART, MIN_COVERAGE * len(self.whole[key[0]][1])) and 2 * covered >= stop - start:
                    found.append((key[0], start, stop, covered))

        for place, state, size in long:
            start, stop = place + 1 - size, place + 1
            close(start - MAX_GAP)
            new = {}
            for number, ends in self.whole_automaton.places[state].items():
                for end in ends:
                    best = start, stop, size
                    for at in range(end - size - MAX_GAP, end):
                        chain = chains.get((number, at))
                        if chain:
                            more = min(size, stop - chain[1], end - at)  # a match may begin inside the one before
                            if chain[2] + more > best[2]:
                                best = chain[0], stop, chain[2] + more
                    new[number, end] = best
            chains.update(new)
        close(1 << 62)
        spans: list[tuple[int, int, int, int]] = []
        for span in sorted(found, key=lambda s: (-s[3], s)):  # of overlapping parts of a licence, the one that covers most
            if not any(s[0] == span[0] and s[1] < span[2] and span[1] < s[2] for s in spans):
                spans.append(span)
        return [(self.whole[n][0], start, stop, covered / len(self.whole[n][1])) for n, start, stop, covered in sorted(spans)]

    def _chains(self, long: Iterator[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Joins matches that follow each other in the text and in a template."""
        chains: dict[int, list[int]] = {}  # template: first word, last word, place in the template, words covered
        found = []

        def close(number: int) -> None:
            start, stop, _, covered = chains.pop(number)
            if covered >= MIN_COVERAGE * self.sizes[number]:
                found.append((self.labels[number], start, stop, covered / self.sizes[number]))

        for place, state, size in long:
            for number, ends in self.automaton.places[state].items():
                if number < self.n_phrases:
                    continue
                chain = chains.get(number)
                end = next((e for e in ends if chain and e - size >= chain[2]), ends[0])
                start = place + 1 - size
                if chain and (end - size < chain[2] or start < chain[1] or start > chain[1] + self.sizes[number]):
                    close(number)
                    chain = None
                if chain:
                    chain[1:] = [place + 1, end, chain[3] + size]
                else:
                    chains[number] = [start, place + 1, end, size]
        for number in list(chains):
            close(number)
        return found


def _longest(matches: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The matches of at least ``MIN_MATCH`` words that the next word does not extend."""
    last = None
    for match in matches:
        if last and (match[0] != last[0] + 1 or match[2] != last[2] + 1) and last[2] >= MIN_MATCH:
            yield last
        last = match
    if last and last[2] >= MIN_MATCH:
        yield last


@cache
def _scanner(*named: tuple[tuple[str, str], ...]) -> LicenseScanner:
    """A scanner that later tasks of the same worker use again."""
    return LicenseScanner(*map(dict, named))


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, whole: dict[str, str] | None = None) -> DataFrame:
    """Documents (doc_id, text) to doc_id, n_words and spans (label, start, stop, coverage) of word places.

    Every place of a phrase is a span of coverage 1.  Words of a document
    are streamed through an automaton of all templates, which gives the
    longest match that ends at each; matches of at least three words that
    keep a template's order are chained, and a chain that covers 80 % of a
    template is a span.  Of whole licences, every part of at least twenty
    words is a span, unless a template of the same label covers it; its
    coverage is the share of the licence.  Null and empty texts have no words.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    named = tuple(tuple(x.items()) for x in (phrases, templates, license_texts() if whole is None else whole))
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("coverage", pa.float64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*named)
        for batch in slices(batches):
            found = [scanner.scan(text) for text in utf8(batch)]
            spans = [[dict(zip(("label", "start", "stop", "coverage"), s)) for s in some] for _, some in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(spans, pa.list_(span))],
                ["doc_id", "n_words", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_words long, "
              "spans array<struct<label: string, start: long, stop: long, coverage: double>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = license_spans(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["label"].isin(*PHRASES.values()))
    starts = F.transform(base, lambda s: s["start"])

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))
