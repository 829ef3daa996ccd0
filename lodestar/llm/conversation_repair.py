"""Repairs the order of speakers in conversations with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import hashed_lists, stored

# What may follow what: a repaired conversation is an optional system turn, then pairs of user and assistant.
# The symbols of the grammar are (from, to), and each derives (from, between) (between, to).
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
COMPLETE = START, AFTER_ASSISTANT
NAMES = {"u": "user", "a": "assistant"}
# Costs of the edits.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPACE = " \t\n\x0b\x0c\r"

Span = dict[tuple[int, int], tuple[int, str]]  # the cheapest edits that lead from one symbol to another


def _cheapest(cells: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Span:
    best: Span = {}
    for key, cell in cells:
        if key not in best or cell < best[key]:
            best[key] = cell
    return best


def joined(left: Span, right: Span) -> Span:
    """The cheapest edits of two neighbouring spans together; of equal costs the first in ASCII order."""
    return _cheapest(((a, c), (x + y, s + t)) for (a, b), (x, s) in left.items()
                     for (start, c), (y, t) in right.items() if b == start)


def _inserted() -> Span:
    """No turn, or turns that are only inserted."""
    one = {(a, b): (INSERT, "I") for (a, role), b in NEXT.items() if role in NAMES}
    span: Span = {(a, a): (0, "") for a in range(4)}
    while (wider := _cheapest([*span.items(), *joined(span, one).items()])) != span:
        span = wider
    return span


INSERTED = _inserted()


def turn_span(initial: str, fault: str | None) -> Span:
    """What may be done about one turn, after any inserted ones."""
    cells = [((a, a), (DELETE, "D")) for a in range(4)]
    if fault in (None, "truncated"):
        more = TRUNCATED if fault else 0
        cells += [((a, b), (more, "K")) for (a, role), b in NEXT.items() if role == initial]
        cells += [((a, b), (more + REROLE, "R")) for (a, role), b in NEXT.items() if role in NAMES]
    return joined(INSERTED, _cheapest(cells))


def cheapest_repair(turns: Iterator[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits (K keep, R other role, D delete, I insert) for turns (initial of the role, fault).

    Spans of equal length are joined as soon as there are two of them, so a
    conversation of n turns takes n joins and holds the logarithm of n spans.
    """
    spans: list[tuple[int, Span]] = []
    known: dict[tuple[str, str | None], Span] = {}
    for turn in turns:
        if turn not in known:
            known[turn] = turn_span(*turn)
        spans.append((1, known[turn]))
        while len(spans) > 1 and spans[-2][0] == spans[-1][0]:
            size, right = spans.pop()
            spans[-1] = 2 * size, joined(spans[-1][1], right)
    whole = INSERTED
    for _, span in reversed(spans):
        whole = joined(span, whole)
    return min(whole[START, end] for end in COMPLETE if (START, end) in whole)


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds place (from 1, by turn, nulls first) and fault: blank, duplicate, truncated or null.

    Only the first fault that fits counts.  A null role or text is empty.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = F.col("turn").asc_nulls_first(), "role", "text"
    ended = F.rtrim("text", F.lit(_SPACE))
    placed = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("place")
    return placed.withColumn("seen", F.row_number().over(same)).withColumn("fault", F.when(ended == "", "blank").when(F.col("seen") > 1, "duplicate")
                             .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated")).drop("seen")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted light rows of conversations to a row for each edit, and one of place 0 with the figures."""
    columns = "conv_id", "place", "turn", "initial", "fault"
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))

    def found() -> Iterator[dict]:
        for conv, turns in groupby(rows, key=lambda row: row[0]):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            seen = {"distinct": 0, "illegal": 0, "first": None, "last": None}
            initials: list[str] = []

            def checked() -> Iterator[tuple[str, str | None]]:
                for _, _, turn, initial, fault in turns:
                    if fault:
                        faults[fault] += 1
                    if turn is not None and turn != seen["last"]:
                        seen["distinct"] += 1
                        seen["last"] = turn
                        if seen["first"] is None:
                            seen["first"] = turn
                    if initials and initials[-1] + initial not in ("su", "ua", "au"):
                        seen["illegal"] += 1
                    initials.append(initial)
                    yield initial, fault

            cost, audit = cheapest_repair(checked())
            gaps = seen["last"] - seen["first"] + 1 - seen["distinct"] if seen["distinct"] else 0
            yield {"conv_id": conv, "place": 0, "gaps": gaps, **faults, "illegal": seen["illegal"], "cost": cost,
                   "audit": audit}
            place, at, inserted = 1, START, []
            for edit in audit:
                role = "a" if at == AFTER_USER else "u"
                if edit == "I":
                    inserted.append(NAMES[role])
                else:
                    yield {"conv_id": conv, "place": place, "inserted": inserted, "edit": edit, "role": NAMES[role]}
                    role = initials[place - 1] if edit == "K" else role
                    place, inserted = place + 1, []
                if edit != "D":
                    at = NEXT[at, role]
            if inserted:
                yield {"conv_id": conv, "place": place, "inserted": inserted}

    edits = found()
    while some := list(islice(edits, 10_000)):
        yield pa.RecordBatch.from_pylist(some, _EDITS)


_EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int32()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("inserted", pa.list_(pa.string())), ("edit", pa.string()), ("role", pa.string())])


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations (conv_id, turn, role, text) repaired: a report, and the turns that result.

    The report has a row per conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours whose roles may not follow each other), cost and
    audit (the edits' initials in order).  Turns are kept, given another
    role, deleted or inserted without text so that the roles read as an
    optional system turn and pairs of user and assistant, at the least cost;
    of equal costs the audit that is first in ASCII order wins.  Blank and
    repeated turns go.  The result has conv_id, place and part (its order),
    role and text.

    Roles are told apart by their first letter.  Null roles and texts are
    empty, null turn numbers come first, turns of equal number are ordered by role
    and text, and rows without conv_id are ignored.
    """
    checked = stored(with_faults(turns.where("conv_id is not null")), "turns")
    light = checked.select(F.col("conv_id").cast("long"), "place", F.col("turn").cast("long"),
                           F.left("role", F.lit(1)).alias("initial"), "fault")
    edits = stored(light.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repairs, (
        "conv_id long, place int, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, inserted array<string>, edit string, role string")), "edits")
    report = edits.where("place = 0").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                             "audit")
    changes = edits.where("place > 0")
    inserted = changes.select("conv_id", "place", F.posexplode("inserted").alias("part", "role")).withColumn(
        "text", F.lit(""))
    stay = changes.where("edit in ('K', 'R')").select("conv_id", "place", "edit", F.col("role").alias("other"))
    kept = checked.join(stay, ["conv_id", "place"]).select(
        "conv_id", "place", F.lit(3).alias("part"), F.when(F.col("edit") == "R", F.col("other")).otherwise(
            F.col("role")).alias("role"), "text")  # at most two are inserted before it
    return report, inserted.unionByName(kept)


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repaired_conversations`` with repaired_sha256, the hash of the lines ``role:text`` that result."""
    report, repaired = repaired_conversations(turns)
    line = F.concat("role", F.lit(":"), "text")
    hashes = hashed_lists(repaired, "conv_id", ["place", "part"], line, "\n")
    nothing = F.sha2(F.lit(b""), 256)
    return report.join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
