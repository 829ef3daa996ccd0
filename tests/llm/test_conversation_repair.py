import hashlib
import random
import re
from itertools import product

import pytest

from lodestar.llm.conversation_repair import cheapest_repair, repair_report


def brute_force(turns):
    """The cheapest edits by trying all, with up to two inserted turns at each place."""
    best = None
    slots = [("", "u", "a", "ua", "au")] * (len(turns) + 1)
    choices = [[("D", "", 4)] if fault in ("blank", "duplicate") else
               [("D", "", 4), ("K", initial, 3 * (fault == "truncated")), ("R", "u", 3 + 3 * (fault == "truncated")),
                ("R", "a", 3 + 3 * (fault == "truncated"))] for initial, fault in turns]
    for edits in product(*choices):
        base = sum(e[2] for e in edits)
        if best and base > best[0]:
            continue
        for inserted in product(*slots):
            cost = base + 3 * sum(map(len, inserted))
            if best and cost > best[0]:
                continue
            roles = inserted[0] + "".join(e[1] + s for e, s in zip(edits, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(inserted[0]) + "".join(e[0] + "I" * len(s) for e, s in zip(edits, inserted[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_edits_match_trying_all(seed):
    draw = random.Random(seed)
    faults = [None, None, None, "truncated", "blank", "duplicate"]
    turns = [(draw.choice("suuaaat"), draw.choice(faults)) for _ in range(draw.randint(0, 4))]
    assert cheapest_repair(iter(turns)) == brute_force(turns)


def test_long_conversation():
    turns = [("u", None), ("a", None)] * 50_000
    assert cheapest_repair(iter([("s", None), *turns])) == (0, "K" * 100_001)


def report(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_repaired_text(spark):
    # Conversations made up for the test, one for each kind of fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Hi!"), (2, 4, "user", "Hi!"), (2, 5, "assistant", "Well"), (2, 6, "assistant", " \t\n"),
            (3, None, None, None), (None, 1, "user", "Lost."),
            (4, 0, "assistant", "Sure. \n"), (4, 1, "tool", "é?"),
            (5, 2, "user", "Alone."), (5, 2, "user", "Alone.")]
    assert report(spark, rows) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 11, "KDKD", sha("user:Hi!", "assistant:Well")),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        4: (0, 0, 0, 0, 1, 6, "RR", sha("user:Sure. \n", "assistant:é?")),
        5: (0, 0, 1, 0, 1, 7, "KDI", sha("user:Alone.", "assistant:")),
    }


def test_no_conversations(spark):
    assert report(spark, []) == {}
