"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from churnkit.llm.conversations import plan_edits, repair_report


def search_edits(turns):
    """(cost, edits, roles after them) of the best plan, by trying every one."""
    at_most = 2 * len(turns) // 5
    insertions = [list(zip(places, roles)) for n in range(at_most + 1)
                  for places in itertools.combinations_with_replacement(range(len(turns) + 1), n)
                  for roles in itertools.product("ua", repeat=n)]
    choices = []
    for role, fault in turns:
        extra = 5 * (fault == "truncated")
        stay = [] if fault in ("blank", "duplicate") else [("K", role, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append([("D", "", 2), *stay])
    best = None
    for edits in itertools.product(*choices):
        for inserted in insertions:
            audit = roles = ""
            for k in range(len(turns) + 1):
                new = "".join(role for place, role in inserted if place == k)
                edit = edits[k] if k < len(turns) else ("", "", 0)
                audit, roles = audit + "I" * len(new) + edit[0], roles + new + edit[1]
            cost = sum(e[2] for e in edits) + 5 * len(inserted)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, roles
    return best


def test_plan_is_the_least_of_all():
    rng = random.Random(3)
    for _ in range(120):
        turns = [(rng.choice("uuaas "), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(rng.randint(0, 5))]
        cost, plan = plan_edits(reversed(turns))
        found = cost, "".join(e for e, _ in plan), "".join(r for e, r in plan if e != "D")
        assert found == search_edits(turns), turns


def test_long_conversation_takes_little_time():
    cost, plan = plan_edits(("au"[k % 2], "") for k in range(100_001))
    assert (cost, len(plan)) == (2, 100_001)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", " \t\n"), (2, 4, "assistant", "Fine! "),
        (3, None, None, None), (3, None, "user", "cut off"), (3, 7, "assistant", "Sure."),
        (4, 5, "user", "Why?"), (4, 6, "assistant", "So."), (4, 7, "user", "And?"), (4, 8, "user", "漢字."),
    ]
    return spark.createDataFrame([(*r, "extra") for r in rows],
                                 "conv_id bigint, turn bigint, role string, text string, cost string").repartition(3)


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark, turns):
    every = spark.createDataFrame([(k,) for k in (1, 2, 2, 3, 4, 9)], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, every).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Rules.", "user:Hello?", "assistant:Yes.")),
        2: (2, 1, 1, 0, 2, 4, "KDDK", digest("user:One.", "assistant:Fine! ")),
        3: (0, 1, 0, 1, 1, 6, "DDD", digest()),
        4: (0, 0, 0, 0, 1, 1, "KKKR", digest("user:Why?", "assistant:So.", "user:And?", "assistant:漢字.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_empty_table(turns):
    none = turns.where("false")
    assert repair_report(none, none).collect() == []
