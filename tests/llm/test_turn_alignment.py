"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache

from measure_lake.llm import turn_alignment

#: What follows which role in a sound conversation; the last role must be the assistant's.
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def least_repair(turns: str) -> tuple[int, str]:
    """The least (cost, audit) of all edits that lead to a sound conversation."""

    @lru_cache(None)
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        steps = []
        if i < len(turns):
            steps.append((4, "D", i + 1, last, 0))
            cut = 3 * turns[i].isupper()
            if turns[i] != "-":
                own = turns[i].lower()
                steps.append((cut, "K", i + 1, own, 0))
                steps += [(cut + 3, "R", i + 1, new, 0) for new in "ua" if new != own]
        if inserted < 3:
            steps += [(3, "I", i, new, inserted + 1) for new in "ua"]
        for cost, edit, j, role, n in steps:
            if edit == "D" or (last, role) in NEXT:
                more, edits = rest(j, role, n)
                found.append((cost + more, edit + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_edits_match_a_search_over_all_edits():
    rng = random.Random(3)
    cases = ["", "s", "-", "S", "us", "ssua", "aaaa", "x"] + ["".join(rng.choices("suaxSUA-", k=rng.randint(1, 12))) for _ in range(1500)]
    assert [(t, turn_alignment.repair_turns(t)[:2]) for t in cases] == [(t, least_repair(t)) for t in cases]


def test_long_conversations_keep_their_turns():
    cost, audit, turns, roles = turn_alignment.repair_turns("s" + "ua" * 3000 + "a" + "ua" * 2000)
    assert (cost, set(audit[:6001]), len(audit)) == (3, {"K"}, 10_003)
    assert roles.count("user") == 1 and turns.count(None) == 1


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes"), (1, 1, "assistant", "Yes"), (1, 4, "user", " \t"), (1, 5, "user", "Why?"),
        (2, None, "system", "Be kind."), (2, 0, "user", "Go!"), (2, 1, "assistant", "Gone. "),
        (3, 0, None, None), (None, 7, "tool", "a" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    found = {r["conv_id"]: r for r in turn_alignment.repair_conversations(turns).collect()}
    facts = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, r in found.items()}
    assert facts == {
        1: (2, 1, 1, 1, 2, 14, "KKDDKI"),
        2: (0, 0, 0, 0, 0, 0, "KKK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in found[1]["repaired"]] == [("user", "Hi."), ("assistant", "Yes"), ("user", "Why?"), ("assistant", "")]
    assert turn_alignment.repair_conversations(turns.limit(0)).collect() == []
