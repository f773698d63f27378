"""Repairing the order of roles in conversations by aligning them with the roles they should have.

A sound conversation has an optional system turn, then one or more pairs of a user
and an assistant turn; or no turn at all. Apart from the system turn, its roles
are the end of one alternating string, so one alignment matrix (Wagner-Fischer)
holds the cheapest edits towards every length that string may have: cell (i, r)
is the cost of turning the turns from i on into its last r roles. Only a band is
filled (Ukkonen), the cells that a repair no dearer than a simple one may pass.
The edits towards each of the cheapest lengths are traced and compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETAG, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
FAR = 1 << 40
BLANKS = " \t\n\x0b\x0c\r"
LOST = "-"
REPAIR_DDL = "cost long, audit string, turn array<int>, role array<string>"


def _last_role(r: int) -> str:
    """The role that stands r places before the end of an alternating string."""
    return "a" if r % 2 else "u"


def simple_repair_cost(roles: str) -> int:
    """What it costs to keep or retag every turn and insert those that are missing between them."""
    rest = roles[1:] if roles.startswith("s") else roles
    if not rest:
        return 2 * INSERT
    cost, expected = 0, "u"
    for role in rest:
        if role not in "ua":
            cost, role = cost + RETAG, expected
        elif role != expected:
            cost += INSERT
        expected = "u" if role == "a" else "a"
    return cost + (INSERT if expected == "a" else 0)


def cheapest_edits(roles: str, deletes: list[int]) -> tuple[int, str]:
    """The cost of the cheapest edits of turns with these roles, and the edits: D, I, K and R, the least in that order.

    deletes: what it costs to delete each turn, compared with leaving it.
    """
    n = len(roles)
    most = min(simple_repair_cost(roles), sum(deletes))
    # How many more, or fewer, roles than turns can be left without costing more than that.
    above, below = most // INSERT, int(np.searchsorted(np.cumsum(sorted(deletes)), most, side="right"))
    shift = np.arange(-below, above + 1)
    cost = np.full((n + 1, len(shift) + 1), FAR, dtype=np.int64)
    cost[n, :-1] = np.where(shift >= 0, INSERT * shift, FAR)
    for i in range(n - 1, -1, -1):
        r = n - i + shift
        put = np.where((r % 2 == 1) == (roles[i] == "a"), 0, RETAG) if roles[i] in "ua" else RETAG
        here = np.minimum(cost[i + 1, :-1] + np.where(r >= 1, put, FAR), cost[i + 1, 1:] + deletes[i])
        here = np.where(r >= 0, here, FAR)
        cost[i, :-1] = np.minimum(np.minimum.accumulate(here - INSERT * shift) + INSERT * shift, FAR)

    def at(i: int, r: int) -> int:
        k = r - (n - i) + below
        return int(cost[i, k]) if r >= 0 and 0 <= k < len(shift) else FAR

    def trace(i: int, r: int) -> str:
        edits = []
        while i < n or r:
            if i < n and at(i, r) == at(i + 1, r) + deletes[i]:
                edits.append("D")
                i += 1
            elif r and at(i, r) == at(i, r - 1) + INSERT:
                edits.append("I")
                r -= 1
            else:
                edits.append("K" if roles[i] == _last_role(r) else "R")
                i, r = i + 1, r - 1
        return "".join(edits)

    # A kept system turn comes first, so all turns before it go.
    starts = [("", 0, 0, 0)] + [("D" * i + "K", sum(deletes[:i]), i + 1, 2) for i, role in enumerate(roles) if role == "s"]
    ends = [(before + at(i, r), edits, i, r) for edits, before, i, least in starts for r in range(least, n - i + above + 1, 2)]
    best = min(end[0] for end in ends)
    return best, min(edits + trace(i, r) for total, edits, i, r in ends if total == best)


@lru_cache(maxsize=1 << 16)
def repair_turns(turns: str) -> tuple[int, str, list[int | None], list[str | None]]:
    """(cost, audit, turn, role) for a conversation with one letter for each turn.

    Letters: s, u and a for system, user and assistant, x for any other role,
    a capital for a text that is cut short, and - for a turn that must go.
    turn and role describe the repaired conversation: the place of the turn,
    null if inserted, and its new role, null if kept.
    """
    left = [i for i, t in enumerate(turns) if t != LOST]
    cost, edits = cheapest_edits("".join(turns[i].lower() for i in left), [DELETE - CUT_SHORT * turns[i].isupper() for i in left])
    cost += CUT_SHORT * sum(t.isupper() for t in turns) + DELETE * turns.count(LOST)
    lost = len(turns) - len(turns.lstrip(LOST))
    audit, at, kept = ["D" * lost], lost, []
    for edit in edits:
        audit.append(edit)
        if edit != "D":
            kept.append((None if edit == "I" else at, edit))
        if edit != "I":
            at += 1
            while at < len(turns) and turns[at] == LOST:
                audit.append("D")
                at += 1
    roles = [None if edit == "K" else {"u": "user", "a": "assistant"}[_last_role(len(kept) - k)] for k, (_, edit) in enumerate(kept)]
    return cost, "".join(audit), [turn for turn, _ in kept], roles


def _repair(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair_turns(t) for t in turns], columns=["cost", "audit", "turn", "role"])


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text), with its faults and its repair.

    Turns are read in the order of turn (nulls first, equal ones by role and
    text). The first fault of a turn counts: ``blank`` without visible text,
    ``duplicate`` where an earlier turn has its role and text, ``truncated``
    where the text doesn't end in ``.``, ``!`` or ``?``. ``gaps`` counts the
    numbers missing between the first and last turn, ``illegal`` the neighbours
    whose roles don't follow each other.

    The cheapest repair keeps turns (0), changes roles to user or assistant (3),
    deletes turns (4; blank and duplicate ones always) and inserts empty ones
    (3); a truncated turn that stays adds 3. ``cost`` is its sum, ``audit`` its
    edits by initial, the least in alphabetical order among equals, and
    ``repaired`` the resulting turns (role, text).

    A null role or text counts as one space; null ids form one conversation.
    Other columns are ignored. One task reads a conversation whole: the texts
    stay in the JVM, the alignment takes a letter for each turn, and memory in
    proportion to the turns times the cost of a simple repair.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(end == "", "blank").when(F.col("seen"), "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("seen", seen).withColumn("fault", fault)
    found = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen", "fault"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    letter = lambda t: F.when(_initial(t["role"]).isin("s", "u", "a"), _initial(t["role"])).otherwise("x")
    letters = F.transform("turns", lambda t: F.when(t["fault"].isin("blank", "duplicate"), LOST).when(t["fault"] == "truncated", F.upper(letter(t))).otherwise(letter(t)))
    neighbours = F.transform("turns", lambda t, i: F.concat(_initial(t["role"]), _initial(F.get("turns", i + 1)["role"])))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull()))
    found = found.withColumn("repair", F.pandas_udf(_repair, REPAIR_DDL)(F.array_join(letters, "")))
    kept = F.arrays_zip(F.col("repair.turn").alias("turn"), F.col("repair.role").alias("role"))
    own = lambda k, name: F.get("turns", k["turn"])[name]
    return found.select(
        "conv_id",
        F.coalesce(F.col("span") - F.array_size(numbers), F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        F.array_size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform(kept, lambda k: F.struct(F.coalesce(k["role"], own(k, "role")).alias("role"), F.coalesce(own(k, "text"), F.lit("")).alias("text"))).alias("repaired"),
    )
