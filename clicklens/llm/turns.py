"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation reads ``(s?(ua)+)?`` by the initials of its roles.  Its
turns are aligned with such a string of every feasible length by edit distance
(Wagner and Fischer).  A quick repair gives a first cost; alignments that would
cost more lie outside a band around the diagonal and are never looked at
(Ukkonen).  All cheapest alignments are traced back and the first of them in
the order of their letters is taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT = 4, 3, 3, 3
NEVER = 1 << 40  # more than any repair costs
SPACE = r"\x20\x09-\x0D"


def quick_cost(roles: str, faults: str) -> int:
    """Cost of repairing turn by turn: a missing partner is inserted, a foreign role is replaced."""
    cost, kept = 0, ""
    for role, fault in zip(roles, faults):
        if fault in "bd":
            cost += DELETE
            continue
        cost += CUT * (fault == "t")
        if role == "s" and not kept:
            kept = "s"
            continue
        due = "a" if kept[-1:] == "u" else "u"
        if role not in "ua":
            cost, role = cost + REROLE, due
        elif role != due:
            cost += INSERT
        kept = role
    cost += {"u": INSERT, "s": 2 * INSERT}.get(kept, 0)
    return min(cost, DELETE * len(roles))


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits (``D``elete, ``I``nsert, ``K``eep, ``R``erole) of the cheapest repair, the first by letters.

    ``roles`` holds each turn's initial, ``faults`` its fault: ``b``lank and
    ``d``uplicate turns must go, a ``t``runcated one costs extra if it stays.
    Targets of all lengths end alike, so one matrix serves them: ``cost(i, r)``
    is that of turning the turns from ``i`` on into the last ``r`` roles.
    """
    n = len(roles)
    must = np.array([f in "bd" for f in faults], bool)
    extra = np.array([CUT * (f == "t") for f in faults], np.int64)
    slack = quick_cost(roles, faults) - DELETE * int(must.sum()) - int(extra[~must].sum())
    left = np.append(np.cumsum(~must[::-1])[::-1], 0)  # turns from i on that may stay
    low, high = np.maximum(left - slack, 0), left + slack // INSERT
    width = int(high[0]) + 1
    steps = INSERT * np.arange(width)
    below = np.full(width + 1, NEVER)  # below[r + 1] is the cost of the row after this one
    below[1 : high[n] + 2] = steps[: high[n] + 1]
    rows = [None] * n + [below[1 : high[n] + 2].copy()]
    for i in range(n - 1, -1, -1):
        a, b = int(low[i]), int(high[i]) + 1
        cost = below[a + 1 : b + 1] + DELETE
        if not must[i]:
            keep = np.full(b - a, int(extra[i]) + REROLE)
            if roles[i] in "ua":
                keep[(a + (roles[i] == "u")) % 2 ^ 1 :: 2] -= REROLE  # the last role is an assistant's
            cost = np.minimum(cost, below[a:b] + keep)
        cost = np.minimum.accumulate(cost - steps[a:b]) + steps[a:b]
        rows[i] = cost
        below[:] = NEVER
        below[a + 1 : b + 1] = cost

    def cost(i: int, r: int) -> int:
        return int(rows[i][r - low[i]]) if low[i] <= r <= high[i] else NEVER

    def edits(i: int, r: int) -> str:
        out = []
        while i < n or r:
            here = cost(i, r)
            if i < n and DELETE + cost(i + 1, r) == here:
                out.append("D")
                i += 1
            elif r and INSERT + cost(i, r - 1) == here:
                out.append("I")
                r -= 1
            else:
                out.append("K" if roles[i] == "au"[r % 2 == 0] else "R")
                i, r = i + 1, r - 1
        return "".join(out)

    starts = [(cost(0, r), "", 0, r) for r in range(int(low[0]) + int(low[0]) % 2, width, 2)]
    for i in range(n):  # a system turn can lead if all turns before it go
        if roles[i] == "s" and not must[i] and DELETE * i <= slack + DELETE * int(must.sum()) + int(extra.sum()):
            spent = DELETE * i + int(extra[i])
            starts += [(spent + cost(i + 1, r), "D" * i + "K", i + 1, r) for r in range(max(2, int(low[i + 1]) + int(low[i + 1]) % 2), int(high[i + 1]) + 1, 2)]
    best = min(s[0] for s in starts)
    return best, min(first + edits(i, r) for c, first, i, r in starts if c == best)


def _repairs(roles: pa.Array, faults: pa.Array) -> pa.Array:
    """Cost and edits of the repair, and for each turn of the result its old place (NULL: new) and new role (NULL: the old one)."""
    out = []
    for r, f in zip(roles.to_pylist(), faults.to_pylist()):
        cost, audit = cheapest_repair(r, f)
        turn, role, at, user = [], [], 0, True
        for edit in audit:
            if edit != "D":
                system = edit == "K" and r[at] == "s"
                turn.append(None if edit == "I" else at)
                role.append(None if edit == "K" else "user" if user else "assistant")
                user = user if system else not user
            at += edit != "I"
        out.append({"cost": cost, "audit": audit, "turn": turn, "role": role})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turn", pa.list_(pa.int32())), ("role", pa.list_(pa.string()))]))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the edits that mend it and the ``repaired`` turns.

    ``gaps`` counts turn numbers that are missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbours whose roles cannot follow each other.
    ``cost`` and ``audit`` give the cheapest edits, ``repaired`` an array of
    ``role`` and ``text``.

    A conversation is handled as a whole, as its turns have to be read in
    order; the alignment itself sees two letters per turn, never a text, and
    needs memory for its turns times the number of its role faults.

    Odd input: turns are ordered by number, NULL first, and by role and text
    where numbers repeat.  NULL roles and texts read as one space, which is a
    foreign role and a blank text.  A NULL id is a conversation of its own.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(F.col("copy") > 1, "d").when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("-")
    rows = rows.withColumn("copy", copy).select("conv_id", F.struct("turn", "role", "text", "copy", initial.alias("initial"), fault.alias("fault")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"), (F.max("row.turn") - F.min("row.turn") + 1).alias("span"))
    joined = lambda part: F.array_join(F.transform("rows", part), "")
    whole = whole.select("conv_id", "rows", "span", joined(lambda r: r.initial).alias("roles"), joined(lambda r: r.fault).alias("faults"))
    whole = whole.withColumn("fix", F.arrow_udf(_repairs, "struct<cost: long, audit: string, turn: array<int>, role: array<string>>")("roles", "faults"))
    numbers = F.size(F.array_distinct(F.filter(F.transform("rows", lambda r: r.turn), lambda t: t.isNotNull())))
    count = lambda pattern, column="faults": F.regexp_count(column, F.lit(pattern)).cast("long")
    old = lambda at: F.get("rows", at)
    mended = F.zip_with("fix.turn", "fix.role", lambda at, role: F.struct(F.coalesce(role, old(at).role).alias("role"), F.coalesce(old(at).text, F.lit("")).alias("text")))
    return whole.select(
        "conv_id",
        F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        (F.length("roles") - 1 - count("(?=su|ua|au)", "roles")).cast("long").alias("illegal"),
        F.col("fix.cost").alias("cost"),
        F.col("fix.audit").alias("audit"),
        mended.alias("repaired"),
    )


def conversation_text(repaired: str = "repaired") -> Column:
    """Repaired turns as ``role:text``, one per line."""
    return F.array_join(F.transform(repaired, lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
