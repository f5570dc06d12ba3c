"""Repaired conversations against all possible edits of short ones."""

import re
from itertools import product

from tidemark.llm import turn_repair


def ways(rows):
    """Every string of edits with up to two inserted turns at a time that gives a right order: (cost, edits, turns)."""
    found = []
    gaps = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    faults, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))

    def extend(i, cost, edits, turns):
        if cost > 4 * len(rows):  # the price of deleting everything
            return
        for gap in gaps:
            added = cost + 3 * len(gap), edits + "I" * len(gap), turns + [(r, "") for r in gap]
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in added[2])):
                    found.append(added)
                continue
            (role, text), (c, e, t) = rows[i], added
            extend(i + 1, c + 4, e + "D", t)
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] else 0
                extend(i + 1, c + more, e + "K", t + [(role, text)])
                for new in ("user", "assistant"):
                    extend(i + 1, c + 3 + more, e + "R", t + [(new, text)])

    extend(0, 0, "", [])
    return min(found)


def test_edits_are_the_cheapest_and_least(spark):
    # Made-up turns: all short sequences of roles, with a few texts of each kind of fault.
    texts = ["Yes.", "Yes.", "and then", " ", "No!"]
    chats = [list(zip(roles, texts[shift:] + texts[:shift])) for n in range(1, 5) for shift in (0, 2)
             for roles in product(["system", "user", "assistant", "tool"], repeat=n)]
    chats = chats[:8] + chats[8::11]
    rows = [(c, t, role, text, "x") for c, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string")
    edits = turn_repair.repair_edits(turns).collect()
    by_chat = {}
    for e in edits:
        by_chat.setdefault(e.conversation, []).append(e)
    for c, chat in enumerate(chats):
        cost, audit, repaired = ways(chat)
        mine = by_chat[c]
        assert (sum(e.cost for e in mine), "".join(e.edit for e in mine)) == (cost, audit), chat
        assert [(e.role, e.text) for e in mine if e.role is not None] == repaired, chat


def test_long_conversation_keeps_few_nodes():
    repair, most, edits = turn_repair.Repair(), 0, 0
    for turn in range(20_000):
        edits += len(list(repair.add(turn_repair.Turn(turn, ("user", "assistant")[turn // 3 % 2], "Yes.", None, False))))
        most = max(most, len(repair.waiting))
    edits += len(list(repair.finish()))
    assert most < 50 and edits >= 20_000


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = turn_repair.repair_edits(spark.createDataFrame([], schema))
    assert turn_repair.repair_summaries(empty).count() == 0
    rows = [(None, None, None, None), (None, 2, "user", "Why?"), (None, 5, "assistant", "So."), (None, 5, "assistant", "So."),
            (1, None, "user", "a" * 300_000)]
    found = {r.conversation: r for r in turn_repair.repair_summaries(
        turn_repair.repair_edits(spark.createDataFrame(rows, schema))).collect()}
    assert (found[None].gaps, found[None].blank, found[None].duplicate, found[None].audit) == (2, 1, 1, "DKKD")
    assert (found[1].gaps, found[1].truncated, found[1].audit, found[1].cost) == (0, 1, "D", 4)
