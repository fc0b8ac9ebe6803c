"""Repairs of made-up, deliberately broken conversations, compared with trying all edits."""

import functools
import random

import pytest

from tillstar.llm import conversation_repair
from tillstar.llm.conversation_repair import repair_conversations, report_repairs

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    for k, (role, text) in enumerate(turns):
        said = (text or "").strip()
        yield ("blank" if not said else "duplicate" if (role, text) in turns[:k]
               else "truncated" if said[-1] not in ".!?" else None)


def cheapest(turns):
    """Cost, edits and what is left, over all ways to edit the turns."""
    faults = list(faults_of(turns))

    @functools.cache
    def best(k, before, inserted):
        ways = [(0, "", ())] if k == len(turns) and before in ("", "a") else []
        for role in ("user", "assistant"):
            if inserted < 3 and role[0] in NEXT[before]:
                cost, edits, left = best(k, role[0], inserted + 1)
                ways.append((cost + 2, "I" + edits, ((role, ""), *left)))
        if k < len(turns):
            cost, edits, left = best(k + 1, before, 0)
            ways.append((cost + 3, "D" + edits, left))
            if faults[k] in (None, "truncated"):
                old, text = turns[k]
                for role, edit, more in ((old or "?", "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if role[0] in NEXT[before]:
                        cost, edits, left = best(k + 1, role[0], 0)
                        ways.append((cost + more + (faults[k] is not None), edit + edits, ((role, text), *left)))
        return min(ways, key=lambda way: way[:2], default=(10 ** 9, "~", ()))

    return best(0, "", 0)


@pytest.mark.parametrize("together", [3, 256])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, together):
    monkeypatch.setattr(conversation_repair, "TURNS_TOGETHER", together)
    rnd = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Hi.", "Why?", "cut off", "", " \n", None, "No. ", "Go!"]
    talks = [[(rnd.choice(roles), rnd.choice(texts)) for _ in range(rnd.randint(1, 12))] for _ in range(150)]
    rows = [(k, n, role, text, 0) for k, talk in enumerate(talks) for n, (role, text) in enumerate(talk)]
    steps = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, step int"))
    found = {}
    for row in steps.orderBy("conv_id", "step").collect():
        found.setdefault(row.conv_id, []).append(row)
    reports = {r.conv_id: r for r in report_repairs(steps).collect()}
    for k, talk in enumerate(talks):
        cost, edits, left = cheapest(talk)
        assert "".join(row.edit for row in found[k]) == edits == reports[k].audit
        assert tuple((row.role, row.text) for row in found[k] if row.role) == left
        assert reports[k].cost == cost
        assert [row.fault for row in found[k] if row.edit != "I"] == list(faults_of(talk))


def test_turns_without_number_or_in_one_place(spark):
    rows = [(None, None, "user", "Hi."), (None, 4, "assistant", "Yes."), (None, 4, "assistant", "Yes."), (None, 7, "user", "x" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    report = report_repairs(repair_conversations(turns)).collect()
    assert [tuple(r)[:8] for r in report] == [(None, 2, 0, 1, 1, 1, 6, "KKDD")]
    assert report_repairs(repair_conversations(turns.limit(0))).collect() == []
