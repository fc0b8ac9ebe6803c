"""Repair the turns of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. Every state that a conversation can be in after its first turns is
an item, derived from an earlier item and one edit. Items wait on an agenda and leave it by
cost, then by their edits in alphabetical order. No edit makes a derivation better, so an item
that leaves has its lightest one, and the first sound ending to leave is the repair.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \\t\\n\\u000b\\f\\r"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# A turn that breaks off and stays costs so much more.
TRUNCATED_COST = 1

# States: nothing said yet, after a system, a user and an assistant turn. What may follow each?
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
NEXT_ROLE = ["user", "user", "assistant", "user"]
SOUND = (START, ASSISTANT)

# Turns repaired at a time. Longer conversations go on from the best repair for every state.
TURNS_TOGETHER = 256


def derive(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows in a state: edit, cost and next state."""
    yield DELETE, COSTS[DELETE], state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if role[:1] in FOLLOWING[state]:
            yield KEEP, COSTS[KEEP] + extra, FOLLOWING[state][role[:1]]
        yield REROLE, COSTS[REROLE] + extra, FOLLOWING[state][NEXT_ROLE[state][0]]


def lightest(axioms: dict[int, tuple[int, str]], turns: list[tuple[str, str | None]], last: bool) -> dict[int, tuple[int, str]]:
    """Cost and edits with which each state can be reached after the turns; if they are the last, only the repair.

    axioms hold the same for the turns before; turns are given as role and fault.
    """
    agenda = [(cost, edits, 0, state) for state, (cost, edits) in axioms.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    reached: dict[int, tuple[int, str]] = {}
    while agenda:
        cost, edits, place, state = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final.add((place, state))
        if place == len(turns):
            if last and state in SOUND:
                return {state: (cost, edits)}
            reached[state] = (cost, edits)
        else:
            for edit, more, following in derive(state, *turns[place]):
                heapq.heappush(agenda, (cost + more, edits + edit, place + 1, following))
        inserted = FOLLOWING[state][NEXT_ROLE[state][0]]
        heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, place, inserted))
    return reached


class Conversation:
    """The turns of one conversation, edited as they arrive.

    Turns wait only until the best repairs for all states agree on what to do with them.
    """

    def __init__(self):
        self.best, self.waiting, self.unread, self.state, self.step = {START: (0, "")}, [], 0, START, 0

    def add(self, turn: tuple) -> list[tuple]:
        self.waiting.append(turn)
        self.unread += 1
        return self.settle(False) if self.unread == TURNS_TOGETHER else []

    def settle(self, last: bool) -> list[tuple]:
        """The edits that are certain: step, edit, turn, old_role, role, text, fault."""
        new = self.waiting[len(self.waiting) - self.unread:]
        self.best, self.unread = lightest(self.best, [(role or "", fault) for _, role, _, fault in new], last), 0
        repairs = [edits for _, edits in self.best.values()]
        low, high = min(repairs), max(repairs)
        certain = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), len(low))
        self.best = {state: (cost, edits[certain:]) for state, (cost, edits) in self.best.items()}
        done, used = [], 0
        for edit in low[:certain]:
            turn, old_role, text, fault = (None, None, "", None) if edit == INSERT else self.waiting[used]
            used += edit != INSERT
            role = None if edit == DELETE else old_role if edit == KEEP else NEXT_ROLE[self.state]
            if role is not None:
                self.state = FOLLOWING[self.state][role[0]]
            done.append((self.step, edit, turn, old_role, role, text, fault))
            self.step += 1
        del self.waiting[:used]
        return done


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the turns they leave.

    turns has conv_id, turn, role and text. A turn's fault is ``blank`` (nothing but white space,
    or null), ``duplicate`` (an earlier turn has its role and text) or ``truncated`` (it doesn't
    end in . ! or ?), whichever comes first. Blank and duplicate turns must go. One row per
    turn or inserted turn: conv_id, step (from 0), edit (K keep, R change the role, D delete, I
    insert), turn, old_role, role (null if deleted), text and fault. The steps of a conversation
    follow each other in one partition. Turns with the same number are taken by role and text,
    those without one come first. A null conv_id is a conversation of its own.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = f"trim(trailing '{SPACES}' from text)"
    marked = (turns.select("conv_id", "turn", "role", "text").withColumn("time", F.row_number().over(same))
              .withColumn("fault", F.expr(f"case when coalesce({said}, '') = '' then 'blank' when time > 1 then 'duplicate' "
                                          f"when right({said}, 1) not in ('.', '!', '?') then 'truncated' end"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "time").drop("time"))
    kinds = {name: marked.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_ = None, None
        for batch in batches:
            edited: list[tuple] = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if open_ is None or conv_id != current:
                    edited += [(current, *step) for step in open_.settle(True)] if open_ else []
                    current, open_ = conv_id, Conversation()
                edited += [(conv_id, *step) for step in open_.add(tuple(turn))]
            yield rows(edited, batch.schema)
            last = batch.schema
        if open_:
            yield rows([(current, *step) for step in open_.settle(True)], last)

    def rows(edited: list[tuple], given: pa.Schema) -> pa.RecordBatch:
        kinds = [given.field("conv_id").type, pa.int64(), pa.string(), given.field("turn").type, *[pa.string()] * 4]
        columns = list(zip(*edited)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["conv_id", "step", "edit", "turn", "old_role", "role", "text", "fault"]
    return marked.mapInArrow(run, f"conv_id {kinds['conv_id']}, step long, edit string, turn {kinds['turn']}, "
                                  "old_role string, role string, text string, fault string")


def report_repairs(steps: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and the letters of its edits, and a digest of what is left.

    steps come straight from repair_conversations(). ``gaps`` counts missing turn numbers,
    ``illegal`` neighbouring turns whose roles may not follow each other. The digest is the
    sha256 of the lines "role:text". Only one step at a time is held, however long a
    conversation is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, step, edit, turn, old_role, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not step:
                    done += [report.row()] if report else []
                    report = Report(conv_id)
                report.add(edit, turn, old_role, role, text, fault)
            kind = batch.schema.field("conv_id").type
            yield rows(done, kind)
        if report:
            yield rows([report.row()], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns, kinds = list(zip(*done)) or [()] * len(names), [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kind = steps.schema["conv_id"].dataType.simpleString()
    return steps.mapInArrow(run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, repaired_sha256 string")


class Report:
    def __init__(self, conv_id):
        self.conv_id, self.faults, self.cost, self.audit = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, []
        self.digest, self.lines, self.first, self.latest, self.turns = hashlib.sha256(), 0, None, None, 0
        self.before, self.illegal = None, 0

    def add(self, edit: str, turn, old_role: str | None, role: str | None, text: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.turns = turn, self.turns + 1
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if role is not None:
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text or ''}").encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
