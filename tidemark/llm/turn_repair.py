"""Chat transcripts put into the order that training needs: a system turn or none, then user and assistant by turns.

Rows may be kept, given another role or deleted, and empty turns may be inserted; the
cheapest way is found by a Viterbi search over what was said last. Each state of the search
has one surviving way to it. The survivors form a tree whose nodes count their references:
as soon as only one node of the oldest row is left, all survivors have it as an ancestor,
so its edits are final and go out. A task thus holds only the rows still in question,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a kept turn costs that breaks off in the middle of a sentence.
TRUNCATED_COST = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: States: nothing said yet, or who spoke last. Only an assistant or nobody may speak last in the end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: (state, other, cost): whatever may follow the first state may follow the other one at this extra cost at most.
DETOURS = [(NOTHING, ASSISTANT, COST[DELETE]), (SYSTEM, ASSISTANT, 0), (USER, ASSISTANT, COST[INSERT]),
           (ASSISTANT, USER, COST[INSERT]), (NOTHING, USER, COST[INSERT] + COST[DELETE]), (SYSTEM, USER, COST[INSERT])]
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
#: Rows and characters of text that leave a task at a time.
BATCH_ROWS, BATCH_CHARS = 10_000, 16 << 20


class Turn(NamedTuple):
    """A row of a conversation with what is wrong with it, if anything."""

    turn: object
    role: str
    text: str
    fault: str | None
    illegal: bool


class Node:
    """A surviving way to a state after some row: the edits at that row, and the node before it.

    ``row_nodes`` are all nodes of the row that are still in the tree.
    """

    __slots__ = ("before", "edits", "row_nodes", "references")

    def __init__(self, before: Node | None, edits: str, row_nodes: list[Node]):
        self.before, self.edits, self.row_nodes, self.references = before, edits, row_nodes, 1
        row_nodes.append(self)
        if before:
            before.references += 1

    def release(self) -> None:
        """Takes one reference away; nodes without any leave the tree."""
        node = self
        while node:
            node.references -= 1
            if node.references:
                return
            node.row_nodes.remove(node)
            node = node.before


def inserted(state: int, turns: int) -> int:
    """The state after ``turns`` empty turns of whoever is next."""
    for _ in range(turns):
        state = ANSWER[state]
    return state


@cache
def steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Ways past a row: (state before, state after, cost, edits), the cheapest and then least edits of each pair."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        for turns in range(3):
            state = inserted(start, turns)
            ways = [(state, DELETE)]
            if fault not in ("blank", "duplicate"):
                ways.append((ANSWER[state], REROLE))
                said = INITIALS.get(initial)
                if said == ANSWER[state] or (said == SYSTEM and state == NOTHING):
                    ways.append((said, KEEP))
            for end, edit in ways:
                cost = turns * COST[INSERT] + COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                way = cost, INSERT * turns + edit
                best[start, end] = min(way, best.get((start, end), way))
    return [(start, end, cost, edits) for (start, end), (cost, edits) in best.items()]


class Repair:
    """The search over one conversation, fed with its rows in order."""

    def __init__(self) -> None:
        # For each reachable state: cost, place among the survivors in the order of their edits, and node.
        self.survivors = {NOTHING: (0, 0, Node(None, "", []))}
        self.waiting: deque[tuple[Turn, list[Node]]] = deque()
        self.said = NOTHING

    def add(self, row: Turn) -> Iterator[tuple]:
        """Takes the next row; gives the edits that are now final.

        Of two ways to a state at equal cost, the one with the lesser string of edits
        survives. No survivor's string begins with another's, as each has an edit for
        every row, so strings that differ earlier keep their order whatever follows. The
        order of the survivors therefore stands for comparing their whole strings. A way
        that can no longer become the cheapest does not survive.
        """
        best: dict[int, tuple[int, int, str, int]] = {}
        for start, end, cost, edits in steps(row.role[:1], row.fault):
            if start in self.survivors:
                total, order, _ = self.survivors[start]
                way = total + cost, order, edits, start
                best[end] = min(way, best.get(end, way))
        least = {end: way[0] for end, way in best.items()}
        for end, other, cost in DETOURS:
            if end in best and other in best and least[end] > least[other] + cost:
                del best[end]
        nodes: list[Node] = []
        by_edits = sorted(best, key=lambda end: best[end][1:3])
        survivors = {end: (best[end][0], order, Node(self.survivors[best[end][3]][2], best[end][2], nodes))
                     for order, end in enumerate(by_edits)}
        for _, _, node in self.survivors.values():
            node.release()
        self.survivors = survivors
        self.waiting.append((row, nodes))
        return self._final()

    def finish(self) -> Iterator[tuple]:
        """The remaining edits, once there are no more rows."""
        ends = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        _, _, last = min((cost + ends[s] * COST[INSERT], order, s) for s, (cost, order, _) in self.survivors.items())
        for state, (_, _, node) in self.survivors.items():
            if state != last:
                node.release()
        yield from self._final()
        for _ in range(ends[last]):
            yield self._insert()

    def _final(self) -> Iterator[tuple]:
        while self.waiting and len(self.waiting[0][1]) == 1:
            row, (node,) = self.waiting.popleft()
            node.before = None
            for edit in node.edits:
                yield self._insert() if edit == INSERT else self._edited(row, edit)

    def _insert(self) -> tuple:
        self.said = ANSWER[self.said]
        return INSERT, COST[INSERT], None, False, None, ROLES[self.said], ""

    def _edited(self, row: Turn, edit: str) -> tuple:
        if edit == DELETE:
            return edit, COST[edit], row.fault, row.illegal, row.turn, None, None
        self.said = ANSWER[self.said] if edit == REROLE else INITIALS[row.role[:1]]
        cost = COST[edit] + (TRUNCATED_COST if row.fault == "truncated" else 0)
        return edit, cost, row.fault, row.illegal, row.turn, row.role if edit == KEEP else ROLES[self.said], row.text


class _Rows:
    """Rows gathered into record batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.chars = schema, [], 0

    def add(self, conversation: object, edits: Iterator[tuple]) -> None:
        for edit in edits:
            self.rows.append((conversation, *edit))
            self.chars += len(edit[-1] or "")

    def batches(self, least_rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
        """What has been gathered, if it is enough for a batch."""
        if self.rows and (len(self.rows) >= least_rows or self.chars >= BATCH_CHARS):
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.chars = [], 0


def _edits(schema: pa.Schema):
    """A function from sorted rows (conversation, turn, role, text, seen) to the edits of their conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, repair, current, before = _Rows(schema), None, None, None
        for batch in batches:
            for conversation, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conversation != current:
                    if repair:
                        out.add(current, repair.finish())
                    repair, current, before = Repair(), conversation, None
                said, initial = text.rstrip(WHITE_SPACE), role[:1]
                fault = "blank" if not said else "duplicate" if seen else "truncated" if said[-1] not in ".!?" else None
                illegal = before is not None and (before, initial) not in LEGAL
                out.add(conversation, repair.add(Turn(turn, role, text, fault, illegal)))
                before = initial
                yield from out.batches()
        if repair:
            out.add(current, repair.finish())
        yield from out.batches(1)

    return run


def repair_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation a system turn or none, then pairs of user and assistant.

    One row per edit, those of a conversation together and in order: ``conversation``,
    ``edit`` (K keep, R give another role, D delete, I insert an empty turn), ``cost``,
    ``fault`` of the row (``blank``, ``duplicate`` of an earlier role and text,
    ``truncated`` before the end of a sentence, or null), ``illegal`` (whether its role may
    not follow the one before), ``turn``, and ``role`` and ``text`` as repaired (null if
    deleted). Blank and duplicate turns are always deleted. Among equally cheap ways, the
    one whose string of edits comes first is taken.

    Turns are ordered by number, nulls first, then by role and text. A null role or text
    counts as empty; rows with a null conversation form one conversation. Other columns are
    ignored. No row gives no edit.
    """
    empty = F.lit("")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), empty).alias("role"), F.coalesce(F.col(text), empty).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    rows = rows.repartition("conversation").withColumn("seen", F.row_number().over(same) > 1)
    rows = rows.sortWithinPartitions("conversation", "turn", "role", "text", "seen")
    schema = T.StructType([
        T.StructField("conversation", rows.schema["conversation"].dataType), T.StructField("edit", T.StringType()),
        T.StructField("cost", T.LongType()), T.StructField("fault", T.StringType()),
        T.StructField("illegal", T.BooleanType()), T.StructField("turn", rows.schema["turn"].dataType),
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return rows.mapInArrow(_edits(to_arrow_schema(schema)), schema)


def _summaries(schema: pa.Schema):
    """A function from edits, those of a conversation in order, to one row per conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))))
        out = []
        for conversation, edits in groupby(rows, itemgetter(0)):
            faults, audit, cost, illegal, turns, last = Counter(), [], 0, 0, 0, None
            first, digest, joint = None, hashlib.sha256(), b""
            for _, edit, price, fault, wrong, turn, role, text in edits:
                audit.append(edit)
                cost, illegal = cost + price, illegal + wrong
                faults[fault] += 1
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                if role is not None:
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
            out.append((conversation, last - first + 1 - turns if turns else 0, faults["blank"], faults["duplicate"],
                        faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()))
            if len(out) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return run


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_edits``: what was wrong with it, and a digest of what it became.

    ``gaps`` counts the turn numbers missing between the least and the largest one;
    ``repaired_sha256`` is taken over the lines ``role:text`` of the repaired turns.
    """
    schema = T.StructType([T.StructField("conversation", edits.schema["conversation"].dataType)] + [
        T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
        T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")])
    return edits.mapInArrow(_summaries(to_arrow_schema(schema)), schema)
