"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then turns
of user and assistant in pairs. Turns can be kept, given another role or
deleted, and empty turns inserted; a Viterbi search over what may come next
finds the cheapest edits. Its paths form a tree of back pointers. A node lives
as long as something refers to it, and as soon as all surviving paths share an
ancestor, the edits up to it are final: they leave the tree and are handed on.
So a conversation streams through its task however long it is, and only the
stretch that is still undecided is held.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

ROWS = 5000  # rows of a batch of results
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping a turn is free, and any use of a truncated one costs extra
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends in so far
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
LEAD = {START: DELETE, SYSTEM: 0}  # how much a path in this state can still gain on one that ends in an assistant turn
MUST_GO = {"blank", "duplicate"}


class Step:
    """A node of the tree: one edit after those of ``parent``. The number of ``kids`` is its reference count."""

    __slots__ = ("parent", "kids", "edit")

    def __init__(self, parent: Step | None, edit: tuple[str, str, str] | None):
        self.parent, self.kids, self.edit = parent, set(), edit
        if parent:
            parent.kids.add(self)


def shortened(orders: list[tuple[int, str]]) -> dict[tuple[int, str], tuple[int, str]]:
    """The same order among paths in short form.

    A path's place among the survivors is (group, letters since the group
    parted). Paths that differ in a letter get groups of their own, so that
    two paths tied in cost compare like their complete edits, however long.
    """
    found, number = {}, 0

    def split(group: list[tuple[int, str]], at: int) -> None:
        nonlocal number
        if len(group) > 1 and all(len(o[1]) > at for o in group):
            for _, same in groupby(group, key=lambda o: o[1][at]):
                split(list(same), at + 1)
            return
        for o in group:
            found[o] = (number, o[1][at:] if len(group) > 1 else "")
        number += 1

    for _, group in groupby(sorted(set(orders)), key=lambda o: o[0]):
        split(list(group), 0)
    return found


class Repair:
    """The search over one conversation. Of equally cheap edits, those whose letters (K, R, D, I) come first in ASCII win."""

    def __init__(self):
        self.root = Step(None, None)
        self.paths = {START: (0, (0, ""), self.root)}  # state: cost, order among the survivors, last step
        self._settle(self._with_inserts({START: (0, (0, ""), self.root, ())}), [])

    @staticmethod
    def _better(found: dict, state: int, path: tuple) -> None:
        if state not in found or path[:2] < found[state][:2]:
            found[state] = path

    def _extended(self, path: tuple, cost: int, edit: tuple[str, str, str]) -> tuple:
        total, (group, letters), step, edits = path
        return total + cost, (group, letters + edit[0]), step, (*edits, edit)

    def _with_inserts(self, found: dict) -> dict:
        for source, target in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if source in found:
                self._better(found, target, self._extended(found[source], INSERT, ("I", ROLES[target], "")))
        return found

    def _settle(self, found: dict, old: list[Step]) -> list[tuple[str, str, str]]:
        """Let the surviving paths grow, drop what no path refers to, and return the edits that are final."""
        if ASSISTANT in found:
            best = found[ASSISTANT][0]
            found = {s: p for s, p in found.items() if p[0] <= best + LEAD.get(s, INSERT)}
        orders = shortened([p[1] for p in found.values()])
        made, self.paths = {}, {}
        for state, (cost, order, step, edits) in found.items():
            for k, edit in enumerate(edits):
                if (at := (id(step), edits[:k + 1])) not in made:
                    made[at] = Step(step, edit)
                step = made[at]
            self.paths[state] = (cost, orders[order], step)
        ends = {p[2] for p in self.paths.values()}
        for step in old:
            while step.parent and not step.kids and step not in ends:
                step.parent.kids.remove(step)
                step = step.parent
        final = []
        while len(self.root.kids) == 1 and self.root not in ends:
            self.root = self.root.kids.pop()
            self.root.parent = None
            final.append(self.root.edit)
        return final

    def add(self, role: str, text: str, fault: str | None) -> list[tuple[str, str, str]]:
        """Take in the next turn; returns the edits (letter, role, text) that are now final."""
        found, initial = {}, role[:1]
        extra = TRUNCATED if fault == "truncated" else 0
        for state, (cost, order, step) in self.paths.items():
            path = (cost, order, step, ())
            self._better(found, state, self._extended(path, DELETE, ("D", role, text)))
            if fault in MUST_GO:
                continue
            target = ASSISTANT if state == USER else USER
            keep = initial == ROLES[target][0]
            self._better(found, target, self._extended(path, extra + (0 if keep else REROLE), ("K", role, text) if keep else ("R", ROLES[target], text)))
            if state == START and initial == "s":
                self._better(found, SYSTEM, self._extended(path, extra, ("K", role, text)))
        return self._settle(self._with_inserts(found), [p[2] for p in self.paths.values()])

    def edits(self, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        """All edits of a conversation, each as soon as it is final; ``cost`` is their total afterwards."""
        for _, _, role, text, fault in turns:
            yield from self.add(role, text, fault)
        self.cost, _, step = min((self.paths[s] for s in (START, ASSISTANT) if s in self.paths), key=lambda p: p[:2])
        rest = []
        while step is not self.root:
            rest.append(step.edit)
            step = step.parent
        yield from reversed(rest)


def turn_fault(text: Column) -> Column:
    """``blank`` without any character but white space, ``truncated`` if the last other character ends no sentence, else NULL."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(_id, _turn, _role, _text, _fault), every conversation in one partition in the order of its turns; one shuffle serves both sorts."""
    rows = turns.select(F.col(conversation).alias("_id"), F.col(turn).cast("long").alias("_turn"), F.coalesce(role, F.lit(" ")).alias("_role"), F.coalesce(text, F.lit(" ")).alias("_text"))
    again = F.row_number().over(Window.partitionBy("_id", "_role", "_text").orderBy("_turn")) > 1
    fault = turn_fault(F.col("_text"))
    rows = rows.repartition("_id").withColumn("_fault", F.when(fault.eqNullSafe("blank"), fault).when(again, "duplicate").otherwise(fault))
    return rows.sortWithinPartitions("_id", "_turn", "_role", "_text")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, its turns) of every conversation; turns are (id, turn, role, text, fault), read batch by batch."""
    turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(turns, key=lambda t: t[0])


def _mapped(turns: DataFrame, find, columns: str) -> DataFrame:
    """What ``find`` yields for all conversations of ordered turns: tuples of an id and ``columns``."""
    schema = turns.select("_id").limit(0).schema
    for field in columns.split(", "):
        schema = schema.add(*field.split())
    types = to_arrow_schema(schema)

    def run(batches):
        rows = find(_streamed(batches))
        while held := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), types, strict=True)], schema=types)

    return turns.mapInArrow(run, schema)


def _counted(turns: Iterator[tuple], counts: Counter) -> Iterator[tuple]:
    """The turns as they are, counting on the way what is wrong with them."""
    before = last = None
    for turn in turns:
        _, number, role, _, fault = turn
        counts[fault] += 1
        counts["illegal"] += before is not None and before + role[:1] not in LEGAL
        before = role[:1]
        if number is not None and number != last:
            counts["gaps"] += number - last - 1 if last is not None else 0
            last = number
        yield turn


def _edits(conversations: Iterator[tuple]) -> Iterator[tuple]:
    for name, turns in conversations:
        for step, edit in enumerate(Repair().edits(turns), 1):
            yield name, step, *edit


def _reports(conversations: Iterator[tuple]) -> Iterator[tuple]:
    for name, turns in conversations:
        repair, counts, letters, digest, between = Repair(), Counter(), [], hashlib.sha256(), ""
        for letter, role, text in repair.edits(_counted(turns, counts)):
            letters.append(letter)
            if letter != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield name, *(counts[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")), repair.cost, "".join(letters), digest.hexdigest()


def conversation_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits of every conversation, one row each: (conversation, step, edit, role, text).

    ``edit`` is K (kept), R (given the role of the row), D (deleted) or I
    (inserted, without text); the repaired conversation is all but the deleted
    rows, by ``step``. Turns are read in the order of ``turn``, NULL first, and
    of equal ones by role and text. A turn without text, or equal to an earlier
    one in role and text, is always deleted. NULL roles and texts count as one
    space, so such turns are never kept as they are. Rows without a
    conversation form one of their own. An empty table gives no rows; other
    columns are not read.
    """
    found = _mapped(ordered_turns(turns, conversation, turn, role, text), _edits, "step long, edit string, role string, text string")
    return found.withColumnRenamed("_id", conversation)


def conversation_reports(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and what its repair does and costs.

    Columns: the conversation, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    pairs of neighbours, ``cost``, ``audit`` (the letters of all edits in order)
    and ``repaired_sha256`` of the repaired conversation as lines ``role:text``.
    Rows are read as in ``conversation_edits``.
    """
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _mapped(ordered_turns(turns, conversation, turn, role, text), _reports, columns).withColumnRenamed("_id", conversation)
