"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and missing
turns are inserted. The cheapest way is found turn by turn, as in a Viterbi decoder:
for each role that may come last, the best way to get there survives.

The survivors' edits form a tree of steps that point back to the step before. Each
step counts the later steps that build on it; steps that nothing builds on go. Once
all survivors have a step in common, everything up to it is settled: it is emitted
and forgotten. A task so holds only the turns still open, however long the
conversation. (Where one role speaks throughout, the number of turns decides even the
first edit, and all of them stay open.) Of equally cheap ways, all edits still open are compared.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructField, StructType

from cinerank.llm.columns import WHITESPACE

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
#: The role that must follow each last role; "" is the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Inserted turns that end a conversation soundly after each last role.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}
#: What it costs at most to carry on from one last role (first letter) as well as from another
#: (second letter). A survivor that is dearer by more than that can't win any more.
CATCH_UP = {
    "": {"": 0, "s": 0, "u": 2, "a": 0},
    "s": {"": 4, "s": 0, "u": 2, "a": 4},
    "u": {"": 5, "s": 2, "u": 0, "a": 2},
    "a": {"": 3, "s": 0, "u": 2, "a": 0},
}

#: Columns beside the conversation id, whose type is the input's.
EDIT_COLUMNS = "edit string, role string, text string, fault string, illegal boolean, skipped_turns long"
EDIT_TYPES = {"conv": None, "edit": pa.string(), "role": pa.string(), "text": pa.string(), "fault": pa.string(),
              "illegal": pa.bool_(), "skipped_turns": pa.int64()}
REPORT_COLUMNS = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
                    audit string, repaired_sha256 string"""
REPORT_TYPES = {"conv": None} | dict.fromkeys(
    ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"], pa.int64()) | {
    "audit": pa.string(), "repaired_sha256": pa.string()}


class Step:
    """An edit, the step before it, and the steps that build on it."""

    __slots__ = ("before", "edit", "role", "turn", "after")

    def __init__(self, before: Step | None, edit: str = "", role: str = "", turn: tuple | None = None):
        self.before, self.edit, self.role, self.turn = before, edit, role, turn
        self.after: set[Step] = set()
        if before:
            before.after.add(self)

    def drop(self) -> None:
        """Forget this step and all steps before it that only it builds on."""
        step = self
        while step.before and not step.after:
            step.before.after.discard(step)
            step = step.before


class Repair:
    """The survivors of one conversation: by last role, the cost, the place and the last step.

    The place orders the survivors by all their edits still open. No survivor's edits begin with
    another's whole edits, so what is read later never changes which of two comes first: the
    places before and the letters added decide between complete ways at every turn.
    """

    def __init__(self) -> None:
        self.root = Step(None)
        self.best: dict[str, tuple[int, int, Step]] = {"": (0, 0, self.root)}

    def choose(self, ways: list[tuple[str, int, tuple[int, str], Step]]) -> None:
        """Keep the best way to each last role: the cheapest, then the first in the alphabet."""
        old = [step for _, _, step in self.best.values()]
        best: dict[str, tuple[int, tuple[int, str], Step]] = {}
        for last, *way in ways:
            if last not in best or way[:2] < list(best[last][:2]):
                best[last] = tuple(way)
        for last, (cost, place, _) in list(best.items()):
            # What another survivor can do at less cost, or as cheaply and earlier in the alphabet, is not needed.
            if any((rival + CATCH_UP[role][last], before) < (cost, place)
                   for role, (rival, before, _) in best.items() if role != last):
                del best[last]
        places = sorted(place for _, place, _ in best.values())
        self.best = {last: (cost, places.index(place), step) for last, (cost, place, step) in best.items()}
        alive = {id(step) for _, _, step in self.best.values()}
        for step in [way[-1] for way in ways] + old:
            if id(step) not in alive:
                step.drop()

    def read(self, role: str, fault: str | None, turn: tuple) -> None:
        """Extend all survivors by a turn."""
        ways = []
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for last, (cost, place, step) in self.best.items():
            ways.append((last, cost + COSTS[DELETE], (place, DELETE), Step(step, DELETE, "", turn)))
            if fault in (BLANK, DUPLICATE):
                continue
            if role[:1] == "s" and last == "":
                ways.append(("s", cost + extra, (place, KEEP), Step(step, KEEP, role, turn)))
            due = NEXT[last]
            missing = Step(step, INSERT, ROLES[due])
            for new, at, letters in ((due, step, ""), (NEXT[due], missing, INSERT)):
                edit, name = (KEEP, role) if role[:1] == new else (REROLE, ROLES[new])
                paid = cost + extra + COSTS[edit] + (COSTS[INSERT] if letters else 0)
                ways.append((new, paid, (place, letters + edit), Step(at, edit, name, turn)))
        self.choose(ways)

    def finish(self) -> None:
        """End every survivor soundly and keep the best."""
        ways = []
        for last, (cost, place, step) in self.best.items():
            for role in ENDINGS[last]:
                step = Step(step, INSERT, ROLES[role])
            ending = INSERT * len(ENDINGS[last])
            ways.append(("", cost + COSTS[INSERT] * len(ending), (place, ending), step))
        self.choose(ways)

    def settled(self) -> Iterator[Step]:
        """Steps that all survivors have in common, each given once."""
        while len(self.root.after) == 1:
            self.root = self.root.after.pop()
            self.root.before = None
            yield self.root


def repair_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of a partition's conversations; its rows come sorted by conversation and turn."""
    edits: list[tuple] = []
    conv = repair = kind = None
    last_role = last_turn = None

    def settle() -> None:
        for step in repair.settled():
            edits.append((conv, step.edit, step.role, *(step.turn or ("", None, False, 0))))

    def written() -> pa.RecordBatch:
        columns = list(zip(*edits)) or [()] * len(EDIT_TYPES)
        edits.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(values, type=given or kind) for values, given in zip(columns, EDIT_TYPES.values())],
            names=list(EDIT_TYPES))

    for batch in batches:
        kind = batch.schema.field("conv").type
        for own, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or own != conv:
                if repair:
                    repair.finish()
                    settle()
                conv, repair, last_role, last_turn = own, Repair(), None, None
            illegal = last_role is not None and last_role[:1] + role[:1] not in ("su", "ua", "au")
            skipped = 0 if last_turn is None else max(turn - last_turn - 1, 0)
            last_role, last_turn = role, turn
            repair.read(role, fault, (text, fault, illegal, skipped))
            settle()
        yield written()
    if repair:
        repair.finish()
        settle()
        yield written()


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    Turns are taken by number, missing numbers first, then by role and text. Returns a row
    per edit: the conversation, ``edit`` (K keep, R other role, D delete, I insert), the
    ``role`` after it and the ``text`` of the turn, its ``fault``, ``illegal`` (its role can't
    follow the one before) and ``skipped_turns`` (numbers left out before it). Rows without
    D, in order, are the repaired conversation; an inserted turn has an empty text.

    A turn is blank, a duplicate (role and text occurred before) or truncated (it does not end
    in a full stop, exclamation or question mark); the first that applies is its fault. Blank
    and duplicate turns must go. A deletion costs 3, a new role or an inserted turn 2, and a
    truncated turn that stays 1. Of equally cheap repairs, the first in the alphabet is taken.

    A missing role or text counts as one space, and rows without a conversation id form one
    conversation. Repeated rows are duplicates. Other columns are ignored. An empty table gives
    an empty one. A conversation is read by one task, row by row, and its rows stay together in
    the result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn")))
    shown = F.rtrim("text", F.lit(WHITESPACE))
    fault = (
        F.when(shown == "", BLANK)
        .when(F.col("place") > 1, DUPLICATE)
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    judged = rows.withColumn("place", earlier).repartition("conv").sortWithinPartitions(
        "conv", F.asc_nulls_first("turn"), "role", "text", "place")
    schema = StructType([
        StructField("conv", rows.schema["conv"].dataType), *StructType.fromDDL(EDIT_COLUMNS).fields])
    return judged.select("conv", "turn", "role", "text", fault.alias("fault")).mapInArrow(
        repair_sorted, schema).withColumnRenamed("conv", conv_col)


def report_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits, which come together and in order."""
    started, conv, kind = False, None, None
    reports: list[tuple] = []

    def close() -> None:
        reports.append((conv, counts["gaps"], *(counts[fault] for fault in (BLANK, DUPLICATE, TRUNCATED)),
                        counts["illegal"], counts["cost"], audit.getvalue(), digest.hexdigest()))

    def written() -> pa.RecordBatch:
        columns = list(zip(*reports)) or [()] * len(REPORT_TYPES)
        reports.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(values, type=given or kind) for values, given in zip(columns, REPORT_TYPES.values())],
            names=list(REPORT_TYPES))

    for batch in batches:
        kind = batch.schema.field(0).type
        for own, edit, role, text, fault, illegal, skipped in zip(*(column.to_pylist() for column in batch.columns)):
            if not started or own != conv:
                if started:
                    close()
                started, conv, counts, audit, digest = True, own, Counter(), StringIO(), hashlib.sha256()
                between = ""
            audit.write(edit)
            counts.update({"gaps": skipped, "illegal": int(illegal), "cost": COSTS[edit]})
            if fault:
                counts[fault] += 1
            if edit != DELETE:
                counts["cost"] += TRUNCATED_COST * (fault == TRUNCATED)
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield written()
    if started:
        close()
        yield written()


def repair_report(turns: DataFrame, conv_col: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, and the repair itself.

    ``gaps`` counts the turn numbers left out, ``illegal`` the turns whose role can't follow the
    one before. ``audit`` holds the letters of all edits in order, and ``repaired_sha256``
    covers the repaired turns, written as ``role:text`` and joined by line feeds. Takes the
    columns of :func:`repair_conversations` and treats odd rows as it does.
    """
    edits = repair_conversations(turns, conv_col, **columns)
    schema = StructType([
        StructField("conv", edits.schema[conv_col].dataType), *StructType.fromDDL(REPORT_COLUMNS).fields])
    return edits.mapInArrow(report_sorted, schema).withColumnRenamed("conv", conv_col)
