"""Repair conversations with the cheapest edits that make their roles alternate.

A valid conversation is empty, or one optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept (free), given another role (2) or deleted (3), and empty
ones can be inserted (2); a truncated turn that stays costs 1 more, and blank or duplicate
turns must go. The edits form a lattice: a node is a turn and what the roles before it allow
next, an arc is an edit.

The cheapest way through is found by the auction algorithm for shortest paths. A path
starts at an origin and looks at the cheapest arc from its last node, its cost plus the price
of the node it leads to: if that is above the last node's own price, the price rises to it
and the path is cut back by that node; otherwise the path is extended. Where it meets a node of
known distance, the prices along it are distances as well. Arcs whose cost is the difference
of their nodes' prices are tight, and every cheapest repair consists of tight arcs; following
the alphabetically first of them gives one definite repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn that stays was
NEXT = {  # the turn that may follow: initial of its role -> what it leaves
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # new roles are user or assistant
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

FAULTS = (None, "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
INITIALS = "_sua"  # place in this string: code of a role's initial, 0 for all others

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
ORIGIN_STRIDE = 8

SPACES = " \t\n\x0b\f\r"


def _arcs(initial: int, fault: int, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits at a turn in alphabetical order: name, cost, and how far on the next node lies."""
    arcs = [("D", DELETE, 4), ("I", INSERT, WANTED[state] - state)]
    if fault not in (BLANK, DUPLICATE):
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        after = NEXT[state].get(INITIALS[initial])
        if after is not None:
            arcs.append(("K", extra, 4 + after - state))
        arcs.append(("R", REROLE + extra, 4 + WANTED[state] - state))
    return tuple(arcs)


#: Arcs by turn code (4 x initial + fault) and state; the last entry is for the end of the turns.
ARCS = [[_arcs(code // 4, code % 4, state) for state in range(4)] for code in range(16)]
AT_END = 16
ARCS.append([
    (("", 0, 4 - state),) if state in (START, ASSISTANT) else (("I", INSERT, WANTED[state] - state),) for state in range(4)
])


class Auction:
    """Prices over the lattice of one conversation, given as a code per turn."""

    def __init__(self, codes: Iterable[int]):
        self.codes = [*codes, AT_END]
        self.end = 4 * len(self.codes)
        self.price = [0] * (self.end + 1)
        self.known = bytearray(self.end + 1)
        self.known[self.end] = 1

    def converge(self, origin: int) -> None:
        """Raise prices until that of ``origin`` is its distance from the end."""
        price, known, codes = self.price, self.known, self.codes
        path = [origin]
        while not known[path[-1]]:
            node = path[-1]
            best, to = min((cost + price[node + step], node + step) for _, cost, step in ARCS[codes[node >> 2]][node & 3])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            known[node] = 1

    def cheapest(self) -> tuple[int, str]:
        """The least cost and, of all repairs at that cost, the alphabetically first one's edits."""
        # origins from the back: a path then ends soon, at a node that an earlier one settled
        for turn in range(len(self.codes) - 1, 0, -ORIGIN_STRIDE):
            for state in range(4):
                self.converge(4 * turn + state)
        self.converge(START)
        node, edits = START, []
        while node != self.end:
            for name, cost, step in ARCS[self.codes[node >> 2]][node & 3]:
                to = node + step
                if self.price[node] == cost + self.price[to]:
                    self.converge(to)  # an arc to a node priced too low only seems tight
                    if self.price[node] == cost + self.price[to]:
                        edits.append(name)
                        node = to
                        break
        return self.price[START], "".join(edits)


class Edit(NamedTuple):
    """One edit in the order of the repaired conversation; an inserted turn has no ``turn`` number."""

    conv_id: object
    cost: int  # of the whole repair
    edit: str
    turn: int | None
    old_role: str | None
    fault: str | None
    role: str | None  # of the repaired turn, null if deleted
    text: str | None


EDIT_SCHEMA = "cost long, edit string, turn long, old_role string, fault string, role string, text string"
REPORT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def prepared_turns(turns: DataFrame) -> DataFrame:
    """Every turn twice, dealt by conversation: first all turns without their texts, then all with them.

    A repair depends on all turns, so a task works it out from a few bytes of each and then
    lets the texts stream past; no conversation is held as text.
    """
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    initial = F.greatest(F.instr(F.lit(INITIALS), F.left(F.coalesce("role", F.lit("_")), F.lit(1))) - 1, F.lit(0))
    coded = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
        (4 * initial + fault).cast("int").alias("code"),
        F.xxhash64("role", F.lit(0), "text").alias("h1"), F.xxhash64(F.lit(1), "text", F.lit(2), "role").alias("h2"),
    )
    twice = coded.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
    twice = twice.withColumn("text", F.when(F.col("whole"), F.col("text")))
    columns = ["conv_id", "whole", "turn", "h1", "h2", "code", "role", "text"]
    return twice.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "whole", "turn", "h1", "h2")


def with_duplicates(codes: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The codes, with turns that repeat the role and text of an earlier one marked so."""
    order = np.lexsort((np.arange(len(codes)), h2, h1))
    again = np.zeros(len(codes), bool)
    again[order[1:]] = (np.diff(h1[order]) == 0) & (np.diff(h2[order]) == 0)
    return np.where(again & (codes % 4 != BLANK), codes // 4 * 4 + DUPLICATE, codes)


def edits_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Edit]:
    """The edits of one conversation after the other, from batches of :func:`prepared_turns`."""
    parts, repair = [], None

    def inserted() -> Iterator[Edit]:
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            at, state = at + 1, WANTED[state]
            yield Edit(conv_id, cost, "I", None, None, None, ROLE_NAMES[state], "")

    for batch in batches:
        ids, whole, turns = (batch.column(i).to_pylist() for i in range(3))
        h1, h2, codes = (batch.column(i).to_numpy() for i in range(3, 6))
        roles, texts = batch.column(6), batch.column(7)
        for i, is_whole in enumerate(whole):
            if not is_whole:
                parts.append((codes[i], h1[i], h2[i]))
                continue
            if parts:  # the first whole turn of a conversation: all its codes are known
                known = with_duplicates(*map(np.array, zip(*parts)))
                cost, edits = Auction(known.tolist()).cheapest()
                parts, repair, at, state, conv_id = [], iter(known.tolist()), 0, START, ids[i]
                left = len(known)
            yield from inserted()
            code, name, role = next(repair), edits[at], roles[i].as_py()
            at, left = at + 1, left - 1
            fault = FAULTS[code % 4]
            if name == "D":
                yield Edit(conv_id, cost, "D", turns[i], role, fault, None, None)
            else:
                state = WANTED[state] if name == "R" else NEXT[state][INITIALS[code // 4]]
                new = ROLE_NAMES[state] if name == "R" else role
                yield Edit(conv_id, cost, name, turns[i], role, fault, new, texts[i].as_py())
            if not left:
                yield from inserted()


def report_of(edits: Iterable[Edit]) -> Iterator[tuple]:
    """One row per conversation: what was wrong, the cost and edits, and a digest of the result."""
    conv_id, rows = None, None

    def finished() -> tuple:
        gaps = last - first + 1 - different if different else 0
        return (conv_id, gaps, *(faults[f] for f in FAULTS[1:]), illegal, cost, bytes(audit).decode(), text.hexdigest())

    for e in edits:
        if rows is None or e.conv_id != conv_id:
            if rows is not None:
                yield finished()
            conv_id, rows, cost = e.conv_id, 0, e.cost
            first = last = None
            different = illegal = 0
            faults, before, audit, text, stays = dict.fromkeys(FAULTS, 0), None, bytearray(), hashlib.sha256(), 0
        rows += 1
        audit += e.edit.encode()
        if e.edit != "I":
            faults[e.fault] += 1
            initial = (e.old_role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if e.turn is not None and e.turn != last:
                first, last, different = e.turn if first is None else first, e.turn, different + 1
        if e.edit != "D":
            text.update(f"{chr(10) if stays else ''}{e.role}:{e.text}".encode())
            stays += 1
    if rows is not None:
        yield finished()


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += 200 + len(row[-1] or "")
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _mapped(turns: DataFrame, make, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ready = prepared_turns(turns)
    fields = StructType([ready.schema["conv_id"], *StructType.fromDDL(columns)])
    schema = to_arrow_schema(fields)
    return ready.mapInArrow(lambda batches: _batches(make(edits_of(batches)), schema), fields)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order, with the role and text that result.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number, null first; turns that share a number are ordered by a hash of their contents. A
    null or empty role must be changed or deleted, a null text is blank. Rows without a conv_id form
    one conversation. Leaving out deleted turns gives the repaired conversation; one that
    loses all turns has only deletions. An empty table gives an empty result.
    """
    return _mapped(turns, lambda edits: edits, EDIT_SCHEMA)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``, summing up :func:`repair_conversations`.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbouring
    turns whose roles can't follow each other, ``audit`` the initials of the edits;
    ``repaired_sha256`` covers the result as lines of ``role:text``.
    """
    return _mapped(turns, report_of, REPORT_SCHEMA)


def nothing_to_repair() -> dict[str, Column]:
    """The report's values for a conversation without any turns."""
    zeros = {c: F.lit(0).cast("long") for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return {**zeros, "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
