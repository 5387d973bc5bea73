"""Repair the turn order of conversations by the lightest derivation of a valid one.

A valid conversation is a system turn, if any, and then pairs of a user's and
an assistant's turn. Each row can be kept, given to another speaker or
deleted, and empty turns can be inserted. Repairs are deduced from these
edits: "the rows so far, repaired, end with this speaker" and "the next row,
edited, reads as that speaker" give the same statement about one row more. An
agenda holds what has been deduced, lightest first by cost and then by the
letters of its edits. Adding an edit never makes a repair lighter, so whatever
leaves the agenda first is final (Knuth 1977), and the search ends with the
first complete repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# A repair can go on like any other one at this further cost at most: by inserting a turn and deleting a system turn.
SWITCH_COST = INSERT_COST + DELETE_COST
# Which speaker may follow which; "" is the start. A conversation ends after an assistant or is empty.
FOLLOWS = frozenset(["s", "u", "su", "ua", "au"])
FINAL = ("", "a")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Rows that are repaired at a time, so that a very long conversation needs no more memory than a short one.
BLOCK = 256
NOT_SPACE = r"[^\x20\x09-\x0D]"


def _readings(row: str) -> Iterator[tuple[int, str, str]]:
    """(cost, edit, speaker) for every edit of a row.

    A row is written as its speaker's initial, in upper case if its text is
    truncated, "x" if it must go and "-" or "_" (truncated) for other speakers.
    """
    yield DELETE_COST, DELETE, ""
    if row != "x":
        truncated = TRUNCATED_COST if row.isupper() or row == "_" else 0
        if row not in "-_":
            yield truncated, KEEP, row.lower()
        for speaker in ROLES:
            yield truncated + REROLE_COST, REROLE, speaker


@lru_cache(maxsize=100_000)
def lightest(rows: str, starts: tuple[tuple[int, str, str], ...], ends_here: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the lightest repair of ``rows`` for each speaker that it can end with.

    ``starts`` are (cost, edits, speaker) of what comes before. If the
    conversation ends here, only its lightest complete repair is returned.
    """
    agenda = [(cost, edits, 0, speaker) for cost, edits, speaker in starts]
    heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, edits, done, speaker = heappop(agenda)
        if (done, speaker) in final:
            continue
        final.add((done, speaker))
        if done == len(rows):
            if not ends_here:
                ends[speaker] = cost, edits
                continue
            if speaker in FINAL:
                return {speaker: (cost, edits)}
        for added in ROLES:
            if speaker + added in FOLLOWS:
                heappush(agenda, (cost + INSERT_COST, edits + INSERT, done, added))
        if done < len(rows):
            for more, edit, read in _readings(rows[done]):
                if not read or speaker + read in FOLLOWS:
                    heappush(agenda, (cost + more, edits + edit, done + 1, read or speaker))
    return ends


class Conversation:
    """Repairs the rows of one conversation as they come in."""

    def __init__(self):
        self.cost = 0
        self._rows: list[tuple[str, str, str]] = []
        # Blocks of rows whose repair is still open: for each last speaker, the one before the block and the edits.
        self._open: list[tuple[list, dict[str, tuple[str, str]]]] = []
        self._ends = {"": (0, "")}
        self._written = ""

    def add(self, sign: str, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """Take the next row, and yield edits (edit, role, text) that no later row can change."""
        self._rows.append((sign, role, text))
        if len(self._rows) == BLOCK:
            yield from self._repair(ends_here=False)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """Yield all remaining edits."""
        yield from self._repair(ends_here=True)

    def _repair(self, ends_here: bool) -> Iterator[tuple[str, str, str]]:
        # All repairs so far cover the same rows and end with one, so none begins another one of its cost;
        # their order stands for their edits.
        least = min(cost for cost, _ in self._ends.values())
        before = sorted(self._ends, key=lambda s: self._ends[s][1])
        starts = tuple((self._ends[s][0] - least, str(i), s) for i, s in enumerate(before))
        found = lightest("".join(sign for sign, _, _ in self._rows), starts, ends_here)
        cheapest = min(cost for cost, _ in found.values())
        found = {s: f for s, f in found.items() if f[0] <= cheapest + SWITCH_COST}
        self._open.append((self._rows, {s: (before[int(e[0])], e[1:]) for s, (_, e) in found.items()}))
        # Only the order of the edits matters from here on.
        self._ends = {s: (least + cost, edits) for s, (cost, edits) in found.items()}
        self._rows = []
        if ends_here:
            self.cost = least + cheapest
        yield from self._settle()

    def _settle(self) -> Iterator[tuple[str, str, str]]:
        """Yield the edits of the first blocks, as far as all open repairs agree on them."""
        speakers, settled = set(self._ends), len(self._open)
        while settled and len(speakers) > 1:
            settled -= 1
            speakers = {self._open[settled][1][s][0] for s in speakers}
        if not settled:
            return
        speaker, chosen = speakers.pop(), []
        for rows, moves in reversed(self._open[:settled]):
            speaker, edits = moves[speaker]
            chosen.append((rows, edits))
        self._open = self._open[settled:]
        for rows, edits in reversed(chosen):
            yield from self._write(iter(rows), edits)

    def _write(self, rows: Iterator[tuple[str, str, str]], edits: str) -> Iterator[tuple[str, str, str]]:
        for edit in edits:
            _, role, text = next(rows) if edit != INSERT else (None, None, "")
            if edit == DELETE:
                yield edit, role, text
                continue
            if edit != KEEP:
                role = ROLES["a" if self._written == "u" else "u"]
            self._written = role[0]
            yield edit, role, text


def _signed(turns: DataFrame) -> DataFrame:
    """The rows of each conversation together and in order, with their first ``fault`` and their ``sign``."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    # Both the window and the order below use this one shuffle.
    rows = rows.repartition("conv_id").withColumn(
        "copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))))
    fault = (F.when(~F.col("text").rlike(NOT_SPACE), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(0))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    sign = (F.when(F.col("fault").isin(BLANK, DUPLICATE), "x")
            .when(F.col("fault") == TRUNCATED, F.translate(initial, "sua-", "SUA_")).otherwise(initial))
    return (rows.withColumn("fault", fault).withColumn("sign", sign)
            .sortWithinPartitions(F.asc_nulls_first("conv_id"), *in_order, "copy"))


class Report:
    """Counts the faults of one conversation and sums up its repair."""

    FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self):
        self._faults = [0, 0, 0, 0]
        self._first = self._last = self._before = None
        self._distinct = self._illegal = 0
        self._edits: list[str] = []
        self._hash, self._any = hashlib.sha256(), False

    def see(self, turn: int | None, role: str, fault: int) -> None:
        self._faults[fault] += 1
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last, self._distinct = turn, self._distinct + 1
        if self._before is not None and (len(pair := self._before + role[:1]) < 2 or pair not in FOLLOWS):
            self._illegal += 1
        self._before = role[:1]

    def edited(self, edit: str, role: str, text: str) -> None:
        self._edits.append(edit)
        if edit != DELETE:
            self._hash.update(f"{chr(10) if self._any else ''}{role}:{text}".encode())
            self._any = True

    def values(self, cost: int) -> tuple:
        gaps = 0 if self._first is None else self._last - self._first + 1 - self._distinct
        return gaps, *self._faults[1:], self._illegal, cost, "".join(self._edits), self._hash.hexdigest()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits (conv_id, edit, role, text) of all conversations, each followed by (conv_id, None, None, report)."""
    own, conversation, report = None, None, None

    def told(edits: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        for edit in edits:
            report.edited(*edit)
            yield own, *edit

    for batch in batches:
        for conv_id, turn, role, text, _, fault, sign in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conversation is None or conv_id != own:
                if conversation is not None:
                    yield from told(conversation.finish())
                    yield own, None, None, report.values(conversation.cost)
                own, conversation, report = conv_id, Conversation(), Report()
            report.see(turn, role, fault)
            yield from told(conversation.add(sign, role, text))
    if conversation is not None:
        yield from told(conversation.finish())
        yield own, None, None, report.values(conversation.cost)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*waiting, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield batch()
            waiting = []
    if waiting:
        yield batch()


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn that is left: conv_id, place (from 0), edit, role, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows
    go by turn, NULL first, then by role and text. A NULL role or text counts
    as one space. Blank rows and rows that repeat an earlier role and text are
    deleted. ``edit`` is K (kept), R (given to another speaker) or I (inserted).
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            place = 0
            for conv_id, edit, role, text in _conversations(batches):
                if edit is None:
                    place = 0
                elif edit != DELETE:
                    yield conv_id, place, edit, role, text
                    place += 1
        yield from _batches(rows(), schema)

    rows = _signed(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    return rows.mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the cost, edits and digest of its lightest repair.

    Counts rows by their first fault: ``blank``, ``duplicate`` (role and text
    were there before) or ``truncated`` (no end mark). ``gaps`` are turn
    numbers left out, ``illegal`` neighbours that may not follow each other.
    ``audit`` has the letter of every edit in order, D for deleted rows.
    ``repaired_sha256`` is of the lines "role:text" that are left. A
    conversation is read as a stream by one task, as its digest needs it in
    order; rows are as in :func:`repair_turns`.
    """
    kinds = dict.fromkeys(Report.FIELDS, "long") | {"audit": "string", "repaired_sha256": "string"}
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64() if k == "long" else pa.string()) for n, k in kinds.items())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv_id, *values) for conv_id, edit, _, values in _conversations(batches) if edit is None),
                            schema)

    rows = _signed(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    return rows.mapInArrow(report, "conv_id long, " + ", ".join(f"{n} {k}" for n, k in kinds.items()))
