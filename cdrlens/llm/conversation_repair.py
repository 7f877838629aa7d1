"""Repair of conversations to the turn order that chat models are trained on.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that lead there are found turn by turn, in the manner of an
edit distance: for each of four places in that pattern the cheapest way so far is kept.

Turns are shuffled by conversation and sorted by turn, and each task streams through its part.
What is known of a conversation is carried from one batch to the next, so its length does not
matter: its turns and one byte for each place and turn wait in a buffer that moves from memory to
the task's scratch file once it is large.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
BUFFER_BYTES = 32_000_000
BATCH_TURNS = 1_000

# Places in the pattern: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

TURN_COLUMNS = "turn long, fault string, original_role string, edit string, role string, text string"


def _steps() -> list[tuple[int, str, int, int]]:
    """Every way to handle one turn: place before, edits, place after, cost without the turn's own.

    Turns are only inserted before a turn or at the end, and never a whole pair, which would
    cost more than deleting what calls for it.
    """
    found = []
    for place in range(4):
        for inserted in (0, 1):
            at = AFTER[NEXT_ROLE[place]] if inserted else place
            cost, edits = INSERT_COST * inserted, INSERT * inserted
            found.append((place, edits + REROLE, AFTER[NEXT_ROLE[at]], cost + REROLE_COST))
            found.append((place, edits + DELETE, at, cost + DELETE_COST))
            for kept in (SYSTEM, USER, ASSISTANT):
                if kept == AFTER[NEXT_ROLE[at]] or (kept == SYSTEM and at == START):
                    found.append((place, edits + KEEP, kept, cost))
    return found


STEPS = _steps()


def _allowed(fault: str | None, place: int | None) -> list[tuple]:
    """The steps open to a turn with this fault whose own role leads to ``place``, with their full cost."""
    found = []
    for number, (before, edits, after, cost) in enumerate(STEPS):
        if edits[-1] == DELETE:
            found.append((before, after, cost, edits, number))
        elif fault not in ("blank", "duplicate") and (edits[-1] == REROLE or after == place):
            found.append((before, after, cost + (TRUNCATED_COST if fault else 0), edits, number))
    return found


ALLOWED = {
    (fault, initial): _allowed(fault, INITIAL.get(initial))
    for fault in ("blank", "duplicate", "truncated", None)
    for initial in ("s", "u", "a", None)
}


class TurnPath:
    """The cheapest edits of one conversation up to the present turn, for each place.

    Of edits that cost the same, those whose letters come first in ASCII order count. Two ways
    to the same turn never are each other's beginning, so their order is settled for good when
    they first differ, and a rank per place is all that has to be remembered.
    """

    def __init__(self) -> None:
        self._best = {START: (0, 0)}
        self._steps = tempfile.SpooledTemporaryFile(BUFFER_BYTES)
        self._turns = tempfile.SpooledTemporaryFile(BUFFER_BYTES)
        self._held: list[tuple] = []
        self._count = 0

    def add(self, turn: tuple, role: str, fault: str | None) -> None:
        initial = role[:1] if role[:1] in INITIAL else None
        ways: dict[int, tuple] = {}
        for before, after, cost, edits, number in ALLOWED[fault, initial]:
            if before in self._best:
                so_far, rank = self._best[before]
                way = (cost + so_far, rank, edits, number)
                if after not in ways or way < ways[after]:
                    ways[after] = way
        order = {way: rank for rank, way in enumerate(sorted(set(w[1:3] for w in ways.values())))}
        self._best = {place: (way[0], order[way[1:3]]) for place, way in ways.items()}
        self._steps.write(bytes(ways[place][3] if place in ways else 0 for place in range(4)))
        self._held.append(turn)
        self._count += 1
        if len(self._held) == BATCH_TURNS:
            self._spill()

    def _spill(self) -> None:
        pickle.dump(self._held, self._turns)
        self._held = []

    def _end(self) -> tuple[int, int, str]:
        """Cost, last place and closing edits of the cheapest way to a full pattern."""
        ends = []
        for place, (cost, rank) in self._best.items():
            if place in FINAL:
                ends.append((cost, rank, "", place))
            elif place == USER:
                ends.append((cost + INSERT_COST, rank, INSERT, place))
        cost, _, edits, place = min(ends)
        return cost, place, edits

    def edited(self) -> Iterator[tuple]:
        """Turns with their edits, in order; an inserted turn has only its edit, role and text."""
        _, place, closing = self._end()
        chosen = bytearray(self._count)
        for stop in range(self._count, 0, -BATCH_TURNS):
            start = max(0, stop - BATCH_TURNS)
            self._steps.seek(4 * start)
            steps = self._steps.read(4 * (stop - start))
            for k in range(stop - 1, start - 1, -1):
                chosen[k] = steps[4 * (k - start) + place]
                place = STEPS[chosen[k]][0]
        self._turns.seek(0)
        for first in range(0, self._count, BATCH_TURNS):
            last = first + BATCH_TURNS > self._count
            turns = self._held if last else pickle.load(self._turns)
            for number, (turn, fault, original, text) in zip(chosen[first:], turns):
                place, edits, after, _ = STEPS[number]
                if edits[0] == INSERT:
                    yield None, None, None, INSERT, NEXT_ROLE[place], ""
                    place = AFTER[NEXT_ROLE[place]]
                role = {KEEP: original, REROLE: NEXT_ROLE[place], DELETE: None}[edits[-1]]
                yield turn, fault, original, edits[-1], role, text
        if closing:
            yield None, None, None, INSERT, "assistant", ""
        self._steps.close()
        self._turns.close()


def turn_fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate, truncated, or none."""
    said = text.strip(BLANKS)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in SENTENCE_ENDS else "truncated"


def _edit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of all conversations of a task, whose turns come in order."""
    out: list[tuple] = []

    def table() -> pd.DataFrame:
        nonlocal out
        rows, out = out, []
        found = pd.DataFrame(rows, columns=["conv_id", "turn", "fault", "original_role", "edit", "role", "text"])
        return found.astype({"turn": "Int64"})

    current, path = None, None
    for batch in batches:
        for conversation, turn, role, text, repeated in batch.itertuples(index=False, name=None):
            if path is None or conversation != current:
                if path is not None:
                    for row in path.edited():
                        out.append((current, *row))
                        if len(out) == BATCH_TURNS:
                            yield table()
                current, path = conversation, TurnPath()
            fault = turn_fault(text, repeated)
            path.add((None if pd.isna(turn) else int(turn), fault, role, text), role, fault)
    if path is not None:
        for row in path.edited():
            out.append((current, *row))
            if len(out) == BATCH_TURNS:
                yield table()
    yield table()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation with its fault and edit, in the order of the conversation.

    ``turns`` has ``conv_id, turn, role, text``. A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text came before in the conversation) or ``truncated`` (the last
    character that is no blank ends no sentence). Edits are K (keep), R (other role), D (delete)
    and I (a turn put in, with an empty text). ``role`` is the role after the edit, null for a
    deleted turn. Blank and duplicate turns are always deleted; a truncated turn is kept only if
    that is cheaper than losing it.

    Turns without a number come first, and turns of one number in the order of role and text. A
    null role or text counts as one space; rows without a ``conv_id`` form one conversation.
    Repeated rows are duplicates. Other columns are ignored, and an empty table gives no rows.
    Rows of one conversation are adjacent and in order within a partition of the result.
    """
    plain = turns.select(
        # As text, since pandas would turn numbers beside nulls into floats.
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    # Repeats are numbered by text, so the turns of a long conversation are spread over tasks here.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = plain.withColumn("repeat", F.row_number().over(same))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeat")
    edits = ordered.select("conv_id", "turn", "role", "text", (F.col("repeat") > 1).alias("repeated")).mapInPandas(
        _edit_batches, f"conv_id string, {TURN_COLUMNS}"
    )
    return edits.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(edits: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the turns that a repair leaves; turns put in have no number."""
    return edits.where("role is not null").select("conv_id", "turn", "role", "text")


class ConversationSummary:
    """Counts, edits and a digest of one conversation, added up turn by turn."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, turn: int | None, fault: str | None, original: str | None, edit: str, role: str | None, text: str) -> None:
        self.audit += edit.encode()
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != DELETE:
                self.cost += TRUNCATED_COST
            if self.before is not None and self.before + original[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = original[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _summary_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, summary = None, None
    for batch in batches:
        done = []
        for conversation, turn, *rest in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
            if summary is None or conversation != current:
                if summary is not None:
                    done.append((current, *summary.row()))
                current, summary = conversation, ConversationSummary()
            summary.add(None if turn is None else int(turn), *rest)
        yield pd.DataFrame(done, columns=names)
    if summary is not None:
        yield pd.DataFrame([(current, *summary.row())], columns=names)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, wrong neighbours, edits and their cost.

    ``gaps`` counts numbers missing between the first and the last turn, ``illegal`` neighbours
    whose roles do not follow each other, ``audit`` lists the edits in order, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    edits = repair_conversations(turns).withColumn("conv_id", F.col("conv_id").cast("string"))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = edits.mapInPandas(_summary_batches, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
