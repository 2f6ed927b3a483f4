"""Repairing conversations with blank, repeated, cut-off or misplaced turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.llm.tables import stored
from gridlens.llm.turn_edits import (
    ASSISTANT, CUT_OFF, DELETE, INSERT, REROLE, START, SYSTEM, TRUNCATED, UNUSABLE, USER, turn_edits,
)

SPACES = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


def find_faults(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and name the first fault of each.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Turns are put in
    order by their number (nulls first), then role and text.  ``fault`` is ``blank`` for
    null texts and texts of spaces only, ``duplicate`` if an earlier turn has the same role
    and text, ``truncated`` if the text doesn't end with one of ``.!?``, else null.  Rows
    without conv_id form one conversation.  Returns conv_id, position (from 0), turn, role,
    text and fault.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    fault = (F.when(end == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~end.isin(".", "!", "?"), CUT))
    return turns.select("conv_id", (F.row_number().over(in_order) - 1).cast("long").alias("position"),
                        "turn", "role", "text", fault.alias("fault"))


def initial(role: Column | str) -> Column:
    return F.left(role, F.lit(1))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits after which each conversation has proper turns.

    See ``find_faults`` for the input and ``turn_edits`` for the edits.  Roles are told by
    their first letter; blank and repeated turns are always deleted.  Texts stay spread over
    the cluster: the search for the edits gets one byte per turn.  One task searches a whole
    conversation, however long.

    Returns one row per edit: conv_id, position, step (order within a position), edit, cost,
    role and text after the edit (null if deleted), and turn, old_role and fault of the turn
    edited (null for inserts).  The repaired conversation is what remains, by position and
    step.
    """
    faulty = stored(find_faults(turns), "turns")
    state = F.expr(f"CASE left(role, 1) WHEN 's' THEN {SYSTEM} WHEN 'u' THEN {USER} "
                   f"WHEN 'a' THEN {ASSISTANT} ELSE {START} END")
    damage = F.when(F.col("fault") == CUT, TRUNCATED).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(0)
    marks = (faulty.select("conv_id", "position", (state + damage).cast("tinyint").alias("mark"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "mark"))
    edits = marks.mapInArrow(_edits, "of long, at long, step long, edit string, new_role string")
    spent = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
             .otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(0)
                        + F.when(F.col("fault") == CUT, CUT_OFF).otherwise(0)))
    edited = F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("position")) & (F.col("edit") != "I")
    return edits.join(faulty, edited, "left").select(
        F.col("of").alias("conv_id"), F.col("at").alias("position"), "step", "edit", spent.cast("long").alias("cost"),
        F.when(F.col("edit") != "D", F.coalesce("new_role", "role")).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"),
        "turn", F.col("role").alias("old_role"), "fault")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that arrive as sorted rows of conv_id and mark."""
    names = ["of", "at", "step", "edit", "new_role"]

    def rows(conv_id: int | None, marks: bytearray) -> Iterator[tuple]:
        last, step = -1, 0
        for position, edit, role in turn_edits(bytes(marks)):
            last, step = position, step + 1 if position == last else 0
            yield conv_id, position, step, edit, role

    def groups() -> Iterator[tuple[int | None, bytearray]]:
        current, marks = None, bytearray()
        for batch in batches:
            for conv_id, mark in zip(batch["conv_id"].to_pylist(), batch["mark"].to_pylist()):
                if marks and conv_id != current:
                    yield current, marks
                    marks = bytearray()
                current = conv_id
                marks.append(mark)
        if marks:
            yield current, marks

    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]))
    found = []
    for conv_id, marks in groups():
        for row in rows(conv_id, marks):
            found.append(row)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)
                found = []
    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)


def repair_summary(repairs: DataFrame) -> DataFrame:
    """One row per conversation on what was wrong and what was done.

    ``repairs`` comes from ``repair_conversations``.  Returns conv_id; gaps (turn numbers
    missing between the lowest and highest); the numbers of blank, duplicate and truncated
    turns; illegal (neighbours whose roles don't follow each other); cost; audit (the letters
    of all edits); and repaired_sha256 over ``role:text`` of the repaired turns, one per line.
    """
    repairs = stored(repairs, "repairs")
    old = repairs.where(F.col("edit") != "I")
    before = F.lag(F.coalesce("old_role", F.lit(""))).over(Window.partitionBy("conv_id").orderBy("position"))
    pair = F.concat(initial(before), initial(F.coalesce("old_role", F.lit(""))))
    turns = (old.select("conv_id", "turn", "fault", (before.isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"))
             .groupBy("conv_id").agg(
                 F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
                 *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in (BLANK, DUPLICATE, CUT)),
                 F.count_if("illegal").alias("illegal")))
    done = (repairs.select("conv_id", "position", "step", "edit", "cost", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
            .mapInArrow(_digests, "of long, cost long, audit string, repaired_sha256 string"))
    return turns.join(done, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", BLANK, DUPLICATE, CUT, "illegal", "cost", "audit", "repaired_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs, letters and text digests of conversations that arrive as sorted edits."""
    names = ["of", "cost", "audit", "repaired_sha256"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string()]))
    conv_id, cost, audit, digest, lines = None, 0, [], hashlib.sha256(), 0
    for batch in batches:
        finished = []
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "cost", "role", "text"))):
            if audit and row[0] != conv_id:
                finished.append((conv_id, cost, "".join(audit), digest.hexdigest()))
                cost, audit, digest, lines = 0, [], hashlib.sha256(), 0
            conv_id = row[0]
            cost += row[2]
            audit.append(row[1])
            if row[1] != "D":
                digest.update(f"{chr(10) if lines else ''}{row[3]}:{row[4]}".encode())
                lines += 1
        if finished:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in finished], schema)
    if audit:
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, (conv_id, cost, "".join(audit), digest.hexdigest())))], schema)
