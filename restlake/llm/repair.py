"""Repair conversations whose turns are missing, repeated, cut off or misattributed.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  A generalised LR parser reads the turns in order.  Where a
turn does not fit it does not stop: every stack top branches into the edits
that could mend the conversation there (keep, rerole, delete, insert), and
branches that reach the same stack top merge into the one of least cost, then
of the least audit.  The audit of a conversation lists its edits in order, one letter each:

    K  keep the turn as it is       0, and 5 more if it is cut off
    R  make it a user or assistant  1, and 5 more if it is cut off
    D  delete it                    2
    I  insert an empty turn         5

The parser sees a role and a fault per turn, no texts.  ``find_edits`` returns
its audits; ``apply_edits`` streams the texts past them.  So neither holds a
conversation's texts at once, however long it is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from restlake.llm.frames import bounded_batches, quoted, release_memory

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
FAULTS = ("blank", "duplicate", "truncated")

#: Grammar: talk = nothing | pairs;  pairs = lead "user" "assistant";  lead = nothing | "system" | pairs.
#: Stack tops after reduction, and where a role's initial takes them.
SHIFT = {("start", "s"): "lead", ("start", "u"): "open", ("lead", "u"): "open", ("open", "a"): "done", ("done", "u"): "open"}
ACCEPTED = ("start", "done")
#: The role that an inserted or changed turn must have at each stack top.
EXPECTED = {"start": "user", "lead": "user", "open": "assistant", "done": "user"}
#: Audits of the live stack tops are cut back to where they differ once they are this long.
LONG_AUDIT = 256

_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_BLANK = " \t\n\v\f\r"


class Parser:
    """Reads the turns of one conversation; ``finish`` gives cost and audit."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.tops: dict[str, tuple[int, str]] = {"start": (0, "")}
        self._insert()

    def _insert(self) -> None:
        """Let turns be inserted after what was read: user, assistant and user again at most."""
        for _ in range(3):
            for top, (cost, audit) in list(self.tops.items()):
                self._reach(self.tops, SHIFT[top, EXPECTED[top][0]], cost + INSERT, audit + "I")

    @staticmethod
    def _reach(tops: dict[str, tuple[int, str]], top: str, cost: int, audit: str) -> None:
        if top not in tops or (cost, audit) < tops[top]:
            tops[top] = cost, audit

    def read(self, initial: str, fault: str | None) -> None:
        """Take one turn, given by its role's initial and its fault."""
        tops: dict[str, tuple[int, str]] = {}
        extra = CUT_OFF if fault == "truncated" else 0
        for top, (cost, audit) in self.tops.items():
            self._reach(tops, top, cost + DELETE, audit + "D")
            if fault not in ("blank", "duplicate"):
                if (top, initial) in SHIFT:
                    self._reach(tops, SHIFT[top, initial], cost + extra, audit + "K")
                self._reach(tops, SHIFT[top, EXPECTED[top][0]], cost + REROLE + extra, audit + "R")
        self.tops = tops
        self._insert()
        if len(tops["start"][1]) > LONG_AUDIT:
            shared = os.path.commonprefix([audit for _, audit in tops.values()])
            self.settled.append(shared)
            self.tops = {top: (cost, audit[len(shared):]) for top, (cost, audit) in tops.items()}

    def finish(self) -> tuple[int, str]:
        cost, audit = min(self.tops[top] for top in ACCEPTED)
        return cost, "".join([*self.settled, audit])


def _together(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> DataFrame:
    """The turns with every conversation in one partition."""
    bounded_batches(turns.sparkSession)
    return turns.select(conversation.alias("conversation"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))


def _by_conversation(start: Callable, batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Feed ordered rows to a reader per conversation and yield the rows that the readers return.

    ``start(conversation)`` gives an object with ``row(...)`` and ``end()``; both return lists of rows.
    """
    reader, current, size = None, None, 0
    made: list[tuple] = []

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*made), schema)], schema=schema)

    for batch in batches:
        for name, *values in zip(*[column.to_pylist() for column in batch.columns]):
            if reader is None or name != current:
                made += reader.end() if reader else []
                reader, current = start(name), name
            made += reader.row(*values)
            size += sum(len(v) for v in values if isinstance(v, str))
            if size > 1 << 20 and made:
                yield flush()
                made, size = [], 0
    made += reader.end() if reader else []
    if made:
        yield flush()
    release_memory()


class _Summary:
    """Parses a conversation and counts its faults."""

    def __init__(self, name) -> None:
        self.name, self.parser, self.counts = name, Parser(), dict.fromkeys(_COUNTS, 0)
        self.first = self.last = self.initial = None
        self.distinct = 0

    def row(self, turn: int | None, initial: str, fault: str | None) -> list[tuple]:
        if turn is not None:
            # Turns come in order, so each new number differs from the last.
            self.distinct += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        self.parser.read(initial, fault)
        return []

    def end(self) -> list[tuple]:
        if self.first is not None:
            self.counts["gaps"] = self.last - self.first + 1 - self.distinct
        self.counts["cost"], audit = self.parser.finish()
        return [(self.name, *self.counts.values(), audit)]


def find_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: how it is broken, and the cheapest edits that mend it.

    Turns come by number, null first; equal numbers by role and text.  A turn is
    ``blank`` if it has no visible character, else a ``duplicate`` if an earlier
    one has its role and text, else ``truncated`` if its last visible character
    is no full stop, exclamation or question mark.  Blank turns and duplicates
    are always deleted.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbouring roles that cannot follow each other.  Null roles and texts are
    empty, and a role without an initial fits nowhere; a null id is a
    conversation of its own.  Returns ``conversation``, the counts, ``cost``
    and ``audit``.
    """
    rows = _together(turns, *quoted([conversation, turn, role, text])).repartition("conversation")
    # Partitions hold whole conversations, so this window needs no further shuffle.
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    seen = F.rtrim("text", F.lit(_BLANK))
    fault = F.when(seen == "", "blank").when(F.col("again"), "duplicate").when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    ordered = rows.withColumn("again", again).sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "again")
    light = ordered.select("conversation", F.col("turn").cast("long"), F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    kind = light.schema["conversation"]
    schema = StructType([kind, *[StructField(n, LongType()) for n in _COUNTS], StructField("audit", StringType())])
    arrow = _arrow_schema(schema)
    return light.mapInArrow(lambda batches: _by_conversation(_Summary, batches, arrow), schema)


class _Editor:
    """Applies a conversation's audit, which comes before its turns."""

    def __init__(self, name) -> None:
        self.name, self.top, self.place, self.at, self.audit = name, "start", 0, 0, ""

    def _say(self, role: str, text: str) -> tuple:
        self.top = SHIFT[self.top, role[0]]
        self.place += 1
        return self.name, self.place, role, text

    def end(self) -> list[tuple]:
        """Turns that the audit inserts next."""
        made = []
        while self.audit[self.at:self.at + 1] == "I":
            made.append(self._say(EXPECTED[self.top], ""))
            self.at += 1
        return made

    def row(self, audit: str | None, role: str, text: str) -> list[tuple]:
        if audit is not None:
            self.audit = audit
            return []
        made = self.end()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            made.append(self._say(role if edit == "K" else EXPECTED[self.top], text))
        return made


def apply_edits(turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns: ``conversation``, ``place`` from 1, ``role`` and ``text``.

    ``edits`` is what ``find_edits`` found in the same ``turns``.  Conversations
    of which nothing is left have no rows.  The rows of a conversation stand
    together, in order.
    """
    rows = _together(turns, *quoted([conversation, turn, role, text])).withColumn("audit", F.lit(None).cast("string"))
    audits = edits.select("conversation", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    ordered = rows.unionByName(audits).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text").select("conversation", "audit", "role", "text")
    schema = StructType([ordered.schema["conversation"], StructField("place", LongType()), StructField("role", StringType()), StructField("text", StringType())])
    arrow = _arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: _by_conversation(_Editor, batches, arrow), schema)


class _Digest:
    """Hashes a conversation as its turns pass."""

    def __init__(self, name) -> None:
        self.name, self.hash, self.between = name, hashlib.sha256(), ""

    def row(self, role: str, text: str) -> list[tuple]:
        self.hash.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"
        return []

    def end(self) -> list[tuple]:
        return [(self.name, self.hash.hexdigest())]


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, straight from ``apply_edits``."""
    schema = StructType([repaired.schema["conversation"], StructField("sha256", StringType())])
    arrow = _arrow_schema(schema)
    return repaired.select("conversation", "role", "text").mapInArrow(lambda batches: _by_conversation(_Digest, batches, arrow), schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
