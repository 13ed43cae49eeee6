"""Conversations as training text, with a loss flag for every segment.

A declarative template names the roles, which role may follow which, what
stands around a turn and whose text is learnt.  A state machine follows
each conversation's roles and marks the turns that break the order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak.

    ``follows`` maps each role, and ``None`` for the start, to the roles
    that may come next; ``last`` holds the roles that may end a
    conversation.  ``learnt`` are the roles whose text carries loss.
    """

    open: str = "### "
    name_end: str = ": "
    close: str = "</turn>\n"
    follows: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)
    learnt: tuple[str, ...] = ("assistant",)

    @property
    def _marks(self) -> tuple[str, ...]:
        # The end mark counts without its line break, so it can't be completed by what follows a text.
        return (self.open, self.close.rstrip("\n"), self.name_end)

    def escape(self, text: str, name: bool = False) -> str:
        """``text`` with every control string, and the backslash, written as a backslash code."""
        marks = self._marks if name else self._marks[:2]
        pattern = "|".join(map(re.escape, ("\\", *marks)))
        return re.sub(pattern, lambda m: "\\\\" if m[0] == "\\" else f"\\{marks.index(m[0])}", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([\\0-2])", lambda m: "\\" if m[1] == "\\" else self._marks[int(m[1])], text)

    def segments(self, role: str, text: str) -> Iterator[tuple[str, bool]]:
        """The (text, carries loss) segments of one turn."""
        name = role[:1].upper() + role[1:] if role in self.follows else "=" + role
        yield self.open + self.escape(name, name=True) + self.name_end, False
        yield self.escape(text), role in self.learnt
        yield self.close, False

    def read_turn(self, written: str) -> tuple[str, str]:
        """(role, text) of one written turn."""
        name, text = written.removeprefix(self.open).removesuffix(self.close).split(self.name_end, 1)
        name = self.unescape(name)
        role = name[1:] if name.startswith("=") else name[:1].lower() + name[1:]
        return role, self.unescape(text)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of a bounded size."""
    while held := list(islice(rows, size)):
        columns = zip(zip(*held, strict=True), schema.types, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)


def _schema(spark_schema: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, to_arrow_type(f.dataType)) for f in spark_schema])


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """(conversation, segment, text, loss, in_order): the written segments of every turn.

    Turns lie in order of ``turn`` (nulls first), then role and text;
    repeated rows are turns of their own.  A null role or text is empty.
    Every turn is written; ``in_order`` is false from the first turn whose
    role may not stand there.  Rows of a conversation come out together
    and in order, numbered by ``segment``, and are read as a stream.
    """
    template = template or ChatTemplate()
    out = T.StructType([T.StructField(conversation, turns.select(F.col(conversation)).schema[0].dataType)])
    out = out.add("segment", "long").add("text", "string").add("loss", "boolean").add("in_order", "boolean")

    def written(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, state, legal, n = object(), None, True, 0
        for key, speaker, said in rows:
            if key != current:
                current, state, legal, n = key, None, True, 0
            legal = legal and speaker in template.follows.get(state, ())
            state = speaker
            for segment, loss in template.segments(speaker, said):
                yield key, n, segment, loss, legal
                n += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(written(_rows(batches)), _schema(out))

    ordered = (
        turns.select(
            F.col(conversation).alias("c"),
            F.col(turn).alias("n"),
            F.coalesce(F.col(role), F.lit("")).alias("r"),
            F.coalesce(F.col(text), F.lit("")).alias("t"),
        )
        .repartition("c")
        .sortWithinPartitions("c", "n", "r", "t")
        .select("c", "r", "t")
    )
    return ordered.mapInArrow(run, out)


class _ReadBack:
    """Running digests of one written conversation, segment by segment."""

    def __init__(self, template: ChatTemplate) -> None:
        self.template, self.parts, self.valid = template, [], False
        self.n_turns = self.chars = self.loss_chars = 0
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.parts.append(segment)
        if loss:
            plain = self.template.unescape(segment)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode())
        if segment == self.template.close:
            role, text = self.template.read_turn("".join(self.parts))
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns, self.parts = self.n_turns + 1, []
            self.valid = in_order and role in self.template.last

    def result(self) -> tuple:
        digests = self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest()
        return self.n_turns, *digests, self.chars, self.valid


def conversation_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What each written conversation holds when it is read back from its segments.

    (conversation, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid).  ``turns_sha256`` covers role, LF, text, LF of
    every turn; the loss columns cover the unescaped text under the loss
    flag.  ``valid`` tells whether the roles kept to the template's order.
    Takes the output of ``format_conversations`` as it comes.
    """
    template = template or ChatTemplate()
    out = T.StructType([segments.schema[0]]).add("n_turns", "long").add("turns_sha256", "string")
    out = out.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long").add("valid", "boolean")

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        key, held = None, None
        for conversation, segment, text, loss, in_order in rows:
            if segment == 0:
                if held:
                    yield key, *held.result()
                key, held = conversation, _ReadBack(template)
            held.add(text, loss, in_order)
        if held:
            yield key, *held.result()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(read(_rows(batches)), _schema(out))

    return segments.mapInArrow(run, out)
