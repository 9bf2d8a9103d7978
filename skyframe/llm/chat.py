r"""Turning conversations into training text with a declarative template.

A template names, for each role, what stands before and after its text, whether
the text is learned from (loss), and which roles may follow. A finite-state
machine walks over the turns of each conversation, marks turns that break the
order, and emits segments: markers and texts, each with a loss flag. Only the texts of
learning roles carry the flag.

Control strings inside texts are escaped by a backslash after their first
character (one more, if some stand there already), so a text cannot open or
close a turn, and reading back restores it exactly.

Turns are sorted within hash partitions of the conversation id and streamed, so
memory does not grow with the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, segment long, turn_no long, role string, text string, is_text boolean, loss boolean, in_order boolean"
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
)


@dataclass(frozen=True)
class Role:
    before: str
    after: str
    loss: bool = False
    follows: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """Roles by name; ``""`` in ``follows`` allows a role to open a conversation."""

    roles: dict[str, Role]
    controls: tuple[str, ...]
    other: Role = field(default=Role("[TURN]", "[/TURN]"))

    def _pattern(self, least: str) -> re.Pattern:
        rest: dict[str, list[str]] = {}
        for control in sorted(self.controls, key=len, reverse=True):
            rest.setdefault(control[0], []).append(re.escape(control[1:]))
        heads = "|".join(f"{re.escape(head)}(?=\\\\{least}(?:{'|'.join(tails)}))" for head, tails in rest.items())
        return re.compile(f"({heads})")

    def escape(self, text: str) -> str:
        return self._pattern("*").sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._pattern("+").pattern + r"\\", r"\1", text)


#: System and user texts in instruction marks, assistant texts learned.
INSTRUCTIONS = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", follows=("",)),
        "user": Role("[INST]", "[/INST]", follows=("", "system", "assistant")),
        "assistant": Role("<s>", "</s>", loss=True, follows=("user",)),
    },
    controls=("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[TURN]", "[/TURN]"),
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Segments of all conversations, in order of ``segment`` within each ``conv_id``.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns
    go by ``turn`` (null first), ties by role and text; repeated rows are turns of
    their own. A null text is empty, a null role is an unnamed one. Unknown roles
    are formatted with the template's ``other`` marks, and never in order. From the first
    turn that breaks the order on, ``in_order`` is false. Nothing is dropped.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, number, good = object(), "", 0, True
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = []
                for turn in batch.slice(at, 1024).to_pylist():
                    if turn["conv_id"] != conv:
                        conv, state, number, good = turn["conv_id"], "", 0, True
                    name = turn["role"] or ""
                    role = template.roles.get(name, template.other)
                    good, state = good and state in role.follows, name
                    body = template.escape(turn["text"] or "")
                    for k, (text, is_text) in enumerate(((role.before, False), (body, True), (role.after, False))):
                        rows.append((conv, 3 * number + k, number, name, text, is_text, is_text and role.loss, good))
                    number += 1
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("segment", pa.int64()), ("turn_no", pa.int64()), ("role", pa.string()),
        ("text", pa.string()), ("is_text", pa.bool_()), ("loss", pa.bool_()), ("in_order", pa.bool_()),
    ])
    names = schema.names
    return (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(walk, SEGMENTS)
    )


def read_back(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What formatted conversations say, one row each: turns and learned texts as digests, and sizes in code points.

    turns_sha256 covers role, line feed, text, line feed of each turn;
    loss_sha256 and loss_chars cover all text under the loss flag, unescaped.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [conv, turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars, good]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        started, conv = False, None
        for batch in batches:
            for part in batch.to_pylist():
                if not started or part["conv_id"] != conv:
                    if started:
                        yield row()
                    started, conv, turns, loss_chars, chars, good = True, part["conv_id"], 0, 0, 0, True
                    said, learned = hashlib.sha256(), hashlib.sha256()
                chars += len(part["text"])
                good = good and part["in_order"]
                if part["is_text"]:
                    text = template.unescape(part["text"])
                    turns += 1
                    said.update(f"{part['role']}\n{text}\n".encode())
                    if part["loss"]:
                        loss_chars += len(text)
                        learned.update(text.encode())
        if started:
            yield row()

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = [column.split()[0] for column in READ_BACK.split(", ")]
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(digest, READ_BACK)
