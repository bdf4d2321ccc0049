"""Format conversations for training by columnar byte assembly.

Every turn becomes one segment ``<|im_start|>role\\ntext<|im_end|>\\n``; a conversation's text is
its segments in order.  Control strings inside a text get a backslash after their first character, which
``unescape`` takes out again.  Segments are assembled a column at a time: segment lengths give
offsets, and headers and contents are scattered into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"

#: Strings that common chat templates use as control tokens; group 2 holds earlier escapes.
CONTROL = r"([<\[])(\\*)(/?s>|\|[A-Za-z_]+\|>|/?INST\]|/?SYS>)"
ESCAPED = re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))

#: Bytes assembled at a time; a batch with more text is cut between rows.
CHUNK = 1 << 26


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles as texts, on one line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _column(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, starts and lengths of a string column without nulls."""
    values = pa.concat_arrays([values.cast(pa.string())])
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), ends[:-1], np.diff(ends)


def assemble(parts: list[bytes | pa.Array], rows: int) -> pa.Array:
    """Join constants and string columns row by row into one string column."""
    columns = [None if isinstance(p, bytes) else _column(p) for p in parts]
    lengths = np.stack([np.full(rows, len(p)) if c is None else c[2] for p, c in zip(parts, columns)], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for k, (part, column) in enumerate(zip(parts, columns)):
        if column is None:
            out[starts[:, k, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            data, begins, sizes = column
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out[np.repeat(starts[:, k], sizes) + step] = data[np.repeat(begins, sizes) + step]
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // CHUNK)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
            batch = whole.slice(a, b - a)
            text, role = escape(pc.fill_null(batch["text"], "")), escape_role(pc.fill_null(batch["role"], ""))
            learnt = pc.equal(pc.fill_null(batch["role"], ""), "assistant")
            begin = pc.add(pc.utf8_length(role), len(START) + len(BREAK))
            end = pc.add(begin, pc.utf8_length(text))
            none = pa.scalar(None, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    assemble([START, role, BREAK, text, END], len(text)),
                    pc.if_else(learnt, begin.cast(pa.int32()), none),
                    pc.if_else(learnt, end.cast(pa.int32()), none),
                ],
                ["conv_id", "segment", "loss_start", "loss_end"],
            )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Segments of all conversations: ``conv_id``, ``segment``, ``loss_start``, ``loss_end``.

    A conversation's segments follow each other in order of ``turn`` (null first; equal turns by role,
    then text) inside one partition.  The loss mask covers characters ``loss_start`` to ``loss_end`` of
    assistant segments, the escaped text.  Null roles and texts count as empty; repeated rows are
    repeated turns.  Rows stream through in batches, so a conversation of any length needs no more memory.
    """
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_segments, f"conv_id {kind}, segment string, loss_start int, loss_end int")


class _Digest:
    """What reading one conversation's segments back gives."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int | None, end: int | None) -> None:
        role, text = segment[len(START) : -len(END)].split("\n", 1)
        self.all.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        self.turns += 1
        self.chars += len(segment)
        if start is not None:
            learnt = unescape(segment[start:end])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and describe each conversation by counts and digests.

    Takes the result of ``format_conversations`` as it is, whose rows are in order.
    """
    kind = segments.schema["conv_id"].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list, done: list, id_type: pa.DataType) -> pa.RecordBatch:
            columns = [pa.array([r[k] for r in done], t) for k, t in enumerate(types)]
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], ["conv_id", *names])

        current, state, id_type = None, None, None
        for batch in batches:
            ids, done, id_type = [], [], batch.schema.field("conv_id").type
            for conv, *segment in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        done.append(state.row())
                    current, state = conv, _Digest()
                state.add(*segment)
            yield rows(ids, done, id_type)
        if state is not None:
            yield rows([current], [state.row()], id_type)

    return segments.mapInArrow(
        digest,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
