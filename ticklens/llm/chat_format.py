r"""Conversations as training texts with a loss mask, assembled as columns.

A turn becomes ``### role``, a line end, its text and ``</turn>`` with a line end.
Control strings inside roles and texts are broken up by a backslash: before a
``#`` that follows another, before the slash of ``</``, and before a backslash
(in roles also before a line end).  Removing one backslash from each pair of a
backslash and a character restores them.

A batch of turns is written at once: NumPy computes the length of every segment,
from these the offsets, and copies headers, contents and ends into one buffer
that Arrow then reads as strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm import blocks
from ticklens.session import ship_package

START, END = b"### ", b"</turn>\n"
_ESCAPED = re.compile(rb"\\(.)", re.DOTALL)
_ROLE_END = re.compile(rb"(?:[^\\\n]|\\.)*", re.DOTALL)


def header(role: bytes) -> bytes:
    return START + re.sub(rb"(?<=#)#|(?<=<)/|[\\\n]", lambda m: b"\\" + m[0], role) + b"\n"


def assemble(roles: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: bytes, start of each turn (and the end), start and end of each escaped text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.r_[0, np.cumsum(sizes)]
    before = np.r_[np.uint8(0), data[:-1]]
    before[begins[:-1][sizes > 0]] = 0  # the last byte of another text
    escaped = (data == 92) | ((data == 35) & (before == 35)) | ((data == 47) & (before == 60))
    escapes = np.r_[0, np.cumsum(escaped)]

    heads = [header(role) for role in dict.fromkeys(roles)]
    kinds = {role: k for k, role in enumerate(dict.fromkeys(roles))}
    kind = np.array([kinds[role] for role in roles], np.int64)
    head_sizes = np.array([len(h) for h in heads], np.int64)[kind]
    body_sizes = sizes + escapes[begins[1:]] - escapes[begins[:-1]]
    turns = np.r_[0, np.cumsum(head_sizes + body_sizes + len(END))]
    bodies = turns[:-1] + head_sizes

    buffer = np.empty(turns[-1], np.uint8)
    for k, head in enumerate(heads):
        buffer[turns[:-1][kind == k][:, None] + np.arange(len(head))] = np.frombuffer(head, np.uint8)
    to = np.repeat(bodies - begins[:-1] - escapes[begins[:-1]], sizes) + np.arange(len(data)) + escapes[1:]
    buffer[to] = data
    buffer[to[escaped] - 1] = 92
    buffer[(bodies + body_sizes)[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    return buffer, turns, bodies, bodies + body_sizes


def read_turns(formatted: bytes) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        end = _ROLE_END.match(turn, len(START)).end()
        turns.append(tuple(_ESCAPED.sub(rb"\1", part).decode() for part in (turn[len(START) : end], turn[end + 1 :])))
    return turns


_TYPE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def _formatted(learned_role: bytes):
    def row(conv_id, parts):
        """One conversation from the parts that its batches held."""
        loss, at = [], 0
        for data, spans in parts:
            loss += [{"start": int(a) + at, "end": int(b) + at} for a, b in spans]
            at += len(data)
        return {"conv_id": conv_id, "formatted": b"".join(data for data, _ in parts).decode(), "loss": loss}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list | None = None  # the conversation that may go on in the next batch
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            if not ids:
                continue
            roles, texts = blocks.text_bytes(batch.column("role")), blocks.text_bytes(batch.column("text"))
            buffer, turns, starts, ends = assemble(roles, texts)
            learned = np.array([role == learned_role for role in roles])
            firsts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            done = []

            def part(k, buffer=buffer, turns=turns, starts=starts, ends=ends, learned=learned, firsts=firsts):
                rows = np.flatnonzero(learned[firsts[k] : firsts[k + 1]]) + firsts[k]
                begin = turns[firsts[k]]
                spans = np.stack([starts[rows], ends[rows]], 1) - begin
                return buffer[begin : turns[firsts[k + 1]]].tobytes(), spans

            whole = 0
            if last and last[0] == ids[0]:
                last[1].append(part(0))
                whole = 1
            if whole < len(firsts) - 1:
                if last:
                    done.append(row(*last))
                # Conversations that lie within the batch are slices of its buffer.
                inner = range(whole, len(firsts) - 2)
                last = [ids[firsts[-2]], [part(len(firsts) - 2)]]
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema=_TYPE)
                if inner:
                    bounds = turns[[firsts[k] for k in [*inner, inner[-1] + 1]]]
                    strings = pa.StringArray.from_buffers(
                        len(inner), pa.py_buffer((bounds).astype(np.int32)), pa.py_buffer(buffer)
                    )
                    loss = [[{"start": int(a), "end": int(b)} for a, b in part(k)[1]] for k in inner]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[firsts[k]] for k in inner], pa.int64()), strings, pa.array(loss, _TYPE.field(2).type)],
                        schema=_TYPE,
                    )
        if last:
            yield pa.RecordBatch.from_pylist([row(*last)], schema=_TYPE)

    return write


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and loss.

    ``turns`` has conv_id, turn, role and text.  Rows are ordered by turn, equal
    turns by role and text, and rows without a turn come first; repeated rows
    stay.  A null role or text counts as empty, and rows without conv_id form one
    conversation.  ``loss`` lists the (start, end) bytes of the texts of
    ``learned_role`` within the UTF-8 form of ``formatted``.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(
            _formatted(learned_role.encode()),
            "conv_id bigint, formatted string, loss array<struct<start:bigint,end:bigint>>",
        )
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = row["formatted"].encode()
            turns = read_turns(data)
            loss = b"".join(_ESCAPED.sub(rb"\1", data[s["start"] : s["end"]]) for s in row["loss"])
            rows.append(
                {
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(loss.decode()),
                    "loss_sha256": hashlib.sha256(loss).hexdigest(),
                    "formatted_chars": len(row["formatted"]),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_DIGESTS)


_DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def format_report(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests of their turns and of the text under the loss."""
    return format_conversations(turns).mapInArrow(
        _read_back,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
