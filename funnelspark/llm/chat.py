"""Chat formatting by columnar byte assembly.

Every turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.  A
batch of turns is formatted at once: numpy computes the length of every header, text and ending, the
place of each in the output and the indices that copy all bytes into one Arrow buffer.

A control string inside a text gets a backslash after its ``<``, which :func:`unescape` takes away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
TRAINED_ROLE = "assistant"
PART_BYTES = 16 << 20
OUTPUT = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.large_string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])


def escape(texts: pa.Array) -> pa.Array:
    """Texts without ``<|``: each ``<`` before backslashes and a bar gets one backslash more."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles on a single line: backslashes are doubled and line breaks written as ``\\n``."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``columns[0][0], columns[1][0], ..., columns[0][1], ...`` and each value's end."""
    offsets = [np.frombuffer(c.buffers()[1], np.int64, len(c) + 1, 8 * c.offset) for c in columns]
    sizes = np.stack([np.diff(o) for o in offsets], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    out = np.empty(ends[-1, -1] if len(ends) else 0, np.uint8)
    for i, (column, offset) in enumerate(zip(columns, offsets, strict=True)):
        if offset[-1] > offset[0]:
            data = np.frombuffer(column.buffers()[2], np.uint8)[offset[0] : offset[-1]]
            shift = ends[:, i] - sizes[:, i] - (offset[:-1] - offset[0])
            out[np.arange(len(data)) + np.repeat(shift, sizes[:, i])] = data
    return out, ends


def format_batch(ids: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list]:
    """For each run of equal ``ids``: its first row, the formatted turns and the spans to train on.

    Spans count characters of the formatted string and cover the escaped text of each assistant turn.
    """
    texts, n = escape(texts), len(ids)
    parts = [pa.array([START] * n, pa.large_string()), escape_role(roles), pa.array(["\n"] * n, pa.large_string()),
             texts, pa.array([END] * n, pa.large_string())]
    data, ends = assemble(parts)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    bounds = np.append(ends[first, 0] - len(START), len(data)).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])

    chars = np.stack([pc.utf8_length(p).to_numpy() for p in parts], axis=1)
    char_ends = np.cumsum(chars).reshape(chars.shape)
    begin = np.repeat(char_ends[first, 0] - len(START), np.diff(np.append(first, n)))
    starts, trained = char_ends[:, 2] - begin, pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
    spans = [[{"start": int(starts[i]), "length": int(chars[i, 3])} for i in range(a, b) if trained[i]]
             for a, b in zip(first, np.append(first[1:], n), strict=True)]
    return first, formatted, spans


def whole_conversations(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a conversation ends, or with ``part_bytes`` of a longer one."""
    held: list[pa.RecordBatch] = []  # of a conversation whose end has not been seen
    for batch in batches:
        if not len(batch):
            continue
        ends = [0, *pc.run_end_encode(batch.column(0)).run_ends.to_pylist()]
        goes_on = held and held[-1].column(0)[-1].as_py() == batch.column(0)[0].as_py()
        if goes_on and len(ends) == 2:
            held.append(batch)
        else:
            if held or ends[-2]:
                yield pa.concat_batches([*held, batch.slice(0, ends[-2])])
            held = [batch.slice(ends[-2])]
        if sum(b.nbytes for b in held) > part_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def format_chats(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One string for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, the characters of ``formatted``
    that hold an assistant's text.  A conversation of more than ``part_bytes`` comes in several parts,
    numbered from 0 and next to each other in one partition, so that memory stays bounded.  Turns go by number, a null one first, equal ones by role and text.  A null role or text
    is an empty one; rows with a null conv_id form one conversation.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in whole_conversations(batches, part_bytes):
            ids = batch.column(0)
            runs = pc.run_end_encode(ids)
            codes = np.repeat(np.arange(len(runs.values)), np.diff(np.append(0, runs.run_ends.to_numpy())))
            first, texts, spans = format_batch(codes, batch.column(1).cast(pa.large_string()), batch.column(2).cast(pa.large_string()))
            names = ids.take(pa.array(first))
            part = part + 1 if last is not None and names[0].as_py() == last[0] else 0
            parts = np.append(part, np.zeros(len(first) - 1, np.int64))
            last, part = (names[-1].as_py(),), parts[-1]
            yield pa.RecordBatch.from_arrays([names, pa.array(parts), texts, pa.array(spans, OUTPUT.field(3).type)], schema=OUTPUT)

    clean = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        formatted, "conv_id long, part long, formatted string, loss_spans array<struct<start: long, length: long>>")


def read_back(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted string."""
    return [(unescape_role(role), unescape(body)) for role, body in TURN.findall(text)]
