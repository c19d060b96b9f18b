"""Harmonic packing of tokenized documents into training sequences.

Class k takes pieces of up to capacity / k tokens, and k pieces of class k fill one sequence.  A document
stays whole where that leaves little room unused; else it is cut once or twice, so that its pieces fit
their classes well.  Each task fills its own sequences from the documents it reads, so nothing is shuffled.
What is left of the classes at a task's end shares sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelspark.llm.batches import spans, word_parts

#: How the vocabulary's byte-level pieces split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 1 << 20
LOOSE = 0.05  # share of a piece's place that may stay unused without a cut
OUTPUT = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tokens", pa.binary())])


@cache
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json`` whose ids follow the order of its merges.

    Gives the ids that the tokenizers library gives for the same file, several times faster.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # printable characters stand for themselves, the other bytes for the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(vocabulary: str, text: str) -> np.ndarray:
    """The ids of a whole text, encoded part by part."""
    found = []
    for part in word_parts(text, SLICE_CHARS):
        try:
            found.append(load_tokenizer(vocabulary).encode_to_numpy(part, allowed_special="all"))
        except ValueError:  # its pattern gives up on a million blanks in a row
            found.append(np.array(Tokenizer.from_file(vocabulary).encode(part, add_special_tokens=False).ids, "<u4"))
    return np.concatenate(found)


def first_pieces(capacity: int, smallest: int) -> list[np.ndarray]:
    """For each length up to ``capacity``, the piece to cut off first, or 0 for none; then the same for what is left.

    Class k takes pieces of up to capacity // k tokens.  A length is cut once or, where that helps, twice,
    if more than ``LOOSE`` of its places would stay unused otherwise.  A piece that is cut off fills its
    class exactly.
    """
    length = np.arange(1, capacity + 1)
    place = capacity // (capacity // length)
    unused, allowed = np.append(0, place - length), LOOSE * np.arange(capacity + 1)
    cuts = []
    for _ in range(2):
        first, best = np.zeros(capacity + 1, np.int64), np.where(unused > allowed, unused, 0)
        for size in np.unique(place)[::-1]:
            if size >= smallest:
                whole = np.arange(size + smallest, capacity + 1)
                better = whole[unused[whole - size] < best[whole]]
                first[better], best[better] = size, unused[better - size]
        cuts.append(first)
        unused = np.where(first > 0, best, unused)
    return cuts[::-1]


def cut(sizes: np.ndarray, capacity: int, smallest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of each piece: whole sequences, then one to three pieces, none below ``smallest``.

    Only a document that is itself shorter gives a shorter piece.
    """
    whole = sizes // capacity
    short = (whole > 0) & (sizes % capacity > 0) & (sizes % capacity < smallest)
    whole -= short  # half a sequence stays with what would be too short alone
    row = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    rows, starts, lengths = [row], [start], [np.full(len(row), capacity)]
    at = whole * capacity
    for first in (None, *first_pieces(capacity, smallest), np.arange(capacity + 1)):
        size = np.where(short, capacity // 2, 0) if first is None else first[sizes - at]
        has = np.flatnonzero(size)
        rows.append(has)
        starts.append(at[has])
        lengths.append(size[has])
        at = at + size
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(lengths)


def fill(pieces: pd.DataFrame, next_id: int, capacity: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split ``pieces`` into those of complete sequences, with their places, and the rest.

    A sequence of class k has k pieces.
    """
    placed, rest = [], []
    for k, own in pieces.groupby(capacity // pieces["length"], sort=True):
        n = len(own) // k
        length = own["length"].to_numpy()[: n * k].reshape(n, k)
        placed.append(own.iloc[: n * k].assign(sequence_id=next_id + np.repeat(np.arange(n), k),
                                               offset=(np.cumsum(length, axis=1) - length).ravel()))
        rest.append(own.iloc[n * k :])
        next_id += n
    return pd.concat(placed), pd.concat(rest)


def fill_rest(pieces: pd.DataFrame, next_id: int, capacity: int) -> pd.DataFrame:
    """Place the pieces that are left of all classes, longest first, each in the first sequence with room."""
    used: list[int] = []
    places = []
    pieces = pieces.sort_values("length", ascending=False, kind="stable")
    for length in pieces["length"].tolist():
        n = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
        used[n:] = used[n:] or [0]
        places.append((next_id + n, used[n]))
        used[n] += length
    sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
    return pieces.assign(sequence_id=sequence, offset=offset)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, smallest: int = 32) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack every token into sequences of at most ``capacity``.

    Returns one row for each piece of a document: ``start`` and ``length`` within the document's
    ``doc_tokens`` ids (``end_id`` is the last one), its ``sequence_id`` and ``offset`` there, and
    ``tokens``, the ids as little-endian unsigned 32-bit integers.  A document of up to ``capacity``
    tokens comes in one to three pieces, a longer one in whole sequences and up to four more.  No cut leaves
    a piece below ``smallest``.  A null text is an empty one and has ``end_id`` only; repeated rows are
    packed one by one.  ``vocabulary`` is the path of a byte-level ``tokenizer.json`` that every
    executor can read.
    """
    if capacity < 4 * smallest:
        raise ValueError("capacity must be four times the smallest piece at least")

    def pieces_of(ids: list, texts: list[str]) -> pd.DataFrame:
        tokens = [np.append(token_ids(vocabulary, t), end_id).astype("<u4").tobytes() for t in texts]
        sizes = np.array([len(t) // 4 for t in tokens])
        row, start, length = cut(sizes, capacity, smallest)
        cuts = zip(row.tolist(), (start * 4).tolist(), ((start + length) * 4).tolist(), strict=True)
        return pd.DataFrame({"doc_id": np.array([*ids, None], object)[row], "start": start, "length": length,
                             "doc_tokens": sizes[row], "tokens": [tokens[r][i:j] for r, i, j in cuts]})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, held = TaskContext.get().partitionId() << 36, None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for i, j in spans([len(t) for t in texts], SLICE_CHARS):
                done, held = fill(pd.concat([held, pieces_of(ids[i:j], texts[i:j])]), next_id, capacity)
                next_id = max(next_id, done["sequence_id"].max() + 1) if len(done) else next_id
                yield pa.RecordBatch.from_pandas(done, OUTPUT, preserve_index=False)
        if held is not None and len(held):
            yield pa.RecordBatch.from_pandas(fill_rest(held, next_id, capacity), OUTPUT, preserve_index=False)

    columns = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, columns)
