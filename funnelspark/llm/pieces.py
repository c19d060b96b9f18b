"""SentencePiece encoding with sampled segmentations, and decoding.

A word's segmentations into vocabulary pieces form a lattice.  Filtering forward sums the weight of
all ways to reach each character; sampling backward then draws the last piece, the one before it and
so on, each in proportion to the weight it carries.  No piece spans two words, so a text is sampled
word by word and each distinct word of a batch is filtered once, all of them side by side in numpy.  The random numbers are a function
of the row's key and the place in the text, so a row always gets the same segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from funnelspark.llm.batches import mix64, spans

BLANK = "\u2581"  # stands for a blank inside pieces
LITERAL = "\ud801"  # stands for the sign BLANK in a text; no valid text holds it
#: Where a text is cut into words: runs of letters or of other signs with the blanks before them, and
#: single digits.  Signs stay with a raised two before them, as one vocabulary piece joins them.
WORD = re.compile(
    rf"{BLANK}*[^\W\d_]+(?:(?<=\u00b2)(?:[^\w{BLANK}]|_)+)?|{BLANK}*\d|{BLANK}*(?:[^\w{BLANK}]|_)+|{BLANK}+|.",
    re.DOTALL)
SLICE_CHARS = 1 << 19
FILTER_BITS = 21
KNOWN_CHARS = 400_000


class Lattice:
    """The pieces of a SentencePiece model, with a log weight each.

    BPE models store a merge order instead of probabilities; by Zipf's law a piece of rank r gets
    the weight 1 / (r + 3) ** sharpness.  Characters without a piece are written as bytes.
    """

    def __init__(self, model: str, sharpness: float):
        sp = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(sp.get_piece_size())
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.byte_ids, *(i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        plain = sorted((i for i in ids if i not in special), key=lambda i: -sp.get_score(i))
        self.rare = -sharpness * np.log(len(plain) + 3.0)
        used = [(sp.id_to_piece(i), i, -sharpness * np.log(rank + 3.0)) for rank, i in enumerate(plain)]
        used = [x for x in used if (m := WORD.match(x[0])) and m[0] == x[0]]
        self.longest = max(len(x[0]) for x in used)
        keys = np.array([self.key(x[0]) for x in used])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([x[1] for x in used], np.int32)[order]
        self.weights = np.array([x[2] for x in used], np.float32)[order]
        # keys go to slots by their first bits: where a slot's keys begin, and how many a slot has at most
        slots = np.bincount(self.keys >> np.uint64(64 - FILTER_BITS), minlength=1 << FILTER_BITS)
        self.maybe, self.begins, self.most = slots > 0, (np.cumsum(slots) - slots).astype(np.int32), slots.max()
        self.known: dict[str, int] = {}  # words filtered before and kept, up to KNOWN_CHARS characters
        self.kept, self.sizes = 0, np.zeros(0, np.int64)
        width = (KNOWN_CHARS, self.longest)
        self.filtered = [np.empty(KNOWN_CHARS, np.uint64), np.empty(width, np.int32), np.empty(width, np.uint16)]

    def with_words(self, fresh: dict[str, int]) -> list[np.ndarray]:
        """Word sizes, and characters, pieces and shares, of the known words followed by ``fresh`` ones."""
        chars, sizes = code_points("".join(fresh)), np.fromiter(map(len, fresh), np.int64, len(fresh))
        kept, end = self.kept, self.kept + len(chars)
        if end > len(self.filtered[0]):
            self.filtered = [np.concatenate([x[:kept], np.empty((end - kept, *x.shape[1:]), x.dtype)]) for x in self.filtered]
        if fresh:
            for held, new in zip(self.filtered, (chars, *filter_forward(self, chars, sizes)), strict=True):
                held[kept:end] = new
        sizes = np.concatenate([self.sizes, sizes])
        if end <= KNOWN_CHARS:
            self.known |= fresh
            self.kept, self.sizes = end, sizes
        return [sizes, *(x[:end] for x in self.filtered)]

    @staticmethod
    def key(piece: str) -> np.uint64:
        key = np.zeros(1, np.uint64)
        for char in code_points(piece)[::-1]:
            key = longer_key(key, char)
        return key[0]

    def edges(self, chars: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece id and log weight of each window of 1 to ``longest`` characters that ends at a character."""
        ids = np.full((len(chars), self.longest), -1, np.int32)
        weights = np.full((len(chars), self.longest), -np.inf, np.float32)
        ends, keys = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        for size in range(1, self.longest + 1):
            inside = place[ends] >= size - 1
            ends, keys = ends[inside], keys[inside]
            keys = longer_key(keys, chars[ends - size + 1])
            slots = keys >> np.uint64(64 - FILTER_BITS)
            maybe = np.flatnonzero(self.maybe[slots])  # most windows are no piece
            for step in range(self.most):
                found = np.minimum(self.begins[slots[maybe]] + step, len(self.keys) - 1)
                hit = self.keys[found] == keys[maybe]
                at, found = ends[maybe[hit]], found[hit]
                ids[at, size - 1], weights[at, size - 1] = self.ids[found], self.weights[found]
                maybe = maybe[~hit]
        weights[ids[:, 0] < 0, 0] = self.rare
        return ids, weights


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def utf8(point: int) -> bytes:
    return (BLANK if chr(point) == LITERAL else chr(point)).encode()


def longer_key(keys: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """64-bit keys of character windows that each grow by one character to the left."""
    return mix64((keys ^ chars) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))


def filter_forward(lattice: Lattice, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the joined words: the piece of each length that can end there, and the
    running share of the weight that these pieces carry, in 65,535ths."""
    place = np.arange(len(chars)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids, weights = lattice.edges(chars, place)
    total = np.zeros(len(chars))  # in double precision, as words can be long
    for own in np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1]):
        width = min(place[own[0]] + 1, lattice.longest)  # no piece reaches over the word's start
        before = total[np.maximum(own[:, None] - np.arange(1, width + 1), 0)]
        if width == place[own[0]] + 1:
            before[:, -1] = 0.0
        base = before[:, :1]
        paths = weights[own, :width] + (before - base).astype(np.float32)
        top = paths.max(axis=1, keepdims=True)
        running = np.cumsum(np.exp(paths - top), axis=1)
        total[own] = base[:, 0] + top[:, 0] + np.log(running[:, -1])
        weights[own, :width] = running / running[:, -1:]
        weights[own, width:] = 1.0
    return ids, np.rint(weights * 65535).astype(np.uint16)


def sample_backward(lattice: Lattice, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drawn piece ids of all words in order, and how many each word has."""
    known, fresh = lattice.known, {}
    which = np.array([known[w] if w in known else fresh.setdefault(w, len(known) + len(fresh)) for w in words])
    sizes, chars, ids, shares = lattice.with_words(fresh)
    size = sizes[which]
    starts, begins = (np.cumsum(sizes) - sizes)[which], np.cumsum(size) - size
    drawn = np.full(size.sum(), -1, np.int64)  # at a piece's last character: its id, or -2 - character
    left, active = size.copy(), np.arange(len(words))
    while len(active):
        at = starts[active] + left[active] - 1
        bits = mix64(seeds[active] + left[active].astype(np.uint64)) >> np.uint64(32)
        chance = (bits * np.uint64(65535) >> np.uint64(32)).astype(np.uint16)  # 0 to 65534
        taken = np.count_nonzero(shares[at] <= chance[:, None], axis=1)
        piece = ids[at, taken]
        drawn[begins[active] + left[active] - 1] = np.where(piece < 0, -2 - chars[at].astype(np.int64), piece)
        left[active] -= taken + 1
        active = active[left[active] > 0]
    counts = np.where(drawn == -1, 0, 1)
    for char in np.unique(drawn[drawn < -1]):
        counts[drawn == char] = len(utf8(-2 - char))
    out = np.repeat(drawn, counts)
    nth = np.arange(len(out)) - np.repeat(np.cumsum(counts) - counts, counts)
    for char in np.unique(drawn[drawn < -1]):
        own = out == char
        out[own] = np.array([lattice.byte_ids[b] for b in utf8(-2 - char)])[nth[own]]
    return out.astype(np.int32), np.add.reduceat(counts, begins)


@cache
def piece_bytes(model: str) -> list[bytes]:
    """What each piece id stands for in a decoded text; nothing for control pieces."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    return [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else
            b"" if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) else
            sp.id_to_piece(i).replace(BLANK, " ").encode() for i in range(sp.get_piece_size())]


@cache
def load_lattice(model: str, sharpness: float) -> Lattice:
    return Lattice(model, sharpness)


def encode_texts(lattice: Lattice, texts: list[str], keys: np.ndarray, words_at_once: int = 500_000) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``keys`` holds one unsigned 64-bit number for each text."""
    words, counts = [], []
    for text in texts:  # as SentencePiece does, a blank goes before the text
        own = WORD.findall(BLANK + text.replace(BLANK, LITERAL).replace(" ", BLANK))
        words += own
        counts.append(len(own))
    sizes = np.fromiter(map(len, words), np.uint64, len(words))
    seeds = mix64(np.repeat(keys, counts)) + np.cumsum(sizes) - sizes
    first = np.cumsum(counts) - counts
    seeds -= np.repeat((np.cumsum(sizes) - sizes)[first], counts)  # the place within the text, not the batch
    parts = [sample_backward(lattice, words[i : i + words_at_once], seeds[i : i + words_at_once])
             for i in range(0, len(words), words_at_once)]
    ends = np.cumsum(np.add.reduceat(np.concatenate([p[1] for p in parts]), first))
    return np.split(np.concatenate([p[0] for p in parts]), ends[:-1])


def decode_row(ids: list[int], pieces: list[bytes]) -> str:
    """The text of one row's piece ids, without the blank that encoding puts before it."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", sharpness: float = 1.0,
           seed: int = 0) -> DataFrame:
    """``key``, ``piece_ids`` and ``lossless`` for each row: ids sampled from all segmentations of its text.

    ``lossless`` says whether decoding the ids gives back the text.  The same text, key and seed give
    the same ids on any cluster.  A null text has null ids, an empty one the piece of the leading
    blank.  ``model`` is the path of a SentencePiece model with byte pieces that every executor can
    read; a larger ``sharpness`` favours frequent, long pieces.  Tasks hand on their results slice by
    slice, so their memory does not depend on the number of rows.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, pieces = load_lattice(model, sharpness), piece_bytes(model)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_pylist()
            for i, j in spans(sizes, SLICE_CHARS):
                own = batch.slice(i, j - i)
                texts = own.column(2).to_pylist()
                keys = own.column(1).to_numpy().view(np.uint64)
                ids = encode_texts(lattice, [t or "" for t in texts], keys)
                known = [t is not None for t in texts]
                same = [not k or decode_row(r.tolist(), pieces) == t for r, t, k in zip(ids, texts, known, strict=True)]
                ends = np.cumsum([0, *(len(r) if k else 0 for r, k in zip(ids, known, strict=True))])
                offsets = pa.array(ends, pa.int32(), mask=np.append(~np.array(known), False))
                values = pa.array(np.concatenate([r for r, k in zip(ids, known, strict=True) if k] or [np.zeros(0, np.int32)]))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.ListArray.from_arrays(offsets, values), pa.array(same)], [key, "piece_ids", "lossless"])

    rows = docs.select(key, F.xxhash64(F.lit(seed), key).alias("hash"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(sampled, f"`{key}` {kind}, piece_ids array<int>, lossless boolean")


def decode(ids: Column, model: str) -> Column:
    """The text of piece ids; gives back exactly what :func:`encode` was given.  Null gives null."""

    @pandas_udf("string")
    def joined(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else decode_row(r.tolist(), piece_bytes(model)) for r in rows], dtype=object)

    return joined(ids)
