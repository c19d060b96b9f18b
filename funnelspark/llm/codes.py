"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found in a geometric near-neighbour access tree over the codebook.  A node of it
has a few split points, and every other entry belongs to the nearest of them.  For each split point and
each subtree the node knows the least and the greatest distance between them, so by the triangle
inequality one measured distance can rule out subtrees whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.batches import matrix, scaled_vectors, totals

SPLITS = 8
BLOCK = 4096
SLACK = 1e-9  # far above the rounding of a square root, so nothing within reach is ruled out


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-numbered matrices."""
    largest = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    if 4 * a.shape[1] * largest**2 < 1 << 53:  # doubles hold every sum, and multiply faster
        a, b = a.astype(float), b.astype(float)
    elif 4 * a.shape[1] * largest**2 >= 1 << 63:
        raise ValueError("components are too large for exact distances")
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class Node:
    """Split points with the subtree of each, and the distances from every split point to every subtree."""

    numbers: np.ndarray
    points: np.ndarray
    subtrees: list[Node | None]
    least: np.ndarray
    greatest: np.ndarray


def build(entries: np.ndarray, numbers: np.ndarray) -> Node:
    """The tree over the entries with these ``numbers``."""
    chosen = [0]
    apart = squares(entries[numbers], entries[numbers])
    while len(chosen) < min(SPLITS, len(numbers)):  # each new split point lies far from the others
        reach = apart[chosen].min(axis=0)
        reach[chosen] = -1
        chosen.append(int(reach.argmax()))
    rest = np.setdiff1d(np.arange(len(numbers)), chosen)
    owner = apart[np.ix_(chosen, rest)].argmin(axis=0) if len(rest) else rest
    parts = [rest[owner == i] for i in range(len(chosen))]
    far = np.sqrt(apart[chosen].astype(float))
    return Node(numbers[chosen], entries[numbers[chosen]], [build(entries, numbers[p]) if len(p) else None for p in parts],
                np.array([[row[p].min(initial=np.inf) for p in parts] for row in far]),
                np.array([[row[p].max(initial=0) for p in parts] for row in far]))


class Nearest:
    """The nearest entry of each row of ``queries``, ties to the lower number."""

    def __init__(self, tree: Node, queries: np.ndarray):
        self.queries = queries
        self.error = np.full(len(queries), np.iinfo(np.int64).max)
        self.number = np.zeros(len(queries), np.int64)
        self.measured = 0
        self.visit(tree, np.arange(len(queries)))

    def visit(self, node: Node, rows: np.ndarray) -> None:
        found = squares(self.queries[rows], node.points)
        self.measured += found.size
        for number, error in zip(node.numbers, found.T, strict=True):
            old = self.error[rows]
            better = (error < old) | (error == old) & (number < self.number[rows])
            self.error[rows[better]], self.number[rows[better]] = error[better], number
        far = np.sqrt(found.astype(float))
        for subtree, least, greatest in zip(node.subtrees, node.least.T, node.greatest.T, strict=True):
            if subtree is None:
                continue
            reach = np.sqrt(self.error[rows].astype(float))[:, None]
            out = (far + reach) * (1 + SLACK) < least
            out |= far > (greatest + reach) * (1 + SLACK)
            near = rows[~out.any(axis=1)]
            if len(near):
                self.visit(subtree, near)


def assign(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance for each row and part of ``x``."""
    numbers, errors = [], []
    for part, book in zip(np.split(x, len(codebooks), axis=1), codebooks, strict=True):
        tree = build(book, np.arange(len(book)))
        found = [Nearest(tree, part[i : i + BLOCK]) for i in range(0, len(part), BLOCK)]
        numbers.append(np.concatenate([f.number for f in found]))
        errors.append(np.concatenate([f.error for f in found]))
    return np.column_stack(numbers), np.column_stack(errors)


def learn_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for ``rows`` with ``vec_id`` and ``x`` (see ``scaled_vectors``).

    They start from the vectors with the smallest ids, ties by vector.  Each round assigns all rows and
    moves every entry to the mean of its rows, rounded down; an entry without rows stays.  What a round
    brings to the driver depends on the codebooks' size only.
    """
    first = rows.where("vec_id IS NOT NULL").select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([r.x for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    books = np.stack(np.split(start, parts, axis=1))
    sums, counts = books.size, books.shape[0] * books.shape[1]

    def summarize(x: np.ndarray) -> np.ndarray:
        number, _ = assign(x, books)
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for p, part in enumerate(np.split(x, parts, axis=1)):
            np.add.at(total[p], number[:, p], part)
            np.add.at(count[p], number[:, p], 1)
        return np.concatenate([total.ravel(), count.ravel()])

    for _ in range(rounds):
        found = totals(rows, sums + counts, summarize)
        total, count = found[:sums].reshape(books.shape), found[sums:].reshape(*books.shape[:2], 1)
        books = np.where(count > 0, total // np.maximum(count, 1), books)
    return books


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with ``code``, a byte for each part of ``x``, and ``error``, the squared distance to what it stands for.

    Both replace columns of these names; ``x`` goes.
    """
    kept = [c for c in rows.columns if c not in ("x", "code", "error")]
    schema = rows.select(*kept).schema.add("code", "binary").add("error", "long")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                number, error = assign(matrix(batch.column(len(kept))), codebooks)
                codes = [n.tobytes() for n in number.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(codes, pa.binary()), pa.array(error.sum(axis=1))],
                                                 names=schema.names)

    return rows.select(*kept, "x").mapInArrow(code, schema)


def digest(codebooks: np.ndarray) -> str:
    """A SHA-256 of all entries' components, to tell which codebooks a code belongs to."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (``vec_id``, ``embedding``, others) with ``code`` and ``error``, and the codebooks.

    ``codebooks[p, code[p]]`` for each part p, joined and divided by ``scale``, is close to the vector.
    Vectors that are null, empty, hold a null or non-finite component or have another length than most
    get no row.  Repeated rows count as often as they occur; a row without an id is coded, but never
    starts a codebook.  An empty table gives no rows and empty codebooks.
    """
    rows = scaled_vectors(vectors, scale)
    codebooks = learn_codebooks(rows)
    return encode(rows.drop("embedding"), codebooks), codebooks
