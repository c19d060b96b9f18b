"""Helpers shared by the operators that work on Arrow batches of texts and vectors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spans(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows that hold about ``limit`` characters each.

    A run has at least one row, so a longer text forms a run of its own.
    """
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


#: A single space between two other characters: words of a byte-level vocabulary never reach across it.
WORD_END = re.compile(r"(?<=\S)(?= \S)")


def word_parts(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of ``size`` characters or a little more, each ending where a word ends."""
    start = 0
    while len(text) - start > size and (end := WORD_END.search(text, start + size)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def held_out(doc_id: Column) -> Column:
    """True for the fixed quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, picked by a hash of ``key``, whatever the partitioning."""
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(rows)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with ``x``, the components of ``embedding`` times ``scale``, rounded down to whole numbers.

    Rows go whose vector is null, empty or holds a null or non-finite component, and those whose vector
    has another length than most.
    """
    finite = F.expr("forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(double(c)) < double('Infinity'))")
    kept = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    usual = kept.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    whole = F.expr(f"transform(embedding, c -> bigint(floor({scale} * double(c))))")
    return kept.where(F.size("embedding") == F.lit(usual)).withColumn("x", whole)


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(rows: DataFrame, size: int, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The exact sum of ``summarize(x)``, ``size`` whole numbers, over all blocks of the column ``x`` of ``rows``.

    Each task adds up its own blocks and Spark adds up the tasks, so ``size`` numbers reach the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch.column(0)):
                total += summarize(matrix(batch.column(0)))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "total": total[place]})

    sums = np.zeros(size, np.int64)
    for place, total in rows.select("x").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    return sums
