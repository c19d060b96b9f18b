"""Exact top-k search by inner product with bounds from segment statistics.

A vector is cut into segments, each described by its mean and deviation.  By the Cauchy-Schwarz
inequality two segments' inner product is at most size * (mean * mean + deviation * deviation), which
bounds the score of a pair, as a lower bound of the distance does for vectors of equal length.  Pairs
are tested with few segments first, then with more, and only survivors get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir

SEGMENTS = (1, 4, 16)
FOUND = "query_row long, query_id long, vec_id long, score long"


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, each times the root of the segment's size."""
    parts = [p for p in np.array_split(vectors, segments, axis=1) if p.shape[1]]
    return np.hstack([np.column_stack([p.mean(axis=1), p.std(axis=1)]) * np.sqrt(p.shape[1]) for p in parts])


class Best:
    """The ``k`` best candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.levels = [statistics(queries.astype(float), s) for s in SEGMENTS]
        self.rows = pd.DataFrame({"query": [], "score": [], "id": []}, dtype=np.int64)
        self.least = np.full(len(queries), -np.inf)  # the k-th best score

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a block of candidates."""
        query, row = np.divmod(np.arange(len(self.queries) * len(ids)), len(ids))
        for level, segments in zip(self.levels, SEGMENTS, strict=True):
            own = statistics(vectors.astype(float), segments)
            if len(query) == len(self.queries) * len(ids):
                bound = (level @ own.T)[query, row]
            else:
                bound = np.einsum("ij,ij->i", level[query], own[row])
            near = bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= self.least[query]  # room for rounding
            query, row = query[near], row[near]
        score = np.einsum("ij,ij->i", self.queries[query], vectors[row])
        near = score >= self.least[query]
        new = pd.DataFrame({"query": query[near], "score": score[near], "id": ids[row[near]]})
        rows = pd.concat([self.rows, new]).sort_values(["query", "score", "id"], ascending=[True, False, True])
        self.rows = rows[rows.groupby("query").cumcount() < self.k]
        full = self.rows[self.rows.groupby("query").cumcount() == self.k - 1]
        self.least[full["query"]] = full["score"]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, query_block: int = 4096,
          candidate_block: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``; components become floor(``scale`` * x) and scores
    are exact integers.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller vec_id.  Every row but the query's own is a candidate.  Rows with a null id, and vectors
    that are null or hold a null or non-finite component, take no part; vectors of different lengths
    are not compared.  Queries that repeat an id are answered one by one.

    Queries are sent to the tasks in blocks of ``query_block`` rows, so what is broadcast stays
    small at any scale.  Each block is one pass over the candidates, in which every task keeps its
    best ``k`` + 1 for each query; the passes' results go to the shared checkpoint folder.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) < double('Infinity'))")
    whole = F.expr(f"transform(embedding, x -> bigint(floor({scale} * double(x))))")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    queries = rows.where("asks").select("vec_id", "v").repartitionByRange("vec_id").sortWithinPartitions("vec_id").checkpoint()

    passes = []
    pending: list = []
    for last, row in _with_last(queries.toLocalIterator(prefetchPartitions=True)):
        pending.append(row)
        if last or len(pending) == query_block:
            passes.append(_one_pass(rows, pending, k + 1, candidate_block, len(passes) * query_block).checkpoint())
            pending = []
    found = spark.createDataFrame([], FOUND + ", own long")
    for part in passes:
        found = found.union(part)

    best = (found.groupBy("query_row", "query_id", "own")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("all")))
    own = F.expr("array_position(all, struct(-own AS s, query_id AS vec_id))")
    others = F.expr("filter(all, (x, i) -> i + 1 <> place)")
    return (best.withColumn("place", own).select("query_id", F.posexplode(F.slice(others, 1, k)).alias("n", "x"))
            .select("query_id", (F.col("n") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score")))


def _with_last(rows: Iterator) -> Iterator[tuple[bool, object]]:
    """Each row with whether it is the last one."""
    row = next(rows, None)
    while row is not None:
        following = next(rows, None)
        yield following is None, row
        row = following


def _one_pass(rows: DataFrame, queries: list, k: int, block: int, first_row: int) -> DataFrame:
    """The ``k`` best candidates of each task for each query, with the query's product with itself."""
    numbers = {}
    for n, q in enumerate(queries):
        numbers.setdefault(len(q.v), []).append(n)
    ids = np.array([q.vec_id for q in queries])
    sent = rows.sparkSession.sparkContext.broadcast(
        {size: (np.array(own), np.array([queries[n].v for n in own])) for size, own in numbers.items()})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: Best(matrix, k) for size, (_, matrix) in sent.value.items()}
        for batch in batches:
            for size, own in batch.groupby(batch["v"].str.len()):
                for i in range(0, len(own) if size in best else 0, block):
                    part = own.iloc[i : i + block]
                    best[size].meet(part["vec_id"].to_numpy(), np.stack(part["v"]))
        for size, (own, matrix) in sent.value.items():
            out, n = best[size].rows, own[best[size].rows["query"]]
            yield pd.DataFrame({"query_row": first_row + n, "query_id": ids[n], "vec_id": out["id"], "score": out["score"],
                                "own": np.einsum("ij,ij->i", matrix, matrix)[out["query"]]})

    return rows.select("vec_id", "v").mapInPandas(search, FOUND + ", own long")
