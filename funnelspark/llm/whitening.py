"""Whitening of embeddings: the directions of greatest spread, each scaled to deviation one.

The directions are right singular vectors of the matrix X of centred vectors, found by Golub-Kahan-Lanczos
bidiagonalisation: products X v and X'u in turn give orthonormal bases V and U with X V = U B for a small
bidiagonal B, whose singular value decomposition gives the result.  One pass over the vectors makes both
products.  A column of U is as long as the table and is never stored: it is X p for a short vector p.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from funnelspark.llm.batches import matrix, scaled_vectors, totals
from funnelspark.session import checkpoint_dir

EXACT = 1e-15  # relative size below which a number is rounding only
TASK_BYTES = 64 << 20


def vector_sum(rows: DataFrame, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the vectors ``summarize(x)`` over all blocks of the column ``x`` of ``rows``.

    There is one vector for each task to add up, which Spark does in a single aggregate.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(summarize(matrix(batch.column(0))) for batch in batches if len(batch))
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_pydict({"part": pa.array([found.tolist()], pa.list_(pa.float64()))})

    parts = rows.select("x").mapInArrow(add, "part array<double>")
    return parts.agg(Summarizer.sum(array_to_vector("part"))).first()[0].toArray()


@dataclass
class Whitening:
    """``n`` different vectors with component sums ``sums``; directions (rows) by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float  # variance over all directions
    identity_error: float  # worst entry of the whitened vectors' covariance minus the identity

    def scaled(self) -> np.ndarray:
        """A column for each direction that turns a centred vector into its whitened number."""
        return self.directions.T / np.sqrt(self.variances)


def _away_from(basis: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``v`` without its shares in the rows of ``basis``; the second pass removes what rounding left."""
    for _ in range(2):
        v = v - basis.T @ (basis @ v)
    return v


def bidiagonalise(rows: DataFrame, mean: np.ndarray, spread: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (rows) and squared singular values of the centred ``rows``, greatest first.

    ``spread`` is the sum of all squared singular values.  The work ends when the ``wanted`` greatest have
    settled and what is left of ``spread`` cannot hide another one as great, not even an equal one; at the
    latest after one pass for each component.
    """
    size = len(mean)
    rng = np.random.default_rng(0)
    v = rng.normal(size=size)
    right = np.zeros((0, size))  # V
    short = np.zeros((0, size))  # p of each column of U
    back = np.zeros((0, size))  # X'u of each column of U
    bands: list[tuple[float, float]] = []  # diagonal of B, and what stands above it
    above = 0.0
    while True:
        v = _away_from(right, v)
        v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        p = v - above * short[-1] if len(short) else v

        def products(x: np.ndarray, p: np.ndarray = p, short: np.ndarray = short) -> np.ndarray:
            x = x - mean
            u = x @ p
            return np.concatenate([x.T @ u, short @ (x.T @ u), [u @ u]])

        found = vector_sum(rows, products)
        shares = found[size:-1]  # of earlier columns of U in the new one
        p, image = p - shares @ short, found[:size] - shares @ back
        length = np.sqrt(max(found[-1] - shares @ shares, 0.0))
        if length**2 <= EXACT * spread:
            length, p, image = 0.0, 0 * p, 0 * image
        else:
            p, image = p / length, image / length
        short, back = np.vstack([short, p]), np.vstack([back, image])
        bands.append((length, above))

        band = np.diag([d for d, _ in bands]) + np.diag([a for _, a in bands[1:]], 1)
        left, values, turned = np.linalg.svd(band)
        v = _away_from(right, image)
        above = float(np.linalg.norm(v))
        settled = above * np.abs(left[-1, :wanted]).max() <= EXACT * np.sqrt(spread)
        hidden = spread - (values**2).sum() - above**2
        least = values[wanted - 1] ** 2 if len(values) >= wanted else 0.0
        if len(right) == size or settled and (hidden < least or hidden <= size * EXACT * spread):
            return turned @ right, values**2
        if above <= EXACT * np.sqrt(spread):  # these directions are complete: go on from a new one
            above, v = 0.0, rng.normal(size=size)


def learn(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Directions and variances of the different vectors ``x`` of ``rows``; None without any.

    Each vector counts once, however often it occurs.  Directions without any spread are left out.
    """
    checkpoint_dir(rows.sparkSession)
    different = rows.select("x").distinct().checkpoint()
    size = different.select(F.size("x")).first()
    if not size:
        return None
    sums = totals(different, size[0] + 1, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    # read once for each direction: by every core, in more tasks only where one would read too much
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n * size[0] * 8 // TASK_BYTES)
    different = different.coalesce(tasks)
    spread = vector_sum(different, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
    if spread == 0:
        return Whitening(n, sums, np.zeros((0, size[0])), np.zeros(0), 0.0, 0.0)
    directions, squared = bidiagonalise(different, mean, spread, min(components, size[0]))
    k = int((squared[:components] > size[0] * EXACT * spread).sum())
    model = Whitening(n, sums, directions[:k], squared[:k] / n, spread / n, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ model.scaled()
        return np.append(w.T @ w, w.sum(axis=0))

    found = vector_sum(different, products) / n
    covariance = found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :])
    return replace(model, identity_error=float(np.abs(covariance - np.eye(k)).max()))


def apply(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, an array with one number for each direction; ``x`` stays."""
    mean = model.sums / model.n
    kept = [c for c in rows.columns if c not in ("x", "whitened")]
    schema = rows.select(*kept, "x").schema.add("whitened", ArrayType(DoubleType()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = (matrix(batch.column(len(kept))) - mean) @ model.scaled()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], names=schema.names)

    return rows.select(*kept, "x").mapInArrow(project, schema)


def whiten(vectors: DataFrame, scale: int = 256, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` (``vec_id``, ``embedding``, others) with ``x`` and ``whitened``, and what was learned.

    ``x`` holds the components times ``scale``, rounded down.  Vectors that are null, empty, hold a null or
    non-finite component or have another length than most get no row.  Repeated vectors count once for
    the directions, and each of their rows is whitened.  An empty table gives no rows and None.
    """
    rows = scaled_vectors(vectors, scale)
    model = learn(rows, components)
    if model is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    return apply(rows.drop("embedding"), model), model
