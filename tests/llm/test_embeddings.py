"""Vector codes and whitening against plain restatements over small tables."""

import math

import numpy as np
import pytest

from funnelspark.llm import codes, whitening
from funnelspark.llm.batches import scaled_vectors
from funnelspark.llm.queries import vector_codes, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int, error string"


def odd_vectors(size, rows=400):
    """Clustered vectors with repeated rows and ids, nulls, other lengths and non-finite components."""
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(9, size))
    data = [(7 * i % 1009, (centres[i % 9] + rng.normal(size=size) / 4).tolist(), i % 5 or None, "x") for i in range(rows)]
    data += [data[3], data[3], (2000, data[5][1], 1, "x"), (None, data[6][1], 2, "x")]
    return data, [(1, None, 1, "x"), (2, [], 1, "x"), (3, [1.0], 1, "x"), (4, [None] * size, 1, "x"), (5, [math.nan] * size, 1, "x"),
                  (6, [math.inf] * size, None, "x")]


def whole(data, scale):
    return np.array([[math.floor(scale * c) for c in v] for _, v, _, _ in data])


def slow_nearest(x, book):
    apart = ((x[:, None] - book) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def slow_codebooks(data, x, size):
    order = sorted((i for i in range(len(data)) if data[i][0] is not None), key=lambda i: (data[i][0], x[i].tolist()))
    books = [part[order[:256]] for part in np.split(x, 4, axis=1)]
    for _ in range(4):
        for part, book in zip(np.split(x, 4, axis=1), books, strict=True):
            number, _ = slow_nearest(part, book)
            for k in set(number):
                book[k] = part[number == k].sum(axis=0) // (number == k).sum()
    return books


def test_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(3)
    near = rng.integers(-3, 4, (300, 3))  # small whole numbers, so many distances are equal
    spread = np.vstack([rng.integers(-9, 9, (30, 5)) + 5000 * i for i in range(8)])
    for book, queries in ((near, rng.integers(-4, 5, (900, 3))), (spread, spread[::3] + 1), (near[:1], near), (np.zeros((40, 3), int), near)):
        found = codes.Nearest(codes.build(book, np.arange(len(book))), queries)
        number, error = slow_nearest(queries, book)
        assert (found.number == number).all() and (found.error == error).all()
        assert found.measured <= len(queries) * len(book)
        if book is spread:
            assert found.measured < len(queries) * len(book) / 2
    with pytest.raises(ValueError):
        codes.squares(np.full((1, 4), 1 << 31), np.zeros((1, 4), int))


def test_codes_equal_a_plain_search(spark):
    data, unusable = odd_vectors(12)
    frame = spark.createDataFrame(data + unusable, SCHEMA).repartition(3)
    coded, books = codes.compress(frame)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    x = whole(data, 1024)
    slow = slow_codebooks(data, x, 12)
    assert (books == np.stack(slow)).all()
    number, error = zip(*(slow_nearest(p, b) for p, b in zip(np.split(x, 4, axis=1), slow, strict=True)), strict=True)
    expected = [(d[0], d[2], bytes(n), e) for d, n, e in zip(data, np.column_stack(number).tolist(), sum(error).tolist(), strict=True)]
    assert sorted(map(repr, expected)) == sorted(repr((r.vec_id, r.label, bytes(r.code), r.error)) for r in coded.collect())


def test_labels_share_their_error(spark, tmp_path):
    data, unusable = odd_vectors(8, 60)
    spark.createDataFrame(data + unusable, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = vector_codes(spark, str(tmp_path)).collect()
    assert len(rows) == len(data) and len({r.codebooks_sha256 for r in rows}) == 1
    label = {(d[0], tuple(d[1])): d[2] for d in data}
    of = {i: l for (i, _), l in label.items()}
    for r in rows:
        assert r.label_error == sum(o.error for o in rows if of[o.vec_id] == of[r.vec_id])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes(spark, str(tmp_path)).count() == 0
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def check_whitening(spark, vectors, components=4):
    frame = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    white, model = whitening.whiten(frame.repartition(3), scale=1, components=components)
    x = np.unique(vectors, axis=0).astype(float)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    values, directions = values[::-1], directions[:, ::-1].T
    k = min(components, int((values > 1e-9 * values[0]).sum()))
    assert model.n == len(x) and len(model.variances) == k
    np.testing.assert_allclose(model.variances, values[:k], rtol=1e-9)
    assert model.identity_error < 1e-9
    got = np.array([r.whitened for r in white.orderBy("vec_id").collect()])
    np.testing.assert_allclose(got, (vectors - x.mean(axis=0)) @ model.directions.T / np.sqrt(values[:k]), atol=1e-8)
    return model.directions, directions[:k], values


@pytest.mark.parametrize("size, decay", [(1, 1), (3, 0.5), (12, 1), (24, 0.6)])
def test_whitening_equals_a_plain_decomposition(spark, size, decay):
    rng = np.random.default_rng(size)
    vectors = np.floor(rng.normal(size=(300, size)) * 100_000 * decay ** np.arange(size) + 500)
    found, expected, _ = check_whitening(spark, np.vstack([vectors, vectors[:50]]))
    np.testing.assert_allclose(np.abs((found * expected).sum(axis=1)), 1, atol=1e-12)


def test_whitening_finds_every_one_of_equal_directions(spark):
    corners = np.array([[s * 8 * (i == j) for j in range(6)] for i in range(5) for s in (1, -1)])  # five equal variances, one of zero
    found, _, values = check_whitening(spark, corners)
    np.testing.assert_allclose(found @ found.T, np.eye(4), atol=1e-12)
    check_whitening(spark, np.array([[1, 2, 3], [4, 4, 4], [1, 2, 3]]))  # a single direction


def test_deviations_are_exact(spark, tmp_path):
    data, unusable = odd_vectors(8, 90)
    spark.createDataFrame(data + unusable, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    x = whole(data, 256)
    fit = np.unique(x, axis=0)
    expected = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 4 * len(data) and {r.component for r in rows} == {1, 2, 3, 4}
    for k in range(1, 5):
        assert sorted(r.deviation for r in rows if r.component == k) == sorted(expected)
    assert {r.n for r in rows} == {len(fit)} and all(r.identity_error < 1e-9 for r in rows)
    share = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1] / np.trace(np.cov(fit.T, bias=True))
    np.testing.assert_allclose(sorted({r.explained for r in rows}), sorted(share[:4]), rtol=1e-9)
    assert scaled_vectors(spark.createDataFrame(unusable, SCHEMA), 1).count() == 1  # the one of length one
