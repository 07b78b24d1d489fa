"""Vector operators against brute-force versions on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm.codebooks import compress, nearest_entry, walsh_transform
from reelflow.llm.eigen import eigenvectors
from reelflow.llm.near_vectors import near_vectors
from reelflow.llm.vectors import is_complete
from reelflow.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, links string, row long, component string"  # the last three clash with inner names
RANDOM = np.random.default_rng(3)
NAN, INF = float("nan"), float("inf")
CENTRES = RANDOM.normal(size=(12, 8))
#: Groups of near copies with links across their edges, a large group of copies, and vectors that are not usable.
VECTORS = [*(CENTRES[i % 12] + 0.25 * RANDOM.normal(size=8) for i in range(150)), *[CENTRES[0]] * 60,
           *(3 * CENTRES[0] for _ in range(3))]
VECTORS = [v.astype(np.float32).tolist() for v in VECTORS] + [
    None, [], [0.0] * 8, [NAN] + [1.0] * 7, [INF] + [1.0] * 7, [None] + [1.0] * 7]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(1000 - i, v, "x", 1, None) for i, v in enumerate(VECTORS)] + [
        (None, VECTORS[0], "x", 1, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_vectors(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block", [16, 10_000])
def test_near_vectors(vectors, block):
    usable = [i for i, v in enumerate(VECTORS[:-6])]
    unit = np.array([VECTORS[i] for i in usable], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.array([1000 - i for i in usable])
    for _ in usable:
        group = np.array([group[row].min() for row in linked])
    expected = {1000 - i: (0, 1000 - i) for i in range(len(VECTORS))} | {None: (0, None)}
    expected |= {1000 - i: (int(linked[i].sum()) - 1, int(group[i])) for i in usable}
    found = near_vectors(vectors, "vec_id", "embedding", block=block)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert found.columns == [*vectors.columns, "n_links", "component_id"]


def test_repeated_rows_link_with_each_other(spark):
    rows = spark.createDataFrame([(7, [1.0, 2.0])] * 2 + [(8, [-1.0, 2.0])], "vec_id int, embedding array<double>")
    assert sorted(map(tuple, near_vectors(rows, "vec_id", "embedding").select("vec_id", "n_links", "component_id").collect())) == [
        (7, 1, 7), (7, 1, 7), (8, 0, 8)]


def test_empty_tables(no_vectors):
    assert near_vectors(no_vectors, "vec_id", "embedding").count() == 0
    fitted = fit_whitening(no_vectors.select("embedding"))
    assert (fitted.n, identity_error(no_vectors.select("embedding"), fitted)) == (0, 0.0)
    assert whiten(no_vectors, "embedding", fitted).count() == 0
    codes, codebooks = compress(no_vectors, "vec_id", "embedding")
    assert (codes.count(), codebooks.size) == (0, 0)


@pytest.mark.parametrize("values", [
    np.arange(20.0)[::-1], np.ones(20), np.r_[5, 5, 5, np.ones(7), 1 + 1e-9 * np.arange(5), np.zeros(5)], 10.0 ** -np.arange(20)])
def test_eigenvectors_of_separate_and_clustered_values(values):
    basis = np.linalg.qr(RANDOM.normal(size=(20, 20)))[0]
    matrix = basis * values @ basis.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-14
    assert np.abs(vectors.T @ matrix @ vectors - np.diag(found)).max() < 1e-13 * max(values)


def test_whitening(vectors):
    complete = vectors.where(is_complete(F.col("embedding")))
    fitted = fit_whitening(complete.select("embedding"), components=5)
    rows = complete.collect()
    data = np.array([r.embedding for r in rows], float)
    values, directions = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(0)) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    white = whiten(complete, "embedding", fitted)
    found = np.array([r.whitened for r in white.collect()])
    signs = np.sign((found * expected).sum(0))
    assert np.abs(found * signs - expected).max() < 1e-6
    assert identity_error(complete.select("embedding"), fitted) < 1e-9
    assert white.columns == ["vec_id", "links", "row", "component", "whitened"]


def test_equal_vectors_have_nothing_to_whiten(spark):
    rows = spark.createDataFrame([([3, 4],)] * 3, "embedding array<bigint>")
    assert [r.whitened for r in whiten(rows, "embedding", fit_whitening(rows)).collect()] == [[]] * 3


@pytest.mark.parametrize("width", [1, 3, 4, 7])
def test_walsh_distances_and_nearest_entries(width):
    parts, entries = RANDOM.integers(-9, 9, (300, width)), RANDOM.integers(-9, 9, (20, width))
    entries[5] = entries[2]
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    transformed = walsh_transform(parts)
    size = transformed.shape[1]
    assert (((transformed[:, None] - walsh_transform(entries)) ** 2).sum(2) == size * distance).all()
    index, least = nearest_entry(transformed, walsh_transform(entries))
    assert (index == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_sequency_order():
    rows = walsh_transform(np.eye(8, dtype=np.int64)).T
    assert ((np.diff(rows, axis=1) != 0).sum(1) == np.arange(8)).all()


def test_compress(spark):
    data = RANDOM.integers(-40, 40, (200, 6))
    data[50:120] = data[3]
    codebooks = data[:10].reshape(10, 2, 3).swapaxes(0, 1).copy()
    parts = data.reshape(200, 2, 3)
    for step in range(4):
        distance = ((parts[:, :, None] - codebooks[None]) ** 2).sum(3)
        index = distance.argmin(2)
        if step < 3:
            for p in range(2):
                for e in range(10):
                    if (members := parts[index[:, p] == e, p]).size:
                        codebooks[p, e] = members.sum(0) // len(members)
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(data)], "id int, vector array<int>, code string")
    codes, found = compress(rows.repartition(5), "id", "vector", parts=2, entries=10, rounds=3)
    assert (found == codebooks).all()
    assert sorted((r.id, list(r.code), r.error) for r in codes.collect()) == [
        (i, index[i].tolist(), int(distance[i].min(1).sum())) for i in range(200)]
