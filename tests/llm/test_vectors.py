"""Vector codes and whitening against plain versions, and on odd rows: NULLs, repeats, ties, empty tables."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from ledgerloom.llm import vector_codes
from ledgerloom.llm.characteristic import coefficient_bound, combine, eigenvectors, largest_roots, polynomials, primes_below
from ledgerloom.llm.vector_codes import Tree, assign, compress_vectors
from ledgerloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label string, row int, whole string, code string"


def vectors(spark, rows):
    """An embeddings table whose extra columns have names that operators use inside."""
    return spark.createDataFrame([(*row, 1, "w", "c") for row in rows], SCHEMA)


def random_rows(count: int, width: int, seed: int = 1):
    draw = np.random.default_rng(seed)
    return [(k, draw.normal(0, 0.2, width).tolist(), "ab"[k % 2] if k % 5 else None) for k in range(count)]


ODD_ROWS = [
    (100, None, "a"), (101, [], "a"), (102, [1.0, None, 0.0, 0.0], "a"), (103, [math.nan, 0.0, 0.0, 0.0], "a"),
    (104, [math.inf, 0.0, 0.0, 0.0], "a"), (105, [0.5, 0.5], "a"), (106, [1e30, 0.0, 0.0, 0.0], "a"),
]


def plain_codes(rows, parts, entries, rounds, scale):
    """Every part against every entry."""
    rows = sorted(rows)
    points = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * scale).astype(int).reshape(len(rows), parts, -1)
    books = [points[:entries, part].copy() for part in range(parts)]

    def distances(part):
        return ((points[:, part, None] - books[part]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for part, book in enumerate(books):
            nearest = distances(part).argmin(axis=1)
            for entry in set(nearest.tolist()):
                book[entry] = points[nearest == entry, part].sum(axis=0) // (nearest == entry).sum()
    codes = [distances(part).argmin(axis=1) for part in range(parts)]
    errors = sum(distances(part).min(axis=1) for part in range(parts)).tolist()
    labels = collections.Counter()
    for row, error in zip(rows, errors):
        labels[row[2]] += error
    return sorted((row[0], bytes(int(c[k]) for c in codes).hex(), errors[k], labels[row[2]]) for k, row in enumerate(rows)), books


@pytest.mark.parametrize("entries", [3, 16])
def test_codes_equal_a_plain_version(spark, entries, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_COMPONENTS", 400)
    rows = random_rows(300, 4)
    rows += [(300 + k, [0.25, 0.25, 0.0, -0.5], None) for k in range(150)] + [rows[7]]
    codes, books = compress_vectors(vectors(spark, rows + ODD_ROWS).repartition(3), parts=2, entries=entries, rounds=4, scale=64)
    expected, plain_books = plain_codes(rows, 2, entries, 4, 64)
    assert sorted(map(tuple, codes.collect())) == expected
    assert all((a == b).all() for a, b in zip(books, plain_books))


def test_trees_assign_whole_nodes_and_break_ties_by_order():
    draw = np.random.default_rng(3)
    entries = np.array([[0, 0], [1000, 0], [0, 1000], [1000, 0]])
    points = np.vstack([entries[draw.integers(0, 4, 5000)] + draw.integers(-20, 21, (5000, 2)), [[500, 0]] * 70])
    tree = Tree.build(points, 16)
    found = assign(tree, entries)
    assert (found.per_point(tree) == ((tree.points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    far = assign(tree, entries[:3])
    assert len(far.points) < len(points) / 4  # whole nodes took the others
    assert far.entry_sums(tree, 3)[:, 0].sum() == len(points)
    assert (far.entry_sums(tree, 3)[:, 1:].sum(axis=0) == points.sum(axis=0)).all()


def test_few_or_no_vectors(spark):
    assert compress_vectors(vectors(spark, []))[0].count() == 0
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, ODD_ROWS[:5])).count() == 0
    one = vectors(spark, [(5, [0.5] * 8, None), (5, [0.5] * 8, None)])
    assert [tuple(r) for r in compress_vectors(one)[0].collect()] == [(5, "00" * 8, 0, 0)] * 2
    assert whiten(one).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors(spark, [(1, [0.5] * 9, None)]))


def test_whitening_equals_a_floating_point_version(spark):
    rows = random_rows(200, 4)
    rows += [(200 + k, rows[3][1], "x") for k in range(100)]
    found = collections.defaultdict(dict)
    for row in whiten(vectors(spark, rows + ODD_ROWS), components=3).collect():
        found[row["vec_id"]][row["component"]] = row
    whole = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(whole, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert set(found) == {row[0] for row in rows}
    for component in (1, 2, 3):
        expected = (whole - sums / count) @ axes[:, -component] / np.sqrt(values[-component])
        got = np.array([found[row[0]][component]["whitened"] for row in rows])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-8
        assert found[0][component]["explained"] == pytest.approx(values[-component] / values.sum())
    deviation = ((count * whole - sums) ** 2).sum(axis=1)
    assert [found[row[0]][1]["deviation"] for row in rows] == deviation.tolist()
    assert {row[1]["n"] for row in found.values()} == {count}
    assert found[0][1]["identity_error"] < 1e-12


def test_vectors_in_a_plane_have_two_components(spark):
    rows = [(k, [float(a), float(b), float(a + b), 0.0], None) for k, (a, b) in enumerate([(0, 0), (1, 0), (0, 1), (3, 5), (2, 2)])]
    assert {row["component"] for row in whiten(vectors(spark, rows)).collect()} == {1, 2}


@pytest.mark.parametrize("matrix", [
    np.diag([7, 7, 7, 2, 0]), np.ones((4, 4), int), [[2, -1, 0], [-1, 2, -1], [0, -1, 2]], [[5]], np.diag([10**30, 10**30 + 1, 1]),
])
def test_eigenvectors_of_integer_matrices(matrix):
    matrix = np.array(matrix, object)
    trace = sum(matrix.diagonal())
    primes = primes_below(1 << 31, 2 * coefficient_bound(trace, len(matrix)))
    polynomial = combine(polynomials(matrix, primes), primes)
    assert polynomial[-1] == 1 and polynomial[-2] == -trace
    values, axes = eigenvectors(matrix, largest_roots(polynomial, len(matrix), trace))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix.astype(float) @ axes - axes * values).max() < 1e-15 * float(trace)
    assert values.sum() == pytest.approx(float(trace))
