"""Graph analyses against brute-force answers computed in plain Python."""

from __future__ import annotations

import collections
import os
import random
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from ledgerloom import jobs
from ledgerloom.operators import graph as g
from ledgerloom.plans import graph


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rows(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW eth_transactions AS SELECT * FROM read_parquet('{root}/eth_transactions.parquet')")
    return con.sql(sql).fetchall()


def test_components_match_union_find(spark, root):
    pairs = _rows(root, "SELECT from_address, to_address FROM eth_transactions")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(members), len(members)) for members in groups.values() for x in members}
    got = {r.address: (r.component, r.component_size) for r in jobs.address_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_dense_solve(spark, root):
    pairs = _rows(root, "SELECT from_address, to_address FROM eth_transactions")
    nodes = sorted({x for p in pairs for x in p if x is not None})
    index = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # Solve (I - 0.85 M) pr = 0.15 / N directly.
    pr = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.address: r.pagerank for r in jobs.address_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for x, i in index.items():
        assert abs(got[x] - pr[i]) <= 1e-4 * pr[i]


def _rows_df(spark, pairs):
    from decimal import Decimal

    from ledgerloom.schemas import TRANSACTIONS

    return spark.createDataFrame(
        [("0x", 0, "0x", 1, 0, a, b, Decimal(1), 1, 1, "0x", 1, None, None, 0) for a, b in pairs], TRANSACTIONS
    )


# Made-up transfers with a repeated edge, a self-transfer and NULL partners.
SMALL = [("a", "b"), ("a", "b"), ("b", "c"), ("d", None), (None, "e"), ("f", "f"), ("c", "a"), ("g", "c")]


def test_components_on_small_rows(spark):
    from ledgerloom.plans.graph import address_components

    got = {r.address: (r.component, r.component_size) for r in address_components(_rows_df(spark, SMALL)).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "g": ("a", 4), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}


def test_pagerank_on_small_rows(spark):
    from ledgerloom.plans.graph import address_pagerank

    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    index = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in SMALL:
        if a and b and a != b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    m = np.array([[w[i, j] / out[i] if out[i] else 1.0 / n for i in range(n)] for j in range(n)])
    pr = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.address: r.pagerank for r in address_pagerank(_rows_df(spark, SMALL)).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - pr[index[x]]) <= 1e-6 * pr[index[x]]


def test_round_trips_and_triangles_on_small_rows(spark):
    from ledgerloom.plans.graph import round_trip_pairs, transfer_triangles

    pairs = SMALL + [("b", "a")]
    trips = {(r.address_a, r.address_b): (r.tx_ab, r.tx_ba) for r in round_trip_pairs(_rows_df(spark, pairs)).collect()}
    assert trips == {("a", "b"): (2, 1)}
    triangles = {tuple(r) for r in transfer_triangles(_rows_df(spark, pairs)).collect()}
    assert triangles == {("a", "b", "c", 4)}


@pytest.mark.parametrize("broadcast", [True, False])
def test_component_labels_of_small_shapes(spark, monkeypatch, broadcast):
    monkeypatch.setattr(g, "fits_broadcast", lambda df: broadcast)
    chain = [(k, k + 1) for k in range(100, 160)]
    edges = [(5, 1), (5, 2), (7, 7), (9, 8), (8, 9), (20, 30), (30, 40), (25, 40), *chain]
    labels = [(r["id"], r["label"]) for r in g.component_labels(spark.createDataFrame(edges, "src long, dst long")).collect()]
    expected = {1: 1, 2: 1, 5: 1, 8: 8, 9: 8, 20: 20, 25: 20, 30: 20, 40: 20} | dict.fromkeys(range(100, 161), 100)
    assert len(labels) == len(expected) and dict(labels) == expected


def _reachable(start, edges):
    seen, todo = set(), [start]
    while todo:
        for nxt in edges.get(todo.pop(), ()):
            if nxt not in seen:
                seen.add(nxt)
                todo.append(nxt)
    return seen


@pytest.mark.parametrize("links", [60, 110, 300])
def test_strong_components_match_brute_force(spark, links):
    draw = random.Random(links)
    pairs = [(f"n{draw.randint(0, 79):02d}", f"n{draw.randint(0, 79):02d}") for _ in range(links)]
    pairs += [("p1", "p2"), ("p2", "p3"), ("p3", "p1"), ("p3", "q1"), ("q1", "q2"), ("q2", "q1"), ("s", "s")]
    edges = collections.defaultdict(set)
    for a, b in pairs:
        edges[a].add(b)
    reach = {n: _reachable(n, edges) for pair in pairs for n in pair}
    expected = {frozenset([n, *(m for m in reach[n] if n in reach.get(m, ()))]) for n in reach}
    groups = collections.defaultdict(set)
    for row in g.strong_components(spark.createDataFrame(pairs, "src string, dst string")).collect():
        groups[row["label"]].add(row["id"])
    assert {frozenset(s) for s in groups.values()} == {s for s in expected if len(s) > 1}


def test_transfer_cycles_sum_what_stays_inside(spark):
    moves = [("a", "b", 5), ("b", "a", 3), ("a", "b", 2), ("b", "c", 100), ("a", "a", 9), ("c", "d", 1), ("d", "c", 0), ("x", "y", 1), ("y", "z", 2), ("z", "x", 4)]
    tx = spark.createDataFrame([(a, b, Decimal(v)) for a, b, v in moves], "from_address string, to_address string, value decimal(38,0)")
    rows = sorted((r[0], r[1], r[2], int(r[3]), int(r[4])) for r in graph.transfer_cycles(tx).collect())
    assert rows == [("a", "a", 2, 7, 3), ("b", "a", 2, 3, 7), ("x", "x", 3, 1, 4), ("y", "x", 3, 2, 1), ("z", "x", 3, 4, 2)]
    assert graph.transfer_cycles(tx.where("value = 100")).count() == 0


@pytest.mark.parametrize("links", [50, 400])
def test_core_numbers_match_peeling(spark, links):
    draw = random.Random(links)
    pairs = [(int(40 * draw.random() ** 2), int(40 * draw.random() ** 2)) for _ in range(links)] + [(100, k) for k in range(30)]
    near = collections.defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    expected, left, depth = {}, {n: set(m) for n, m in near.items()}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        depth = max(depth, len(left[node]))
        expected[node] = (len(near[node]), depth)
        for other in left.pop(node):
            left[other].discard(node)
    found = g.core_numbers(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r["id"]: (r["neighbours"], r["core"]) for r in found} == expected and len(found) == len(expected)


def test_an_address_without_partners_has_core_zero(spark):
    tx = spark.createDataFrame([("a", "a"), ("b", None), ("c", "d")], "from_address string, to_address string")
    assert {tuple(r) for r in graph.address_core_number(tx).collect()} == {("a", 0, 0), ("b", 0, 0), ("c", 1, 1), ("d", 1, 1)}


def test_rounds_broadcast_small_tables_only(spark):
    assert g.fits_broadcast(spark.range(1000)) and not g.fits_broadcast(spark.range(600_000))


def test_core_numbers_of_a_large_graph_broadcast_nothing(spark, monkeypatch):
    def refuse(df):
        raise AssertionError("broadcast")

    monkeypatch.setattr(g, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(g.F, "broadcast", refuse)
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    assert {tuple(r) for r in g.core_numbers(links).collect()} == {("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 1, 1)}


def test_triangles_open_only_where_value_can_pass(spark):
    links = [(1, 2, 1, 0), (1, 3, 4, 0), (1, 4, 0, 2), (5, 6, 1, 1), (5, 7, 1, 1)]
    pairs = graph._open_triangles(spark.createDataFrame(links, "low long, high long, rise long, fall long"))
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 4, 3, None), (1, 3, 4, 6, None), (5, 6, 7, 2, 2)}
