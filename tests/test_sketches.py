"""Approximate and sampled analyses against exact answers computed in the test."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ledgerloom import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW eth_transactions AS SELECT * FROM read_parquet('{root}/eth_transactions.parquet')")
    return con.sql(sql).fetchall()


MONTH = "strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y')"


def test_distinct_senders_within_five_percent(spark, root):
    exact = dict(_duck(root, f"SELECT {MONTH}, count(DISTINCT from_address) FROM eth_transactions "
                             "WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL GROUP BY 1"))
    got = {r.month: r.senders_estimate for r in jobs.approx_distinct_senders_monthly(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_rank(spark, root):
    prices = {}
    for month, price in _duck(root, f"SELECT {MONTH}, gas_price FROM eth_transactions "
                                    "WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL"):
        prices.setdefault(month, []).append(price)
    got = jobs.approx_gas_price_quantiles_monthly(spark, root).collect()
    assert {r.month for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.month])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= slack


def test_heavy_hitters_meet_thresholds(spark, root):
    counts = dict(_duck(root, "SELECT to_address, count(*) FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.to_address: r.est_count for r in jobs.heavy_hitter_recipients(spark, root).collect()}
    for address, c in counts.items():
        if c >= 0.01 * n:
            assert address in got
        if c < 0.005 * n:
            assert address not in got
    for address, est in got.items():
        assert abs(est - counts[address]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries_still_bounded(spark, root):
    from ledgerloom.plans.sketches import heavy_hitter_recipients
    from ledgerloom.sources.tables import read_table

    tx = read_table(spark, root, "eth_transactions").repartition(5)
    counts = dict(_duck(root, "SELECT to_address, count(*) FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.to_address: r.est_count for r in heavy_hitter_recipients(tx, counters=50).collect()}
    for address, est in got.items():
        assert abs(est - counts[address]) <= 3.5 * n / 50


def test_sample_is_reproducible_and_sized(spark, root):
    a = jobs.sample_transactions_by_month(spark, root)
    b = jobs.sample_transactions_by_month(spark, root)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    hashes = [r[0] for r in rows_a]
    assert len(hashes) == len(set(hashes))
    per_month = dict(_duck(root, f"SELECT {MONTH}, count(DISTINCT hash) FROM eth_transactions GROUP BY 1"))
    got = {}
    for r in rows_a:
        got[r[1]] = got.get(r[1], 0) + 1
    for month, n in per_month.items():
        mean, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(month, 0) - mean) <= 4 * sd + 1e-9


def test_heavy_hitters_on_small_rows(spark):
    from decimal import Decimal

    from ledgerloom.plans.sketches import heavy_hitter_recipients
    from ledgerloom.schemas import TRANSACTIONS

    # Made-up recipients: one heavy, one just over 1%, many light, and NULLs.
    recipients = ["x"] * 300 + ["y"] * 12 + [f"r{i}" for i in range(688)] + [None] * 50
    rows = [("0x", 0, "0x", 1, 0, "s", r, Decimal(1), 1, 1, "0x", 1, None, None, 0) for r in recipients]
    tx = spark.createDataFrame(rows, TRANSACTIONS).repartition(4)
    got = {r.to_address: r.est_count for r in heavy_hitter_recipients(tx).collect()}
    assert got == {"x": 300, "y": 12}
    assert "Python" not in heavy_hitter_recipients(tx)._jdf.queryExecution().toString()
    tiny = {r.to_address: r.est_count for r in heavy_hitter_recipients(tx, counters=20).collect()}
    assert "x" in tiny and abs(tiny["x"] - 300) <= 3.5 * 1000 / 20
