"""Operators against direct or brute-force versions on small made-up inputs."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.operators.sequence import previous_value
from ledgerloom.plans.addresses import sender_sessions
from ledgerloom.plans.hygiene import canonical_blocks, dedupe_contracts
from ledgerloom.schemas import BLOCKS, TRANSACTIONS


def test_previous_value_matches_global_lag(spark):
    rng = random.Random(3)
    numbers = sorted(rng.sample(range(0, 5000), 400))
    df = spark.createDataFrame([(n, rng.randint(0, 10**6)) for n in numbers], "number long, ts long")
    got = previous_value(df, "number", "ts", "prev", bucket_width=37).orderBy("number").collect()
    expected = df.withColumn("prev", F.lag("ts").over(Window.orderBy("number"))).orderBy("number").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def _tx(frm, ts, value):
    return ("0x", 0, "0x", 1, 0, frm, "0xto", Decimal(value), 1, 1, "0x", ts, None, None, 0)


def test_sessions_match_brute_force_across_day_cuts(spark):
    rng = random.Random(5)
    rows = []
    for sender in ("a", "b", "c"):
        t = 1_000_000
        for _ in range(300):
            t += rng.choice([0, 5, 600, 1800, 1801, 4000, 20000])
            rows.append(_tx(sender, t, rng.randint(0, 3)))
    rows.append(_tx(None, 5, 1))
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    got = sorted(tuple(r) for r in sender_sessions(tx, day_seconds=3600).collect())
    expected = []
    for sender in ("a", "b", "c"):
        times = sorted((r[11], r[7]) for r in rows if r[5] == sender)
        start = prev = None
        count = total = 0
        for ts, v in times:
            if prev is not None and ts - prev > 1800:
                expected.append((sender, start, prev, count, total))
                start, count, total = None, 0, 0
            if start is None:
                start = ts
            prev, count, total = ts, count + 1, total + v
        expected.append((sender, start, prev, count, total))
    assert [(a, b, c, d, int(e)) for a, b, c, d, e in got] == sorted(expected)


def _block(n, h, parent, ts):
    return (n, h, parent, "0x0", "0x", "0x", "0x", "0x", "0x", "m", None, None, 1, "0x", 1, 1, ts, 0, None)


def test_canonical_prefers_named_parent(spark):
    blocks = spark.createDataFrame(
        [_block(1, "0xa", "0x0", 10), _block(1, "0xb", "0x0", 5), _block(2, "0xc", "0xa", 20), _block(2, "0xc", "0xa", 20)],
        BLOCKS,
    )
    got = {r.number: (r.hash, r.orphaned) for r in canonical_blocks(blocks).collect()}
    assert got == {1: ("0xa", True), 2: ("0xc", False)}


def test_contract_flags_merge(spark):
    df = spark.createDataFrame(
        [("0xc", "0x", None, None, True, 9), ("0xc", "0x", None, False, None, 4), ("0xd", "0x", None, None, None, None)],
        "address string, bytecode string, function_sighashes string, is_erc20 boolean, is_erc721 boolean, block_number long",
    )
    got = {r.address: tuple(r)[1:] for r in dedupe_contracts(df).collect()}
    assert got == {"0xc": (2, False, True, 4), "0xd": (1, None, None, None)}


def test_nearest_rank_percentiles_match_sorting(spark):
    import math

    from ledgerloom.operators.quantiles import nearest_rank_percentiles

    rng = random.Random(11)
    groups = {
        "one": [7],
        "ties": [5] * 40 + [9] * 3,
        "wide": [rng.randint(0, 10**12) for _ in range(500)],
        "few": [rng.randint(0, 20) for _ in range(97)],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v long")
    ps = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    for buckets in (2, 7, 64):
        got = {r.k: r for r in nearest_rank_percentiles(df, ["k"], "v", ps, buckets=buckets).collect()}
        for k, vs in groups.items():
            ordered = sorted(vs)
            assert got[k].n == len(vs)
            for name, p in ps.items():
                assert got[k][name] == ordered[math.ceil(p * len(vs)) - 1], (k, name, buckets)


def test_long_lists_are_not_broadcast(spark):
    short = spark.range(10).selectExpr("id", "sequence(0, 9) AS items")
    long = spark.range(10).selectExpr("id", "sequence(0, 999999) AS items")
    assert fits_broadcast(short) and not fits_broadcast(long)
    assert fits_broadcast(long.select("id")) and fits_broadcast(short.limit(0))
