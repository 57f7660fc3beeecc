"""Tainted wei against a plain run through the transfers, one after the other."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

from ledgerloom.plans.taint import ordered_transfers, running_holdings, scam_taint_amounts
from ledgerloom.schemas import SCAMS, TRANSACTIONS
from ledgerloom.sources.scratch import Scratch
from tests.ledger_fixture import SCAM_ROWS, addr


def ledger(spark, moves, reported):
    """Tables of (time, block, index, sender, recipient, value) moves and reported addresses."""
    tx = [
        (f"0x{k:064x}", 0, "0x", block, index, sender, to, None if value is None else Decimal(value), 21, 1, "0x", time, None, None, 0)
        for k, (time, block, index, sender, to, value) in enumerate(moves)
    ]
    tx += tx[::3]  # repeated rows change nothing
    scams = [(*SCAM_ROWS[0][:6], address, "Active") for address in reported]
    return spark.createDataFrame(tx, TRANSACTIONS), spark.createDataFrame(scams, SCAMS)


def plain(moves, reported):
    """Months of every address, from going through the moves in order."""
    held, months = collections.Counter(), {}
    rows = [(time, -1 if block is None else block, index, k, s, to, v) for k, (time, block, index, s, to, v) in enumerate(moves)]
    for time, _, _, _, sender, to, value in sorted(rows, key=lambda r: r[:4]):
        if None in (sender, to, value) or sender == to or not value:
            continue
        month = dt.datetime.fromtimestamp(time, dt.timezone.utc).strftime("%m/%Y")
        sent = min(value, held[sender])
        arrived = value if to in reported and sender not in reported else sent
        for address, change, column in ((sender, -sent, 1), (to, arrived, 0)):
            if change:
                held[address] += change
                row = months.setdefault((address, month), [0, 0, 0])
                row[column] += abs(change)
                row[2] = held[address]
    return {key: tuple(row) for key, row in months.items()}


def test_a_chain_worked_out_by_hand(spark):
    scam, a, b, c = (addr(k) for k in range(1, 5))
    moves = [
        (100, 1, 0, a, scam, 50),  # 50 become tainted
        (200, 2, 0, scam, b, 30),
        (200, 2, 1, b, c, 100),  # passes on all 30 that b holds
        (100, 1, 1, b, c, 40),  # earlier: nothing to pass on yet
        (300, None, 0, scam, scam, 5),
        (3_000_000, 3, 0, c, a, 10),
        (3_000_000, 3, 1, scam, c, 20),
    ]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in scam_taint_amounts(*ledger(spark, moves, {scam, None})).collect()}
    assert found == {
        (scam, "01/1970"): (50, 30, 20), (b, "01/1970"): (30, 30, 0), (c, "01/1970"): (30, 0, 30),
        (c, "02/1970"): (20, 10, 40), (a, "02/1970"): (10, 0, 10), (scam, "02/1970"): (0, 20, 0),
    }


def test_random_transfers_equal_the_plain_run(spark):
    draw = random.Random(4)
    people = [addr(k) for k in range(12)] + [None]
    moves = [
        (draw.randint(0, 400) * 86400 // 4, draw.choice([None, 1, 2]), draw.randint(0, 3), draw.choice(people), draw.choice(people),
         draw.choice([None, 0, 1, 5, 10**28, draw.randint(1, 10**6)]))
        for _ in range(600)
    ]
    reported = set(people[:2])
    found = {tuple(r)[:2]: tuple(map(int, tuple(r)[2:])) for r in scam_taint_amounts(*ledger(spark, moves, reported)).collect()}
    assert found == plain(moves, reported)


def test_holdings_run_on_across_partitions(spark):
    draw = random.Random(2)
    rows = [("ab"[k % 2], (k // 7 << 33) + k, Decimal(draw.randint(-9, 8))) for k in range(200)]
    entries = spark.createDataFrame(rows, "address string, at long, change decimal(38,0)")
    held = collections.Counter()
    for row in sorted(running_holdings(entries).collect(), key=lambda r: r["at"]):
        assert row["had"] == held[row["address"]]
        held[row["address"]] = max(0, held[row["address"]] + row["change"])
        assert row["held"] == held[row["address"]]


def test_nothing_reported(spark):
    assert scam_taint_amounts(*ledger(spark, [(1, 1, 0, addr(1), addr(2), 5)], {None})).count() == 0


def test_transfers_in_order_have_numbers_for_addresses(spark):
    moves = [(2, 1, 0, addr(1), addr(2), 5), (1, 1, 0, addr(2), addr(3), 4), (3, 1, 0, addr(1), addr(1), 9)]
    addresses, transfers = ordered_transfers(*ledger(spark, moves, {addr(3)}), Scratch(spark, "taint"))
    names = {r["node"]: r["id"] for r in addresses.collect()}
    rows = [(names[r["a"]], names[r["b"]], int(r["value"]), r["fresh"]) for r in transfers.orderBy("at").collect()]
    assert rows == [(addr(2), addr(3), 4, True), (addr(1), addr(2), 5, False)]
