"""Takings by the status that a scam report had when each payment arrived."""

from __future__ import annotations

from decimal import Decimal

from ledgerloom.plans import fraud
from ledgerloom.schemas import SCAMS, STATUS_CHANGES, TRANSACTIONS
from tests.ledger_fixture import A, B, C, D


def test_status_at_payment(spark):
    times = [99, 100, 149, 150, 5_000_000]
    tx = [("h", 0, "b", 1, k, A, to, Decimal(10**k), 21, 1, "0x", time, None, None, 0) for to in (C, D) for k, time in enumerate(times)]
    tx += [("h", 0, "b", 1, 0, A, C, None, 21, 1, "0x", 99, None, None, 0), ("h", 0, "b", 1, 0, A, C, Decimal(7), 21, None, "0x", 99, None, None, 0)]
    scams = [
        (1, "n", "u", "ETH", "Phishing", None, C, "Offline"),
        (1, "n", "u", "ETH", "Phishing", None, C, "Offline"),  # listed twice, counted once
        (1, "n", "u", "ETH", "Phishing", None, B, "Offline"),
        (2, "n", "u", "ETH", "Scamming", None, D, "Active"),  # no history
        (3, "n", "u", "ETH", "Fake ICO", None, D, None),
    ]
    changes = [
        (1, "Active", 100), (1, "Offline", 150), (1, "Active", 150), (1, "Suspended", None), (1, "Offline", 150),
        (3, "Active", 5_000_000), (9, "Active", 1),
    ]
    tables = spark.createDataFrame(tx, TRANSACTIONS), spark.createDataFrame(scams, SCAMS)
    found = fraud.scam_status_at_payment(*tables, spark.createDataFrame(changes, STATUS_CHANGES)).collect()
    assert {tuple(r)[:3]: (r["payments"], int(r["total_value"])) for r in found} == {
        ("Phishing", None, "01/1970"): (1, 1),
        ("Phishing", "Active", "01/1970"): (2, 110),
        ("Phishing", "Offline", "01/1970"): (1, 1000),
        ("Phishing", "Offline", "02/1970"): (1, 10000),
        ("Scamming", None, "01/1970"): (4, 1111),
        ("Scamming", None, "02/1970"): (1, 10000),
        ("Fake ICO", None, "01/1970"): (4, 1111),
        ("Fake ICO", "Active", "02/1970"): (1, 10000),
    }
    by_month = {(r["category"], r["month"]): r["total_value"] for r in fraud.scam_value_by_category_month(*tables).collect()}
    sums: dict = {}
    for r in found:
        sums[r["category"], r["month"]] = sums.get((r["category"], r["month"]), 0) + r["total_value"]
    assert sums == by_month
