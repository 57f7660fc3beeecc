"""Analyses of receipts, status changes and sender cohorts on rows small enough to work out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.plans import addresses, fraud, receipts
from ledgerloom.schemas import RECEIPTS, STATUS_CHANGES, TRANSACTIONS
from tests.ledger_fixture import A, B, C, E22, TX_ROWS, ledger


@pytest.fixture(scope="module")
def tables(spark):
    return ledger(spark)


@pytest.fixture(scope="module")
def gas(spark):
    """Receipts of the first four transactions: one repeated, one without its gas."""
    rows = [(f"0x{k:064x}", 100 + k, 0, used, 1) for k, used in ((1, 60), (1, 60), (2, None), (3, 21), (4, 20))]
    return spark.createDataFrame(rows, RECEIPTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gas_used_counts_calls_with_a_receipt(tables, gas):
    tx, _, con, _ = tables
    assert rows(receipts.contract_gas_used_monthly(tx.unionByName(tx), con, gas)) == [(C, "01/2018", 2, Decimal(120), 60.0)]


def test_fees_go_to_the_miner_of_the_block(tables, gas):
    tx, blk, _, _ = tables
    # Transaction 1 is in block 1 and 2 in block 2 (both A's), 3 in B's block, 4 in C's.
    assert rows(receipts.miner_fee_income_monthly(tx.unionByName(tx), gas, blk)) == [
        ("12/2017", A, 1, Decimal(600), 600 / 2030), ("12/2017", B, 1, Decimal(630), 630 / 2030), ("12/2017", C, 1, Decimal(800), 800 / 2030),
    ]


def test_token_transfers_are_decoded(spark, tables):
    # Made-up call data.
    word = lambda n: f"{n:064x}"
    calls = {
        1: "0xA9059CBB" + word(0xAB) + word(10**38 - 1) + "ff",
        2: "0x23b872dd" + word(0xCD) + word(0xEF) + word(10**38),
        3: "0x23b872dd" + word(1) + word(2),
        4: "0xa9059cbb" + word(1) + word(5),
        5: "0xa9059cbb" + word(7) + word(2**200),
    }
    tx = spark.createDataFrame([(f"h{k}", *TX_ROWS[0][1:5], A, C, *TX_ROWS[0][7:10], data, *TX_ROWS[0][11:]) for k, data in calls.items()] * 2, TRANSACTIONS)
    con = tables[2].selectExpr("address", "bytecode", "function_sighashes", "true AS is_erc20", "is_erc721", "block_number")
    failed = spark.createDataFrame([("h4", 1, 0, 5, 0), ("h1", 1, 0, 5, None)], RECEIPTS)
    hexed = lambda n: f"0x{n:040x}"
    at = TX_ROWS[0][11]
    found = {r[0]: tuple(r)[1:] for r in receipts.erc20_transfers(tx, con, failed).collect()}
    assert found == {
        "h1": (at, C, A, hexed(0xAB), Decimal(10**38 - 1)), "h2": (at, C, hexed(0xCD), hexed(0xEF), None), "h5": (at, C, A, hexed(7), None),
    }
    assert receipts.erc20_transfers(tx, tables[2], failed).count() == 0


def test_takings_around_offline(spark, tables):
    tx, _, _, scams = tables
    # Report 2 first went away at the second transaction's time; report 1 never did.
    changes = [(2, "Active", 5), (2, "Offline", 1517443200), (2, "Inactive", 1517443900), (2, "Offline", None), (1, "Suspended", 7)]
    assert rows(fraud.scam_takings_around_offline(tx, scams, spark.createDataFrame(changes, STATUS_CHANGES))) == [
        ("Scamming", -3, 1, 1, Decimal(7)), ("Scamming", -1, 1, 1, Decimal(E22 + 1)), ("Scamming", 0, 1, 1, Decimal(E22 + 2)),
    ]


def test_cohorts_keep_their_size(tables):
    tx = tables[0]
    # A sends in December, January and February, B in December and February.
    assert rows(addresses.sender_cohort_retention(tx.unionByName(tx))) == [
        ("12/2017", "01/2018", 1, 2, 1, 0.5), ("12/2017", "02/2018", 2, 2, 2, 1.0), ("12/2017", "12/2017", 0, 2, 2, 1.0),
    ]
