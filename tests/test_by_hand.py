"""Analyses of the small ledger whose answers were worked out on paper."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.plans import activity, addresses, blocks, contracts, fraud, gas, hygiene
from ledgerloom.schemas import SCAMS, TRANSACTIONS
from tests.ledger_fixture import A, B, C, D, E22, ledger

DEC, JAN, FEB = 1512086400, 1517443199, 1517443200  # first second of December 2017, last of January and first of February 2018


@pytest.fixture(scope="module")
def tables(spark):
    return ledger(spark)


def rows(df):
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def payments(spark, moves):
    """Transactions of (sender, recipient, value, time)."""
    table = [(f"0x{k:064x}", 0, "0x", k, 0, s, to, Decimal(v), 21, 1, "0x", time, None, None, 0) for k, (s, to, v, time) in enumerate(moves)]
    return spark.createDataFrame(table, TRANSACTIONS)


def reports(spark, listed):
    return spark.createDataFrame([(k, "n", "u", "ETH", category, None, address, status) for k, (category, address, status) in enumerate(listed)], SCAMS)


@pytest.fixture(scope="module")
def scam_tables(spark):
    moves = [(A, C, 5, DEC), (B, C, 5, JAN), (A, C, 3, FEB), (B, C, 2, FEB), (A, D, 1, JAN), (A, D, 4, FEB), (C, B, 9, FEB)]
    return payments(spark, moves), reports(spark, [("Phishing", C, "Active"), ("Scamming", D, None)])


def test_top_contract_gas_vs_average(tables):
    tx, _, con, _ = tables
    # The only listed contract took calls of 100 and 300 gas, which are all contract calls there are.
    assert rows(contracts.top_contract_gas_vs_average(tx, con)) == [(C, 1, 200.0, 200.0, False)]


def test_scam_peak_months(scam_tables):
    # C took 5 in each of three months: the earliest is both peak and low.
    assert rows(fraud.scam_peak_months(*scam_tables)) == [
        ("Phishing", "Active", "12/2017", 5, "12/2017", 5),
        ("Scamming", None, "02/2018", 4, "01/2018", 1),
    ]


def test_scam_activity_span(scam_tables):
    assert rows(fraud.scam_activity_span(*scam_tables)) == [
        ("Phishing", "Active", "12/2017", "02/2018", 3, 15),
        ("Scamming", None, "01/2018", "02/2018", 2, 5),
    ]


def test_scam_category_share(scam_tables):
    assert rows(fraud.scam_category_share_monthly(*scam_tables)) == [
        ("Phishing", "12/2017", 5, 5, 1.0),
        ("Phishing", "01/2018", 5, 6, pytest.approx(5 / 6)),
        ("Scamming", "01/2018", 1, 6, pytest.approx(1 / 6)),
        ("Phishing", "02/2018", 5, 9, pytest.approx(5 / 9)),
        ("Scamming", "02/2018", 4, 9, pytest.approx(4 / 9)),
    ]


def test_scam_victims_and_outflows(scam_tables):
    assert sorted(rows(fraud.scam_victims(*scam_tables))) == [(A, 4, 13, 2, DEC), (B, 2, 7, 1, JAN)]
    assert rows(fraud.scam_outflows_monthly(*scam_tables)) == [("Phishing", "02/2018", 1, 9, 1)]


def test_scam_report_summary(scam_tables):
    assert rows(fraud.scam_report_summary(*scam_tables)) == [
        (0, "Phishing", "Active", 1, 4, 2, 15, DEC, FEB), (1, "Scamming", None, 1, 2, 1, 5, JAN, FEB)
    ]


def test_activity_series(tables):
    tx = tables[0]
    assert rows(activity.monthly_ledger_summary(tx)) == [
        ("12/2017", 2, 7, 1, 1, 2, 1), ("01/2018", 1, E22 + 1, 0, 0, 1, 1), ("02/2018", 2, E22 + 7, 0, 0, 2, 2)
    ]
    assert [r[1:] for r in rows(activity.daily_transaction_stats(tx))] == [(2, 7, 45.0), (1, E22 + 1, 10.0), (2, E22 + 7, 25.0)]
    assert [r[1:] for r in rows(activity.rolling_7day_transaction_count(tx))] == [(2, 2), (1, 1), (2, 3)]
    # 1 December 2017 was a Friday, 31 January 2018 a Wednesday.
    assert rows(activity.weekday_hour_activity(tx)) == [(3, 23, 1, 0.2), (4, 0, 2, 0.4), (5, 0, 2, 0.4)]


def test_self_transfers_and_flows(tables):
    tx = tables[0]
    assert rows(fraud.self_transfers_monthly(tx)) == [("02/2018", 1, 5, 1)]
    net = {r["address"]: tuple(int(v) for v in tuple(r)[1:] if v is not None) for r in addresses.address_net_flow(tx).collect()}
    # The last two numbers count incoming and outgoing rows.
    assert net == {
        A: (5, E22 + 6, -E22 - 1, 1, 3), B: (0, E22 + 9, -E22 - 9, 0, 2), C: (2 * E22 + 3, 0, 2 * E22 + 3, 2, 0), D: (7, 0, 7, 1, 0)
    }


def test_senders_and_fee_ceiling(tables):
    tx = tables[0]
    assert rows(addresses.top_senders_by_value(tx))[0][:2] == (B, E22 + 9)
    ceiling = {r["month"]: [int(v) for v in r if isinstance(v, Decimal)] for r in gas.monthly_fee_ceiling(tx).collect()}
    assert ceiling == {"12/2017": [21 * 40 + 500 * 50], "01/2018": [1000], "02/2018": [300 * 20 + 21 * 30]}


def test_block_checks(tables):
    tx, blk, _, _ = tables
    assert hygiene.block_number_conflicts(blk).count() == 0
    # Blocks 1 to 4 are listed, the transactions name blocks 101 to 105.
    assert hygiene.transactions_missing_block(tx, blk).count() == 5
    # By hash they name blocks 1 to 4, mined at DEC + 1 to DEC + 4.
    skews = [r["skew_seconds"] for r in hygiene.block_time_mismatch(tx, blk).collect()]
    assert sorted(skews) == sorted([JAN - DEC - 1, FEB - DEC - 2, FEB - DEC - 3, -4])
    assert [r[1:3] for r in rows(blocks.miner_monthly_share(blk))] in ([(A, 2), (B, 1), (C, 1)], [(2, 0.5), (1, 0.25), (1, 0.25)])
    assert blk.agg(wei_sum("size")).first()[0] == 1250
