"""Every published analysis on the hand-computable ledger, with answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.plans import activity, blocks, contracts, fraud, gas
from tests.ledger_fixture import A, B, C, E22, ledger


@pytest.fixture(scope="module")
def tables(spark):
    return ledger(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_count_in_time_order(tables):
    tx = tables[0]
    assert rows(activity.monthly_transaction_count(tx)) == [("12/2017", 2), ("01/2018", 1), ("02/2018", 2)]


def test_monthly_average_value_counts_zeros(tables):
    got = rows(activity.monthly_average_value(tables[0]))
    assert got == [("12/2017", 3.5), ("01/2018", 1e22), ("02/2018", 5e21)]


def test_top_contracts_semi_join_keeps_one_row(tables):
    tx, _, con, _ = tables
    assert rows(contracts.top_contracts_by_value(tx, con)) == [(C, Decimal(2 * E22 + 3), 1)]


def test_top_miners_ties_share_rank_and_break_by_name(tables):
    blk = tables[1]
    assert rows(blocks.top_miners_by_size(blk)) == [(A, 600, 1), (B, 600, 1), (C, 50, 2)]
    assert rows(blocks.top_miners_by_size(blk, k=1)) == [(A, 600, 1)]


def test_scam_reports_credit_every_listing(tables):
    tx, _, _, scams = tables
    assert rows(fraud.top_scams_by_value(tx, scams)) == [
        (2, "Scamming", Decimal(2 * E22 + 10), 1),
        (1, "Phishing", Decimal(7), 2),
    ]
    assert rows(fraud.scam_value_by_category(tx, scams)) == [
        ("Scamming", Decimal(2 * E22 + 10), 1),
        ("Phishing", Decimal(7), 2),
    ]


def test_scam_months_without_gap_filling(tables):
    tx, _, _, scams = tables
    assert rows(fraud.scam_value_by_status_month(tx, scams)) == [
        ("Phishing", "Active", "12/2017", Decimal(7)),
        ("Scamming", "Offline", "12/2017", Decimal(7)),
        ("Scamming", "Offline", "01/2018", Decimal(E22 + 1)),
        ("Scamming", "Offline", "02/2018", Decimal(E22 + 2)),
    ]
    assert rows(fraud.scam_value_by_category_month(tx, scams, categories=["Phishing"])) == [
        ("Phishing", "12/2017", Decimal(7))
    ]


def test_three_grains_roll_up_exactly(tables):
    tx, _, _, scams = tables
    out = fraud.scam_takings_three_grains(tx, scams).collect()
    by = {}
    for r in out:
        by.setdefault(r.grain, []).append(r)
    total = {r.category: r.total_value for r in by["category"]}
    for grain in ("category_month", "category_status_month"):
        summed = {}
        for r in by[grain]:
            summed[r.category] = summed.get(r.category, 0) + r.total_value
        assert summed == total
    assert all(r.status is None and r.month is None for r in by["category"])


def test_self_transfers_only(tables):
    assert rows(fraud.top_self_transfers(tables[0])) == [(A, A, Decimal(5), 1)]


def test_overhead_bits_and_empty_table(spark, tables):
    blk = tables[1]
    assert rows(blocks.block_overhead_bits(blk)) == [(12288,)]
    assert rows(blocks.block_overhead_bits(blk.limit(0))) == [(0,)]


def test_gas_price_average_over_all_rows(tables):
    assert rows(gas.monthly_average_gas_price(tables[0])) == [("12/2017", 45.0), ("01/2018", 10.0), ("02/2018", 25.0)]


def test_contract_gas_only_contract_calls(tables):
    tx, _, con, _ = tables
    assert rows(gas.monthly_average_contract_gas(tx, con)) == [("01/2018", 100.0), ("02/2018", 300.0)]


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    tx = tables[0]
    before = rows(activity.monthly_transaction_count(tx))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows(activity.monthly_transaction_count(tx)) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_results_do_not_depend_on_partitioning(tables):
    tx, _, _, scams = tables
    a = rows(fraud.scam_value_by_status_month(tx, scams))
    b = rows(fraud.scam_value_by_status_month(tx.repartition(7), scams.repartition(3)))
    assert a == b


def test_shared_series_equal_the_single_analyses(spark, tables):
    tx, _, _, scams = tables
    series = activity.series_from_basis(activity.monthly_basis(tx))
    assert rows(series["monthly_transaction_count"]) == rows(activity.monthly_transaction_count(tx))
    assert rows(series["monthly_average_value"]) == rows(activity.monthly_average_value(tx))
    assert rows(series["monthly_average_gas_price"]) == rows(gas.monthly_average_gas_price(tx))
    scam = fraud.scam_series_from_grains(fraud.scam_takings_three_grains(tx, scams))
    assert rows(scam["scam_value_by_category"]) == rows(fraud.scam_value_by_category(tx, scams))
    assert rows(scam["scam_value_by_category_month"]) == rows(fraud.scam_value_by_category_month(tx, scams))
    assert rows(scam["scam_value_by_status_month"]) == rows(fraud.scam_value_by_status_month(tx, scams))


def test_overhead_months_sum_to_the_figure(tables):
    blk = tables[1]
    months = rows(blocks.block_overhead_bits_monthly(blk))
    assert sum(r[2] for r in months) == 12288
    assert sum(r[1] for r in months) == 4


def test_scam_join_tags_every_listing(tables):
    from ledgerloom.operators.joins import join_contract_calls, join_scam_reports

    tx, _, con, scams = tables
    tagged = join_scam_reports(tx, scams).select("hash", "id", "category", "status").collect()
    by_hash = {}
    for r in tagged:
        by_hash.setdefault(r.hash, set()).add((r.id, r.category, r.status))
    # D is listed by reports 1 and 2, C by report 2 only.
    assert by_hash[f"0x{4:064x}"] == {(1, "Phishing", "Active"), (2, "Scamming", "Offline")}
    assert by_hash[f"0x{1:064x}"] == {(2, "Scamming", "Offline")}
    assert len(tagged) == 4
    calls = join_contract_calls(tx, con).select("hash").collect()
    assert sorted(r.hash for r in calls) == [f"0x{1:064x}", f"0x{2:064x}"]
