"""Physical plans: pushdown, pruning, no Python in the hot path, bounded top-k, broadcasts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import activity, contracts, fraud, gas
from ledgerloom.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return {t: read_table(spark, root, t) for t in ("eth_transactions", "eth_contracts", "scam_reports")}


def plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def simple_plan(df, capsys):
    capsys.readouterr()
    df.explain("simple")
    return capsys.readouterr().out


def test_monthly_count_prunes_and_pushes_down(tables, capsys):
    text = plan(activity.monthly_transaction_count(tables["eth_transactions"]), capsys)
    assert "ReadSchema: struct<block_timestamp:bigint>" in text
    assert "PushedFilters: [IsNotNull(block_timestamp)]" in text
    assert "partial_count" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_top_contracts_is_bounded_top_k(tables, capsys):
    text = plan(contracts.top_contracts_by_value(tables["eth_transactions"], tables["eth_contracts"]), capsys)
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<block_number:bigint,to_address:string,value:decimal(38,0)>" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_scam_join_broadcasts_the_counted_list(tables, capsys):
    text = plan(fraud.scam_value_by_status_month(tables["eth_transactions"], tables["scam_reports"]), capsys)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert not any(n in text for n in PYTHON_NODES)


def test_contract_gas_aggregates_before_the_join(tables, capsys):
    text = plan(gas.monthly_average_contract_gas(tables["eth_transactions"], tables["eth_contracts"]), capsys)
    scan_to_join = text.split("Join")[0]
    assert "partial_sum" in text and "HashAggregate" in scan_to_join
    assert not any(n in text for n in PYTHON_NODES)


def test_three_grains_shuffle_once(tables, capsys):
    text = plan(fraud.scam_takings_three_grains(tables["eth_transactions"], tables["scam_reports"]), capsys)
    assert "Expand" in text
    assert text.count("Exchange hashpartitioning") <= 2


def test_contract_join_side_chosen_by_counted_size(tables, capsys):
    from ledgerloom.operators.joins import join_contract_totals
    from ledgerloom.plans.contracts import recipient_totals

    tx, con = tables["eth_transactions"], tables["eth_contracts"]
    small = join_contract_totals(recipient_totals(tx), con)
    large = join_contract_totals(recipient_totals(tx), con, max_rows=10)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    small_plan = simple_plan(small, capsys)
    large_plan = simple_plan(large, capsys)
    # Fitting list: the broadcast semi-join filters below the partial aggregate.
    assert small_plan.index("partial_sum") < small_plan.index("LeftSemi")
    # Large list: transactions are fully aggregated before they meet the join.
    assert "LeftSemi" not in large_plan
    assert large_plan.index("Join") < large_plan.index("partial_sum")


def test_month_partitions_prune(spark, data_dir, capsys):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerloom import jobs
    from ledgerloom.functions.time import month_start

    root = os.path.join(data_dir, "sf0.001")
    table = jobs.partition_transactions_by_month(spark, root)
    month = dt.date(2018, 1, 1)
    one = table.where(F.col("month_start") == F.lit(month))
    text = simple_plan(one, capsys)
    assert "PartitionFilters: [isnotnull(month_start" in text
    tx = read_table(spark, root, "eth_transactions")
    assert one.count() == tx.where(month_start("block_timestamp") == F.lit(month)).count()
    assert table.count() == tx.count()
    assert table.where(F.col("month_start").isNull()).count() == tx.where(F.col("block_timestamp").isNull()).count()


def test_published_analyses_stay_in_the_jvm(spark, data_dir, capsys):
    from ledgerloom import jobs
    from ledgerloom.plans import activity, fraud

    root = os.path.join(data_dir, "sf0.01")
    tx, scams = read_table(spark, root, "eth_transactions"), read_table(spark, root, "scam_reports")
    shared = jobs.published_analyses(spark, root, activity.monthly_basis(tx), fraud.scam_takings_three_grains(tx, scams))
    for name, df in shared.items():
        text = plan(df, capsys)
        assert not any(n in text for n in PYTHON_NODES), name
