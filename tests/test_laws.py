"""Laws the published analyses obey on the sample ledger."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import activity, fraud
from ledgerloom.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return read_table(spark, root, "eth_transactions"), read_table(spark, root, "scam_reports")


def test_monthly_counts_sum_to_timestamped_rows(tables):
    tx, _ = tables
    total = activity.monthly_transaction_count(tx).agg(F.sum("tx_count")).first()[0]
    assert total == tx.where(F.col("block_timestamp").isNotNull()).count()


def test_scam_grains_roll_up(tables):
    tx, scams = tables
    by_status = fraud.scam_value_by_status_month(tx, scams)
    by_month = fraud.scam_value_by_category_month(tx, scams)
    by_category = fraud.scam_value_by_category(tx, scams)
    rolled = {(r.category, r.month): r.t for r in by_status.groupBy("category", "month").agg(F.sum("total_value").alias("t")).collect()}
    assert rolled == {(r.category, r.month): r.total_value for r in by_month.collect()}
    rolled = {r.category: r.t for r in by_month.groupBy("category").agg(F.sum("total_value").alias("t")).collect()}
    assert rolled == {r.category: r.total_value for r in by_category.collect()}


def test_scam_series_do_not_depend_on_partitioning(spark, tables):
    tx, scams = tables
    a = sorted(map(tuple, fraud.scam_value_by_status_month(tx, scams).collect()))
    b = sorted(map(tuple, fraud.scam_value_by_status_month(tx.repartition(13, "hash"), scams.repartition(2)).collect()))
    assert a == b


def test_scam_credit_without_broadcast_gives_the_same_totals(tables):
    tx, scams = tables
    cols = ["id", "category", "status"]
    small = fraud.credit_scams(tx, scams, cols, need_gas_price=True, by_month=True)
    large = fraud.credit_scams(tx, scams, cols, need_gas_price=True, by_month=True, max_rows=0)

    def totals(df):
        agg = df.groupBy(*cols, "month_start").agg(F.sum("value").alias("t"))
        return sorted(map(tuple, agg.collect()), key=str)

    assert totals(small) == totals(large)
