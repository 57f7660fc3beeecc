"""Odd values that once slipped through or stopped a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions.numeric import integer_text
from ledgerloom.functions.time import month_start
from ledgerloom.plans.gas import top_transactions_by_fee
from ledgerloom.schemas import TABLES


def test_carriage_return_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("0\r",), ("0\n",), (" 12 ",)], "t string")
    assert [r[0] for r in rows.select(integer_text("t", "bigint")).collect()] == [None, None, 12]


def test_timestamp_beyond_all_dates_has_no_month(spark):
    rows = spark.createDataFrame([(1_500_000_000,), (1_500_000_000_000_000_000,)], "t long")
    assert [str(r[0]) for r in rows.select(month_start("t")).collect()] == ["2017-07-01", "None"]


def test_fee_ranking_uses_the_copy_that_has_a_fee(spark):
    # Made-up transaction exported twice; the later copy lacks its gas.
    kinds = {f.name: f.dataType for f in TABLES["eth_transactions"]}
    row = lambda **v: spark.range(1).select(*(F.lit(v.get(n)).cast(k).alias(n) for n, k in kinds.items()))
    both = row(hash="0x1", gas=5, gas_price=7, block_number=1).unionByName(row(hash="0x1", gas_price=7, block_number=2))
    assert [(r["hash"], int(r["fee_ceiling"])) for r in top_transactions_by_fee(both).collect()] == [("0x1", 35)]
