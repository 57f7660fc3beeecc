"""The monthly report table and the run of every published analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans.contracts import contract_call_gas


def monthly_ledger_report(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per month with a transaction count, beside the three monthly means.

    The count and the value and gas-price means come from one aggregate over
    the transactions (conditional sums and counts), and the contract-gas mean
    from the pre-aggregated contract calls, so the ledger is scanned twice
    rather than once per series.  Means are rounded to 2 decimals, halves to
    even, and are NULL when their series lacks the month.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull())
    base = rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        (F.sum(F.col("value")).cast("double") / F.count("value")).alias("avg_value"),
        (F.sum(F.col("gas_price").cast("decimal(38,0)")).cast("double") / F.count("gas_price")).alias("avg_gas_price"),
    )
    gas = contract_call_gas(tx, contracts).groupBy("month_start").agg(
        (F.sum("gas_sum").cast("double") / F.sum("calls")).alias("avg_contract_gas")
    )
    out = base.join(gas, "month_start", "left")
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"),
        "month_start",
        "tx_count",
        F.bround("avg_value", 2).alias("avg_value"),
        F.bround("avg_gas_price", 2).alias("avg_gas_price"),
        F.bround("avg_contract_gas", 2).alias("avg_contract_gas"),
    )
