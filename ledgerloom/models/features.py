"""Per-address behaviour features computed from the transaction ledger alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_contract_calls

FEATURES = [
    "log_in",
    "log_senders",
    "log_mean_in_value",
    "zero_in_share",
    "plain_in_share",
    "log_mean_in_input",
    "log_mean_gas_price",
    "log_out",
    "log_recipients",
    "log_mean_out_value",
    "contract_call_share",
    "active_days",
]


def _log(c):
    return F.log10(F.coalesce(c, F.lit(0.0)) + F.lit(1.0))


def address_features(tx: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """One row per address seen in the ledger with numeric behaviour features.

    Incoming and outgoing sides are aggregated separately (one shuffle each,
    with map-side partial aggregation) and joined on the address.
    ``contract_call_share`` needs ``contracts``; without it it is 0.
    """
    incoming = tx.where(F.col("to_address").isNotNull()).groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("n_in"),
        F.countDistinct("from_address").alias("senders"),
        F.avg(F.col("value").cast("double")).alias("mean_in_value"),
        F.avg(F.when(F.col("value") == 0, 1.0).otherwise(0.0)).alias("zero_in_share"),
        F.avg(F.when(F.col("input") == "0x", 1.0).otherwise(0.0)).alias("plain_in_share"),
        F.avg(F.length("input")).alias("mean_in_input"),
        F.avg(F.col("gas_price").cast("double")).alias("mean_gas_price"),
        F.min("block_timestamp").alias("first_in"),
        F.max("block_timestamp").alias("last_in"),
    )
    out_rows = tx.where(F.col("from_address").isNotNull())
    outgoing = out_rows.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("n_out"),
        F.countDistinct("to_address").alias("recipients"),
        F.avg(F.col("value").cast("double")).alias("mean_out_value"),
        F.min("block_timestamp").alias("first_out"),
        F.max("block_timestamp").alias("last_out"),
    )
    if contracts is None:
        outgoing = outgoing.withColumn("calls", F.lit(0))
    else:
        # Counted per pair first, so that a busy contract meets the list once per sender.
        pairs = out_rows.groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("_n"))
        calls = join_contract_calls(pairs, contracts).groupBy(F.col("from_address").alias("address")).agg(F.sum("_n").alias("calls"))
        outgoing = outgoing.join(calls, "address", "left")
    both = incoming.join(outgoing, "address", "full")
    first = F.least("first_in", "first_out")
    last = F.greatest("last_in", "last_out")
    return both.select(
        "address",
        F.coalesce("n_in", F.lit(0)).alias("n_in"),
        F.coalesce("n_out", F.lit(0)).alias("n_out"),
        _log(F.col("n_in")).alias("log_in"),
        _log(F.col("senders")).alias("log_senders"),
        _log(F.col("mean_in_value") / 1e18).alias("log_mean_in_value"),
        F.coalesce("zero_in_share", F.lit(0.0)).alias("zero_in_share"),
        F.coalesce("plain_in_share", F.lit(0.0)).alias("plain_in_share"),
        _log(F.col("mean_in_input")).alias("log_mean_in_input"),
        _log(F.col("mean_gas_price") / 1e9).alias("log_mean_gas_price"),
        _log(F.col("n_out")).alias("log_out"),
        _log(F.col("recipients")).alias("log_recipients"),
        _log(F.col("mean_out_value") / 1e18).alias("log_mean_out_value"),
        F.coalesce(F.col("calls") / F.col("n_out"), F.lit(0.0)).alias("contract_call_share"),
        (F.coalesce(last - first, F.lit(0)) / 86400.0).alias("active_days"),
    )
