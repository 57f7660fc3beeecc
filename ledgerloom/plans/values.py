"""Large transfers and the distribution of transferred value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans.hygiene import dedupe_transactions

THOUSAND_ETHER = 10**21


def whale_transfers(tx: DataFrame, threshold: int = THOUSAND_ETHER) -> DataFrame:
    """Every distinct transaction (as de-duplicated) moving at least ``threshold`` wei.

    Only hashes with some row at or above the threshold are de-duplicated:
    they are found first and the ledger is semi-joined to them, so the
    de-duplication shuffle sees the candidates, not the ledger.
    """
    limit = F.lit(str(threshold)).cast("decimal(38,0)")
    candidates = tx.where(F.col("value") >= limit).select(F.col("hash").alias("_h")).distinct()
    rows = tx.join(bounded_broadcast(candidates), F.col("hash") == F.col("_h"), "left_semi")
    unique = dedupe_transactions(rows).where(F.col("value") >= limit)
    return unique.select("hash", "from_address", "to_address", "value", month_label("block_timestamp").alias("month"))


def value_magnitude_histogram(tx: DataFrame) -> DataFrame:
    """Rows and exact wei per decimal order of magnitude of value (-1 for zero)."""
    rows = tx.where(F.col("value").isNotNull() & (F.col("value") >= 0))
    digits = F.length(F.col("value").cast("string"))
    magnitude = F.when(F.col("value") == 0, F.lit(-1)).otherwise(digits - 1).cast("int")
    out = rows.groupBy(magnitude.alias("magnitude")).agg(
        F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_value")
    )
    return order_small(out, "magnitude")
