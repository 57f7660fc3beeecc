"""What transactions really cost and moved, from their receipts.

A transaction offers a gas limit; its receipt says how much gas was used and
whether it succeeded.  Copies of a receipt count once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.joins import bounded_broadcast, join_contract_calls
from ledgerloom.schemas import WEI

# Call data of token transfers: a four-byte selector, then words of 64 hex digits.
TRANSFER = "^0xa9059cbb[0-9a-f]{128}"  # recipient, amount
TRANSFER_FROM = "^0x23b872dd[0-9a-f]{192}"  # sender, recipient, amount


def _gas_used(receipts: DataFrame) -> DataFrame:
    """Gas used per transaction ``hash``, for receipts that state it."""
    stated = receipts.where("transaction_hash IS NOT NULL AND gas_used IS NOT NULL")
    return stated.groupBy(F.col("transaction_hash").alias("hash")).agg(F.max("gas_used").alias("gas_used"))


def contract_gas_used_monthly(tx: DataFrame, contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Calls, gas used and its mean per contract and UTC month.

    Calls need a gas price, a time and a receipt with the gas used; failed
    ones count, repeated transaction rows count each time.
    """
    calls = tx.where("gas_price IS NOT NULL AND block_timestamp IS NOT NULL").select("hash", "to_address", "block_timestamp")
    used = join_contract_calls(calls, contracts).join(_gas_used(receipts), "hash")
    totals = used.groupBy(F.col("to_address").alias("address"), month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("calls"), wei_sum("gas_used").alias("total_gas_used")
    )
    mean = F.col("total_gas_used").cast("double") / F.col("calls")
    return totals.select("address", month_label_of("month_start").alias("month"), "calls", "total_gas_used", mean.alias("avg_gas_used"))


def miner_fee_income_monthly(tx: DataFrame, receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Wei each miner earned in fees per UTC month of block time, with the share of all fees.

    A fee is gas used times gas price, once per distinct transaction, paid to
    the miner of the transaction's block.  ``share`` is NULL in a month
    without any fee.
    """
    offers = tx.where("hash IS NOT NULL AND gas_price IS NOT NULL").select("hash", "block_hash", "gas_price").distinct()
    mined = blocks.where("miner IS NOT NULL AND timestamp IS NOT NULL").groupBy(F.col("hash").alias("block_hash")).agg(
        F.min(F.struct("miner", "timestamp")).alias("block")
    )
    mined = mined.select("block_hash", "block.miner", month_start("block.timestamp").alias("month_start"))
    fees = offers.join(_gas_used(receipts), "hash").join(bounded_broadcast(mined), "block_hash")
    totals = fees.groupBy("month_start", "miner").agg(
        F.count(F.lit(1)).alias("transactions"), wei_sum(F.col("gas_price").cast(WEI) * F.col("gas_used")).alias("total_fees")
    )
    month = F.sum(F.col("total_fees")).over(Window.partitionBy("month_start")).cast("double")
    share = F.when(month != 0, F.col("total_fees").cast("double") / month)
    return totals.select(month_label_of("month_start").alias("month"), "miner", "transactions", "total_fees", share.alias("share"))


def erc20_transfers(tx: DataFrame, contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Token transfers decoded from call data: token, sender, recipient and amount.

    Calls to contracts that any listing calls ERC-20 count, unless a receipt
    says that the call failed.  Amounts are in the token's own units, NULL
    above 38 digits.  Repeated transactions give one row.
    """
    tokens = contracts.where("is_erc20")
    head = F.lower(F.substring("input", 1, 202)).alias("data")
    calls = tx.select("hash", "block_timestamp", "from_address", "to_address", head)
    kind = F.when(F.col("data").rlike(TRANSFER), 0).when(F.col("data").rlike(TRANSFER_FROM), 1)
    calls = join_contract_calls(calls.withColumn("kind", kind).where("kind IS NOT NULL"), tokens)
    failed = receipts.where("status = 0").select(F.col("transaction_hash").alias("hash"))
    calls = calls.join(failed, "hash", "left_anti")

    word = lambda n: F.substring("data", F.lit(11) + 64 * n, F.lit(64))
    account = lambda n: F.concat(F.lit("0x"), F.right(word(n), F.lit(40)))
    amount = word(F.col("kind") + 1)
    number = lambda first: F.conv(F.substring(amount, first, 16), 16, 10).cast("decimal(20,0)")
    upper = F.try_multiply(number(33), F.lit(Decimal(2**64)))
    fits = F.substring(amount, 1, 32) == "0" * 32
    return calls.select(
        "hash",
        "block_timestamp",
        F.col("to_address").alias("token"),
        F.when(F.col("kind") == 1, account(F.lit(0))).otherwise(F.col("from_address")).alias("sender"),
        account(F.col("kind")).alias("recipient"),
        F.when(fits, F.try_add(upper, number(49))).cast(WEI).alias("amount"),
    ).distinct()
