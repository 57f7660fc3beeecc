"""Smart-contract analyses: who receives the most value and what calls cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.joins import join_contract_calls, join_contract_totals
from ledgerloom.operators.ranking import order_small, top_k_ranked


def recipient_totals(tx: DataFrame) -> DataFrame:
    """Exact wei received per recipient over rows with recipient, value and block number."""
    rows = tx.where(
        F.col("to_address").isNotNull() & F.col("value").isNotNull() & F.col("block_number").isNotNull()
    )
    return rows.groupBy(F.col("to_address").alias("address")).agg(wei_sum("value").alias("total_value"))


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed contracts that received the most wei, dense-ranked.

    Value is summed per recipient before the contract join, so the join sees
    one row per address instead of one per transaction; the busiest token
    contract collapses in the map-side partial aggregate.
    """
    totals = join_contract_totals(recipient_totals(tx), contracts)
    return top_k_ranked(totals, "total_value", k, ["address"]).select("address", "total_value", "rank")


def contract_call_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per (recipient contract, UTC month): exact gas sum and call count.

    Calls need non-NULL gas, gas_price and block_timestamp.  Transactions are
    pre-aggregated by (recipient, month) before the semi-join, so the join
    input shrinks from every call to one row per contract and month.
    """
    rows = tx.where(
        F.col("to_address").isNotNull()
        & F.col("gas").isNotNull()
        & F.col("gas_price").isNotNull()
        & F.col("block_timestamp").isNotNull()
    )
    per_month = rows.groupBy("to_address", month_start("block_timestamp").alias("month_start")).agg(
        wei_sum("gas").alias("gas_sum"), F.count(F.lit(1)).alias("calls")
    )
    return join_contract_calls(per_month, contracts)


def top_contract_gas_vs_average(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Do the ``k`` most-paid contracts use more gas per call than the average call?

    ``avg_gas`` is the mean gas of a top contract's calls (NULL without
    calls); ``overall_avg_gas`` the mean over all contract calls.  The overall
    mean is one aggregated row joined on a constant key, not a cross join.
    """
    top = top_contracts_by_value(tx, contracts, k).select("address", "rank")
    calls = contract_call_gas(tx, contracts)
    per_address = calls.groupBy(F.col("to_address").alias("address")).agg(
        F.sum("gas_sum").alias("gas_sum"), F.sum("calls").alias("calls")
    )
    overall = calls.agg(
        (F.sum("gas_sum").cast("double") / F.sum("calls")).alias("overall_avg_gas")
    ).withColumn("_one", F.lit(1))
    joined = top.join(per_address, "address", "left").withColumn("_one", F.lit(1))
    out = joined.join(F.broadcast(overall), "_one", "left").select(
        "address",
        "rank",
        (F.col("gas_sum").cast("double") / F.col("calls")).alias("avg_gas"),
        "overall_avg_gas",
    )
    out = out.withColumn("above_average", F.col("avg_gas") > F.col("overall_avg_gas"))
    return order_small(out, "rank", "address")


def _merged_contracts(contracts: DataFrame) -> DataFrame:
    from ledgerloom.plans.hygiene import dedupe_contracts

    return dedupe_contracts(contracts)


def _first_block_times(blocks: DataFrame) -> DataFrame:
    """Smallest timestamp per block number."""
    return blocks.groupBy(F.col("number").alias("_number")).agg(F.min("timestamp").alias("_block_time"))


def contract_monthly_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per listed contract and UTC month: calls, wei received, mean gas and distinct callers.

    Rows are aggregated per (recipient, month) before the contract semi-join,
    so a contract receiving a tenth of the ledger is one row per month by the
    time it meets the join.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    per = rows.groupBy(F.col("to_address").alias("address"), month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(wei_sum("value"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
        (wei_sum("gas").cast("double") / F.count("gas")).alias("avg_gas"),
        F.countDistinct("from_address").alias("callers"),
    )
    calls = join_contract_totals(per, contracts)
    return calls.select(
        "address", month_label_of("month_start").alias("month"), "calls", "total_value", "avg_gas", "callers"
    )


def contract_lifetime_stats(tx: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per listed contract: deployment block time, first and last call time, and calls."""
    merged = _merged_contracts(contracts).select("address", "block_number")
    deployed = merged.join(
        _first_block_times(blocks), merged["block_number"] == F.col("_number"), "left"
    ).select("address", F.col("_block_time").alias("deployed_at"))
    rows = tx.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    calls = rows.groupBy(F.col("to_address").alias("address")).agg(
        F.min("block_timestamp").alias("first_call"),
        F.max("block_timestamp").alias("last_call"),
        F.count(F.lit(1)).alias("calls"),
    )
    out = deployed.join(calls, "address", "left")
    return out.select(
        "address", "deployed_at", "first_call", "last_call", F.coalesce("calls", F.lit(0).cast("long")).alias("calls")
    )


def contract_kind() -> Column:
    """'erc20', 'erc721' or 'other' from merged token flags."""
    return (
        F.when(F.col("is_erc20").eqNullSafe(True), F.lit("erc20"))
        .when(F.col("is_erc721").eqNullSafe(True), F.lit("erc721"))
        .otherwise(F.lit("other"))
    )


def new_contracts_per_month(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts deployed per UTC month and token standard (erc20, erc721, other)."""
    merged = _merged_contracts(contracts).where(F.col("block_number").isNotNull())
    timed = merged.join(_first_block_times(blocks), merged["block_number"] == F.col("_number"))
    out = timed.groupBy(month_start("_block_time").alias("month_start"), contract_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("contracts")
    )
    return order_small(out, "month_start", "kind").select(month_label_of("month_start").alias("month"), "kind", "contracts")


def token_standard_monthly_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly rows and wei sent to ERC-20, ERC-721, other contracts and plain accounts.

    Rows are summed per (recipient, month) before the left join to the
    merged contract list.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    per = rows.groupBy("to_address", month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("_n"), wei_sum("value").alias("_v")
    )
    merged = _merged_contracts(contracts).select(F.col("address").alias("_c"), "is_erc20", "is_erc721")
    joined = per.join(merged, per["to_address"] == merged["_c"], "left")
    target = F.when(F.col("_c").isNull(), F.lit("account")).otherwise(
        F.when(contract_kind() == "other", F.lit("contract")).otherwise(contract_kind())
    )
    out = joined.groupBy("month_start", target.alias("target")).agg(
        F.sum("_n").cast("long").alias("tx_count"),
        F.coalesce(F.sum("_v"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_value"),
    )
    return order_small(out, "month_start", "target").select(
        month_label_of("month_start").alias("month"), "target", "tx_count", "total_value"
    )


def calldata_method_usage(tx: DataFrame) -> DataFrame:
    """Calls per four-byte selector (first 10 characters of call data, lower-cased)."""
    rows = tx.where(F.length("input") >= 10)
    out = rows.groupBy(F.lower(F.substring("input", 1, 10)).alias("selector")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("to_address").alias("contracts"),
        F.countDistinct("from_address").alias("senders"),
    )
    return out


def contract_bytecode_clones(contracts: DataFrame) -> DataFrame:
    """Bytecodes deployed at two or more distinct addresses, largest groups first."""
    rows = contracts.where(F.col("address").isNotNull() & F.col("bytecode").isNotNull())
    out = rows.groupBy("bytecode").agg(
        F.countDistinct("address").alias("contracts"), F.min("address").alias("first_address")
    )
    out = out.where(F.col("contracts") >= 2)
    return out.select(
        "first_address", F.length("bytecode").cast("long").alias("code_length"), "contracts"
    ).orderBy(F.desc("contracts"), "first_address")


def contract_function_popularity(contracts: DataFrame) -> DataFrame:
    """Contracts declaring each function signature hash, and how many of them are ERC-20."""
    parts = contracts.where(F.col("address").isNotNull()).select(
        "address", F.explode(F.split("function_sighashes", ",")).alias("_part")
    )
    sig = parts.select("address", F.lower(F.regexp_replace("_part", r"^\s+|\s+$", "")).alias("sighash")).where(F.col("sighash") != "").distinct()
    flags = _merged_contracts(contracts).select(F.col("address").alias("_a"), "is_erc20")
    joined = sig.join(flags, sig["address"] == flags["_a"], "left")
    out = joined.groupBy("sighash").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.col("is_erc20").eqNullSafe(True), 1)).alias("erc20_contracts"),
    )
    return out


def reported_contract_addresses(scams: DataFrame, contracts: DataFrame) -> DataFrame:
    """Scam-report addresses that are listed contracts, with the merged ERC-20 flag."""
    listed = scams.where(F.col("address").isNotNull()).select(F.col("id").alias("scam_id"), "address", "category")
    listed = listed.dropDuplicates(["scam_id", "address"])
    merged = _merged_contracts(contracts).select(F.col("address").alias("_a"), "is_erc20")
    out = listed.join(merged, listed["address"] == merged["_a"])
    return order_small(out, "scam_id", "address").select("scam_id", "address", "category", "is_erc20")
