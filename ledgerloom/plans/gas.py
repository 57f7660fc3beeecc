"""Gas price and gas limit trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import mean_by
from ledgerloom.operators.quantiles import nearest_rank_percentiles
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans.contracts import contract_call_gas


def monthly_average_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per UTC month over all transactions.

    Rows need gas_price and block_timestamp; a price of 0 counts.  The sum
    is exact, so it cannot overflow 64 bits.
    """
    rows = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull()).select(
        month_start("block_timestamp").alias("month_start"), "gas_price"
    )
    out = mean_by(rows, ["month_start"], "gas_price", "avg_gas_price")
    return order_small(out, "month_start").select(month_label_of("month_start").alias("month"), "avg_gas_price")


def monthly_average_contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas limit of transactions sent to listed contracts, per UTC month.

    This is the ``gas`` field the sender offered, not the gas used.
    """
    calls = contract_call_gas(tx, contracts)
    out = calls.groupBy("month_start").agg(
        (F.sum("gas_sum").cast("double") / F.sum("calls")).alias("avg_gas")
    )
    return order_small(out, "month_start").select(month_label_of("month_start").alias("month"), "avg_gas")


def gas_trends_report(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Both gas series in one long table: ``series`` is 'gas_price' or 'contract_gas'."""
    price = monthly_average_gas_price(tx).select(
        F.lit("gas_price").alias("series"), "month", F.col("avg_gas_price").alias("avg")
    )
    gas = monthly_average_contract_gas(tx, contracts).select(
        F.lit("contract_gas").alias("series"), "month", F.col("avg_gas").alias("avg")
    )
    return price.unionByName(gas)


def _fee_ceiling() -> Column:
    """gas * gas_price, exact (the product can pass 64 bits)."""
    return F.col("gas").cast("decimal(38,0)") * F.col("gas_price").cast("decimal(38,0)")


def monthly_fee_ceiling(tx: DataFrame) -> DataFrame:
    """Per UTC month: the most senders could have paid in fees (gas limit x price), summed exactly."""
    rows = tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
    fee = _fee_ceiling().cast("decimal(38,0)")
    out = rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(fee).alias("total_fee_ceiling")
    )
    out = out.withColumn("avg_fee_ceiling", F.col("total_fee_ceiling").cast("double") / F.col("tx_count"))
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"), "tx_count", "total_fee_ceiling", "avg_fee_ceiling"
    )


def top_transactions_by_fee(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` distinct transactions with the largest fee ceiling, ranked by position."""
    from ledgerloom.plans.hygiene import dedupe_transactions

    # Rows without a fee go first, so a hash keeps a usable copy if it has one.
    unique = dedupe_transactions(tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()))
    fees = unique.withColumn("fee_ceiling", _fee_ceiling().cast("decimal(38,0)"))
    top = fees.orderBy(F.desc("fee_ceiling"), "hash").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("fee_ceiling"), "hash")).cast("int"))
    return ranked.orderBy("rank").select("hash", "from_address", "gas", "gas_price", "fee_ceiling", "rank")


def gas_price_percentiles_monthly(tx: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile gas price per UTC month (nearest rank)."""
    rows = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull()).select(
        month_start("block_timestamp").alias("month_start"), "gas_price"
    )
    out = nearest_rank_percentiles(rows, ["month_start"], "gas_price", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return order_small(out, "month_start").select(month_label_of("month_start").alias("month"), "p10", "p50", "p90", "n")


def gas_price_outliers(tx: DataFrame, factor: int = 100) -> DataFrame:
    """Rows paying over ``factor`` times their month's median gas price.

    The month medians are one row per month, broadcast to the scan.
    """
    rows = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull()).withColumn(
        "month_start", month_start("block_timestamp")
    )
    medians = nearest_rank_percentiles(
        rows.select("month_start", "gas_price"), ["month_start"], "gas_price", {"month_p50": 0.5}
    ).select("month_start", "month_p50")
    joined = rows.join(F.broadcast(medians), "month_start")
    cond = F.col("gas_price").cast("decimal(38,0)") > F.col("month_p50").cast("decimal(38,0)") * factor
    out = joined.where(cond)
    ratio = F.when(F.col("month_p50") != 0, F.col("gas_price") / F.col("month_p50"))
    return out.select(
        "hash", month_label_of("month_start").alias("month"), "gas_price", "month_p50", ratio.alias("ratio")
    )


def approx_gas_price_quantiles_monthly(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile gas price per month, with exact row counts.

    ``percentile_approx`` keeps a mergeable sketch per month; with the
    default accuracy the rank error is at most n / 10,000.
    """
    rows = tx.where(F.col("gas_price").isNotNull() & F.col("block_timestamp").isNotNull())
    q = F.percentile_approx("gas_price", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"),
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
        "n",
    )


def monthly_top_gas_guzzlers(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the ``k`` listed contracts whose calls offered the most gas in total.

    ``gas_share`` is the contract's part of all gas offered to contracts that
    month.  Calls need gas, gas_price and block_timestamp, as in the gas
    study.  The per-month cut is a ranked window with a filter, which Spark
    plans as a group limit applied before the shuffle, so each task sends at
    most ``k`` rows per month; month totals come from a separate small
    aggregate.  Ties at the cut keep every tied contract.
    """
    calls = contract_call_gas(tx, contracts)
    totals = calls.groupBy("month_start").agg(F.sum("gas_sum").alias("_month_gas"))
    ranked = calls.withColumn("rank", F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("gas_sum"))))
    top = ranked.where(F.col("rank") <= k).join(F.broadcast(totals), "month_start")
    top = top.withColumns(
        {
            "gas_share": F.col("gas_sum").cast("double") / F.col("_month_gas").cast("double"),
            "rank": F.col("rank").cast("int"),
        }
    )
    return order_small(top, "month_start", "rank", "to_address").select(
        month_label_of("month_start").alias("month"),
        F.col("to_address").alias("address"),
        F.col("gas_sum").alias("total_gas"),
        "calls",
        "gas_share",
        "rank",
    )
