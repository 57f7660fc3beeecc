"""Monthly, daily and weekly activity series of the transaction ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact_mean, wei_sum
from ledgerloom.functions.time import month_label_of, month_start, utc_day, utc_hour, utc_weekday
from ledgerloom.operators.aggregates import count_by, mean_by
from ledgerloom.operators.ranking import order_small


def _monthly(df: DataFrame, *aggs, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Group by UTC month (and extra keys); return ``month`` labels in time order."""
    grouped = df.groupBy(month_start("block_timestamp").alias("month_start"), *extra_keys).agg(*aggs)
    out = grouped.withColumn("month", month_label_of("month_start"))
    return order_small(out, "month_start", *extra_keys)


def _labelled(monthly: DataFrame, *columns: str) -> DataFrame:
    """``month`` label and ``columns`` of a per-``month_start`` result, in time order."""
    return order_small(monthly, "month_start").select(month_label_of("month_start").alias("month"), *columns)


def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month; rows without a timestamp are left out.

    Repeated rows count each time; months without rows are absent.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull()).select(month_start("block_timestamp").alias("month_start"))
    return _labelled(count_by(rows, ["month_start"], "tx_count"), "tx_count")


def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean wei per transaction and UTC month, zero-value transactions included.

    The sum is exact (``decimal(38,0)``) and divided once, as a double.
    """
    rows = tx.where(F.col("value").isNotNull() & F.col("block_timestamp").isNotNull()).select(
        month_start("block_timestamp").alias("month_start"), "value"
    )
    return _labelled(mean_by(rows, ["month_start"], "value", "avg_value"), "avg_value")


def monthly_ledger_summary(tx: DataFrame) -> DataFrame:
    """Per UTC month: rows, exact wei moved, zero-value rows, contract creations
    and distinct senders and recipients (exact strings)."""
    rows = tx.where(F.col("block_timestamp").isNotNull())
    out = _monthly(
        rows,
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(wei_sum("value"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zero_value_count"),
        F.count(F.when(F.col("to_address").isNull(), 1)).alias("creations"),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("recipients"),
    )
    return out.select("month", "tx_count", "total_value", "zero_value_count", "creations", "senders", "recipients")


def daily_transaction_stats(tx: DataFrame) -> DataFrame:
    """Per UTC day: rows, exact wei moved (0 if none) and mean gas price."""
    rows = tx.where(F.col("block_timestamp").isNotNull())
    out = rows.groupBy(utc_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(wei_sum("value"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
        exact_mean("gas_price").alias("avg_gas_price"),
    )
    return order_small(out, "day")


def rolling_7day_transaction_count(tx: DataFrame) -> DataFrame:
    """Per active UTC day: that day's rows and the rows of the seven days ending on it.

    Days are aggregated first (one row per day), so the range window only
    orders a few thousand rows per decade of history.
    """
    daily = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    day_no = F.unix_date("day")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return order_small(daily.withColumn("tx_count_7d", F.sum("tx_count").over(w).cast("long")), "day")


def weekday_hour_activity(tx: DataFrame) -> DataFrame:
    """Rows per (UTC ISO weekday, UTC hour) and their share of all counted rows."""
    rows = tx.where(F.col("block_timestamp").isNotNull())
    counts = rows.groupBy(
        utc_weekday("block_timestamp").alias("weekday"), utc_hour("block_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("tx_count"))
    total = F.sum("tx_count").over(Window.partitionBy())
    return order_small(counts.withColumn("share", F.col("tx_count") / total), "weekday", "hour")


def monthly_basis(tx: DataFrame) -> DataFrame:
    """One aggregate holding what the monthly count, value and gas-price series need.

    Per UTC month of rows with a timestamp: rows, and the exact sums and
    counts of non-NULL value and gas_price.  Sharing it lets the three
    series come from one scan of the ledger.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull())
    return rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        wei_sum("value").alias("value_sum"),
        F.count("value").alias("value_n"),
        wei_sum("gas_price").alias("gas_price_sum"),
        F.count("gas_price").alias("gas_price_n"),
    )


def series_from_basis(basis: DataFrame) -> dict[str, DataFrame]:
    """The monthly count, mean value and mean gas price series from ``monthly_basis``."""
    def mean(sum_col: str, n_col: str, name: str) -> DataFrame:
        rows = basis.where(F.col(n_col) > 0).withColumn(name, F.col(sum_col).cast("double") / F.col(n_col))
        return _labelled(rows, name)

    return {
        "monthly_transaction_count": _labelled(basis, "tx_count"),
        "monthly_average_value": mean("value_sum", "value_n", "avg_value"),
        "monthly_average_gas_price": mean("gas_price_sum", "gas_price_n", "avg_gas_price"),
    }
