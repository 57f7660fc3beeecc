"""Block-table analyses: miners and the storage of hash columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hexbits import with_hex_bits, with_row_total
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.aggregates import sum_columns
from ledgerloom.operators.ranking import order_small, top_k_ranked
from ledgerloom.operators.sequence import previous_value
from ledgerloom.plans.hygiene import canonical_blocks
from ledgerloom.sources.csv_lines import bucket_unparsable

# The five hex columns a pruned block store could drop.
OVERHEAD_COLUMNS = ("sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root")


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners whose blocks add up to the most bytes (not the most blocks).

    Every row with a miner and a size counts, repeats and re-organised blocks
    included.
    """
    rows = blocks.where(F.col("miner").isNotNull() & F.col("size").isNotNull())
    totals = rows.groupBy("miner").agg(F.sum("size").alias("total_size"))
    return top_k_ranked(totals, "total_size", k, ["miner"]).select("miner", "total_size", "rank")


def top_miners_with_bad_size_bucket(blocks: DataFrame) -> DataFrame:
    """Size per miner where a block of unusable (NULL) size counts 1 byte for miner '0'.

    ``bad_rows`` counts the rows routed to '0'.  Rows with no miner but a
    usable size are dropped.  No top-k cut.
    """
    rows = blocks.where(F.col("size").isNull() | F.col("miner").isNotNull()).select("miner", "size")
    routed = bucket_unparsable(rows, "miner", "size")
    out = routed.groupBy("miner").agg(
        F.sum("size").alias("total_size"), F.count(F.when(F.col("_bucketed"), 1)).alias("bad_rows")
    )
    return order_small(out, F.desc("total_size"), "miner")


def block_overhead_bits(blocks: DataFrame, columns: Sequence[str] = OVERHEAD_COLUMNS) -> DataFrame:
    """Bits held by the removable hex columns, summed over every row, as one row.

    Each value of L characters counts ``(L - 2) * 4`` bits (0 when empty or
    NULL).  An empty table gives one row holding 0.
    """
    bits = [f"{c}_bits" for c in columns]
    per_row = with_row_total(with_hex_bits(blocks.select(*columns), columns), bits, "row_bits")
    return sum_columns(per_row, ["row_bits"]).select(F.col("row_bits").cast("long").alias("total_bits"))


def monthly_block_gas_utilization(blocks: DataFrame) -> DataFrame:
    """Per UTC month: distinct blocks, empty blocks, mean gas fullness and mean size.

    Fullness is gas_used / gas_limit, leaving out blocks with a zero limit;
    its mean is taken over exact decimal ratios, so it is the same for any
    partitioning.
    """
    unique = blocks.dropDuplicates(["hash"])
    # Each ratio is an exact decimal rounded half up at 18 places; their sum
    # is exact, so the mean does not depend on how rows meet in the tasks.
    used, limit = F.col("gas_used").cast("decimal(20,0)"), F.col("gas_limit").cast("decimal(20,0)")
    ratio = F.when(F.col("gas_limit") != 0, (used / limit).cast("decimal(38,18)"))
    out = unique.groupBy(month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("transaction_count") == 0, 1)).alias("empty_blocks"),
        (F.sum(ratio).cast("double") / F.count(ratio)).alias("avg_utilization"),
        F.avg("size").alias("avg_size"),
    )
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"), "blocks", "empty_blocks", "avg_utilization", "avg_size"
    )


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Each miner's blocks per UTC month, share of the month's blocks and dense rank.

    The share window is partitioned by month, over one row per active miner.
    """
    return _miner_shares(blocks).drop("month_start")


def _miner_shares(blocks: DataFrame) -> DataFrame:
    unique = blocks.dropDuplicates(["hash"]).where(F.col("miner").isNotNull())
    counts = unique.groupBy(month_start("timestamp").alias("month_start"), "miner").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    per_month = Window.partitionBy("month_start")
    out = counts.withColumns(
        {
            "share": F.col("blocks") / F.sum("blocks").over(per_month),
            "rank": F.dense_rank().over(per_month.orderBy(F.desc("blocks"))).cast("int"),
        }
    )
    return order_small(out, "month_start", "rank", "miner").select(
        month_label_of("month_start").alias("month"), "miner", "blocks", "share", "rank", "month_start"
    )


def miner_concentration_monthly(blocks: DataFrame) -> DataFrame:
    """Per month: active miners, top share, top-three share and Herfindahl index.

    Shares are formed from exact block counts in one division each (the
    index is the sum of squared counts over the squared total), so the
    figures do not depend on the order rows are added in.
    """
    shares = _miner_shares(blocks)
    pos = F.row_number().over(Window.partitionBy("month_start").orderBy(F.desc("blocks"), "miner"))
    ranked = shares.withColumn("_pos", pos)
    out = ranked.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("miners"),
        F.max("share").alias("top_share"),
        F.sum(F.when(F.col("_pos") <= 3, F.col("blocks"))).alias("_top3"),
        F.sum(F.col("blocks") * F.col("blocks")).alias("_squares"),
        F.sum("blocks").alias("_total"),
    )
    total = F.col("_total").cast("double")
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"),
        "miners",
        "top_share",
        (F.col("_top3").cast("double") / total).alias("top3_share"),
        (F.col("_squares").cast("double") / (total * total)).alias("hhi"),
    )


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Seconds between consecutive canonical blocks, summarised per UTC month of the later block."""
    chain = canonical_blocks(blocks).select("number", "timestamp")
    with_prev = previous_value(chain, "number", "timestamp", "_prev")
    intervals = with_prev.where(F.col("_prev").isNotNull()).withColumn(
        "interval", F.col("timestamp") - F.col("_prev")
    )
    out = intervals.groupBy(month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("interval").alias("avg_interval"),
        F.max("interval").alias("max_interval"),
        F.count(F.when(F.col("interval") < 0, 1)).alias("negative_intervals"),
    )
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"), "intervals", "avg_interval", "max_interval", "negative_intervals"
    )


def block_overhead_bits_monthly(blocks: DataFrame, columns: Sequence[str] = OVERHEAD_COLUMNS) -> DataFrame:
    """The removable hex-column bits per UTC month of block time, beside the rows they come from.

    The time view of the storage estimate: every row counts, as in the
    single figure, and months sum to it.
    """
    bits = [f"{c}_bits" for c in columns]
    per_row = with_row_total(with_hex_bits(blocks.select("timestamp", *columns), columns), bits, "row_bits")
    out = per_row.groupBy(month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("row_bits").cast("long").alias("total_bits")
    )
    return order_small(out, "month_start").select(
        month_label_of("month_start").alias("month"), "blocks", "total_bits"
    )
