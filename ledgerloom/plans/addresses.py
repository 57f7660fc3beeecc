"""Per-address views of the ledger: senders, recipients, flows and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.ranking import order_small, top_k_ranked

SESSION_GAP_SECONDS = 1800


def top_senders_by_value(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses that sent the most wei, with their row counts, dense-ranked."""
    rows = tx.where(F.col("from_address").isNotNull() & F.col("value").isNotNull())
    totals = rows.groupBy("from_address").agg(wei_sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
    return top_k_ranked(totals, "total_value", k, ["from_address"]).select(
        "from_address", "total_value", "tx_count", "rank"
    )


def top_recipients_by_count(tx: DataFrame, contracts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest recipients by incoming rows, with distinct senders and a contract flag.

    The cut is made on plain row counts first; distinct senders and the
    contract flag are then worked out for the ``k`` kept addresses only,
    whose list is broadcast to filter the ledger, so no distinct count over
    every (recipient, sender) pair is ever shuffled.
    """
    rows = tx.where(F.col("to_address").isNotNull())
    counts = rows.groupBy(F.col("to_address").alias("address")).agg(F.count(F.lit(1)).alias("tx_count"))
    top = top_k_ranked(counts, "tx_count", k, ["address"])
    kept = F.broadcast(top.select(F.col("address").alias("_kept")))
    senders = (
        rows.join(kept, rows["to_address"] == kept["_kept"], "left_semi")
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.countDistinct("from_address").alias("distinct_senders"))
    )
    listed = contracts.select(F.col("address").alias("_c")).where(F.col("_c").isNotNull()).distinct()
    listed = listed.join(F.broadcast(top.select(F.col("address").alias("_c"))), "_c", "left_semi")
    flagged = (
        top.join(senders, "address", "left")
        .join(F.broadcast(listed), top["address"] == listed["_c"], "left")
        .withColumn("is_contract", F.col("_c").isNotNull())
    )
    return order_small(flagged, "rank", "address").select(
        "address", "tx_count", F.coalesce("distinct_senders", F.lit(0)).alias("distinct_senders"), "is_contract", "rank"
    )


def address_net_flow(tx: DataFrame) -> DataFrame:
    """Wei received, sent and net per address, with incoming and outgoing row counts.

    Each row is split into a credit for its recipient and a debit for its
    sender (an ``inline`` explode of two structs), then summed per address in
    one aggregation; a self-transfer adds to both sides.
    """
    rows = tx.where(F.col("value").isNotNull())
    zero = F.lit(0).cast("decimal(38,0)")
    sides = rows.select(
        F.inline(
            F.array(
                F.struct(F.col("to_address").alias("address"), F.col("value").alias("received"), zero.alias("sent"),
                         F.lit(1).alias("tx_in"), F.lit(0).alias("tx_out")),
                F.struct(F.col("from_address").alias("address"), zero.alias("received"), F.col("value").alias("sent"),
                         F.lit(0).alias("tx_in"), F.lit(1).alias("tx_out")),
            )
        )
    ).where(F.col("address").isNotNull())
    out = sides.groupBy("address").agg(
        wei_sum("received").alias("received"),
        wei_sum("sent").alias("sent"),
        F.sum("tx_in").cast("long").alias("tx_in"),
        F.sum("tx_out").cast("long").alias("tx_out"),
    )
    return out.select("address", "received", "sent", (F.col("received") - F.col("sent")).alias("net"), "tx_in", "tx_out")


def sender_sessions(tx: DataFrame, gap: int = SESSION_GAP_SECONDS, day_seconds: int = 86400) -> DataFrame:
    """Bursts of activity per sender, split where the sender paused longer than ``gap`` seconds.

    No window spans a whole sender's rows, so a sender holding a third of the
    ledger still spreads over many tasks:

    1. rows collapse to distinct (sender, second) with their count and value;
    2. inside each (sender, day) group, at most ``day_seconds`` rows, the
       seconds are cut into segments wherever the gap exceeds ``gap``, a
       day's first second always opening one, and summed per segment;
    3. each sender's segments, at most ``day_seconds / gap + 1`` per active
       day, are stitched across midnight where the gap allows, and the
       resulting sessions summed.
    """
    rows = tx.where(F.col("from_address").isNotNull() & F.col("block_timestamp").isNotNull())
    seconds = rows.groupBy("from_address", "block_timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(wei_sum("value"), F.lit(0).cast("decimal(38,0)")).alias("_v")
    )
    seconds = seconds.withColumn("_day", F.floor(F.col("block_timestamp") / day_seconds))
    in_day = Window.partitionBy("from_address", "_day").orderBy("block_timestamp")
    prev = F.lag("block_timestamp").over(in_day)
    opens = prev.isNull() | (F.col("block_timestamp") - prev > gap)
    marked = seconds.withColumn("_open", F.when(opens, F.col("block_timestamp")))
    marked = marked.withColumn("_segment", F.max("_open").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    segments = marked.groupBy("from_address", "_day", "_segment").agg(
        F.max("block_timestamp").alias("_end"), F.sum("_n").alias("_n"), F.sum("_v").alias("_v")
    )
    by_sender = Window.partitionBy("from_address").orderBy("_segment")
    prev_end = F.lag("_end").over(by_sender)
    starts = (prev_end.isNull() | (F.col("_segment") - prev_end > gap)).cast("int")
    numbered = segments.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(by_sender.rowsBetween(Window.unboundedPreceding, 0))
    )
    out = numbered.groupBy("from_address", "_session").agg(
        F.min("_segment").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("long").alias("tx_count"),
        F.sum("_v").alias("total_value"),
    )
    return out.select("from_address", "session_start", "session_end", "tx_count", "total_value")


def sender_cohort_retention(tx: DataFrame) -> DataFrame:
    """How many of each month's new senders sent again in later months.

    A sender belongs to the month of its first transaction.  Months are
    gathered per sender, of which there are at most as many as the ledger has.
    """
    rows = tx.where("from_address IS NOT NULL AND block_timestamp IS NOT NULL")
    months = rows.groupBy("from_address").agg(F.collect_set(month_start("block_timestamp")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_senders"))
    # All of a cohort send in its first month.
    size = F.max(F.when(F.col("cohort") == F.col("month"), F.col("active_senders"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        month_label_of("cohort").alias("cohort"),
        month_label_of("month").alias("month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active_senders",
        (F.col("active_senders") / F.col("cohort_size")).alias("retention"),
    )
