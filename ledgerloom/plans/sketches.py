"""Cheap approximate and sampled views for exploring the full history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import month_label, month_label_of, month_start
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans.hygiene import dedupe_transactions

# Items the frequent-items sketch follows; a count's estimate is off by at most 3.5 / COUNTERS of all rows.
COUNTERS = 10_000

# Hashes kept of a month's senders, as a power of two: estimates are off by about 2**-8, up to 512 KB a month.
SUMMARY_LOG_SIZE = 16


def approx_distinct_senders_monthly(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC month (HyperLogLog++, ``rsd`` relative error)."""
    rows = tx.where(F.col("block_timestamp").isNotNull() & F.col("from_address").isNotNull())
    out = rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.approx_count_distinct("from_address", rsd).cast("double").alias("senders_estimate")
    )
    return order_small(out, "month_start").select(month_label_of("month_start").alias("month"), "senders_estimate")


def sender_summaries(tx: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """One small summary of the distinct senders of each UTC month: ``month_start`` and ``senders``.

    A theta sketch keeps up to ``2**log_size`` hashes (8 bytes each) of a month,
    however many senders it has.  Months are independent, so a new month is
    appended and the others stay as they are.
    """
    rows = tx.where(F.col("block_timestamp").isNotNull() & F.col("from_address").isNotNull())
    return rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(F.theta_sketch_agg("from_address", log_size).alias("senders"))


def period_overlap(summaries: DataFrame, first: Column, second: Column, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """How many senders two periods share, from stored summaries alone, as one row.

    ``first`` and ``second`` are conditions on ``month_start``.  Returns
    ``shared_estimate`` and ``either_estimate``, each within about one percent of
    ``either_estimate``; NULL if a period has no month.
    """
    union = lambda months: F.theta_union_agg(F.when(months, F.col("senders")), log_size)
    return summaries.agg(union(first).alias("_a"), union(second).alias("_b")).select(*_overlap(log_size))


def _overlap(log_size: int) -> list[Column]:
    shared, either = F.theta_intersection("_a", "_b"), F.theta_union("_a", "_b", log_size)
    return [
        F.theta_sketch_estimate(shared).cast("double").alias("shared_estimate"),
        F.theta_sketch_estimate(either).cast("double").alias("either_estimate"),
    ]


def sender_overlap_any_months(summaries: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """How many senders every two months share, from stored summaries; ``month_a`` is the earlier month."""
    months = summaries.select("month_start", F.col("senders").alias("_a"))
    later = summaries.select(F.col("month_start").alias("_later"), F.col("senders").alias("_b"))
    # One row per month on either side, however large the ledger.
    pairs = months.join(F.broadcast(later), F.col("month_start") < F.col("_later"))
    return pairs.select(month_label_of("month_start").alias("month_a"), month_label_of("_later").alias("month_b"), *_overlap(log_size))


def heavy_hitter_recipients(tx: DataFrame, share: float = 0.01, counters: int = COUNTERS) -> DataFrame:
    """Recipients that take at least ``share`` of all transactions, with estimated counts.

    One pass with a frequent-items sketch of bounded size per task.  Every
    address at or above ``share`` is returned and none below half of it, as long
    as the sketch's error is under a quarter of ``share``.
    """
    most = min(counters, math.ceil(2 / share))  # no more addresses can reach half the share
    rows = tx.where(F.col("to_address").isNotNull())
    summary = rows.agg(F.expr(f"approx_top_k(to_address, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    found = summary.select("n", F.inline("top").alias("to_address", "est_count"))
    found = found.where(F.col("est_count") >= F.lit(0.75 * share) * F.col("n"))
    return order_small(found, F.desc("est_count"), "to_address").select("to_address", F.col("est_count").cast("long"))


def sample_transactions_by_month(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct transactions, each hash kept with probability ``fraction``.

    The decision hashes the transaction hash with the seed (xxHash64), so it
    depends on nothing else: the same seed gives the same sample on any
    cluster and partitioning.  Sampling happens before the de-duplication
    shuffle, so only the sample is shuffled.
    """
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("hash")), F.lit(scale))
    kept = tx.where(F.col("hash").isNotNull() & (u < F.lit(int(fraction * scale))))
    unique = dedupe_transactions(kept)
    return unique.select("hash", month_label("block_timestamp").alias("month"), "value")
