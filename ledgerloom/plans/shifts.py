"""Days on which a contract's activity shifts for good.

Spark counts the calls of each contract and day; a contract's series is bounded
by the calendar.  Each series is then split where that lowers the squared
deviations from the periods' means by more than a new period costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import utc_day
from ledgerloom.operators.joins import join_contract_calls

LEAST_DAYS = 30
PERIOD_COST = 3.0


def change_points(counts: np.ndarray, least_days: int = LEAST_DAYS, period_cost: float = PERIOD_COST) -> list[int]:
    """First days of the periods after the first one, for the daily ``counts`` of one series.

    Works on square roots, whose spread doesn't grow with the level.  The split
    has the least sum of squared deviations plus ``period_cost * v * ln(n)`` per
    further period, v being half the mean squared difference between successive
    days.  Periods have at least ``least_days``.
    """
    roots, n = np.sqrt(counts), len(counts)
    cost = period_cost * np.mean(np.diff(roots) ** 2) / 2 * np.log(n) if n >= 2 * least_days else 0.0
    if not cost:  # too short, or the same every day
        return []
    roots = roots - roots.mean()
    sums, squares = np.append(0, np.cumsum(roots)), np.append(0, np.cumsum(roots**2))
    days, last = np.arange(n + 1.0), np.zeros(n + 1, int)
    # Cost of the best split up to each day, less the squares that the next period adds again.
    best = np.full(n + 1, np.inf)
    best[0] = -cost
    for end in range(least_days, n + 1):
        starts = end - least_days + 1
        total = best[:starts] - (sums[end] - sums[:starts]) ** 2 / (end - days[:starts])
        last[end] = total.argmin()
        best[end] = total[last[end]] + cost
    found, at = [], last[n]
    while at:
        found.append(int(at))
        at = last[at]
    return found[::-1]


def _shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for address, first, days, offsets, calls in batch.itertuples(index=False):
            counts = np.zeros(days)
            counts[offsets] = calls
            borders = [0, *change_points(counts), days]
            means = [counts[a:b].mean() for a, b in zip(borders, borders[1:])]
            rows += [(address, first + day, before, after) for day, before, after in zip(borders[1:-1], means, means[1:])]
        yield pd.DataFrame(rows, columns=["address", "day", "mean_before", "mean_after"])


def activity_change_points(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Days on which the daily calls of a listed contract shift, with the mean daily calls before and after.

    A series runs from the contract's first call to the last day on which any
    contract was called; days without calls count as zero.
    """
    daily = tx.where("block_timestamp IS NOT NULL AND to_address IS NOT NULL").groupBy(
        "to_address", F.unix_date(utc_day("block_timestamp")).alias("day")
    ).agg(F.count("*").alias("calls")).where("day IS NOT NULL")
    daily = join_contract_calls(daily, contracts).select(F.col("to_address").alias("address"), "day", "calls")
    series = daily.groupBy("address").agg(F.min("day").alias("first"), F.collect_list(F.struct("day", "calls")).alias("_days"))
    last = daily.agg((F.max("day") + 1).alias("_end"))
    series = series.crossJoin(F.broadcast(last)).where(F.col("_end") - F.col("first") >= 2 * LEAST_DAYS)  # one row joined
    series = series.select(
        "address", "first", (F.col("_end") - F.col("first")).alias("days"),
        F.transform("_days", lambda d: d["day"] - F.col("first")).alias("offsets"), F.col("_days.calls").alias("calls"),
    )
    # The split takes longer than reading the series, so a small table is spread over all tasks, too.
    series = series.repartition(int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions")), "address")
    found = series.mapInPandas(_shifts, "address string, day int, mean_before double, mean_after double")
    return found.select("address", F.date_from_unix_date("day").alias("change_day"), "mean_before", "mean_after")
