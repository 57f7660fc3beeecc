"""Shared senders of two periods from stored summaries, against exact sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import sketches

DAY = 86400


def test_overlap_within_two_percent(spark):
    # 200,000 senders a month, of which every month shares half with the one before.
    months = [spark.range(k * 100_000, k * 100_000 + 200_000).select(F.col("id").cast("string").alias("from_address"), F.lit(k * 31 * DAY).alias("block_timestamp")) for k in range(3)]
    tx = months[0].union(months[1]).union(months[2]).union(months[0])
    tx = tx.union(spark.createDataFrame([(None, 5), ("x", None)], "from_address string, block_timestamp int"))
    summaries = sketches.sender_summaries(tx)
    found = {(r["month_a"], r["month_b"]): (r["shared_estimate"], r["either_estimate"]) for r in sketches.sender_overlap_any_months(summaries).collect()}
    assert set(found) == {("01/1970", "02/1970"), ("01/1970", "03/1970"), ("02/1970", "03/1970")}
    for pair, shared in {("01/1970", "02/1970"): 100_000, ("02/1970", "03/1970"): 100_000, ("01/1970", "03/1970"): 0}.items():
        either = 400_000 - shared
        assert abs(found[pair][0] - shared) < 0.02 * either and abs(found[pair][1] - either) < 0.02 * either

    month = F.month("month_start")
    both = sketches.period_overlap(summaries, month <= 2, month >= 2).first()
    assert both["shared_estimate"] == pytest.approx(200_000, abs=8_000) and both["either_estimate"] == pytest.approx(400_000, rel=0.02)
