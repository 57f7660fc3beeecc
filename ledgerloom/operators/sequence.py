"""Previous-row lookups over a globally ordered key without a one-task window.

A window ordered over a whole table runs in a single task.  Here the order
key is cut into fixed-width buckets: the lag is taken inside each bucket
(bounded groups), and the first row of a bucket takes the last row of the
nearest earlier non-empty bucket, found over the small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, order: str, value: str, name: str, bucket_width: int = 100_000) -> DataFrame:
    """Add ``name``: ``value`` of the row with the next smaller ``order`` (NULL for the first).

    ``order`` must be an integer column with distinct values.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    in_bucket = Window.partitionBy("_bucket").orderBy(order)
    local = bucketed.withColumn(name, F.lag(value).over(in_bucket))
    # Last (order, value) of every bucket, then the one of the previous non-empty bucket.
    summary = bucketed.groupBy("_bucket").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    carried = summary.withColumn("_carry", F.lag("_last").over(Window.orderBy("_bucket"))).select("_bucket", "_carry")
    joined = local.join(F.broadcast(carried), "_bucket", "left")
    first = F.row_number().over(in_bucket) == 1
    out = joined.withColumn(name, F.when(first, F.col("_carry")).otherwise(F.col(name)))
    return out.drop("_bucket", "_carry")
