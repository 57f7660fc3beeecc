"""Exact nearest-rank percentiles without ordering a whole group in one task.

The p-percentile of n values is the value at position ceil(p * n) in
ascending order.  Values are first collapsed to (key, value, count).  Each
key's distinct values are cut into about ``buckets`` ranges at approximate
quantiles of the distinct values; exact counts per range locate the range
holding each wanted position, and only that range's distinct values are
ordered, so no task orders more than about 1/``buckets`` of a key's
distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], measure: str, ps: Mapping[str, float], buckets: int = 256
) -> DataFrame:
    """One row per key: a column per entry of ``ps`` (name -> p) and ``n``, the number of values."""
    keys = list(keys)
    counts = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(measure, cuts, 10 * buckets).alias("_bounds"))
    below = F.aggregate("_bounds", F.lit(0), lambda acc, b: acc + F.when(b < F.col(measure), 1).otherwise(0))
    bucketed = counts.join(F.broadcast(bounds), keys).select(*keys, measure, "_c", below.alias("_b"))

    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    by_key = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumns({"_cum": F.sum("_bc").over(running), "_n": F.sum("_bc").over(by_key)})
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in ps.items()]))
    targets = per_bucket.select("*", wanted.alias("_w")).withColumn(
        "_rank", F.ceil(F.col("_w.p") * F.col("_n")).cast("long")
    )
    # The bucket holding each wanted position, and how many values precede it.
    hit = targets.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_bc") < F.col("_rank"))).select(
        *keys, "_b", F.col("_w.name").alias("_name"), "_rank", (F.col("_cum") - F.col("_bc")).alias("_before"), "_n"
    )
    inside = bucketed.join(F.broadcast(hit), [*keys, "_b"])
    ordered = Window.partitionBy(*keys, "_b", "_name").orderBy(measure).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_pos", F.col("_before") + F.sum("_c").over(ordered))
    picked = inside.where(F.col("_pos") >= F.col("_rank")).groupBy(*keys, "_name").agg(
        F.min(measure).alias("_v"), F.max("_n").alias("n")
    )
    wide = picked.groupBy(*keys).pivot("_name", list(ps)).agg(F.first("_v"))
    sizes = picked.groupBy(*keys).agg(F.max("n").cast("long").alias("n"))
    return wide.join(sizes, keys).select(*keys, *[F.col(name).alias(name) for name in ps], "n")
