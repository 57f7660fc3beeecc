"""Keyed aggregations.  All are hash aggregates with a map-side partial step,
so a hot key collapses to one row per task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact_mean, wei_sum


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: str, name: str = "total") -> DataFrame:
    """Exact ``decimal(38,0)`` sum of ``measure`` per key; overflow raises."""
    return df.groupBy(*keys).agg(wei_sum(measure).alias(name))


def sum_by(df: DataFrame, key: str, measure: str, name: str = "total") -> DataFrame:
    """Exact sum of ``measure`` per single key."""
    return sum_by_keys(df, [key], measure, name)


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, name: str = "mean") -> DataFrame:
    """Mean of ``measure`` per key: exact sum over non-NULL values, divided once."""
    return df.groupBy(*keys).agg(exact_mean(measure).alias(name))


def sum_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the sum of each column (0, not NULL, on empty input)."""
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def sum_at_grains(
    df: DataFrame,
    grains: Sequence[Sequence[str]],
    measure: str,
    name: str = "total",
) -> DataFrame:
    """Exact sums of ``measure`` at several groupings in one pass.

    Uses grouping sets, so the input is shuffled once for all grains.  The
    ``grouping_id`` column tells the grains apart; a key column is NULL where
    it is not part of the row's grain.
    """
    columns = list(dict.fromkeys(c for g in grains for c in g))
    sets = [[F.col(c) for c in g] for g in grains]
    return df.groupingSets(sets, *columns).agg(wei_sum(measure).alias(name), F.grouping_id().alias("grouping_id"))
