"""Ordering, top-k cuts and dense ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.time import month_start_of_label


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tie_break`` ascending.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps k
    rows, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in tie_break]).limit(k)


def dense_rank_by(
    df: DataFrame, measure: str, name: str = "rank", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Descending dense rank of ``measure`` from 1; equal values share a rank.

    Without ``partition_by`` the window runs in one task, so apply it to a
    cut-down result (after ``top_k``) or a handful of groups only.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.desc(measure)) if partition_by else Window.orderBy(F.desc(measure))
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def top_k_ranked(df: DataFrame, measure: str, k: int, tie_break: Sequence[str], name: str = "rank") -> DataFrame:
    """``top_k`` followed by ``dense_rank_by`` on the kept rows, in rank order."""
    ranked = dense_rank_by(top_k(df, measure, k, tie_break), measure, name)
    return ranked.orderBy(F.desc(measure), *[F.asc(c) for c in tie_break])


def sort_by_measure(df: DataFrame, measure: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Full descending sort on ``measure`` (a range-partitioned sort)."""
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in tie_break])


def sort_by_label(df: DataFrame, column: str) -> DataFrame:
    """Sort by the text of ``column``: '01/2019' comes before '02/2016'."""
    return df.orderBy(F.asc(column))


def sort_chronologically(df: DataFrame, month: str = "month", then: Sequence[str | Column] = ()) -> DataFrame:
    """Sort ``MM/yyyy`` labels by the month they stand for."""
    return df.orderBy(month_start_of_label(month), *then)


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in ``order`` (arbitrary rows when no order is given)."""
    return (df.orderBy(*order) if order else df).limit(n)


def order_small(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Order a result whose size is bounded by the calendar, a top-k cut or the scam list.

    Sorting in one task skips the sampling pass a global sort needs.  The
    rows are shuffled to that task, so the stages before it stay parallel.
    Never use it on results that grow with the ledger.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
