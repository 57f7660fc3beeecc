"""Row filters and key reshaping."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_self_transfers(tx: DataFrame) -> DataFrame:
    """Transactions whose sender equals the recipient (exact strings, both non-NULL)."""
    return tx.where(F.col("from_address").isNotNull() & (F.col("from_address") == F.col("to_address")))


def slice_by(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; all rows when ``values`` is None."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def flatten_key(df: DataFrame, key: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Expand a struct key into top-level columns, optionally renaming them."""
    others = [c for c in df.columns if c != key]
    flat = df.select(f"{key}.*", *others)
    return flat.withColumnsRenamed(rename) if rename else flat
