"""Storage taken by hex-string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hex_bits(c: Column | str) -> Column:
    """Bits a ``0x``-prefixed hex string holds: ``(length - 2) * 4``.

    Empty and NULL count 0.  The text is not checked for hex digits, so a
    one-character value counts -4, as the storage estimate always has.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.length(col).cast("long")
    return F.when(n > 0, (n - 2) * 4).otherwise(F.lit(0).cast("long"))


def with_hex_bits(df: DataFrame, columns: Sequence[str], suffix: str = "_bits") -> DataFrame:
    """Add one ``<column>_bits`` column per hex column."""
    return df.withColumns({f"{c}{suffix}": hex_bits(c) for c in columns})


def with_row_total(df: DataFrame, columns: Sequence[str], name: str = "row_total") -> DataFrame:
    """Add a column holding the sum across ``columns`` of each row."""
    total = F.lit(0).cast("long")
    for c in columns:
        total = total + F.col(c)
    return df.withColumn(name, total)
