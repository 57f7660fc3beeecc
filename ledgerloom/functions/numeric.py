"""Exact integer arithmetic, integer text validation and report formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import WEI

# An integer field of the raw exports: optional spaces, optional sign,
# decimal digits, optional spaces, and nothing after them (not even a carriage
# return, which ``$`` would allow).  Python's float() would also take
# '1.5', '1e3' or 'nan'; such text is rejected here.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(text: Column | str, type_name: str) -> Column:
    """Parse integer text into ``type_name``; NULL when it is not one.

    ``type_name`` is ``bigint``, ``int`` or ``decimal(38,0)``.  A value that
    matches the pattern but does not fit the type (a 39-digit amount, a
    bigint overflow) is NULL too.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.trim(t).try_cast(type_name))


def wei_sum(c: Column | str) -> Column:
    """Exact sum as ``decimal(38,0)``; overflow raises rather than wrapping."""
    return F.sum(_col(c).cast(WEI))


def exact_mean(c: Column | str) -> Column:
    """Mean of an integer column: exact sum, then one division as double."""
    col = _col(c)
    return F.sum(col.cast(WEI)).cast("double") / F.count(col)


def with_rounded(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    """Round a column to ``scale`` decimals, halves to even (report style)."""
    return df.withColumn(column, F.bround(F.col(column).cast("double"), scale))


def pack_delimited(columns: Sequence[Column | str], sep: str = ",") -> Column:
    """Join several values into one delimited text field."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in columns])


def unpack_delimited(c: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of a delimited text value, NULL if absent."""
    return F.get(F.split(_col(c), sep, -1), index)
