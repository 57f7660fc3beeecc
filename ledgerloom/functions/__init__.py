"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from ledgerloom.functions.hexbits import hex_bits, with_hex_bits, with_row_total
from ledgerloom.functions.numeric import (
    integer_text,
    pack_delimited,
    unpack_delimited,
    wei_sum,
    exact_mean,
    with_rounded,
)
from ledgerloom.functions.time import (
    month_label,
    month_label_of,
    month_start,
    month_start_of_label,
    utc_day,
    utc_hour,
    utc_weekday,
    with_month,
    with_month_start,
)

__all__ = [
    "exact_mean",
    "hex_bits",
    "integer_text",
    "month_label",
    "month_label_of",
    "month_start",
    "month_start_of_label",
    "pack_delimited",
    "unpack_delimited",
    "utc_day",
    "utc_hour",
    "utc_weekday",
    "wei_sum",
    "with_hex_bits",
    "with_month",
    "with_month_start",
    "with_rounded",
    "with_row_total",
]
