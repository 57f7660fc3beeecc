"""Relational building blocks of the analyses, each ``DataFrame -> DataFrame``."""

from ledgerloom.operators.aggregates import (
    count_by,
    mean_by,
    sum_at_grains,
    sum_by,
    sum_by_keys,
    sum_columns,
)
from ledgerloom.operators.filters import filter_self_transfers, flatten_key, slice_by
from ledgerloom.operators.joins import (
    bounded_broadcast,
    fits_broadcast,
    join_contract_calls,
    join_contract_totals,
    join_scam_reports,
)
from ledgerloom.operators.quantiles import nearest_rank_percentiles
from ledgerloom.operators.ranking import (
    dense_rank_by,
    limit_rows,
    order_small,
    sort_by_label,
    sort_by_measure,
    sort_chronologically,
    top_k,
    top_k_ranked,
)
from ledgerloom.operators.sequence import previous_value

__all__ = [
    "bounded_broadcast",
    "count_by",
    "dense_rank_by",
    "filter_self_transfers",
    "fits_broadcast",
    "flatten_key",
    "join_contract_calls",
    "join_contract_totals",
    "join_scam_reports",
    "limit_rows",
    "mean_by",
    "nearest_rank_percentiles",
    "order_small",
    "previous_value",
    "slice_by",
    "sort_by_label",
    "sort_by_measure",
    "sort_chronologically",
    "sum_at_grains",
    "sum_by",
    "sum_by_keys",
    "sum_columns",
    "top_k",
    "top_k_ranked",
]
