"""The published analyses of a whole ledger, as one set with shared work and common settings.

``transaction_analyses`` and ``block_analyses`` name the results;
``figures`` brings any of them into one form, so that whole runs can be
listed, stored and compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.filters import slice_by
from ledgerloom.plans import activity, blocks, contracts, fraud, gas
from ledgerloom.plans.values import THOUSAND_ETHER

# Result -> the column that names its rows, if any, and the figure it gives.
FIGURES = {
    "monthly_transaction_count": (None, "tx_count"),
    "monthly_average_value": (None, "avg_value"),
    "top_contracts_by_value": ("address", "total_value"),
    "top_miners_by_size": ("miner", "total_size"),
    "top_scams_by_value": ("scam_id", "total_value"),
    "scam_value_by_category": (None, "total_value"),
    "scam_value_by_category_month": (None, "total_value"),
    "scam_value_by_status_month": (None, "total_value"),
    "top_self_transfers": ("from_address", "total_value"),
    "block_overhead_bits": (None, "total_bits"),
    "monthly_average_gas_price": (None, "avg_gas_price"),
    "monthly_average_contract_gas": (None, "avg_gas"),
    "whale_transfers": ("hash", "value"),
}

ROW_KEYS = ("analysis", "item", "category", "status", "month")


@dataclass(frozen=True)
class Settings:
    """Limits and slices of a run; None keeps an analysis's own limit, or all categories and statuses."""

    k: int | None = None
    threshold: int = THOUSAND_ETHER
    categories: Sequence[str] | None = None
    statuses: Sequence[str] | None = None

    def top(self) -> dict[str, int]:
        return {} if self.k is None else {"k": self.k}


def transaction_analyses(
    tx: DataFrame, listed: DataFrame, scams: DataFrame, basis: DataFrame, grains: DataFrame, settings: Settings = Settings()
) -> dict[str, DataFrame]:
    """The ten published results that read transactions.

    ``listed`` holds the contracts.  ``basis`` is ``activity.monthly_basis`` and
    ``grains`` is ``fraud.scam_takings_three_grains`` of the same ledger; the
    count, value and gas-price series share one scan, the scam series one join.
    """
    results = {**activity.series_from_basis(basis), **fraud.scam_series_from_grains(grains)}
    by_month, by_status = "scam_value_by_category_month", "scam_value_by_status_month"
    return results | {
        by_month: slice_by(results[by_month], "category", settings.categories),
        by_status: slice_by(results[by_status], "status", settings.statuses),
        "top_contracts_by_value": contracts.top_contracts_by_value(tx, listed, **settings.top()),
        "top_scams_by_value": fraud.top_scams_by_value(tx, scams, **settings.top()),
        "top_self_transfers": fraud.top_self_transfers(tx, **settings.top()),
        "monthly_average_contract_gas": gas.monthly_average_contract_gas(tx, listed),
    }


def block_analyses(table: DataFrame, settings: Settings = Settings()) -> dict[str, DataFrame]:
    """The two published results that read blocks."""
    return {
        "top_miners_by_size": blocks.top_miners_by_size(table, **settings.top()),
        "block_overhead_bits": blocks.block_overhead_bits(table),
    }


def figures(name: str, result: DataFrame) -> DataFrame:
    """Rows of the result called ``name`` as ``ROW_KEYS`` and ``value``; keys that it lacks are NULL."""
    item, value = FIGURES[name]
    columns = {"item": item} | {key: key for key in ("category", "status", "month") if key in result.columns}
    keys = [F.col(columns[key]) if columns.get(key) else F.lit(None) for key in ROW_KEYS[1:]]
    return result.select(
        F.lit(name).alias("analysis"),
        *(column.cast("string").alias(key) for key, column in zip(ROW_KEYS[1:], keys)),
        F.col(value).cast("double").alias("value"),
    )


def compare_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure on either side, with its value before and after; NULL where a side lacks it."""
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    return both.groupBy(*ROW_KEYS).agg(
        F.max(F.when(~F.col("_after"), F.col("value"))).alias("before"),
        F.max(F.when(F.col("_after"), F.col("value"))).alias("after"),
    )
