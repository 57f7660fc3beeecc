"""Equi-joins on addresses, with broadcasting only behind a size check.

Nothing is broadcast on a guess: a side is broadcast only after counting
it against a row limit, with a shuffle join beyond the limit (adaptive
execution may still turn that into a broadcast once the materialised side
turns out small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


# Largest side, in estimated bytes, whatever its rows.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


# Estimated size of one item of an array.
ITEM_BYTES = 40


def row_bytes(schema: T.StructType) -> int:
    """Estimated size of one row held in memory: 16 bytes a number, 80 a text, 160 a nested value."""
    widths = {"string": 80, "binary": 80, "array": 160, "map": 160, "struct": 160}
    return 16 + sum(widths.get(field.dataType.typeName(), 16) for field in schema)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and its estimated size is within the byte limit.

    The rows, and the items of their arrays, are counted where they are; none is moved.
    """
    arrays = [field.name for field in df.schema if field.dataType.typeName() == "array"]
    if not arrays:
        return df.count() <= min(max_rows, BROADCAST_BYTE_LIMIT // row_bytes(df.schema))
    items = sum((F.greatest(F.size(name), F.lit(0)).cast("long") for name in arrays), F.lit(0))
    rows, items = df.agg(F.count("*"), F.coalesce(F.sum(items), F.lit(0))).first()
    return rows <= max_rows and rows * row_bytes(df.schema) + items * ITEM_BYTES <= BROADCAST_BYTE_LIMIT


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None
) -> DataFrame:
    """``df`` with a broadcast hint if it fits, else unchanged for a shuffle join.

    ``bound`` is a cheaper frame with at least as many rows as ``df`` (the
    table a distinct projection comes from), counted instead of ``df``.
    """
    return F.broadcast(df) if fits_broadcast(df if bound is None else bound, max_rows) else df


# Largest contract list, in rows, filtered against inside the scan stage.
CONTRACT_BROADCAST_ROWS = 1_000_000


def join_contract_totals(
    totals: DataFrame, contracts: DataFrame, key: str = "address", max_rows: int = CONTRACT_BROADCAST_ROWS
) -> DataFrame:
    """Keep per-address rows whose address is a listed contract, once however often listed.

    A contract list that fits (after counting it) is broadcast as a
    semi-join, which Catalyst may move below an aggregate of ``totals`` so
    that non-contract rows are dropped inside the scan.  A larger list is
    de-duplicated and inner-joined instead: Catalyst keeps that join above
    the aggregate, so only aggregated rows (one per address) are shuffled
    to meet it, never every transaction.
    """
    listed = contracts.select(F.col("address").alias("_contract")).where(F.col("_contract").isNotNull())
    if fits_broadcast(listed, max_rows):
        return totals.join(F.broadcast(listed), totals[key] == listed["_contract"], "left_semi")
    unique = listed.distinct()
    return totals.join(unique, totals[key] == unique["_contract"], "inner").drop("_contract")


def join_contract_calls(tx: DataFrame, contracts: DataFrame, max_rows: int = CONTRACT_BROADCAST_ROWS) -> DataFrame:
    """Keep transactions (or per-recipient aggregates) sent to a listed contract, each once."""
    return join_contract_totals(tx, contracts, key="to_address", max_rows=max_rows)


def scam_rows(scams: DataFrame, columns: Sequence[str] = ("id", "category", "status")) -> DataFrame:
    """Distinct scam rows over ``columns`` and the address, for rows with an address."""
    return (
        scams.where(F.col("address").isNotNull())
        .select(*columns, F.col("address").alias("_scam_address"))
        .distinct()
    )


def join_scam_reports(
    tx: DataFrame, scams: DataFrame, columns: Sequence[str] = ("id", "category", "status"), broadcast: bool | None = None
) -> DataFrame:
    """Tag each transaction with every distinct scam row listing its recipient.

    One output row per (transaction, matching scam row), so an address in two
    reports credits both and category totals can exceed the wei moved.  The
    report list is broadcast if it fits, which ``broadcast`` tells if known.
    """
    rows = scam_rows(scams, columns)
    if broadcast or (broadcast is None and fits_broadcast(scams)):
        rows = F.broadcast(rows)
    return tx.join(rows, tx["to_address"] == rows["_scam_address"], "inner").drop("_scam_address")
