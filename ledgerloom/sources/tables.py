"""Columnar (Parquet) ledger tables, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's declared schema.

    The scan is lazy: Catalyst prunes it to the columns an analysis uses and
    pushes its filters into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root}/{name}.parquet")


@dataclass(frozen=True)
class Ledger:
    """The ledger tables of one folder, each a lazy DataFrame."""

    transactions: DataFrame
    blocks: DataFrame
    contracts: DataFrame
    scams: DataFrame


def load_ledger(spark: SparkSession, root: str) -> Ledger:
    """Lazily open the four ledger tables under ``root``."""
    return Ledger(
        transactions=read_table(spark, root, "eth_transactions"),
        blocks=read_table(spark, root, "eth_blocks"),
        contracts=read_table(spark, root, "eth_contracts"),
        scams=read_table(spark, root, "scam_reports"),
    )
