"""A hand-computable ledger small enough to work out every answer on paper."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerloom.schemas import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS


def addr(k: int) -> str:
    return "0x" + str(k).rjust(40, "0")


A, B, C, D = (addr(k) for k in range(1, 5))
E22 = 10**22


def _tx(i, frm, to, value, gas, gas_price, ts):
    return (f"0x{i:064x}", 0, f"0x{i:064x}", 100 + i, 0, frm, to, Decimal(value), gas, gas_price, "0x", ts, None, None, 0)


TX_ROWS = [
    _tx(1, A, C, E22 + 1, 100, 10, 1517443199),
    _tx(2, B, C, E22 + 2, 300, 20, 1517443200),
    _tx(3, A, A, 5, 21, 30, 1517443200),
    _tx(4, B, D, 7, 21, 40, 1512086400),
    _tx(5, A, None, 0, 500, 50, 1512086400),
]


def _block(n, miner, size):
    h = "0x" + "ab" * 32
    bloom = "0x" + "00" * 256
    return (n, f"0x{n:064x}", f"0x{n - 1:064x}", "0x" + "0" * 16, h, bloom, h, h, h, miner,
            Decimal(1), Decimal(n), size, "0x", 8000000, 0, 1512086400 + n, 0, None)


BLOCK_ROWS = [_block(1, A, 500), _block(2, A, 100), _block(3, B, 600), _block(4, C, 50)]

CONTRACT_ROWS = [(C, "0x6060", None, None, None, None), (C, "0x6060", None, None, None, None)]

SCAM_ROWS = [
    (1, "r1", "u1", "ETH", "Phishing", None, D, "Active"),
    (2, "r2", "u2", "ETH", "Scamming", None, D, "Offline"),
    (2, "r2", "u2", "ETH", "Scamming", None, C, "Offline"),
]


def ledger(spark: SparkSession):
    return (
        spark.createDataFrame(TX_ROWS, TRANSACTIONS),
        spark.createDataFrame(BLOCK_ROWS, BLOCKS),
        spark.createDataFrame(CONTRACT_ROWS, CONTRACTS),
        spark.createDataFrame(SCAM_ROWS, SCAMS),
    )
