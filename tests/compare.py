"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LEDGER_TABLES = ("eth_transactions", "eth_blocks", "eth_contracts", "scam_reports", "tx_export_lines", "eth_receipts", "scam_status_changes")


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    """Multiset equality, floats within a relative tolerance."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
