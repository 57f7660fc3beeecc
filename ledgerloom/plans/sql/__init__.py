"""DuckDB SQL stating what each exactly-defined analysis returns.

One ``<analysis>.sql`` file per analysis, written against the ledger
tables registered as views under their own names.  The tests run the same
tables through Spark and DuckDB and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """SQL text of one analysis."""
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Analysis name -> SQL text, for every SQL file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
