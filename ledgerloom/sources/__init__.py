"""Readers and writers of ledger tables and analysis results."""
from ledgerloom.sources.results import new_run_id, read_result, results_root, shared_dir, write_result
from ledgerloom.sources.tables import Ledger, load_ledger, read_table

__all__ = [
    "Ledger",
    "load_ledger",
    "new_run_id",
    "read_result",
    "read_table",
    "results_root",
    "shared_dir",
    "write_result",
]
