"""Structured Streaming jobs over arriving transaction rows and export lines.

Each job reads a landing folder as a file stream, keeps its progress (and
any aggregate state) in a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent per batch id, so a restart that
replays a batch leaves the output unchanged.
"""

from ledgerloom.streaming.jobs import (
    compact_ledger,
    contract_call_alerts,
    export_hourly_counts,
    ingest_export_stream,
    merged_ledger,
    misdated_lines,
    monthly_count_stream,
    read_landing,
    round_trip_alerts,
    round_trip_stream,
    run_to_end,
    scam_takings_stream,
    upsert_export_stream,
)

__all__ = [
    "compact_ledger",
    "contract_call_alerts",
    "export_hourly_counts",
    "ingest_export_stream",
    "merged_ledger",
    "misdated_lines",
    "monthly_count_stream",
    "read_landing",
    "round_trip_alerts",
    "round_trip_stream",
    "run_to_end",
    "scam_takings_stream",
    "upsert_export_stream",
]
