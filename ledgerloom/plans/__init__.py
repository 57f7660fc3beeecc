"""The analyses: each takes typed ledger DataFrames and returns a lazy plan."""
