"""Models over per-address behaviour features (Spark MLlib)."""
