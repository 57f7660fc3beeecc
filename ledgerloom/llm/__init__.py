"""Preparing text for language-model training: quality rules, de-duplication,
decontamination, mixing, chat formatting, web archives, secret scans and scoring.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of Parquet tables.  Nothing else in the library imports this package.
"""
