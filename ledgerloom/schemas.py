"""Declared schemas of the ledger tables.

Every table is read with one of these schemas, never an inferred one, so a
column that changes type upstream fails loudly at the scan instead of
silently changing an analysis.  Amounts in wei are ``decimal(38,0)``: ledger
values pass 64 bits long before they pass 38 digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", WEI),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("max_fee_per_gas", T.LongType()),
        T.StructField("max_priority_fee_per_gas", T.LongType()),
        T.StructField("transaction_type", T.IntegerType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("nonce", T.StringType()),
        T.StructField("sha3_uncles", T.StringType()),
        T.StructField("logs_bloom", T.StringType()),
        T.StructField("transactions_root", T.StringType()),
        T.StructField("state_root", T.StringType()),
        T.StructField("receipts_root", T.StringType()),
        T.StructField("miner", T.StringType()),
        T.StructField("difficulty", WEI),
        T.StructField("total_difficulty", WEI),
        T.StructField("size", T.LongType()),
        T.StructField("extra_data", T.StringType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("base_fee_per_gas", T.LongType()),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("bytecode", T.StringType()),
        T.StructField("function_sighashes", T.StringType()),
        T.StructField("is_erc20", T.BooleanType()),
        T.StructField("is_erc721", T.BooleanType()),
        T.StructField("block_number", T.LongType()),
    ]
)

SCAMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)

STATUS_CHANGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.LongType()),
    ]
)

# Table name -> schema, for the columnar copies of the ledger.
TABLES = {
    "eth_transactions": TRANSACTIONS,
    "eth_blocks": BLOCKS,
    "eth_contracts": CONTRACTS,
    "scam_reports": SCAMS,
    "tx_export_lines": EXPORT_LINES,
    "eth_receipts": RECEIPTS,
    "scam_status_changes": STATUS_CHANGES,
}

# The four tables exported as comma-separated text, by the short names the
# text scans use.
CSV_TABLES = {
    "transactions": TRANSACTIONS,
    "blocks": BLOCKS,
    "contracts": CONTRACTS,
    "scams": SCAMS,
}

# Fields each published analysis needs parsed on the raw text scans; a row
# failing any of them is dropped, other unparsable fields become NULL.
PROFILES = {
    "monthly_transaction_count": ("block_timestamp",),
    "monthly_average_value": ("value", "block_timestamp"),
    "top_contracts_by_value": ("block_number", "value"),
    "top_scams_by_value": ("block_timestamp", "value"),
    "scam_value_by_category": ("block_timestamp", "gas_price", "value"),
    "top_self_transfers": ("value",),
    "monthly_average_gas_price": ("gas_price", "block_timestamp"),
    "monthly_average_contract_gas": ("gas", "gas_price", "block_timestamp"),
    "scams": ("id",),
}
