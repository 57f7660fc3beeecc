"""Ledger hygiene: repeated rows, re-organised blocks and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import month_start
from ledgerloom.operators.dedupe import keep_preferred_sparse
from ledgerloom.schemas import TRANSACTIONS

TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# Preference among rows sharing a transaction hash: highest block number
# (NULL lowest), then highest index; the remaining columns only make the
# choice deterministic among rows that still tie.
_TX_TIE_BREAK = ("from_address", "to_address", "value", "gas", "gas_price", "block_timestamp", "nonce", "block_hash")


def ledger_preference() -> list:
    return [F.col("block_number"), F.col("transaction_index")] + [F.col(c) for c in _TX_TIE_BREAK]


def dedupe_transactions(tx: DataFrame, all_columns: bool = False) -> DataFrame:
    """One row per transaction hash, with ``copies`` = rows that had it.

    The row with the greatest block number wins (NULL lowest), then the
    greatest transaction index.  ``all_columns`` keeps all fifteen columns;
    otherwise the wide call data is never shuffled.  Hashes are nearly
    unique, so only repeated ones are shuffled with their rows.
    """
    rows = tx.where(F.col("hash").isNotNull())
    if all_columns:
        columns = [c for c in TX_COLUMNS if c != "hash"]
    else:
        columns = ["block_number", "transaction_index", "from_address", "to_address", "value", "gas", "gas_price",
                   "block_timestamp", "nonce", "block_hash"]
    out = keep_preferred_sparse(rows, "hash", ledger_preference(), columns, count_as="copies")
    if all_columns:
        return out
    return out.select(
        "hash", "block_number", "transaction_index", "from_address", "to_address",
        "value", "gas", "gas_price", "block_timestamp", "copies",
    )


def dedupe_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract address: listings, merged token flags, first block.

    A flag is true if any listing says true, false if some say false and none
    true, NULL if all are NULL (``max`` over booleans ignoring NULL).
    """
    return contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max("is_erc20").alias("is_erc20"),
        F.max("is_erc721").alias("is_erc721"),
        F.min("block_number").alias("block_number"),
    )


def block_number_conflicts(blocks: DataFrame) -> DataFrame:
    """Heights seen with two or more distinct block hashes, with their hashes and miners.

    Rows are reduced to distinct (number, hash, miner) first; a height's
    lists are bounded by how often it was re-organised.
    """
    rows = blocks.select("number", "hash", "miner").distinct()
    out = rows.groupBy("number").agg(
        F.countDistinct("hash").alias("hash_count"),
        F.sort_array(F.collect_set("hash")).alias("hashes"),
        F.sort_array(F.collect_set("miner")).alias("miners"),
    )
    return out.where(F.col("hash_count") >= 2)


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash (rows sharing a hash are copies)."""
    return blocks.dropDuplicates(["hash"])


def canonical_blocks(blocks: DataFrame) -> DataFrame:
    """One block per height: prefer a block some row names as parent, then the
    earliest timestamp, then the smallest hash.  ``orphaned`` marks heights
    where another hash was set aside."""
    unique = distinct_blocks(blocks)
    parents = blocks.select(F.col("parent_hash").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    flagged = unique.join(parents, unique["hash"] == parents["_parent"], "left").withColumn(
        "_is_parent", F.col("_parent").isNotNull()
    )
    cols = ["hash", "miner", "size", "timestamp", "transaction_count"]
    chosen = flagged.groupBy("number").agg(
        F.min_by(F.struct(*cols), F.struct(~F.col("_is_parent"), F.col("timestamp"), F.col("hash"))).alias("_b"),
        F.count(F.lit(1)).alias("_hashes"),
    )
    return chosen.select(
        "number", *[F.col(f"_b.{c}").alias(c) for c in cols], (F.col("_hashes") > 1).alias("orphaned")
    )


def transactions_missing_block(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows whose non-NULL block number has no block row."""
    numbers = blocks.select(F.col("number").alias("_number")).where(F.col("_number").isNotNull()).distinct()
    rows = tx.where(F.col("block_number").isNotNull())
    missing = rows.join(numbers, rows["block_number"] == numbers["_number"], "left_anti")
    return missing.select("hash", "block_number", "block_timestamp")


def block_transaction_count_mismatch(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose stated transaction count differs from the distinct hashes the ledger holds."""
    held = (
        tx.where(F.col("block_hash").isNotNull() & F.col("hash").isNotNull())
        .select("block_hash", "hash")
        .distinct()
        .groupBy("block_hash")
        .agg(F.count(F.lit(1)).alias("counted"))
    )
    unique = distinct_blocks(blocks).select("number", "hash", "transaction_count")
    joined = unique.join(held, unique["hash"] == held["block_hash"], "left").withColumn(
        "counted", F.coalesce("counted", F.lit(0).cast("long"))
    )
    out = joined.where(F.col("counted") != F.col("transaction_count"))
    return out.select(
        "number", "hash", "transaction_count", "counted", (F.col("counted") - F.col("transaction_count")).alias("diff")
    )


def block_time_mismatch(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows whose timestamp differs from the time of the block they name."""
    times = distinct_blocks(blocks).select(F.col("hash").alias("_bhash"), F.col("timestamp").alias("block_time"))
    rows = tx.where(F.col("block_hash").isNotNull() & F.col("block_timestamp").isNotNull())
    joined = rows.join(times, rows["block_hash"] == times["_bhash"])
    out = joined.where(F.col("block_timestamp") != F.col("block_time"))
    return out.select(
        "hash", "block_hash", "block_timestamp", "block_time",
        (F.col("block_timestamp") - F.col("block_time")).alias("skew_seconds"),
    )


def with_month_partition(tx: DataFrame) -> DataFrame:
    """All transaction rows plus ``month_start`` (NULL when the timestamp is NULL)."""
    return tx.withColumn("month_start", month_start("block_timestamp"))


_LOWER_HEX_ADDRESS = r"^0x[0-9a-f]{40}$"


def ledger_quality_report(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Counts of each kind of dirty row, one row per check, with the table's row count.

    NULL and spelling checks are one global aggregate per table.  Repeated
    rows are found without shuffling whole rows: each row is reduced to its
    hash and a digest of all its columns.
    """
    nullable = ["block_number", "from_address", "to_address", "value", "gas", "gas_price", "block_timestamp"]
    basic = tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"tx_null_{c}") for c in nullable],
        F.count(F.when(F.col("to_address").isNotNull() & ~F.col("to_address").rlike(_LOWER_HEX_ADDRESS), 1)).alias(
            "tx_address_not_lowercase_hex"
        ),
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*tx.columns)), 256))
    distinct_rows = tx.select("hash", digest.alias("_digest")).distinct()
    per_hash = distinct_rows.groupBy("hash").agg(F.count(F.lit(1)).alias("_rows"))
    hashes = per_hash.agg(F.count("hash").alias("_hashes"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("_distinct"))
    one = F.lit(1)
    tx_stats = (
        basic.withColumn("_k", one)
        .join(hashes.withColumn("_k", one), "_k")
        .select(
            "*",
            (F.col("total_rows") - F.col("_distinct")).alias("tx_repeated_rows"),
            (F.col("total_rows") - F.col("_hashes")).alias("tx_repeated_hash"),
        )
    )
    tx_checks = [f"tx_null_{c}" for c in nullable] + ["tx_repeated_rows", "tx_repeated_hash", "tx_address_not_lowercase_hex"]
    block_stats = blocks.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("miner").isNull(), 1)).alias("block_null_miner"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("block_null_size"),
        (F.count(F.lit(1)) - F.countDistinct("number")).alias("block_repeated_number"),
    )
    contract_stats = contracts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.countDistinct("address")).alias("contract_repeated_address"),
    )
    scam_stats = scams.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("address").isNull(), 1)).alias("scam_null_address"),
    )

    def unpivot(stats: DataFrame, checks: list[str]) -> DataFrame:
        long = stats.select("total_rows", *[F.col(c).cast("long") for c in checks]).unpivot(
            ["total_rows"], checks, "check", "bad_rows"
        )
        return long.select("check", "bad_rows", F.col("total_rows").cast("long"))

    return (
        unpivot(tx_stats, tx_checks)
        .unionByName(unpivot(block_stats, ["block_null_miner", "block_null_size", "block_repeated_number"]))
        .unionByName(unpivot(contract_stats, ["contract_repeated_address"]))
        .unionByName(unpivot(scam_stats, ["scam_null_address"]))
    )
