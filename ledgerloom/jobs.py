"""Runnable jobs: one function per analysis, taking ``(spark, root)``.

``root`` is a folder holding the ledger tables as Parquet
(``eth_transactions.parquet`` and so on).  Each job reads the tables it
needs with their declared schemas and returns the result as a DataFrame.
Jobs whose results are published write them as JSON records under a fresh
run folder of the results root (see ``ledgerloom.sources.results``) and
return the written result read back with its declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import counts
from ledgerloom.functions.time import month_start_of_label
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans import (
    activity,
    addresses,
    blocks,
    contracts,
    fraud,
    gas,
    graph,
    hygiene,
    ingest,
    published,
    receipts,
    report,
    shifts,
    sketches,
    taint,
    values,
)
from ledgerloom.schemas import TRANSACTIONS
from ledgerloom.sources.csv_lines import load_ledger_text
from ledgerloom.sources.results import new_run_id, read_result, result_path, results_root, write_result
from ledgerloom.sources.scratch import Scratch
from ledgerloom.sources.tables import read_table


def _with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, dtype)])


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eth_transactions")


def _contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eth_contracts")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eth_blocks")


def _scams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scam_reports")


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: str,
    order: Sequence[str | Column] = (),
    run_id: str | None = None,
    chronological: bool = False,
) -> DataFrame:
    """Write ``df`` as JSON under a run folder and return it read back, in order.

    Published results are bounded (a calendar of months, a top-k cut, one
    row), so the read-back is ordered in one task.
    """
    path = write_result(df, results_root(spark), name, run_id or new_run_id())
    back = read_result(spark, path, schema)
    if chronological:
        return order_small(back, month_start_of_label("month"), *order)
    return order_small(back, *order) if order else back


MONTHLY_COUNT = "month string, tx_count bigint"
INGESTED = "file_name string, line_no bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTIONS.fields)
EXPORT_ROWS = "file_name string, line_no bigint, exported_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTIONS.fields
)
RANKED_CONTRACTS = "address string, total_value decimal(38,0), rank int"


def monthly_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per UTC month, published under a run folder."""
    df = activity.monthly_transaction_count(_tx(spark, root))
    return publish(spark, df, "monthly_transaction_count", MONTHLY_COUNT, chronological=True)


def monthly_average_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean wei per transaction and UTC month, published."""
    df = activity.monthly_average_value(_tx(spark, root))
    return publish(spark, df, "monthly_average_value", "month string, avg_value double", chronological=True)


def top_contracts_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten (or ``k``) contracts that received the most wei, published."""
    df = contracts.top_contracts_by_value(_tx(spark, root), _contracts(spark, root), k)
    return publish(spark, df, "top_contracts_by_value", RANKED_CONTRACTS, order=["rank", "address"])


def top_miners_by_size(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten (or ``k``) miners with the most block bytes, published."""
    df = blocks.top_miners_by_size(_blocks(spark, root), k)
    return publish(spark, df, "top_miners_by_size", "miner string, total_size bigint, rank int", order=["rank", "miner"])


def top_scams_by_value(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The fifteen (or ``k``) scam reports that received the most wei, published."""
    df = fraud.top_scams_by_value(_tx(spark, root), _scams(spark, root), k)
    schema = "scam_id bigint, category string, total_value decimal(38,0), rank int"
    return publish(spark, df, "top_scams_by_value", schema, order=["rank", "scam_id", "category"])


def scam_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Scam takings per category, ranked."""
    return fraud.scam_value_by_category(_tx(spark, root), _scams(spark, root))


def scam_value_by_category_month(spark: SparkSession, root: str, categories: Iterable[str] | None = None) -> DataFrame:
    """Monthly scam takings per category, of all or the named categories."""
    return fraud.scam_value_by_category_month(_tx(spark, root), _scams(spark, root), categories)


def scam_value_by_status_month(spark: SparkSession, root: str, statuses: Iterable[str] | None = None) -> DataFrame:
    """Monthly scam takings per category and report status, of all or the named statuses."""
    return fraud.scam_value_by_status_month(_tx(spark, root), _scams(spark, root), statuses)


def top_self_transfers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten (or ``k``) largest self-transfer totals, published."""
    df = fraud.top_self_transfers(_tx(spark, root), k)
    schema = "from_address string, to_address string, total_value decimal(38,0), rank int"
    return publish(spark, df, "top_self_transfers", schema, order=["rank", "from_address"])


def block_overhead_bits(spark: SparkSession, root: str) -> DataFrame:
    """Bits of the five removable hex block columns, published as one row."""
    df = blocks.block_overhead_bits(_blocks(spark, root))
    return publish(spark, df, "block_overhead_bits", "total_bits bigint")


def monthly_average_gas_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas price per UTC month, published."""
    df = gas.monthly_average_gas_price(_tx(spark, root))
    return publish(spark, df, "monthly_average_gas_price", "month string, avg_gas_price double", chronological=True)


def monthly_average_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas limit of contract calls per UTC month, published."""
    df = gas.monthly_average_contract_gas(_tx(spark, root), _contracts(spark, root))
    return publish(spark, df, "monthly_average_contract_gas", "month string, avg_gas double", chronological=True)


def scam_takings_three_grains(spark: SparkSession, root: str) -> DataFrame:
    """Scam takings at three grains from one join, written as three results of one run.

    The finest grain is also written with one timeline folder per status.
    """
    df = fraud.scam_takings_three_grains(_tx(spark, root), _scams(spark, root)).persist()
    try:
        run_id = new_run_id()
        out_root = results_root(spark)
        by_grain = {
            "category": ["category", "total_value"],
            "category_month": ["category", "month", "total_value"],
            "category_status_month": ["category", "status", "month", "total_value"],
        }
        for grain, cols in by_grain.items():
            part = df.where(F.col("grain") == grain).orderBy("category", "month_start", "status").select(*cols)
            write_result(part, out_root, f"scam_value_by_{grain}", run_id)
        status_rows = df.where(F.col("grain") == "category_status_month").select(
            "category", "status", "month", "total_value"
        )
        write_result(status_rows, out_root, "status_timelines", run_id, partition_by=["status"])
        schema = "grain string, category string, status string, month string, total_value decimal(38,0)"
        path = write_result(df.drop("month_start"), out_root, "scam_takings_three_grains", run_id)
    finally:
        df.unpersist()
    back = read_result(spark, path, schema)
    return order_small(back, "grain", "category", "status", month_start_of_label("month"))


def gas_trends_report(spark: SparkSession, root: str) -> DataFrame:
    """Both monthly gas series, written under one run folder."""
    tx, con = _tx(spark, root), _contracts(spark, root)
    run_id, out_root = new_run_id(), results_root(spark)
    write_result(gas.monthly_average_gas_price(tx), out_root, "monthly_average_gas_price", run_id)
    write_result(gas.monthly_average_contract_gas(tx, con), out_root, "monthly_average_contract_gas", run_id)
    path = write_result(gas.gas_trends_report(tx, con), out_root, "gas_trends_report", run_id)
    back = read_result(spark, path, "series string, month string, avg double")
    return order_small(back, "series", month_start_of_label("month"))


def top_miners_with_bad_size_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Miner size totals with unusable sizes counted for miner '0'."""
    return blocks.top_miners_with_bad_size_bucket(_blocks(spark, root))


def top_contract_gas_vs_average(spark: SparkSession, root: str) -> DataFrame:
    """Gas per call of the ten most-paid contracts against the average contract call."""
    return contracts.top_contract_gas_vs_average(_tx(spark, root), _contracts(spark, root))


def scam_peak_months(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest scam-takings months per category and status."""
    return fraud.scam_peak_months(_tx(spark, root), _scams(spark, root))


def scam_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last month of scam takings per category and status."""
    return fraud.scam_activity_span(_tx(spark, root), _scams(spark, root))


def scam_category_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each scam category's share of a month's scam takings."""
    return fraud.scam_category_share_monthly(_tx(spark, root), _scams(spark, root))


def scam_victims(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that paid scam addresses."""
    return fraud.scam_victims(_tx(spark, root), _scams(spark, root))


def scam_report_summary(spark: SparkSession, root: str) -> DataFrame:
    """Payments, victims and takings per scam report."""
    return fraud.scam_report_summary(_tx(spark, root), _scams(spark, root))


def scam_outflows_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Wei leaving scam addresses per category and month."""
    return fraud.scam_outflows_monthly(_tx(spark, root), _scams(spark, root))


def self_transfers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Self-transfers per month."""
    return fraud.self_transfers_monthly(_tx(spark, root))


def monthly_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volume, value, zero-value calls, creations and participants."""
    return activity.monthly_ledger_summary(_tx(spark, root))


def daily_transaction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rows, wei moved and mean gas price."""
    return activity.daily_transaction_stats(_tx(spark, root))


def rolling_7day_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day transaction counts."""
    return activity.rolling_7day_transaction_count(_tx(spark, root))


def weekday_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions by UTC weekday and hour."""
    return activity.weekday_hour_activity(_tx(spark, root))


def monthly_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """The four monthly series side by side, means rounded for reports."""
    return report.monthly_ledger_report(_tx(spark, root), _contracts(spark, root))


# The twelve published analyses, in the order they are run.
PUBLISHED = (
    "monthly_transaction_count",
    "monthly_average_value",
    "top_contracts_by_value",
    "top_miners_by_size",
    "top_scams_by_value",
    "scam_value_by_category",
    "scam_value_by_category_month",
    "scam_value_by_status_month",
    "top_self_transfers",
    "block_overhead_bits",
    "monthly_average_gas_price",
    "monthly_average_contract_gas",
)


def published_analyses(spark: SparkSession, root: str, basis: DataFrame, grains: DataFrame) -> dict[str, DataFrame]:
    """The twelve published results; ``basis`` and ``grains`` as in ``published.transaction_analyses``."""
    results = published.transaction_analyses(_tx(spark, root), _contracts(spark, root), _scams(spark, root), basis, grains)
    results |= published.block_analyses(_blocks(spark, root))
    return {name: results[name] for name in PUBLISHED}


def run_all_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Run the twelve published analyses under one run folder; return a manifest.

    The monthly series share one aggregate and the scam series one join;
    both small intermediates are kept in memory for the run.  Each result
    is written as JSON records, read back with its declared schema and
    counted; the manifest has one row per analysis.
    """
    tx, scm = _tx(spark, root), _scams(spark, root)
    basis = activity.monthly_basis(tx).persist()
    grains = fraud.scam_takings_three_grains(tx, scm).persist()
    try:
        run_id, out_root = new_run_id(), results_root(spark)
        sizes = []
        for name, df in published_analyses(spark, root, basis, grains).items():
            path = write_result(df, out_root, name, run_id)
            sizes.append((name, read_result(spark, path, df.schema).count()))
    finally:
        basis.unpersist()
        grains.unpersist()
    return spark.createDataFrame(sizes, "analysis string, rows bigint")


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One transaction row per hash, with the number of copies."""
    return hygiene.dedupe_transactions(_tx(spark, root))


def dedupe_contracts(spark: SparkSession, root: str) -> DataFrame:
    """One contract row per address with merged token flags."""
    return hygiene.dedupe_contracts(_contracts(spark, root))


def block_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Heights with more than one block hash."""
    return hygiene.block_number_conflicts(_blocks(spark, root))


def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One block per height, preferring blocks named as parents."""
    return hygiene.canonical_blocks(_blocks(spark, root))


def transactions_missing_block(spark: SparkSession, root: str) -> DataFrame:
    """Transactions naming a block number with no block row."""
    return hygiene.transactions_missing_block(_tx(spark, root), _blocks(spark, root))


def block_transaction_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose stated transaction count differs from the ledger's."""
    return hygiene.block_transaction_count_mismatch(_blocks(spark, root), _tx(spark, root))


def block_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose time differs from their block's time."""
    return hygiene.block_time_mismatch(_tx(spark, root), _blocks(spark, root))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of dirty rows per check across the four ledger tables."""
    return hygiene.ledger_quality_report(_tx(spark, root), _blocks(spark, root), _contracts(spark, root), _scams(spark, root))


def partition_transactions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the ledger partitioned by UTC month and return the written table.

    NULL timestamps land in their own partition.  Reading one month's
    partition later prunes every other month's files.
    """
    path = write_result(
        hygiene.with_month_partition(_tx(spark, root)).hint("rebalance", "month_start"),  # few files a month
        results_root(spark),
        "transactions_by_month",
        new_run_id(),
        format="parquet",
        partition_by=["month_start"],
    )
    table = spark.read.schema(_with_field(TRANSACTIONS, "month_start", T.DateType())).parquet(path)
    return table.select("hash", "block_number", "to_address", "value", "block_timestamp", "month_start")


def monthly_block_gas_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Blocks, empty blocks and gas fullness per month."""
    return blocks.monthly_block_gas_utilization(_blocks(spark, root))


def miner_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each miner's share of a month's blocks."""
    return blocks.miner_monthly_share(_blocks(spark, root))


def miner_concentration_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mining concentration per month."""
    return blocks.miner_concentration_monthly(_blocks(spark, root))


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Time between consecutive canonical blocks, per month."""
    return blocks.block_interval_stats(_blocks(spark, root))


def _export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_export_lines")


def _land_export(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Write the export's rejected lines to the run's quarantine and return its valid rows, written as a typed table."""
    flagged = ingest.classify_export(_export_lines(spark, root)).persist()
    try:
        rejected = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        write_result(rejected, results_root(spark), "quarantine", run_id, format="parquet")
        valid = flagged.where(F.col("reason").isNull()).select("file_name", "line_no", "exported_at", *TRANSACTIONS.names)
        path = write_result(valid, results_root(spark), "export_rows", run_id, format="parquet")
    finally:
        flagged.unpersist()
    return spark.read.schema(EXPORT_ROWS).parquet(path)


def ingest_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Validate export lines: write valid rows as a typed table and rejects to quarantine.

    Lines are split and checked once; both tables are written from that
    pass.  Returns the written table of valid rows.
    """
    flagged = ingest.classify_export(_export_lines(spark, root)).persist()
    try:
        run_id, out_root = new_run_id(), results_root(spark)
        rejected = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        valid = flagged.where(F.col("reason").isNull()).drop("line", "exported_at", "reason")
        write_result(rejected, out_root, "quarantine", run_id, format="parquet")
        path = write_result(valid, out_root, "transactions", run_id, format="parquet")
    finally:
        flagged.unpersist()
    return spark.read.schema(INGESTED).parquet(path)


def quarantine_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected export lines with the first reason each fails."""
    return ingest.quarantine_export(_export_lines(spark, root))


def _parsed_export(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Valid export rows written once as a typed table of the run, then read back.

    Parsing is the costly step; the merge scans the rows more than once, so
    it scans the typed table instead of re-parsing the text.
    """
    path = write_result(
        ingest.export_rows(_export_lines(spark, root)), results_root(spark), "export_rows", run_id, format="parquet"
    )
    return spark.read.schema(EXPORT_ROWS).parquet(path)


def upsert_export_into_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the parsed export into the ledger by hash and write the merged table."""
    run_id = new_run_id()
    merged = ingest.upsert_export(_tx(spark, root), _parsed_export(spark, root, run_id))
    path = write_result(merged, results_root(spark), "merged_transactions", run_id, format="parquet")
    return spark.read.schema(_with_field(TRANSACTIONS, "source", T.StringType())).parquet(path)


def _publish_figures(results: dict[str, DataFrame], run_id: str) -> DataFrame:
    """Write every result under one run folder and return their figures, read back."""
    rows = []
    for name, df in results.items():
        path = write_result(df, results_root(df.sparkSession), name, run_id)
        rows.append(published.figures(name, read_result(df.sparkSession, path, df.schema)))
    return reduce(DataFrame.unionByName, rows)


def _transaction_figures(
    tx: DataFrame, listed: DataFrame, scams: DataFrame, run_id: str, settings: published.Settings = published.Settings(), **more: DataFrame
) -> DataFrame:
    """Publish the analyses that read transactions, and ``more`` results, under one run folder."""
    basis, grains = activity.monthly_basis(tx).persist(), fraud.scam_takings_three_grains(tx, scams).persist()
    try:
        return _publish_figures(published.transaction_analyses(tx, listed, scams, basis, grains, settings) | more, run_id)
    finally:
        basis.unpersist()
        grains.unpersist()


def refresh_after_export(spark: SparkSession, root: str) -> DataFrame:
    """How each published figure changes when the export is merged into the ledger.

    Rejected lines go to quarantine, the merged ledger is written as a table and
    the analyses of transactions run on it and on the ledger without the export,
    both with one row per hash.  Results are written under one run folder, those
    without the export in its folder ``before``.  Of the ledger without the
    export only the rows that the export replaced are worked out anew.
    """
    run_id, out_root = new_run_id(), results_root(spark)
    exported = _land_export(spark, root, run_id)
    path = write_result(ingest.upsert_export(_tx(spark, root), exported), out_root, "merged_transactions", run_id, format="parquet")
    merged = spark.read.schema(_with_field(TRANSACTIONS, "source", T.StringType())).parquet(path)
    path = write_result(ingest.replaced_rows(_tx(spark, root), exported), out_root, "replaced_transactions", run_id, format="parquet")
    replaced = spark.read.schema(TRANSACTIONS).parquet(path)

    listed, scams = _contracts(spark, root), _scams(spark, root)
    unchanged = merged.where("source = 'ledger'").drop("source").unionByName(replaced)
    before = _transaction_figures(unchanged, listed, scams, f"{run_id}/before")
    after = _transaction_figures(merged.drop("source"), listed, scams, run_id)
    return published.compare_figures(before, after)


def analyses_from_csv(
    spark: SparkSession,
    root: str,
    k: int | None = None,
    threshold: int = values.THOUSAND_ETHER,
    categories: Iterable[str] | None = None,
    statuses: Iterable[str] | None = None,
) -> DataFrame:
    """All published analyses and the whale transfers, from the ledger's CSV files.

    ``root`` holds ``eth_transactions.csv``, ``eth_blocks.csv``, ``eth_contracts.csv`` and
    ``scam_reports.csv`` (files or folders of files).  Lines with too few or too
    many fields, split at every comma, are left out.  The text is parsed once into
    typed tables.  Results are written under one run folder.
    """
    text = load_ledger_text(spark, *(f"{root}/{name}.csv" for name in ("eth_transactions", "eth_blocks", "eth_contracts", "scam_reports")))
    typed = Scratch(spark, "typed-ledger")
    tx, table = typed.save(text.transactions, "transactions"), typed.save(text.blocks, "blocks")
    listed, scams = typed.save(text.contracts, "contracts"), typed.save(text.scams, "scams")
    settings = published.Settings(k, threshold, categories and list(categories), statuses and list(statuses))
    more = published.block_analyses(table, settings) | {"whale_transfers": values.whale_transfers(tx, threshold)}
    rows = _transaction_figures(tx, listed, scams, new_run_id(), settings, **more)
    typed.drop(tx, table, listed, scams)
    return rows


def incremental_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of the merged ledger, updated from the export.

    Starts a state from the ledger and applies the export to it; to go on from
    an earlier run's state, call ``ledgerloom.counts.apply_export``.
    """
    run_id = new_run_id()
    state = counts.start_counts(_tx(spark, root), result_path(results_root(spark), run_id, "counts_before"))
    state = counts.apply_export(state, _parsed_export(spark, root, run_id), result_path(results_root(spark), run_id, "counts_after"))
    return counts.monthly(spark, state)


def top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The hundred addresses that sent the most wei."""
    return addresses.top_senders_by_value(_tx(spark, root))


def top_recipients_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The hundred busiest recipients."""
    return addresses.top_recipients_by_count(_tx(spark, root), _contracts(spark, root))


def address_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Wei received, sent and net for every address."""
    return addresses.address_net_flow(_tx(spark, root))


def sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of activity per sender split at pauses over thirty minutes."""
    return addresses.sender_sessions(_tx(spark, root))


def monthly_fee_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Gas limit times gas price summed per month."""
    return gas.monthly_fee_ceiling(_tx(spark, root))


def top_transactions_by_fee(spark: SparkSession, root: str) -> DataFrame:
    """The hundred distinct transactions with the largest fee ceiling."""
    return gas.top_transactions_by_fee(_tx(spark, root))


def gas_price_percentiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank gas price percentiles per month."""
    return gas.gas_price_percentiles_monthly(_tx(spark, root))


def gas_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows paying over a hundred times their month's median gas price."""
    return gas.gas_price_outliers(_tx(spark, root))


def approx_gas_price_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate gas price quantiles per month."""
    return gas.approx_gas_price_quantiles_monthly(_tx(spark, root))


def contract_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Calls, wei, mean gas and callers per contract and month."""
    return contracts.contract_monthly_activity(_tx(spark, root), _contracts(spark, root))


def contract_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Deployment time and first and last calls per contract."""
    return contracts.contract_lifetime_stats(_tx(spark, root), _contracts(spark, root), _blocks(spark, root))


def new_contracts_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Contracts deployed per month and token standard."""
    return contracts.new_contracts_per_month(_contracts(spark, root), _blocks(spark, root))


def token_standard_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity by kind of recipient."""
    return contracts.token_standard_monthly_activity(_tx(spark, root), _contracts(spark, root))


def calldata_method_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls per function selector."""
    return contracts.calldata_method_usage(_tx(spark, root))


def contract_bytecode_clones(spark: SparkSession, root: str) -> DataFrame:
    """Groups of contracts sharing identical code."""
    return contracts.contract_bytecode_clones(_contracts(spark, root))


def contract_function_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Contracts declaring each function signature."""
    return contracts.contract_function_popularity(_contracts(spark, root))


def reported_contract_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Scam-report addresses that are listed contracts."""
    return contracts.reported_contract_addresses(_scams(spark, root), _contracts(spark, root))


def approx_distinct_senders_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per month."""
    return sketches.approx_distinct_senders_monthly(_tx(spark, root))


def heavy_hitter_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of at least one percent of transactions, from bounded summaries."""
    return sketches.heavy_hitter_recipients(_tx(spark, root))


def sample_transactions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of distinct transactions."""
    return sketches.sample_transactions_by_month(_tx(spark, root))


def whale_transfers(spark: SparkSession, root: str, threshold: int = values.THOUSAND_ETHER) -> DataFrame:
    """Distinct transactions moving at least a thousand ether, or ``threshold`` wei."""
    return values.whale_transfers(_tx(spark, root), threshold)


def value_magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows and wei per decimal order of magnitude of value."""
    return values.value_magnitude_histogram(_tx(spark, root))


def round_trip_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Address pairs that sent value both ways."""
    return graph.round_trip_pairs(_tx(spark, root))


def transfer_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Directed three-address transfer cycles."""
    return graph.transfer_triangles(_tx(spark, root))


def address_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected groups of addresses."""
    return graph.address_components(_tx(spark, root))


def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of addresses in the transfer graph."""
    return graph.address_pagerank(_tx(spark, root))


def scam_taint_reach(spark: SparkSession, root: str) -> DataFrame:
    """Addresses within three hops of a scam address."""
    return graph.scam_taint_reach(_tx(spark, root), _scams(spark, root))


def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scam likelihood of every receiving address with three or more rows.

    Saves the fitted model and a metrics record holding the held-out area
    under the ROC curve under a run folder; returns the scores.
    """
    from ledgerloom.models.scam_classifier import train_scam_classifier

    fitted = train_scam_classifier(_tx(spark, root), _scams(spark, root))
    run_id, out_root = new_run_id(), results_root(spark)
    fitted.model.write().overwrite().save(f"{out_root}/{run_id}/scam_classifier_model")
    metrics = spark.createDataFrame([("held_out_auc", fitted.held_out_auc)], "metric string, value double")
    write_result(metrics, out_root, "scam_classifier_metrics", run_id)
    return fitted.scores


def address_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour cluster of every address."""
    from ledgerloom.models.clusters import address_behavior_clusters as cluster

    return cluster(_tx(spark, root), _contracts(spark, root)).select("address", "cluster", "behaviour")


def monthly_top_gas_guzzlers(spark: SparkSession, root: str) -> DataFrame:
    """The ten contracts offered the most gas in each month."""
    return gas.monthly_top_gas_guzzlers(_tx(spark, root), _contracts(spark, root))


def block_overhead_bits_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Removable hex-column bits per month of block time."""
    return blocks.block_overhead_bits_monthly(_blocks(spark, root))


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eth_receipts")


def contract_gas_used_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Gas really used per contract and month."""
    return receipts.contract_gas_used_monthly(_tx(spark, root), _contracts(spark, root), _receipts(spark, root))


def miner_fee_income_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Fees each miner earned per month, from gas used."""
    return receipts.miner_fee_income_monthly(_tx(spark, root), _receipts(spark, root), _blocks(spark, root))


def erc20_transfer_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Token transfers decoded from call data, written as a table."""
    transfers = receipts.erc20_transfers(_tx(spark, root), _contracts(spark, root), _receipts(spark, root))
    path = write_result(transfers, results_root(spark), "erc20_transfers", new_run_id(), format="parquet")
    return spark.read.schema(transfers.schema).parquet(path)


def scam_takings_around_offline(spark: SparkSession, root: str) -> DataFrame:
    """Scam takings by thirty-day span before and after a report went offline or inactive."""
    changes = read_table(spark, root, "scam_status_changes")
    return fraud.scam_takings_around_offline(_tx(spark, root), _scams(spark, root), changes)


def sender_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new senders still sending in later months."""
    return addresses.sender_cohort_retention(_tx(spark, root))


def scam_status_at_payment(spark: SparkSession, root: str) -> DataFrame:
    """Scam takings by the status each report had when the payment arrived."""
    changes = read_table(spark, root, "scam_status_changes")
    return fraud.scam_status_at_payment(_tx(spark, root), _scams(spark, root), changes)


def scam_taint_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Scam money that each address holds from month to month as it moves on."""
    return taint.scam_taint_amounts(_tx(spark, root), _scams(spark, root))


def transaction_versions(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each transaction with the time it held, and return the table."""
    run_id = new_run_id()
    versions = ingest.transaction_versions(_tx(spark, root), _parsed_export(spark, root, run_id))
    path = write_result(versions, results_root(spark), "transaction_versions", run_id, format="parquet")
    return spark.read.schema(versions.schema).parquet(path)


def scam_operators(spark: SparkSession, root: str) -> DataFrame:
    """What each operator of scam reports took; which report belongs to which is written as a table."""
    tx, scams = _tx(spark, root), read_table(spark, root, "scam_reports")
    operators = fraud.report_operators(tx, scams)
    path = write_result(operators, results_root(spark), "scam_operator_reports", new_run_id(), format="parquet")
    return fraud.operator_takings(tx, scams, spark.read.schema(operators.schema).parquet(path))


def transfer_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of addresses that can all reach each other through transfers."""
    return graph.transfer_cycles(_tx(spark, root))


def scam_classifier_runs(spark: SparkSession, root: str, runs_dir: str | None = None, seeds: Sequence[int] = (1, 2)) -> DataFrame:
    """Train the scam classifier once per seed and return the table of runs.

    Models and rows are added to ``runs_dir``; without one a new table is started.
    """
    from ledgerloom.models.classifier_runs import add_run, recorded_runs

    runs_dir = runs_dir or result_path(results_root(spark), new_run_id(), "scam_classifier")
    for seed in seeds:
        add_run(_tx(spark, root), _scams(spark, root), runs_dir, seed)
    return recorded_runs(spark, runs_dir)


def address_core_number(spark: SparkSession, root: str) -> DataFrame:
    """How deep each address sits in the transfer network."""
    return graph.address_core_number(_tx(spark, root))


def activity_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the activity of a contract shifts for good."""
    return shifts.activity_change_points(_tx(spark, root), _contracts(spark, root))


def sender_overlap_any_months(spark: SparkSession, root: str) -> DataFrame:
    """Estimated senders that any two months share, from one stored summary per month."""
    path = write_result(sketches.sender_summaries(_tx(spark, root)), results_root(spark), "sender_summaries", new_run_id(), format="parquet")
    return sketches.sender_overlap_any_months(spark.read.schema("month_start date, senders binary").parquet(path))
