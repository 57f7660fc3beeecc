"""Monthly transaction counts kept up to date as exports arrive.

The first run counts the ledger and saves, per transaction hash, the time it
was counted under.  Each later run takes the state that the run before it
left and an export, and looks only at the hashes in that export: their old
times leave their months, their new ones join theirs.  The ledger isn't read
again.  Every run writes tables of its own, so a run that fails leaves the
state before it as it was, and applying an export twice changes nothing.

    state = start_counts(ledger, "s3a://bucket/counts/2019-02-01")
    state = apply_export(state, export_rows(lines), "s3a://bucket/counts/2019-02-02")
    monthly(spark, state).show()
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.time import month_label_of
from ledgerloom.operators.dedupe import keep_preferred
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.operators.ranking import order_small
from ledgerloom.plans.hygiene import dedupe_transactions, ledger_preference
from ledgerloom.plans.ingest import monthly_counts

ARRIVAL = ["exported_at", "file_name", "line_no"]  # the latest arrival of a hash counts
_ROWS = "hash string, block_timestamp bigint, exported_at timestamp, file_name string, line_no bigint"
_COUNTS = "month_start date, tx_count bigint"


@dataclass(frozen=True)
class CountState:
    """Tables that a run left: the counted rows, one folder for each run so far, and the counts."""

    rows: tuple[str, ...]
    counts: str


def start_counts(ledger: DataFrame, path: str) -> CountState:
    """Count a ledger, one row per hash, and save the state under the new folder ``path``."""
    spark = ledger.sparkSession
    none = {"exported_at": "timestamp", "file_name": "string", "line_no": "bigint"}
    rows = dedupe_transactions(ledger).select("hash", "block_timestamp", *[F.lit(None).cast(t).alias(c) for c, t in none.items()])
    rows.write.parquet(f"{path}/rows")
    monthly_counts(spark.read.schema(_ROWS).parquet(f"{path}/rows")).write.parquet(f"{path}/counts")
    return CountState((f"{path}/rows",), f"{path}/counts")


def apply_export(state: CountState, exported: DataFrame, path: str) -> CountState:
    """The state after typed export rows (see ``plans.ingest.export_rows``), saved under the new folder ``path``."""
    spark = exported.sparkSession
    latest = keep_preferred(
        exported.where("hash IS NOT NULL"), ["hash"], [*map(F.col, ARRIVAL), *ledger_preference()], ["block_timestamp", *ARRIVAL]
    )
    latest.write.parquet(f"{path}/latest")
    latest = spark.read.schema(_ROWS).parquet(f"{path}/latest")
    known = spark.read.schema(_ROWS).parquet(*state.rows).join(bounded_broadcast(latest.select("hash")), "hash", "left_semi")
    known = keep_preferred(known, ["hash"], [F.col(c) for c in ARRIVAL], ["block_timestamp", *ARRIVAL])
    known = known.select("hash", F.col("block_timestamp").alias("_old"), F.struct(*ARRIVAL).alias("_arrival"))
    newer = F.col("_arrival").isNull() | (F.struct(*ARRIVAL) > F.col("_arrival"))
    latest.join(known, "hash", "left").where(newer).drop("_arrival").write.parquet(f"{path}/rows")

    changed = spark.read.schema(f"{_ROWS}, _old bigint").parquet(f"{path}/rows")
    gone = monthly_counts(changed.select(F.col("_old").alias("block_timestamp"))).withColumn("tx_count", -F.col("tx_count"))
    counts = spark.read.schema(_COUNTS).parquet(state.counts).unionByName(monthly_counts(changed)).unionByName(gone)
    counts = counts.groupBy("month_start").agg(F.sum("tx_count").alias("tx_count")).where("tx_count != 0")
    counts.write.parquet(f"{path}/counts")
    return CountState((*state.rows, f"{path}/rows"), f"{path}/counts")


def monthly(spark: SparkSession, state: CountState) -> DataFrame:
    """Transactions per UTC month, in order."""
    counts = order_small(spark.read.schema(_COUNTS).parquet(state.counts), "month_start")
    return counts.select(month_label_of("month_start").alias("month"), "tx_count")
