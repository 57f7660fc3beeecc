"""Streaming jobs.  Each ``*_stream`` function starts a query and returns it.

All of them take a streaming DataFrame (see ``read_landing``), a checkpoint
folder and an output folder.  ``run_to_end`` drives a query over whatever
has landed and stops it, which is how a scheduled incremental run or a
test uses them; with ``available_now=False`` they run continuously.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.joins import bounded_broadcast, scam_rows
from ledgerloom.operators.dedupe import keep_preferred
from ledgerloom.plans.hygiene import ledger_preference
from ledgerloom.plans.ingest import classify_export, export_rows, parse_export, upsert_export
from ledgerloom.schemas import TRANSACTIONS


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A file stream over the Parquet files landing in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def run_to_end(query_builder, available_now: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and, for an incremental run, wait until done."""
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# A block may be dated this much after the clock that it is compared with.
CLOCK_ERROR_SECONDS = 86400


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; replaying the batch rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")


def monthly_count_stream(tx: DataFrame, checkpoint: str, output: str):
    """Monthly transaction counts kept current as transaction rows arrive.

    A streaming aggregation with its state in the checkpoint; each batch
    rewrites the (small, one row per month) result table.
    """
    counts = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(month_start("block_timestamp").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(month_label_of("month_start").alias("month"), "tx_count").write.mode("overwrite").parquet(output)

    return counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)


def scam_takings_stream(tx: DataFrame, scams: DataFrame, checkpoint: str, output: str):
    """Scam takings per category as transactions arrive, against the static report list.

    The report list is distinct rows (id, category, status, address),
    broadcast after a size check; each payment credits every matching row.
    """
    listed = bounded_broadcast(scam_rows(scams), bound=scams)
    payments = tx.where(
        F.col("to_address").isNotNull()
        & F.col("value").isNotNull()
        & F.col("gas_price").isNotNull()
        & F.col("block_timestamp").isNotNull()
    )
    credited = payments.join(listed, payments["to_address"] == listed["_scam_address"])
    totals = credited.groupBy("category").agg(wei_sum("value").alias("total_value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)


def ingest_export_stream(lines: DataFrame, checkpoint: str, valid_path: str, quarantine_path: str):
    """Validate export lines as they arrive: valid rows to one table, rejects to quarantine.

    Each batch goes to its own folder of both tables, so the tables hold
    every line exactly once across stops, restarts and replays.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = classify_export(batch).persist()
        try:
            valid = flagged.where(F.col("reason").isNull()).drop("line", "exported_at", "reason")
            rejected = flagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
            _overwrite_batch(valid, valid_path, batch_id)
            _overwrite_batch(rejected, quarantine_path, batch_id)
        finally:
            flagged.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def latest_per_hash(rows: DataFrame) -> DataFrame:
    """One export row per hash: latest ``exported_at``, then file name, then line number."""
    prefer = [F.col("exported_at"), F.col("file_name"), F.col("line_no")] + ledger_preference()
    columns = [c for c in CHANGE_SCHEMA.fieldNames() if c != "hash"]
    return keep_preferred(rows.where(F.col("hash").isNotNull()), ["hash"], prefer, columns).select(
        *CHANGE_SCHEMA.fieldNames()
    )


def upsert_export_stream(lines: DataFrame, checkpoint: str, changes_path: str):
    """Merge each batch's valid export rows by hash and record them as changes to the ledger.

    Each micro-batch is reduced to its latest row per hash and written to
    its own change folder, so replaying a batch after a restart rewrites the
    same folder.  The ledger is merge-on-read: ``merged_ledger`` applies all
    changes to the base table, and ``compact_ledger`` folds them into a new
    base.  A batch costs only its own rows, never a rewrite of the ledger.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(latest_per_hash(export_rows(batch)), changes_path, batch_id)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


CHANGE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("exported_at", T.TimestampType()), *TRANSACTIONS.fields]
)


def merged_ledger(spark: SparkSession, base: DataFrame, changes_path: str) -> DataFrame:
    """The ledger with every recorded change applied (one row per hash)."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{changes_path}/batch=*")
    return upsert_export(base, changes)


def compact_ledger(spark: SparkSession, base: DataFrame, changes_path: str, output: str) -> DataFrame:
    """Write the merged ledger as a new base table at ``output`` and return it read back."""
    merged_ledger(spark, base, changes_path).write.mode("overwrite").parquet(output)
    return spark.read.schema(T.StructType([*TRANSACTIONS.fields, T.StructField("source", T.StringType())])).parquet(
        output
    )


# How far an exported line's block time may trail the newest one seen.  Exports fill gaps anywhere in the
# ledger's history, so this spans years, not hours.
EXPORT_LATENESS_DAYS = 1000


def export_hourly_counts(lines: DataFrame, checkpoint: str, output: str, lateness_days: float = EXPORT_LATENESS_DAYS):
    """Hourly counts of exported transactions by block time, with lines that arrive too late set apart.

    A line is late if its hour ended more than ``lateness_days`` before the
    newest block time of earlier batches.  A block time after the line's own
    export is wrong, often in another unit; it says nothing of lateness.  Every
    valid line with a block time is either counted or kept in the table of late
    or of misdated lines.  Each batch writes
    its own counts, late lines and newest time, so a replay changes nothing and
    no hour stays open when a run ends; ``hourly_counts`` adds the counts up.
    """
    rows = parse_export(lines, keep=("file_name", "line_no", "exported_at")).where(F.col("block_timestamp").isNotNull())
    misdated = F.coalesce(F.col("block_timestamp") > F.unix_timestamp("exported_at") + CLOCK_ERROR_SECONDS, F.lit(False))
    rows = rows.select("file_name", "line_no", "block_timestamp", misdated.alias("misdated"))

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = F.lit(None).cast("long")
        if batch_id:
            before = batch.sparkSession.read.schema("newest long").parquet(f"{output}/newest/batch={batch_id - 1:012d}")
            newest = F.lit(before.first()["newest"]).cast("long")
        hour = F.floor(F.col("block_timestamp") / 3600) * 3600
        late = F.coalesce(hour + 3600 < newest - int(lateness_days * 86400), F.lit(False))
        everything = batch.persist()
        try:
            _overwrite_batch(everything.where("misdated").drop("misdated"), f"{output}/misdated", batch_id)
            batch = everything.where("NOT misdated").drop("misdated")
            counts = batch.where(~late).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("tx_count"))
            _overwrite_batch(counts, f"{output}/hours", batch_id)
            _overwrite_batch(batch.where(late), f"{output}/late", batch_id)
            latest = F.greatest(F.max("block_timestamp"), newest).alias("newest")
            _overwrite_batch(batch.agg(latest), f"{output}/newest", batch_id)
        finally:
            everything.unpersist()

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts that ``export_hourly_counts`` wrote, one row per hour."""
    parts = spark.read.schema("hour long, tx_count long").parquet(f"{output}/hours/batch=*")
    totals = parts.groupBy("hour").agg(F.sum("tx_count").alias("tx_count"))
    return totals.select(
        F.timestamp_seconds("hour").alias("hour_start"), F.timestamp_seconds(F.col("hour") + 3600).alias("hour_end"), "tx_count"
    )


def late_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that ``export_hourly_counts`` found too late to count."""
    return spark.read.schema("file_name string, line_no long, block_timestamp long").parquet(f"{output}/late/batch=*")


def misdated_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that ``export_hourly_counts`` set aside since their block time is after their export."""
    return spark.read.schema("file_name string, line_no long, block_timestamp long").parquet(f"{output}/misdated/batch=*")


ALERT_SCHEMA = "address string, hour_start long, calls long, trailing_hourly_mean double"
_STATE_SCHEMA = "hours array<long>, counts array<long>, alerted array<long>"


def _alert_on_bursts(factor: float, window_hours: int, least_calls: int):
    def update(key, batches, state):
        if state.hasTimedOut:
            # The contract has been idle past two windows: forget it.
            state.remove()
            return
        counts, alerted = {}, set()
        if state.exists:
            h, c, a = state.get
            counts = dict(zip(h, c))
            alerted = set(a)
        for pdf in batches:
            # Most contracts have a row or two, for which grouping in pandas takes far longer.
            for hour, n in zip(pdf["hour"].tolist(), pdf["n"].tolist()):
                counts[hour] = counts.get(hour, 0) + n
        latest = max(counts) if counts else 0
        out = []
        for hour in sorted(counts):
            if hour in alerted or counts[hour] < least_calls:
                continue
            trailing = sum(counts.get(hour - i, 0) for i in range(1, window_hours + 1)) / window_hours
            if counts[hour] > factor * trailing:
                alerted.add(hour)
                out.append((key[0], hour * 3600, counts[hour], trailing))
        keep = {h: n for h, n in counts.items() if h > latest - 2 * window_hours}
        state.update((list(keep), [keep[h] for h in keep], [a for a in alerted if a in keep]))
        expire_ms = (latest + 2 * window_hours) * 3600 * 1000
        state.setTimeoutTimestamp(max(expire_ms, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=["address", "hour_start", "calls", "trailing_hourly_mean"])

    return update


def _hour_counter():
    """Per-partition (contract, hour) counts; a closure, so tasks need no library import."""

    def count_hours(batches):
        for batch in batches:
            if batch.num_rows:
                counted = pa.Table.from_batches([batch]).group_by(["address", "hour"]).aggregate([("event_time", "max"), ("hour", "count")])
                counted = counted.rename_columns({"event_time_max": "event_time", "hour_count": "n"})
                yield from counted.select(["address", "hour", "event_time", "n"]).to_batches()

    return count_hours


def contract_call_alerts(
    tx: DataFrame,
    contracts: DataFrame,
    checkpoint: str,
    output: str,
    factor: float = 10.0,
    window_hours: int = 24,
    lateness: str = "1 day",
    least_calls: int = 10,
):
    """Flag contracts whose calls in an hour exceed ``factor`` times their trailing hourly mean.

    The trailing mean is the calls of the previous ``window_hours`` hours
    divided by their number; hours without calls, or before the stream began,
    count as zero, so a quiet or new contract's burst is flagged too.  An hour
    with fewer than ``least_calls`` calls is never flagged.  Per-contract hourly counts are kept in
    streaming state, trimmed to the last two windows, and a contract idle
    for two windows past the event-time watermark is dropped from state, so
    state grows with the active contracts, not with history.  Each hour is
    flagged at most once; calls later than ``lateness`` behind the stream are
    not counted, nor are calls dated in the future, which would make all others late.
    """
    listed = contracts.where(F.col("address").isNotNull()).select(F.col("address").alias("_c")).distinct()
    past = F.col("block_timestamp") <= F.unix_timestamp(F.current_timestamp()) + CLOCK_ERROR_SECONDS
    calls = tx.where(F.col("to_address").isNotNull() & past)
    listed = bounded_broadcast(listed, bound=contracts)
    calls = calls.join(listed, calls["to_address"] == listed["_c"], "left_semi").select(
        F.col("to_address").alias("address"),
        F.floor(F.col("block_timestamp") / 3600).cast("long").alias("hour"),
        F.timestamp_seconds("block_timestamp").alias("event_time"),
    )
    # Calls are first counted per (contract, hour) inside each partition, so
    # a contract taking a large share of the stream reaches its state as a
    # few counted rows rather than every call.
    counted = calls.mapInArrow(_hour_counter(), "address string, hour long, event_time timestamp, n long")
    alerts = (
        counted.withWatermark("event_time", lateness)
        .groupBy("address")
        .applyInPandasWithState(
            _alert_on_bursts(factor, window_hours, least_calls), ALERT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, output, batch_id)

    return alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)


PAYMENT_SCHEMA = "sender string, recipient string, hash string, at long, position long, value decimal(38,0), week long"
_WEEK = 7 * 86400


def round_trip_stream(tx: DataFrame, checkpoint: str, output: str, within_seconds: int = 3600):
    """Alert when an address gets value back soon after it has paid, however late either payment arrives.

    Payments are kept in a table by the week of their block time instead of in
    streaming state, which would have to forget late ones.  A batch reads only
    the weeks around its own payments and pairs what is new with what is there,
    so a pair is found when its second half arrives.  Payments known from
    earlier batches are dropped first.  Each batch writes its own folders from
    earlier ones alone, so a replay after a restart repeats nothing.
    ``round_trip_alerts`` reads the alerts.
    """
    spark = tx.sparkSession
    payments = tx.where((F.col("value") > 0) & (F.col("from_address") != F.col("to_address")) & F.col("block_timestamp").isNotNull())
    payments = payments.select(
        F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), "hash", F.col("block_timestamp").alias("at"),
        F.col("transaction_index").alias("position"), "value", F.floor(F.col("block_timestamp") / _WEEK).cast("long").alias("week"),
    )
    stored = f"{output}/payments"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().persist()
        try:
            # One number per week of the calendar, whatever the size of the batch.
            weeks = [r["week"] for r in rows.select("week").distinct().collect()]
            near = sorted({w + d for w in weeks for d in range(-1 - within_seconds // _WEEK, 2 + within_seconds // _WEEK)})
            known = spark.createDataFrame([], PAYMENT_SCHEMA)
            if batch_id:
                known = spark.read.schema(f"{PAYMENT_SCHEMA}, batch long").option("basePath", stored).parquet(f"{stored}/batch=*")
                known = known.where((F.col("batch") < batch_id) & F.col("week").isin(near)).drop("batch")
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in rows.columns]
            new = rows.alias("n").join(known.alias("k"), same, "left_anti")
            folder = f"{stored}/batch={batch_id:012d}"
            new.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(folder)
            new = spark.read.schema(PAYMENT_SCHEMA).parquet(folder)
            pairs = _returns(new, new.unionByName(known), within_seconds).unionByName(_returns(known, new, within_seconds))
            _overwrite_batch(pairs.distinct(), f"{output}/alerts", batch_id)
        finally:
            rows.unpersist()

    return payments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def _returns(paid: DataFrame, returned: DataFrame, within_seconds: int) -> DataFrame:
    """Each payment with the payments back within the time; both are matched by stretches of that length."""
    stretch = F.floor(F.col("at") / within_seconds)
    paid = paid.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).alias("p")
    back = returned.withColumn("stretch", stretch).alias("r")
    later = (F.col("r.at") > F.col("p.at")) | ((F.col("r.at") == F.col("p.at")) & (F.col("r.position") > F.col("p.position")))
    partners = (F.col("p.sender") == F.col("r.recipient")) & (F.col("p.recipient") == F.col("r.sender"))
    close = (F.col("p.stretch") == F.col("r.stretch")) & (F.col("r.at") - F.col("p.at") <= within_seconds)
    return paid.join(back, partners & close & later).select(
        F.col("p.sender").alias("address"), F.col("p.recipient").alias("partner"),
        *(F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("p", "paid"), ("r", "returned")) for c in ("hash", "at", "value")),
    )


def round_trip_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts of ``round_trip_stream``, once each even if a payment came again with another position in its block."""
    sides = ", ".join(f"{side}_hash string, {side}_at long, {side}_value decimal(38,0)" for side in ("paid", "returned"))
    return spark.read.schema(f"address string, partner string, {sides}").parquet(f"{output}/alerts/batch=*").distinct()
