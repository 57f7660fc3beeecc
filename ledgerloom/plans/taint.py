"""Scam money on its way: how much of it each address holds as transfers pass it on.

Transfers are worked through in the order of the ledger.  Each moves as much
tainted wei as its value, or all that the sender holds; what arrives at a
reported address from elsewhere becomes tainted in full.

What an address holds is a running sum that never falls below zero: incoming
taint adds, outgoing value takes away.  Such a sum equals the plain running
sum less its lowest point so far, which windows can work out for all addresses
at once.  What leaves one address arrives at the next, so addresses whose
arrivals changed are worked out again until nothing changes.  Since every
transfer depends on earlier ones only, that settles on the one right answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators import graph as g
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

_ORDER = ["block_timestamp", "block_number", "transaction_index", "hash", "from_address", "to_address", "value"]
# Ids that rows get in sorted order hold the partition above these bits.
_PARTITION_BITS = 33


def ordered_transfers(tx: DataFrame, scams: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Numbered addresses, and distinct transfers of value from one to another, numbered by ``at`` in the order of the ledger.

    Transfers have the numbers ``a`` of the sender and ``b`` of the recipient.
    ``fresh`` tells that the whole value becomes tainted on arrival.
    """
    moves = (F.col("value") > 0) & (F.col("from_address") != F.col("to_address")) & F.col("block_timestamp").isNotNull()
    # Equal rows lie in one range, so one shuffle serves both to drop repeats and to order.
    rows = tx.where(moves).select(_ORDER).repartitionByRange(*_ORDER).distinct().sortWithinPartitions(*_ORDER)
    rows = rows.withColumn("at", F.monotonically_increasing_id())
    reported = bounded_broadcast(scams.where("address IS NOT NULL").select("address").distinct(), bound=scams)
    to = reported.select(F.col("address").alias("to_address"), F.lit(True).alias("_to"))
    sender = reported.select(F.col("address").alias("from_address"), F.lit(True).alias("_from"))
    rows = rows.join(to, "to_address", "left").join(sender, "from_address", "left")
    fresh = F.col("_to").isNotNull() & F.col("_from").isNull()
    ends = [F.col("from_address").alias("src"), F.col("to_address").alias("dst")]
    rows = scratch.save(rows.select("at", month_start("block_timestamp").alias("month"), *ends, "value", fresh.alias("fresh")), "ordered")
    addresses = rows.select(F.col("src").alias("id")).unionByName(rows.select(F.col("dst").alias("id"))).distinct()
    numbered = g.number_nodes(addresses, rows, scratch)
    scratch.drop(rows)
    return numbered


def running_holdings(entries: DataFrame) -> DataFrame:
    """``entries`` with what their ``address`` ``had`` before and ``held`` after each ``change``, in the order of ``at``.

    That is the sum of changes, kept from going below zero.  Sums run within each partition of the ordered transfers first and go on
    from one partition to the next by a single row each, so no task gets all
    entries of a busy address.
    """
    inside = Window.partitionBy("address", "part").orderBy("at")
    rows = entries.withColumn("part", F.shiftright("at", _PARTITION_BITS))
    rows = rows.withColumn("total", wei_sum("change").over(inside)).withColumn("low", F.min("total").over(inside))
    rows = rows.withColumn("low_earlier", F.lag("low").over(inside))

    zero = F.lit(0).cast("decimal(38,0)")
    earlier = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("address", "part").agg(F.max_by("total", "at").alias("part_total"), F.min("low").alias("part_low"))
    parts = parts.withColumn("before", F.coalesce(wei_sum("part_total").over(earlier), zero))
    parts = parts.withColumn("low_before", F.least(zero, F.min(F.col("before") + F.col("part_low")).over(earlier)))
    joined = rows.join(parts.select("address", "part", "before", "low_before"), ["address", "part"])
    had = F.col("before") + F.col("total") - F.col("change") - F.least(F.col("low_before"), F.col("before") + F.col("low_earlier"))
    joined = joined.select(*entries.columns, had.cast("decimal(38,0)").alias("had"))
    return joined.withColumn("held", F.greatest(F.col("had") + F.col("change"), zero).cast("decimal(38,0)"))


def _flows(transfers: DataFrame, arrivals: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """All that moves to and from ``addresses``, or all: ``moved`` tainted wei and what the address ``held`` afterwards."""
    columns = ["at", "month", "address", "change", "b", "fresh"]
    incoming = arrivals.withColumns({"change": F.col("amount"), "b": F.lit(None).cast("long"), "fresh": F.lit(None).cast("boolean")})
    outgoing = transfers.withColumns({"address": F.col("a"), "change": (-F.col("value")).cast("decimal(38,0)")})
    entries = incoming.select(columns).unionByName(outgoing.select(columns))
    # Too many addresses to broadcast aren't picked out: that would shuffle as much as working out the others again.
    if addresses is not None and g.fits_broadcast(addresses):
        entries = entries.join(F.broadcast(addresses), "address", "left_semi")
    flows = running_holdings(entries)
    return flows.withColumn("moved", F.when(F.col("change") > 0, F.col("change")).otherwise(F.col("had") - F.col("held")))


def _settled(transfers: DataFrame, scratch: Scratch) -> DataFrame:
    """The tainted wei that each transfer brings: ``at``, ``month``, ``address`` (its number) and ``amount``."""
    columns = ["at", "month", "address", "amount"]
    fresh = transfers.where("fresh").withColumnsRenamed({"b": "address", "value": "amount"}).select(columns)
    arrivals = changed = scratch.save(fresh, "arrivals")
    while not changed.isEmpty():
        flows = _flows(transfers, arrivals, changed.select("address").distinct())
        passed = flows.where("change < 0 AND NOT fresh").select("at", "month", F.col("b").alias("address"), "moved")
        known = arrivals.select("at", F.col("amount").alias("_known"))
        passed = passed.join(known, "at", "left").where(F.col("moved") != F.coalesce("_known", F.lit(0)))
        newer = scratch.save(passed.select("at", "month", "address", F.col("moved").alias("amount")), "changed")
        again = newer.select("at")
        kept = arrivals.join(g.for_round(again, g.fits_broadcast(again)), "at", "left_anti")
        latest = scratch.save(kept.select(columns).unionByName(newer.where("amount > 0")), "arrivals")
        scratch.drop(*({id(t): t for t in (arrivals, changed)}.values()))
        arrivals, changed = latest, newer
    return arrivals


def scam_taint_amounts(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Tainted wei received, sent and held per address and UTC month in which some moved.

    ``held`` is what is left after the month's last transfer.  Received less
    sent so far equals ``held``, and the latest ``held`` of all addresses add up
    to what ever became tainted.  Repeated rows count once.
    """
    scratch = Scratch(tx.sparkSession, "taint")
    addresses, transfers = ordered_transfers(tx, scams, scratch)
    flows = _flows(transfers, _settled(transfers, scratch)).where("moved > 0")
    months = flows.groupBy(F.col("address").alias("node"), "month").agg(
        _total(F.col("change") > 0).alias("received"), _total(F.col("change") < 0).alias("sent"), F.max_by("held", "at").alias("held")
    )
    return months.join(addresses, "node").select(F.col("id").alias("address"), month_label_of("month").alias("month"), "received", "sent", "held")


def _total(which: Column) -> Column:
    return F.coalesce(wei_sum(F.when(which, F.col("moved"))), F.lit(0).cast("decimal(38,0)"))
