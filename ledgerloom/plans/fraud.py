"""Scam takings and self-transfers ("wash trades").

Scam reports list addresses; a payment is a transaction whose recipient
equals a listed address exactly (case and spaces matter).  The report list
is small and fixed, so after counting it the list is broadcast: the join
then filters transactions inside the scan stage and only the matching
payments reach the aggregation shuffle.  If the list is ever too large to
broadcast, payments are first summed per (recipient, month), which keeps
every total exact and shrinks the shuffle join's input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.functions.time import month_label_of, month_start
from ledgerloom.operators.aggregates import sum_at_grains
from ledgerloom.operators.filters import filter_self_transfers, slice_by
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, fits_broadcast, join_scam_reports, scam_rows
from ledgerloom.operators.ranking import dense_rank_by, order_small, top_k_ranked


def _zero_wei():
    return F.lit(0).cast("decimal(38,0)")


def credit_scams(
    tx: DataFrame,
    scams: DataFrame,
    scam_columns: Sequence[str],
    need_gas_price: bool,
    by_month: bool,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Payments to scam addresses, one row per (payment, distinct matching scam row).

    Payments need non-NULL recipient, value and timestamp (and gas price when
    ``need_gas_price``).  Returns ``value`` (and ``month_start`` when
    ``by_month``) with the ``scam_columns`` of each matching row.
    """
    cond = F.col("to_address").isNotNull() & F.col("value").isNotNull() & F.col("block_timestamp").isNotNull()
    if need_gas_price:
        cond = cond & F.col("gas_price").isNotNull()
    keys = ["to_address"] + (["month_start"] if by_month else [])
    payments = tx.where(cond).select(
        "to_address", "value", *([month_start("block_timestamp").alias("month_start")] if by_month else [])
    )
    fits = fits_broadcast(scams, max_rows)
    if not fits:
        payments = payments.groupBy(*keys).agg(wei_sum("value").alias("value"))
    return join_scam_reports(payments, scams, scam_columns, broadcast=fits)


def top_scams_by_value(tx: DataFrame, scams: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` scam reports whose addresses received the most wei, dense-ranked.

    Each payment credits every distinct (id, category) listing its recipient.
    """
    credited = credit_scams(tx, scams, ["id", "category"], need_gas_price=False, by_month=False)
    totals = credited.groupBy(F.col("id").alias("scam_id"), "category").agg(wei_sum("value").alias("total_value"))
    return top_k_ranked(totals, "total_value", k, ["scam_id", "category"]).select(
        "scam_id", "category", "total_value", "rank"
    )


def _scam_credits(tx: DataFrame, scams: DataFrame, by_month: bool = True) -> DataFrame:
    return credit_scams(tx, scams, ["id", "category", "status"], need_gas_price=True, by_month=by_month)


def scam_value_by_category(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Wei received per scam category (as stored), largest first, dense-ranked.

    A payment adds its value once per distinct matching scam row, so an
    address in two reports adds twice and totals can exceed the wei moved.
    """
    credited = _scam_credits(tx, scams, by_month=False)
    totals = credited.groupBy("category").agg(wei_sum("value").alias("total_value"))
    return order_small(dense_rank_by(totals, "total_value"), "rank", "category")


def scam_value_by_category_month(
    tx: DataFrame, scams: DataFrame, categories: Iterable[str] | None = None
) -> DataFrame:
    """Monthly wei received per scam category; ``categories`` keeps only those names."""
    credited = slice_by(_scam_credits(tx, scams), "category", categories)
    totals = credited.groupBy("category", "month_start").agg(wei_sum("value").alias("total_value"))
    return order_small(totals, "category", "month_start").select(
        "category", month_label_of("month_start").alias("month"), "total_value"
    )


def scam_value_by_status_month(
    tx: DataFrame, scams: DataFrame, statuses: Iterable[str] | None = None
) -> DataFrame:
    """Monthly wei received per scam category and report status (NULL status is a group)."""
    credited = slice_by(_scam_credits(tx, scams), "status", statuses)
    return _status_month(credited)


def _status_month(credited: DataFrame) -> DataFrame:
    totals = credited.groupBy("category", "status", "month_start").agg(wei_sum("value").alias("total_value"))
    return order_small(totals, "category", "status", "month_start").select(
        "category", "status", month_label_of("month_start").alias("month"), "total_value"
    )


def scam_takings_three_grains(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam takings per category, per (category, month) and per (category, status, month).

    One join and one shuffle: the three grains are grouping sets of the same
    aggregate.  ``grain`` names the level; key columns outside a row's grain
    are NULL.  Each coarser grain is the exact roll-up of the finer one.
    """
    credited = _scam_credits(tx, scams)
    grains = [["category"], ["category", "month_start"], ["category", "status", "month_start"]]
    agg = sum_at_grains(credited, grains, "value", "total_value")
    # grouping_id bits follow the key order category, month_start, status:
    # a set bit marks a key rolled up at that row's grain.
    grain = (
        F.when(F.col("grouping_id") == 3, F.lit("category"))
        .when(F.col("grouping_id") == 1, F.lit("category_month"))
        .otherwise(F.lit("category_status_month"))
    )
    return agg.select(
        grain.alias("grain"),
        "category",
        "status",
        month_label_of("month_start").alias("month"),
        "total_value",
        "month_start",
    )


def scam_peak_months(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per (category, status): the months with the highest and lowest takings.

    Only months with takings count; ties go to the earliest month.
    """
    rows = _scam_credits(tx, scams).groupBy("category", "status", "month_start").agg(
        wei_sum("value").alias("total_value")
    )
    day = F.unix_date("month_start")
    peak = F.max_by(F.struct("month_start", "total_value"), F.struct(F.col("total_value"), -day))
    low = F.min_by(F.struct("month_start", "total_value"), F.struct(F.col("total_value"), day))
    out = rows.groupBy("category", "status").agg(peak.alias("p"), low.alias("l"))
    return order_small(out, "category", "status").select(
        "category",
        "status",
        month_label_of("p.month_start").alias("peak_month"),
        F.col("p.total_value").alias("peak_value"),
        month_label_of("l.month_start").alias("low_month"),
        F.col("l.total_value").alias("low_value"),
    )


def scam_activity_span(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per (category, status): first and last month with takings, active months, total.

    Status carries no date, so this shows when payments arrived, not when a
    scam went offline.
    """
    rows = _scam_credits(tx, scams).groupBy("category", "status", "month_start").agg(
        wei_sum("value").alias("total_value")
    )
    out = rows.groupBy("category", "status").agg(
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("total_value").alias("total_value"),
    )
    return order_small(out, "category", "status").select(
        "category",
        "status",
        month_label_of("first").alias("first_month"),
        month_label_of("last").alias("last_month"),
        "active_months",
        "total_value",
    )


def scam_category_share_monthly(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Each category's share of all scam takings in its month (NULL on a zero month)."""
    rows = _scam_credits(tx, scams).groupBy("category", "month_start").agg(wei_sum("value").alias("total_value"))
    month_total = F.sum("total_value").over(Window.partitionBy("month_start"))
    out = rows.withColumn("month_total", month_total.cast("decimal(38,0)"))
    share = F.when(F.col("month_total") != 0, F.col("total_value").cast("double") / F.col("month_total").cast("double"))
    return order_small(out, "month_start", "category").select(
        "category", month_label_of("month_start").alias("month"), "total_value", "month_total", share.alias("share")
    )


def _scam_addresses(scams: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return bounded_broadcast(scam_rows(scams, columns), bound=scams)


def scam_victims(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Every address that paid a scam address: payments, wei paid, reports hit, first payment.

    Each payment counts once however many reports list its recipient.
    """
    rows = tx.where(
        F.col("from_address").isNotNull() & F.col("to_address").isNotNull() & F.col("value").isNotNull()
    )
    addresses = _scam_addresses(scams)
    payments = rows.join(addresses, rows["to_address"] == addresses["_scam_address"], "left_semi")
    stats = payments.groupBy("from_address").agg(
        F.count(F.lit(1)).alias("payments"),
        wei_sum("value").alias("total_paid"),
        F.min("block_timestamp").alias("first_payment"),
    )
    pairs = payments.select("from_address", "to_address").distinct()
    reports_listed = _scam_addresses(scams, ["id"])
    hit = pairs.join(reports_listed, pairs["to_address"] == reports_listed["_scam_address"])
    reports = hit.groupBy("from_address").agg(F.countDistinct("id").alias("reports"))
    return stats.join(reports, "from_address", "left").select(
        "from_address", "payments", "total_paid", F.coalesce("reports", F.lit(0)).alias("reports"), "first_payment"
    )


def scam_report_summary(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per scam report: addresses listed, payments, victims, wei taken, first and last payment."""
    reports = scams.groupBy(F.col("id").alias("scam_id")).agg(
        F.min("category").alias("category"),
        F.min("status").alias("status"),
        F.countDistinct("address").alias("addresses"),
    )
    rows = tx.where(F.col("to_address").isNotNull() & F.col("value").isNotNull())
    listed = _scam_addresses(scams, ["id"])
    paid = rows.join(listed, rows["to_address"] == listed["_scam_address"])
    stats = paid.groupBy(F.col("id").alias("scam_id")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("from_address").alias("victims"),
        wei_sum("value").alias("total_value"),
        F.min("block_timestamp").alias("first_payment"),
        F.max("block_timestamp").alias("last_payment"),
    )
    out = reports.join(stats, "scam_id", "left")
    return order_small(out, "scam_id").select(
        "scam_id",
        "category",
        "status",
        "addresses",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("victims", F.lit(0)).alias("victims"),
        F.coalesce("total_value", _zero_wei()).alias("total_value"),
        "first_payment",
        "last_payment",
    )


def scam_outflows_monthly(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Wei leaving scam addresses per category (as stored) and UTC month.

    An outflow adds its value once to each distinct category listing its sender.
    """
    rows = tx.where(
        F.col("from_address").isNotNull() & F.col("value").isNotNull() & F.col("block_timestamp").isNotNull()
    )
    listed = _scam_addresses(scams, ["category"])
    out = rows.join(listed, rows["from_address"] == listed["_scam_address"])
    agg = out.groupBy("category", month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("outflows"),
        wei_sum("value").alias("total_value"),
        F.countDistinct("to_address").alias("recipients"),
    )
    return order_small(agg, "category", "month_start").select(
        "category", month_label_of("month_start").alias("month"), "outflows", "total_value", "recipients"
    )


def scam_takings_around_offline(tx: DataFrame, scams: DataFrame, changes: DataFrame, days: int = 30) -> DataFrame:
    """Scam takings per category and span of ``days`` before or after a report first went away.

    Period 0 starts when the report's status first became 'Offline' or
    'Inactive', period -1 ends there.  Reports that never did are left out.
    A payment credits every distinct report row that lists its recipient.
    """
    gone = changes.where(F.col("status").isin("Offline", "Inactive") & F.col("changed_at").isNotNull())
    gone = gone.groupBy("id").agg(F.min("changed_at").alias("offline_at"))
    listed = bounded_broadcast(scam_rows(scams, ["id", "category", "status"]).join(gone, "id"))
    rows = tx.where("value IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL")
    credited = rows.select("to_address", "value", "block_timestamp").join(listed, F.col("to_address") == F.col("_scam_address"))
    period = F.floor((F.col("block_timestamp") - F.col("offline_at")) / (86400 * days)).alias("period")
    return credited.groupBy("category", period).agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("id").alias("reports"), wei_sum("value").alias("total_value")
    )


def _status_spans(changes: DataFrame) -> DataFrame:
    """Per report the spans of time that each status held, ``since`` to ``until``, the time before the first one included.

    Of several changes at one second the last in string order counts; changes without a time don't.
    """
    dated = changes.where(F.col("changed_at").isNotNull()).groupBy("id", F.col("changed_at").alias("since"))
    dated = dated.agg(F.max("status").alias("status_then"))
    until = F.lead("since").over(Window.partitionBy("id").orderBy("since")).alias("until")
    first = dated.groupBy("id").agg(F.min("since").alias("until"))
    unknown = first.select("id", F.lit(None).cast("long").alias("since"), F.lit(None).cast("string").alias("status_then"), "until")
    return dated.select("id", "since", "status_then", until).unionByName(unknown)


def scam_status_at_payment(tx: DataFrame, scams: DataFrame, changes: DataFrame) -> DataFrame:
    """Scam takings per category, month and the status that the report had when the payment arrived.

    ``status_then`` is NULL before a report's first change and for reports
    without history.  Credits are those of ``scam_value_by_category_month``, whose
    totals are the sums over ``status_then``.
    """
    listed = scam_rows(scams, ["id", "category", "status"]).join(_status_spans(changes), "id", "left")
    listed = bounded_broadcast(listed.select("_scam_address", "category", "status_then", "since", "until"))
    rows = tx.where("value IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL")
    then = F.coalesce(F.col("since") <= F.col("block_timestamp"), F.lit(True)) & F.coalesce(
        F.col("block_timestamp") < F.col("until"), F.lit(True)
    )
    credited = rows.select("to_address", "value", "block_timestamp").join(listed, (F.col("to_address") == F.col("_scam_address")) & then)
    totals = credited.groupBy("category", "status_then", month_start("block_timestamp").alias("_month")).agg(
        F.count(F.lit(1)).alias("payments"), wei_sum("value").alias("total_value")
    )
    return totals.select("category", "status_then", month_label_of("_month").alias("month"), "payments", "total_value")


def top_self_transfers(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses that sent the most wei to themselves (self-transfers only)."""
    rows = filter_self_transfers(tx).where(F.col("value").isNotNull())
    totals = rows.groupBy("from_address").agg(wei_sum("value").alias("total_value"))
    ranked = top_k_ranked(totals, "total_value", k, ["from_address"])
    return ranked.select("from_address", F.col("from_address").alias("to_address"), "total_value", "rank")


def self_transfers_monthly(tx: DataFrame) -> DataFrame:
    """Self-transfers per UTC month: rows, exact wei (0 if none) and distinct addresses."""
    rows = filter_self_transfers(tx).where(F.col("block_timestamp").isNotNull())
    agg = rows.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(wei_sum("value"), _zero_wei()).alias("total_value"),
        F.countDistinct("from_address").alias("addresses"),
    )
    return order_small(agg, "month_start").select(
        month_label_of("month_start").alias("month"), "tx_count", "total_value", "addresses"
    )


def scam_series_from_grains(grains: DataFrame) -> dict[str, DataFrame]:
    """The category, category-month and category-status-month takings from ``scam_takings_three_grains``."""
    def grain(name: str) -> DataFrame:
        return grains.where(F.col("grain") == name)

    by_category = dense_rank_by(grain("category").select("category", "total_value"), "total_value")
    return {
        "scam_value_by_category": order_small(by_category, "rank", "category"),
        "scam_value_by_category_month": order_small(grain("category_month"), "category", "month_start").select(
            "category", "month", "total_value"
        ),
        "scam_value_by_status_month": order_small(
            grain("category_status_month"), "category", "status", "month_start"
        ).select("category", "status", "month", "total_value"),
    }


def report_operators(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Which operator each scam report belongs to: ``id`` and ``operator``, the smallest id of its reports.

    Reports that list the same address belong together, and so do those between
    whose addresses value moved.  Each address stands for its smallest report,
    so links grow with the addresses, not with pairs of reports.
    """
    listed = scams.where("id IS NOT NULL AND address IS NOT NULL").select("id", "address").distinct()
    owner = listed.groupBy("address").agg(F.min("id").alias("owner"))
    shared = listed.join(owner, "address").select(F.col("id").alias("src"), F.col("owner").alias("dst"))
    owner = bounded_broadcast(owner, bound=scams)
    moves = tx.where("value > 0").select("from_address", "to_address")
    moves = moves.join(owner.select(F.col("address").alias("to_address"), F.col("owner").alias("dst")), "to_address")
    moves = moves.join(owner.select(F.col("address").alias("from_address"), F.col("owner").alias("src")), "from_address")
    links = shared.unionByName(moves.select("src", "dst")).where("src != dst").distinct()
    reports = scams.where("id IS NOT NULL").select("id").distinct()
    return connected_components(reports, links).withColumnRenamed("label", "operator")


def operator_takings(tx: DataFrame, scams: DataFrame, operators: DataFrame) -> DataFrame:
    """What each operator of scams took from others, every payment counted once.

    ``operators`` comes from ``report_operators``.  Payments between addresses of
    one operator are not takings.
    """
    members = scams.join(operators, "id")
    sizes = operators.groupBy("operator").agg(F.count("*").alias("reports"))
    owned = members.where("address IS NOT NULL").select("address", "operator").distinct()
    counted = owned.groupBy("operator").agg(F.count("*").alias("addresses"))
    owned = bounded_broadcast(owned, bound=scams)
    payments = tx.where("value IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL")
    payments = payments.select("from_address", "to_address", "value").join(owned.withColumnRenamed("address", "to_address"), "to_address")
    senders = owned.select(F.col("address").alias("from_address"), F.col("operator").alias("_sender"))
    payments = payments.join(senders, "from_address", "left").where(~F.col("_sender").eqNullSafe(F.col("operator")))
    # Summed per victim first, so that a busy operator's payments are not gathered in one task.
    victims = payments.groupBy("operator", "from_address").agg(F.count("*").alias("n"), wei_sum("value").alias("value"))
    taken = victims.groupBy("operator").agg(
        F.sum("n").alias("takings"), F.count("from_address").alias("victims"), wei_sum("value").alias("total_value")
    )
    none = lambda name, kind="long": F.coalesce(F.col(name), F.lit(0).cast(kind)).alias(name)
    return sizes.join(counted, "operator", "left").join(taken, "operator", "left").select(
        "operator", "reports", none("addresses"), none("takings"), none("victims"), none("total_value", "decimal(38,0)")
    )
