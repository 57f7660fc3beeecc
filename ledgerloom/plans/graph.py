"""The transfer graph: addresses as nodes, transactions as directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import wei_sum
from ledgerloom.operators import graph as g
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch


def _edges(tx: DataFrame) -> DataFrame:
    """Distinct directed edges between different addresses with their row counts."""
    rows = tx.where(
        F.col("from_address").isNotNull() & F.col("to_address").isNotNull() & (F.col("from_address") != F.col("to_address"))
    )
    return rows.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def _nodes(tx: DataFrame) -> DataFrame:
    """Distinct non-NULL addresses seen as sender or recipient."""
    ids = tx.select(F.col("from_address").alias("id")).unionByName(tx.select(F.col("to_address").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def round_trip_pairs(tx: DataFrame) -> DataFrame:
    """Pairs of different addresses that sent value both ways.

    Each row is keyed by its unordered pair with a direction flag, and the
    pairs are summed in one aggregation (no self-join of the edge list).
    """
    rows = tx.where(
        F.col("from_address").isNotNull()
        & F.col("to_address").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("from_address") != F.col("to_address"))
    )
    forward = F.col("from_address") < F.col("to_address")
    keyed = rows.select(
        F.least("from_address", "to_address").alias("address_a"),
        F.greatest("from_address", "to_address").alias("address_b"),
        forward.alias("_ab"),
        "value",
    )
    out = keyed.groupBy("address_a", "address_b").agg(
        F.count(F.when(F.col("_ab"), 1)).alias("tx_ab"),
        F.count(F.when(~F.col("_ab"), 1)).alias("tx_ba"),
        F.coalesce(wei_sum(F.when(F.col("_ab"), F.col("value"))), F.lit(0).cast("decimal(38,0)")).alias("value_ab"),
        F.coalesce(wei_sum(F.when(~F.col("_ab"), F.col("value"))), F.lit(0).cast("decimal(38,0)")).alias("value_ba"),
    )
    return out.where((F.col("tx_ab") > 0) & (F.col("tx_ba") > 0))


def _open_triangles(links: DataFrame) -> DataFrame:
    """Pairs ``y``, ``z`` of higher partners of ``x`` between which value can pass through ``x``.

    ``links`` join a ``low`` number to a ``high`` one, with the transfers that
    ``rise`` and ``fall``.  ``to_y`` and ``to_z`` count those on the way from z
    over x to y and back; NULL if there is no such way.
    """
    near = links.select(F.col("low").alias("x"), F.col("high").alias("y"), F.col("rise").alias("xy"), F.col("fall").alias("yx"))
    far = links.select(F.col("low").alias("x"), F.col("high").alias("z"), F.col("rise").alias("xz"), F.col("fall").alias("zx"))
    to_y, to_z = F.expr("IF(xy > 0 AND zx > 0, xy + zx, NULL)"), F.expr("IF(xz > 0 AND yx > 0, xz + yx, NULL)")
    wedges = near.join(far, "x").where("y < z AND (xy > 0 AND zx > 0 OR xz > 0 AND yx > 0)")
    return wedges.select("x", "y", "z", to_y.alias("to_y"), to_z.alias("to_z"))


def transfer_triangles(tx: DataFrame) -> DataFrame:
    """Directed three-address cycles a -> b -> c -> a, written once with a the smallest.

    Addresses are numbered by their number of partners, so every triangle is
    listed once, at its lowest corner, and no corner pairs more than about
    sqrt(2m) partners: busy hub addresses rank highest and are never the corner
    whose pairs are formed.  A pair is formed only if value can go round
    through the corner, from one partner to the other.
    """
    up = F.col("src") < F.col("dst")
    pairs = _edges(tx).groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.sum(F.when(up, F.col("weight")).otherwise(0)).alias("uv"), F.sum(F.when(up, 0).otherwise(F.col("weight"))).alias("vu")
    )
    scratch = Scratch(tx.sparkSession, "triangles")
    pairs = scratch.save(pairs.withColumnsRenamed({"u": "src", "v": "dst"}), "pairs")
    ends = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    partners = ends.groupBy("id").agg(F.count("*").alias("_partners")).orderBy("_partners", "id")
    nodes, links = g.number_nodes(partners, pairs, scratch)

    rises = F.col("a") < F.col("b")
    links = links.select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"),
        F.when(rises, F.col("uv")).otherwise(F.col("vu")).alias("rise"), F.when(rises, F.col("vu")).otherwise(F.col("uv")).alias("fall"),
    )
    closed = _open_triangles(links).join(links.select(F.col("low").alias("y"), F.col("high").alias("z"), F.col("rise").alias("yz"), F.col("fall").alias("zy")), ["y", "z"])
    # A triangle with transfers both ways on all sides holds two cycles.
    ways = F.expr("ARRAY(STRUCT(y AS second, z AS third, to_y + yz AS edge_tx, yz > 0 AS goes), STRUCT(z AS second, y AS third, to_z + zy AS edge_tx, zy > 0 AS goes))")
    cycles = closed.select("x", F.inline(ways)).where("goes AND edge_tx IS NOT NULL")
    for number, name in (("x", "p"), ("second", "q"), ("third", "r")):
        cycles = cycles.join(nodes.select(F.col("node").alias(number), F.col("id").alias(name)), number)
    first = F.least("p", "q", "r")
    turned = F.when(first == F.col("p"), F.array("p", "q", "r")).when(first == F.col("q"), F.array("q", "r", "p")).otherwise(F.array("r", "p", "q"))
    return cycles.select(turned.alias("_c"), "edge_tx").select(
        F.col("_c")[0].alias("address_a"), F.col("_c")[1].alias("address_b"), F.col("_c")[2].alias("address_c"), "edge_tx"
    )


def address_components(tx: DataFrame) -> DataFrame:
    """Weakly connected groups of addresses; ``component`` is the group's smallest address."""
    nodes = _nodes(tx)
    edges = tx.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    )
    labels = g.connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("address"), F.col("label").alias("component"), "component_size"
    )


def transfer_cycles(tx: DataFrame) -> DataFrame:
    """Addresses from which transferred value can come back, by group, with what they sent and got inside it.

    A group's addresses can all reach each other through transfers of value,
    whatever their times.  Transfers are summed per pair of addresses first.
    """
    moves = tx.where((F.col("value") > 0) & (F.col("from_address") != F.col("to_address")))
    pairs = moves.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(wei_sum("value").alias("value"))
    pairs = Scratch(tx.sparkSession, "pairs").save(pairs, "values")
    members = g.strong_components(pairs)
    groups = members.groupBy("label").agg(F.min("id").alias("group_address"), F.count("*").alias("group_size"))

    inside = pairs.join(members.withColumnsRenamed({"id": "src", "label": "_from"}), "src").join(
        members.withColumnsRenamed({"id": "dst", "label": "_to"}), "dst"
    ).where("_from = _to")
    sent = inside.groupBy(F.col("src").alias("id")).agg(wei_sum("value").alias("sent_inside"))
    received = inside.groupBy(F.col("dst").alias("id")).agg(wei_sum("value").alias("received_inside"))
    return members.join(bounded_broadcast(groups), "label").join(sent, "id").join(received, "id").select(
        F.col("id").alias("address"), "group_address", "group_size", "sent_inside", "received_inside"
    )


def address_core_number(tx: DataFrame) -> DataFrame:
    """How deep each address sits in the transfer network, 0 for one without another as partner."""
    cores = g.core_numbers(_edges(tx))
    none = F.lit(0).cast("long")
    return _nodes(tx).join(cores, "id", "left").select(
        F.col("id").alias("address"), F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("core", none).alias("core_number")
    )


def address_pagerank(tx: DataFrame) -> DataFrame:
    """PageRank of addresses over edges weighted by transaction count (damping 0.85)."""
    ranks = g.pagerank(_nodes(tx), _edges(tx))
    return ranks.select(F.col("id").alias("address"), F.col("pr").alias("pagerank"))


def scam_taint_reach(tx: DataFrame, scams: DataFrame, hops: int = 3) -> DataFrame:
    """Addresses reached from reported scam addresses within ``hops`` value-carrying transfers."""
    seeds = scams.where(F.col("address").isNotNull()).select(F.col("address").alias("id")).distinct()
    edges = (
        tx.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull() & (F.col("value") > 0))
        .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
        .distinct()
    )
    reached = g.reach_within(bounded_broadcast(seeds, bound=scams), edges, hops)
    return reached.select(F.col("id").alias("address"), F.col("hop").cast("int"))
