"""Iterative graph algorithms over edge DataFrames.

Every round is a join plus an aggregation; the running state is
checkpointed to the session's shared checkpoint folder so lineage stays
short and a lost executor only repeats the current round.  Convergence is
tested with a small aggregate, never by collecting the graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import joins
from ledgerloom.sources.results import shared_dir
from ledgerloom.sources.scratch import Scratch


# A small graph is worked on by few tasks, however many partitions a shuffle has; a round has many short stages.
EDGES_PER_TASK = 200_000

# Largest table, in estimated bytes, that a round broadcasts.  Rounds add up, and each table passes through Spark's
# driver, so this is far less than for a single join.
ROUND_BROADCAST_BYTES = 8 * 1024 * 1024


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame) -> bool:
    """True when every round may broadcast a table like ``df``."""
    return joins.fits_broadcast(df, ROUND_BROADCAST_BYTES // joins.row_bytes(df.schema))


def for_round(df: DataFrame, fits: bool) -> DataFrame:
    """``df`` to be joined in a round: broadcast if it ``fits``, else always by shuffle."""
    return F.broadcast(df) if fits else df.hint("shuffle_hash")


def number_nodes(nodes: DataFrame, links: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Nodes with a number each, rising in the order of ``nodes``, and ``links`` with numbers ``a`` and ``b`` for ``src`` and ``dst``."""
    nodes = scratch.save(nodes.select("id", F.monotonically_increasing_id().alias("node")), "nodes")
    links = links.join(nodes.withColumnsRenamed({"id": "src", "node": "a"}), "src").join(
        nodes.withColumnsRenamed({"id": "dst", "node": "b"}), "dst"
    )
    return nodes, scratch.save(links.drop("src", "dst"), "links")


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest id of each linked node's component: columns ``id`` and ``label``.

    ``edges`` has columns ``src`` and ``dst`` (direction ignored); nodes
    without a link to another node are left out.  Each round hangs every
    node's larger neighbours onto its smallest neighbour, then its smaller
    ones, which turns components into stars in a logarithmic number of rounds.
    Only minima are gathered per node, and the joins carry one row per edge,
    so a node with very many neighbours can be split between tasks.
    """
    scratch = Scratch(edges.sparkSession, "components")
    tasks = 1 + edges.count() // EDGES_PER_TASK
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    links = scratch.save(edges.select(larger, smaller).where("src != dst").distinct().coalesce(tasks), "links")
    for _ in range(max_rounds):
        # Every node's smallest neighbour or itself; at the end all links lead to nodes that are their own.
        ends = links.select("src", F.col("dst").alias("low")).unionByName(links.select(F.col("dst").alias("src"), F.col("dst").alias("low")))
        lowest = scratch.save(ends.groupBy("src").agg(F.min("low").alias("low")).coalesce(tasks), "lowest")
        fits = fits_broadcast(lowest)
        ends = lowest.select(F.col("src").alias("dst"), F.col("low").alias("_low"))
        hung = links.join(for_round(ends, fits), "dst").join(for_round(lowest, fits), "src")
        if hung.where("low != dst OR _low != dst").isEmpty():
            return lowest.select(F.col("src").alias("id"), F.col("low").alias("label"))
        hung = hung.select("src", F.col("_low").alias("dst"))
        again = scratch.save(hung.groupBy("src").agg(F.min("dst").alias("low")).coalesce(tasks), "again")
        moved = F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst"))
        hung = hung.join(for_round(again, fits), "src").select(moved.alias("src"), F.col("low").alias("dst"))
        # Repeated links are harmless; a large graph shrinks by dropping them.
        old, links = links, scratch.save(hung if fits else hung.distinct(), "links")
        scratch.drop(old, lowest, again)
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Weakly connected components, labelled by the smallest node id of each.

    ``nodes`` has column ``id``; ``edges`` columns ``src`` and ``dst``
    (direction ignored).  A node without links is its own component.
    """
    labels = component_labels(edges, max_rounds)
    return nodes.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of nodes that can all reach each other: ``id`` and ``label``, for nodes in a group of two or more.

    ``edges`` has columns ``src`` and ``dst``.  Nodes are numbered so that well
    linked ones come last.  Each round passes the largest number along the
    edges and against them; a node that the same number reaches both ways is in
    that node's group.  Links between nodes that differ in either number lie in
    no cycle and go, the rest is looked at again.  The first pass finds the
    giant group in about as many rounds as it has steps across.
    """
    scratch = Scratch(edges.sparkSession, "cycles")
    links = edges.where("src != dst").select("src", "dst").distinct()
    sent = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("_out"))
    got = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("_in"))
    nodes, links = number_nodes(sent.join(got, "id").orderBy(F.col("_out") * F.col("_in"), "id"), links, scratch)
    groups = []
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
        labels = scratch.save(ends.select("node", F.col("node").alias("ahead"), F.col("node").alias("back")), "labels")
        moved, fits = True, fits_broadcast(labels)
        while moved:
            known = for_round(labels, fits)
            none = F.lit(None).cast("long")
            along = links.join(known, F.col("a") == F.col("node")).select(F.col("b").alias("node"), F.col("ahead").alias("_ahead"), none.alias("_back"))
            against = links.join(known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), none.alias("_ahead"), F.col("back").alias("_back"))
            best = along.unionByName(against).groupBy("node").agg(F.max("_ahead").alias("_ahead"), F.max("_back").alias("_back"))
            spread = labels.join(best, "node").select(
                "node",
                F.greatest("ahead", "_ahead").alias("ahead"),
                F.greatest("back", "_back").alias("back"),
                (F.coalesce(F.col("_ahead") > F.col("ahead"), F.lit(False)) | F.coalesce(F.col("_back") > F.col("back"), F.lit(False))).alias("moved"),
            )
            old, labels = labels, scratch.save(spread, "labels")
            scratch.drop(old)
            moved = not labels.where("moved").isEmpty()
        groups.append(labels.where("ahead = back").select("node", F.col("ahead").alias("label")))
        known = labels.drop("moved")
        kept = links.join(for_round(known.withColumnsRenamed({"node": "a", "ahead": "ahead_a", "back": "back_a"}), fits), "a").join(
            for_round(known.withColumnsRenamed({"node": "b", "ahead": "ahead_b", "back": "back_b"}), fits), "b"
        )
        old, links = links, scratch.save(kept.where("ahead_a = ahead_b AND back_a = back_b AND ahead_a != back_a").select("a", "b"), "links")
        scratch.drop(old)
    if not groups:
        return nodes.select("id", F.col("node").alias("label")).limit(0)
    found = reduce(DataFrame.unionByName, groups)
    several = found.where("node != label").select("label").distinct()
    return found.join(several, "label", "left_semi").join(nodes, "node").select("id", "label")


def core_numbers(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """How deep each node sits in the graph: ``id``, ``neighbours`` and ``core``, for nodes with a link.

    ``edges`` has columns ``src`` and ``dst``; direction, repeats and links to
    oneself don't matter.  A node's core number is the greatest k for which it is
    in a set of nodes with k neighbours each inside the set.  Every node starts
    with its number of neighbours; each round lowers it to the greatest h for
    which h neighbours still have at least h, until nothing changes.  Neighbours
    are counted per value, so a busy node gathers a short table and not its links.
    """
    scratch = Scratch(edges.sparkSession, "cores")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = scratch.save(both.where("src != dst").distinct(), "pairs")
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))
    nodes, links = number_nodes(degrees, links, scratch)
    cores = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("neighbours"))
    cores = scratch.save(cores.withColumn("core", F.col("neighbours")), "cores")
    fits = fits_broadcast(cores)
    highest_first = Window.partitionBy("node").orderBy(F.desc("core"))
    for _ in range(max_rounds):
        known = for_round(cores.select(F.col("node").alias("b"), "core"), fits)
        levels = links.join(known, "b").groupBy(F.col("a").alias("node"), "core").agg(F.count("*").alias("_n"))
        lowered = levels.withColumn("_n", F.sum("_n").over(highest_first)).groupBy("node").agg(F.max(F.least("core", "_n")).alias("_new"))
        lowered = cores.join(for_round(lowered, False), "node").select("node", "neighbours", F.col("_new").alias("core"), (F.col("_new") < F.col("core")).alias("lowered"))
        old, cores = cores, scratch.save(lowered, "cores")
        scratch.drop(old)
        if cores.where("lowered").isEmpty():
            return nodes.join(cores, "node").select("id", "neighbours", "core")
    raise RuntimeError(f"core numbers did not settle in {max_rounds} rounds")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of weighted directed edges (columns ``src``, ``dst``, ``weight``).

    Mass of nodes without out-edges is spread evenly over all nodes, so the
    ranks sum to 1.  Iterates until no node's rank changes by more than
    ``tolerance`` of its value in a round; the remaining error is then at
    most about ``tolerance * damping / (1 - damping)`` relative, whatever
    the number of nodes.
    """
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
    )
    has_out = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    start = nodes.join(has_out, "id", "left").select(
        "id", F.lit(1.0 / n).alias("pr"), F.coalesce("_has_out", F.lit(False)).alias("has_out")
    )
    ranks = _cut(start)
    for _ in range(max_rounds):
        dangling = ranks.where(~F.col("has_out")).agg(
            F.coalesce(F.sum("pr"), F.lit(0.0)).alias("_dangling")
        ).withColumn("_k", F.lit(1))
        flow = links.join(ranks.select(F.col("id").alias("src"), "pr"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("pr") * F.col("share")).alias("_in")
        )
        base = (1.0 - damping) / n
        updated = (
            ranks.select("id", "has_out", F.col("pr").alias("_old"), F.lit(1).alias("_k"))
            .join(flow, "id", "left")
            .join(F.broadcast(dangling), "_k", "left")
            .select(
                "id",
                "has_out",
                (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_dangling") / n)).alias("pr"),
                "_old",
            )
        )
        updated = _cut(updated)
        delta = updated.agg(F.max(F.abs(F.col("pr") - F.col("_old")) / F.col("pr"))).first()[0]
        ranks = updated.drop("_old")
        if delta < tolerance:
            return ranks.select("id", "pr")
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")


def reach_within(seeds: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Shortest directed hop count (0 for seeds) of every node within ``hops`` of a seed.

    Breadth-first: each round joins the frontier to the edges and drops nodes
    already reached.
    """
    reached = _cut(seeds.select("id").distinct().withColumn("hop", F.lit(0)))
    frontier = reached.select("id")
    for hop in range(1, hops + 1):
        step = frontier.join(edges.withColumnRenamed("src", "id"), "id").select(F.col("dst").alias("id")).distinct()
        fresh = step.join(reached.select("id"), "id", "left_anti")
        fresh = _cut(fresh)
        reached = _cut(reached.unionByName(fresh.withColumn("hop", F.lit(hop))))
        frontier = fresh
    return reached
