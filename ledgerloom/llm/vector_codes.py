"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds of assigning parts to entries and
moving entries to the mean of their parts.  Each round compares two trees, one
over the parts of a block of vectors and one over the entries.  Bounds between
the boxes of two nodes rule out most combinations; a node of parts with one
entry left is assigned whole through its cached sums, and only what stays
uncertain down to the leaves is compared part by part.  All of it is integer
arithmetic, so results don't depend on how Spark deals the rows.

The trees of each block are built once and written to the shared folder; a
round sends out the codebooks and brings back one sum per entry and component.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.groups import join_groups
from ledgerloom.sources.scratch import Scratch

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK_COMPONENTS = 1 << 20
LEAF_PARTS = 64

# Squared distances between components of up to this size fit 64-bit integers, in parts of up to 128 components.
LARGEST = 1 << 27


@dataclass
class Tree:
    """Points in the order of a balanced tree, with a box and the sums of every node.

    Level ``k`` has ``2**k`` nodes; ``cuts[k]`` are their borders in ``points``.  With leaves of one
    point there may be a last level that splits the remaining pairs.
    """

    order: np.ndarray
    points: np.ndarray
    cuts: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve every node across its widest side until nodes hold about ``leaf`` points, or exactly one."""
        order = np.arange(len(points))
        tree = cls(order, points, [], [], [], [])
        for level in range(max(0, (len(points) // leaf).bit_length() - 1) + 1):
            cuts = len(points) * np.arange(2**level + 1) // 2**level
            if level:
                # Points stay within their node's parent; the sort puts them in order of its widest side.
                parent = np.repeat(np.arange(len(widest)), np.diff(tree.cuts[-1]))
                along = tree.points[np.arange(len(points)), widest[parent]]
                sort = np.lexsort((along, parent))
                tree.order, tree.points = tree.order[sort], tree.points[sort]
            tree.cuts.append(cuts)
            tree.low.append(np.minimum.reduceat(tree.points, cuts[:-1]))
            tree.high.append(np.maximum.reduceat(tree.points, cuts[:-1]))
            widest = np.argmax(tree.high[-1] - tree.low[-1], axis=1)
        if leaf == 1 and len(cuts) <= len(points):
            tree.cuts.append(np.arange(len(points) + 1))
            tree.low.append(tree.points)
            tree.high.append(tree.points)
        # Sorting for a level keeps every earlier node's points together, so sums can wait for the final order.
        tree.sums = [np.add.reduceat(tree.points, cuts[:-1]) for cuts in tree.cuts]
        return tree


@dataclass
class Assignment:
    """Entries of whole nodes of a tree, and of single points."""

    nodes: list[tuple[int, np.ndarray, np.ndarray]]
    points: np.ndarray
    entries: np.ndarray

    def entry_sums(self, tree: Tree, entries: int) -> np.ndarray:
        """Per entry the number of its points, then their sums."""
        sums = np.zeros((entries, tree.points.shape[1] + 1), np.int64)
        for level, nodes, chosen in self.nodes:
            np.add.at(sums[:, 0], chosen, np.diff(tree.cuts[level])[nodes])
            np.add.at(sums[:, 1:], chosen, tree.sums[level][nodes])
        sums[:, 0] += np.bincount(self.entries, minlength=entries)
        np.add.at(sums[:, 1:], self.entries, tree.points[self.points])
        return sums

    def per_point(self, tree: Tree) -> np.ndarray:
        """The entry of every point, in tree order."""
        found = np.empty(len(tree.points), np.int64)
        for level, nodes, chosen in self.nodes:
            points, node = _runs(tree.cuts[level][nodes], tree.cuts[level][nodes + 1])
            found[points] = chosen[node]
        found[self.points] = self.entries
        return found


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``starts`` to ``ends``, and the range each comes from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), source


def _children(tree: Tree, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that ``nodes`` are split into on the next level, and which one each comes from."""
    borders, below = tree.cuts[level], tree.cuts[level + 1]
    return _runs(np.searchsorted(below, borders[nodes]), np.searchsorted(below, borders[nodes + 1]))


def assign(tree: Tree, entries: np.ndarray) -> Assignment:
    """The nearest of ``entries`` for every point of ``tree``; of equally near ones the first."""
    book = Tree.build(entries, 1)
    whole = []
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs that may hold a nearest entry
    last, last_group = len(tree.cuts) - 1, len(book.cuts) - 1
    for depth in range(max(last, last_group) + 1):
        level, group_level = min(depth, last), min(depth, last_group)
        low, high = tree.low[level][node], tree.high[level][node]
        group_low, group_high = book.low[group_level][group], book.high[group_level][group]
        least = (np.maximum(0, np.maximum(low - group_high, group_low - high)) ** 2).sum(axis=1)
        most = (np.maximum(high - group_low, group_high - low) ** 2).sum(axis=1)
        bound = np.full(len(tree.low[level]), np.iinfo(np.int64).max)
        np.minimum.at(bound, node, most)
        near = least <= bound[node]
        node, group = node[near], group[near]

        if group_level == last_group:
            sure = np.bincount(node, minlength=len(bound))[node] == 1
            whole.append((level, node[sure], book.order[group[sure]]))
            node, group = node[~sure], group[~sure]
        if depth < last_group:
            group, source = _children(book, depth, group)
            node = node[source]
        if depth < last:
            node, source = _children(tree, depth, node)
            group = group[source]

    # Leaves with several entries left: each point against those entries, less its own square, which they share.
    entry = book.order[group]
    sort = np.lexsort((entry, node))
    leaves, first = np.unique(node[sort], return_index=True)
    squares = (entries**2).sum(axis=1)
    nearest = [np.empty(0, np.int64)]
    for at, left in zip(leaves, np.split(entry[sort], first[1:])):
        points = tree.points[tree.cuts[-1][at] : tree.cuts[-1][at + 1]]
        nearest.append(left[(squares[left] - 2 * points @ entries[left].T).argmin(axis=1)])
    points, _ = _runs(tree.cuts[-1][leaves], tree.cuts[-1][leaves + 1])
    return Assignment(whole, points, np.concatenate(nearest))


def _blocks(width: int, parts: int, scale: int):
    """Rows of vectors into blocks: the trees of every part in ``trees``, and what to return of each row in ``rows``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_COMPONENTS // width)
        for batch in batches:
            for start in range(0, len(batch), size):
                block = batch.slice(start, size)
                values = block.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                points = np.floor(values * scale).astype(np.int64).reshape(len(block), parts, width // parts)
                trees = [Tree.build(np.ascontiguousarray(points[:, part]), LEAF_PARTS) for part in range(parts)]
                rows = pa.ListArray.from_arrays([0, len(block)], block.column("row"))
                yield pa.RecordBatch.from_pydict({"trees": pa.array([pickle.dumps(trees, 5)], pa.binary()), "rows": rows})

    return build


def _sums(codebooks: list[np.ndarray]):
    """Blocks into sums: per part, entry and component; component 0 counts the parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("trees"):
                trees = pickle.loads(block.as_py())
                sums = np.stack([assign(tree, book).entry_sums(tree, len(book)) for tree, book in zip(trees, codebooks)])
                total = sums if total is None else total + sums
        if total is not None:
            part, entry, component = (at.ravel() for at in np.indices(total.shape))
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "component": component, "total": total.ravel()})

    return add


def _codes(codebooks: list[np.ndarray]):
    """Blocks into the code and the error of each of their rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.column("trees")):
                trees = pickle.loads(block.as_py())
                codes = np.empty((len(trees[0].order), len(trees)), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, (tree, book) in enumerate(zip(trees, codebooks)):
                    entry = assign(tree, book).per_point(tree)
                    codes[tree.order, part] = entry
                    error[tree.order] += ((tree.points - book[entry]) ** 2).sum(axis=1)
                digits = [code.tobytes().hex() for code in codes]
                rows = batch.column("rows").slice(at, 1).flatten()
                yield pa.RecordBatch.from_pydict({"row": rows, "code": digits, "error": error})

    return encode


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of every vector, and the codebook of every part.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are
    rounded down to whole ``1 / scale``.  Returns ``vec_id``, ``code`` (two hex
    digits per part), ``error`` (squared distance to the coded vector) and
    ``label_error`` (its sum over the label; NULL is a label).

    The first entries are the parts of the vectors with the smallest
    ``vec_id``; fewer vectors make fewer entries, and an entry without parts
    stays where it is.  At most 256 entries.  Repeated rows count as often as
    they occur.  Left out are vectors that are NULL, hold a NULL, NaN, infinite
    or huge component (its scaled size over 2**27), or don't have as many
    components as the first vector; that number must be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-codes")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    kept = vectors.where(usable & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    schema = "vec_id long, code string, error long, label_error long"
    if not first:
        return spark.createDataFrame([], schema), []
    width = len(first[0][0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([row[0] for row in first if len(row[0]) == width]) * scale).astype(np.int64)
    codebooks = [np.ascontiguousarray(book) for book in np.split(start, parts, axis=1)]

    rows = kept.where(F.size("embedding") == width).select("embedding", F.struct("vec_id", "label").alias("row"))
    row_type = rows.schema["row"].dataType.simpleString()
    blocks = scratch.save(rows.mapInArrow(_blocks(width, parts, scale), f"trees binary, rows array<{row_type}>"), "trees")
    for _ in range(rounds):
        sums = blocks.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, component long, total long")
        sums = sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"))
        # One number per part, entry and component, however many vectors there are.
        totals = np.zeros((parts, len(codebooks[0]), width // parts + 1), np.int64)
        for part, entry, component, total in sums.collect():
            totals[part, entry, component] = total
        for book, total in zip(codebooks, totals):
            used = total[:, 0] > 0
            book[used] = total[used, 1:] // total[used, :1]

    coded = blocks.mapInArrow(_codes(codebooks), f"row {row_type}, code string, error long")
    coded = scratch.save(coded.select("row.vec_id", F.struct("row.label").alias("_label"), "code", "error"), "codes")
    labels = coded.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_size"))
    result = join_groups(coded, scratch.save(labels, "labels"), "_label", "_size")
    return result.select("vec_id", "code", "error", "label_error"), codebooks
