"""Near-duplicate documents through an LSH forest.

Each document is the set of its 5-word shingles.  Documents with equal sets
are one text from the start.  Every other text gets several min-hash
signatures ("trees"); each tree is a global order of the texts by signature,
in which a text's next neighbours are those with the longest common prefix.
Where texts are sparse a neighbour shares only the few levels that are asked
for, where they are dense it shares many: the depth adapts to the region, and
each text has a fixed number of neighbours per tree however large its group.

Neighbours are candidates only.  A link needs the full shingle sets to
overlap enough.  Sets are compared in passes, best candidates of each group
first, so that later passes skip candidates whose texts are already joined.

Where more texts share the least depth than a text has neighbours, a text may
be linked with one that stands further off.  Such a crowd is compared in full,
apart from texts that are joined by then: it is cut into units of bounded
size, and each unit counts the overlaps of its texts in one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import LOWER, mix, row_ids, run_hashes, span_hashes, text_blocks, word_spans
from ledgerloom.operators.graph import component_labels
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
TREES = 12
LEVELS = 8
LEAST_LEVELS = 3  # a pair at the threshold shares these in one of the trees with probability 0.99999
NEIGHBOURS = 2
UNIT_TEXTS, UNIT_SHINGLES = 1024, 1 << 20  # on either side of a unit, about
PASSES = (1, 8, None)  # candidates compared per group in each pass; None: all that are left

_random = np.random.Generator(np.random.PCG64(5))
_FACTORS = _random.integers(0, 2**31, TREES * LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, TREES * LEVELS, dtype=np.uint32)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for block in text_blocks(texts):
        data = LOWER[block.data]
        starts, ends, bounds = word_spans(block)
        words = span_hashes(data, starts, ends)
        runs = run_hashes(words, SHINGLE_WORDS)
        for k in range(block.rows):
            first, last = bounds[k], bounds[k + 1]
            if last - first >= SHINGLE_WORDS:
                yield np.unique(runs[first : last - SHINGLE_WORDS + 1])
            else:
                yield run_hashes(words[first:last], last - first) if last > first else runs[:0]


def _signature(shingles: np.ndarray) -> bytes:
    """The smallest value of each hash function over the set, big-endian so that bytes sort like numbers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2048):
        part = (values[None, at : at + 2048] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest.astype(">u4").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in _shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(_signature(shingles) if len(shingles) else None)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in _shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that stand close in one sorted part of a tree and share enough levels.

    The first and last rows of the part come out too, without a partner, to be
    matched with those of the parts beside it.
    """
    names, rim = ["tree", "signature", "a", "b", "levels"], []
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is None:
            rim.append(table.slice(0, NEIGHBOURS))
        else:
            table = pa.concat_tables([held, table])
        fresh = 0 if held is None else held.num_rows
        held = table.slice(max(0, table.num_rows - NEIGHBOURS)).combine_chunks()
        trees = table["tree"].to_numpy()
        levels = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, LEVELS)
        ids = table["id"].to_numpy()
        for step in range(1, NEIGHBOURS + 1):
            if len(ids) <= step:
                continue
            shared = np.cumprod(levels[step:] == levels[:-step], axis=1).sum(axis=1)
            new = np.arange(step, len(ids)) >= fresh
            at = np.flatnonzero(new & (trees[step:] == trees[:-step]) & (shared >= LEAST_LEVELS))
            pair = np.sort(np.stack([ids[at], ids[at + step]]), axis=0)
            none = pa.nulls(len(at), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(trees[at]), none, pa.array(pair[0]), pa.array(pair[1]), pa.array(shared[at])], names)
    if held is not None:
        for table in (*rim, held):
            for part in table.to_batches():
                none = pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([part["tree"], part["signature"], part["id"], none, none], names)


def _candidates(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs ``a < b`` that are neighbours in some tree, with the levels they share over all trees."""
    width = 4 * LEVELS
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    forest = texts.select("id", "signature", trees)
    forest = forest.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("signature"), "id")
    order = ["tree", "signature", "id"]
    found = forest.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, "tree int, signature binary, a long, b long, levels long"
    )
    found = scratch.save(found, "neighbours")
    # A few rows per sorted part, in one order: the pairs that straddle two parts.
    rim = found.where("b IS NULL").select("tree", "signature", F.col("a").alias("id")).distinct()
    across = rim.coalesce(1).sortWithinPartitions(*order).mapInArrow(_neighbours, found.schema)
    pairs = found.unionByName(across).where("b IS NOT NULL AND a != b")
    return pairs.groupBy("a", "b").agg(F.sum("levels").alias("levels"))


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            names = ["a", "b", "src", "dst"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(linked, pa.bool_())], [*names, "linked"])

    return compare


def _merged(labels: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``labels`` after ``links`` have joined groups: ``src`` and ``dst`` are labels, or texts without one."""
    merged = scratch.save(component_labels(links), "merged")
    new = bounded_broadcast(merged.select(F.col("id").alias("label"), F.col("label").alias("_new")))
    known = labels.join(new, "label", "left").select("id", F.coalesce("_new", "label").alias("label"))
    return scratch.save(known.unionByName(merged.join(bounded_broadcast(labels.select("id")), "id", "left_anti")), "labels")


def _confirmed_groups(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Components of the candidate pairs whose full sets overlap enough: columns ``id`` and ``label``."""
    labels = pairs.select(F.col("a").alias("id"), F.col("a").alias("label")).limit(0)
    for most in PASSES:
        of = lambda side, group: bounded_broadcast(labels).select(F.col("id").alias(side), F.col("label").alias(group))
        groups = F.coalesce("src", "a").alias("src"), F.coalesce("dst", "b").alias("dst")
        open_pairs = pairs.join(of("a", "src"), "a", "left").join(of("b", "dst"), "b", "left").select("a", "b", "levels", *groups)
        open_pairs = scratch.save(open_pairs.where("src != dst"), "open")
        if open_pairs.isEmpty():
            break
        columns = ["a", "b", "src", "dst"]
        picked = open_pairs.select(columns)
        if most:
            best = F.max(F.struct("levels", *columns)).alias("best")
            slot = F.pmod(F.xxhash64("a", "b"), F.lit(most))
            picked = open_pairs.groupBy("src", slot).agg(best).select("best.*")
            picked = picked.union(open_pairs.groupBy("dst", slot).agg(best).select("best.*")).select(columns).distinct()
        both = picked.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        compared = scratch.save(both.mapInArrow(_compare(percent), "a long, b long, src long, dst long, linked boolean"), "compared")
        labels = _merged(labels, compared.where("linked"), scratch)
        pairs = open_pairs.select("a", "b", "levels").join(compared.select("a", "b"), ["a", "b"], "left_anti")
    return labels


def _units(texts: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """The crowds that aren't one group yet, dealt into units: who meets whom.

    Texts outside the largest group of a crowd are its guests.  They meet all
    texts of the crowd: each unit has a part of the guests and a part of all.
    """
    width, crowd = 4 * LEVELS, ["tree", "top"]
    named = texts.join(labels, "id", "left").select("id", "n_shingles", "signature", F.coalesce("label", "id").alias("group"))
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    members = named.select("id", "n_shingles", "group", "signature", trees).withColumn(
        "top", F.expr(f"substring(signature, tree * {width} + 1, {4 * LEAST_LEVELS})")
    ).drop("signature")
    groups = members.groupBy(*crowd, "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    crowds = groups.groupBy(*crowd).agg(
        F.max(F.struct("n", "size", "group")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size")
    ).where(f"n > {NEIGHBOURS + 1} AND most.n < n")
    parts = lambda n, size: F.ceil(F.greatest(n / UNIT_TEXTS, size / UNIT_SHINGLES))
    crowds = crowds.select(
        *crowd, F.col("most.group").alias("largest"), parts(F.col("n"), F.col("size")).alias("parts"),
        parts(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("guest_parts"),
    )
    met = members.join(bounded_broadcast(scratch.save(crowds, "crowds")), crowd)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*crowd, "id", "group"]
    hosts = met.select(*columns, F.lit(False).alias("guest"), own("parts").alias("part"), every("guest_parts").alias("guest_part"))
    guests = met.where("group != largest").select(*columns, F.lit(True).alias("guest"), every("parts").alias("part"), own("guest_parts").alias("guest_part"))
    return hosts.unionByName(guests)


def _unit_links(percent: int):
    def links(unit: pa.Table) -> pa.Table:
        """Links between the groups of a unit, none between texts already joined."""
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in unit["shingles"]]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")  # texts of similar size are one stretch
        known_groups, guest = unit["group"].to_numpy(), unit["guest"].to_numpy()
        groups, hosts = known_groups.copy(), order[~guest[order]]
        ends = np.cumsum(sizes)
        known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(numbers, ends[:-1])
        table, starts = np.concatenate([numbers[k] for k in hosts]), np.append(0, np.cumsum(sizes[hosts]))
        marked, found = np.zeros(len(known), bool), []
        for k in np.flatnonzero(guest):
            first = np.searchsorted(100 * sizes[hosts], percent * sizes[k])
            last = np.searchsorted(percent * sizes[hosts], 100 * sizes[k], "right")
            near = hosts[first:last]
            if (groups[near] == groups[k]).all():
                continue
            marked[numbers[k]] = True
            both = np.add.reduceat(marked[table[starts[first] : starts[last]]], starts[first:last] - starts[first], dtype=np.int64)
            marked[numbers[k]] = False
            for other in near[100 * both >= percent * (sizes[near] + sizes[k] - both)]:
                if groups[other] != groups[k]:
                    found.append((known_groups[k], known_groups[other]))
                    groups[groups == groups[other]] = groups[k]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    return links


def _with_crowds(texts: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``labels`` after every crowd has been compared in full."""
    units = _units(texts, labels, scratch).join(sets, "id")
    links = units.groupBy("tree", "top", "part", "guest_part").applyInArrow(_unit_links(percent), "src long, dst long")
    links = scratch.save(links, "crowd-links")
    return labels if links.isEmpty() else _merged(labels, links, scratch)


def near_duplicate_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near-duplicates of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Texts are linked if their shingle sets share at least ``percent`` percent
    of their union.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest linked ``doc_id``, over any number of links) and ``kept`` (true
    for that document).  A text with fewer than five words is one shingle; one
    without words, or NULL, is linked with nothing.  Repeated rows get a row
    each.  A NULL ``doc_id`` never stands for a group with other ids.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = documents.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, signature binary")
    signed = scratch.save(signed, "signed")
    texts = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    texts = scratch.save(texts, "texts")
    pairs = scratch.save(_candidates(texts.where("id IS NOT NULL"), scratch), "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = documents.join(bounded_broadcast(scratch.save(compared, "compared")), "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles binary")
    sets = scratch.save(sets.dropDuplicates(["id"]), "sets")
    labels = _confirmed_groups(pairs, sets, percent, scratch)
    labels = _with_crowds(texts.where("id IS NOT NULL"), labels, sets, percent, scratch)
    groups = texts.select("digest", "id").join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("group"))
    component = F.coalesce("group", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
