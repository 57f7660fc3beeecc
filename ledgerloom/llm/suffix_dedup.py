"""Removing long byte strings that occur more than once, with suffix arrays.

A suffix array brings equal strings together, but one over a whole corpus
would not fit anywhere.  So strings are dealt to shards first.  Every string of
the given length has an anchor: the place within it whose next few bytes have
the smallest hash.  Equal strings have equal anchors, so strings that share an
anchor's bytes form a shard's input, as stretches of text around the anchor.
Stretches that are equal as a whole need no sorting, and anchors that occur
once can't repeat.  An anchor with very many different stretches, such as a
common passage in ever new surroundings, is too much for one shard: its
stretches are cut into short runs of string starts, which go by the bytes that
all strings of a run have in common, and at last into single strings.

Within a shard the suffix array is built by induced sorting: suffixes are
classed as smaller or larger than the next one, the leftmost smaller ones are
sorted, and the order of all others follows in two passes over the buckets.
Neighbours in the array that share a prefix of the given length, noted in text
order, are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import _BYTE_VALUE, _INVERSE, _POWER, mix, span_hashes, text_blocks
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

LEAST_BYTES = 400
ANCHOR_BYTES = 48  # longer than common phrases, which would bring unrelated texts to one shard
_STEP = 1 << 17  # bytes whose string starts are looked at together
SHARD_BYTES = 1 << 20
MOST_STRETCHES = 1000  # different ones of an anchor in a shard; those of other anchors are cut finer
FINER_STARTS = (16, 1)  # string starts in a run, at each finer cut
_PLACE = ["doc_id", "start", "stop"]
_STRETCH = ["anchor", "stretch", *_PLACE, "pivot"]
_STRETCH_TYPES = ", ".join(f"{name} long" for name in _STRETCH)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _POWER[: len(data)], out=sums[1:])
    return sums


def _span_values(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts] + (ends - starts).astype(np.uint64))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from minima up to and from block borders."""
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _stretches(length: int):
    """Runs of string starts with one anchor: hashes of anchor and stretch, text, first and last start, anchor's place."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                for base in range(0, len(block.data) - length + 1, _STEP):
                    data = block.data[base : base + _STEP + length - 1]
                    sums = _prefix_sums(data)
                    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
                    hashes = _span_values(sums, grams, grams + ANCHOR_BYTES)
                    # The low bits give the place; of equal hashes the first wins.
                    marked = (hashes & ~np.uint64(2**18 - 1)) | grams.astype(np.uint64)
                    lowest = _window_minima(marked, length - ANCHOR_BYTES + 1)
                    row = np.searchsorted(block.offsets, base + np.arange(len(lowest)), "right") - 1
                    inside = base + np.arange(len(lowest)) + length <= block.offsets[row + 1]
                    first = np.flatnonzero(inside & np.r_[True, (lowest[1:] != lowest[:-1]) | ~inside[:-1] | (row[1:] != row[:-1])])
                    last = np.flatnonzero(inside & np.r_[(lowest[1:] != lowest[:-1]) | ~inside[1:] | (row[1:] != row[:-1]), True])
                    pivot = (lowest[first] & np.uint64(2**18 - 1)).astype(np.int64)
                    anchor = hashes[pivot].view(np.int64)
                    whole = _span_values(sums, first, last + length).view(np.int64)
                    at = base - block.offsets[row[first]]
                    doc = batch["doc_id"].slice(block.first, block.rows).take(pa.array(row[first]))
                    columns = [pa.array(anchor), pa.array(whole), doc, *map(pa.array, (first + at, last + at, pivot + at))]
                    yield pa.RecordBatch.from_arrays(columns, _STRETCH)

    return stretches


def _finer_stretches(length: int, width: int):
    """The wanted stretches cut into runs of up to ``width`` starts, at fixed distances from the anchor.

    A run's new anchor is what all strings at its distances from the old one
    share, so equal strings still meet.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
                data, parts = np.frombuffer(text.as_buffer(), np.uint8), []
                for w in wanted.as_py():
                    start, stop, pivot = w["start"], w["stop"], w["pivot"]
                    sums = _prefix_sums(data[start : stop + length])
                    distance = (pivot - np.arange(start, stop + 1)) // width
                    edge = distance[1:] != distance[:-1]
                    first, last = np.flatnonzero(np.r_[True, edge]), np.flatnonzero(np.r_[edge, True])
                    latest = pivot - start - distance[first] * width
                    anchor = _span_values(sums, latest, latest - width + 1 + length).view(np.int64)
                    whole = _span_values(sums, first, last + length).view(np.int64)
                    parts.append((anchor, whole, np.full(len(first), doc), first + start, last + start, np.full(len(first), pivot)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], _STRETCH)

    return runs


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost smaller ones in the order of ``seeds``.

    Buckets are taken in turn; within one, suffixes are followed in waves, so
    each step handles many at once.
    """
    empty = np.zeros(0, np.int64)
    seeded = [seeds[at] for at in np.split(np.argsort(text[seeds], kind="stable"), np.cumsum(np.bincount(text[seeds], minlength=256))[:-1])]

    def follow(found: np.ndarray, bucket: int, wanted: bool, queues: list[list[np.ndarray]]) -> np.ndarray:
        """Queue the suffixes just before ``found`` that are of the wanted class; return those of this bucket."""
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        letters = text[before]
        same = before[letters == bucket]
        others, letters = before[letters != bucket], letters[letters != bucket]
        order = np.argsort(letters, kind="stable")
        others, letters = others[order], letters[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(others, cuts) if len(others) else ():
            queues[text[part[0]]].append(part)
        return same

    larger_parts, queues = [empty] * 256, [[] for _ in range(256)]
    queues[text[-1]].append(np.array([len(text) - 1]))
    for bucket in range(256):
        wave, waves = np.concatenate([empty, *queues[bucket]]), []
        while len(wave):
            waves.append(wave)
            wave = follow(wave, bucket, False, queues)
        larger_parts[bucket] = np.concatenate([empty, *waves])
        follow(seeded[bucket], bucket, False, queues)
    parts, queues = [], [[] for _ in range(256)]
    for bucket in range(255, -1, -1):
        wave, waves = np.concatenate([empty, *queues[bucket]]), []
        while len(wave):
            waves.append(wave)
            wave = follow(wave, bucket, True, queues)
        parts += [np.concatenate([empty, *waves])[::-1], larger_parts[bucket]]
        follow(larger_parts[bucket][::-1], bucket, True, queues)
    return np.concatenate(parts[::-1])


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later."""
    steps = np.sign(np.diff(text.astype(np.int16)))
    # A suffix compares to the next one like the first unequal letters; the last suffix is the larger.
    decided = np.where(steps != 0, np.arange(len(steps)), len(steps))
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    return np.append(np.append(steps, -1)[decided] > 0, False)


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The leftmost smaller places in the order of their suffixes."""
    # One pass sorts the strings between leftmost smaller places; equal strings get equal names.
    rough = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ends = np.append(leftmost[1:], len(text))
    hashes = span_hashes(text, leftmost, ends)
    after = np.append(text[leftmost[1:]].astype(np.int64), -1)
    at = number[rough]
    new = np.r_[True, (hashes[at[1:]] != hashes[at[:-1]]) | (after[at[1:]] != after[at[:-1]])]
    names = np.zeros(len(leftmost), np.int64)
    names[at] = np.cumsum(new)
    # The shorter problem of sorting the sequences of names, by doubling.
    width = 1
    while names.max() < len(names):
        following = np.zeros(len(names), np.int64)
        following[:-width] = names[width:]
        pairs = names * (len(names) + 1) + following
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        names[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
        width *= 2
    return leftmost[np.argsort(names)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost):
        leftmost = _sorted_leftmost(text, smaller, leftmost)
    return _induce(text, smaller, leftmost)


def _repeats(pieces: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string start of the pieces: its piece, its offset, and whether the string repeats elsewhere.

    ``places`` tells where each piece lies in the corpus, as one number.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\xff".join(pieces), np.uint8)  # no UTF-8 text has this byte
    order = suffix_array(text)  # first, as sorting takes the most memory
    offsets = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    starts = offsets[owner] + offset
    hashes = np.zeros(len(text), np.uint64)
    for base in range(0, len(text), _STEP):
        here = starts[np.searchsorted(starts, base) : np.searchsorted(starts, base + _STEP)]
        if len(here):
            hashes[here] = _span_values(_prefix_sums(text[base : base + _STEP + length]), here - base, here - base + length)
    wanted = np.full(len(text), -1)
    wanted[starts] = np.arange(len(starts))
    order = wanted[order]
    order = order[order >= 0]
    shares = hashes[starts[order[1:]]] == hashes[starts[order[:-1]]]  # a common prefix of ``length`` bytes
    groups = np.flatnonzero(np.r_[True, ~shares])
    where = places[owner[order]] + offset[order]
    several = np.minimum.reduceat(where, groups) != np.maximum.reduceat(where, groups)
    again = np.zeros(len(starts), bool)
    again[order] = np.repeat(several, np.diff(np.r_[groups, len(order)]))
    return owner, offset, again


def _sort_shards(length: int):
    """Runs of repeated string starts among the stretches of each anchor; anchors are sorted by the shard."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        places = np.unique(doc, return_inverse=True)[1].astype(np.int64) * 2**40 + start
        owner, offset, again = _repeats(rows["bytes"].to_pylist(), places, length)
        at = start[owner] + offset
        edge = (owner[1:] != owner[:-1]) | (again[1:] != again[:-1])
        first, last = np.flatnonzero(np.r_[True, edge] & again), np.flatnonzero(np.r_[edge, True] & again)
        return pa.RecordBatch.from_arrays([*map(pa.array, (doc[owner[first]], at[first], at[last]))], _PLACE)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch["anchor"].to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            key = held[-1]["anchor"][-1].as_py() if held else None
            for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
                if size > SHARD_BYTES and key != anchor[at]:
                    yield solve(pa.Table.from_batches(held))
                    held, size = [], 0
                part, key = batch.slice(at, to - at), anchor[at]
                held.append(part)
                size += int((part["stop"].to_numpy() - part["start"].to_numpy() + length).sum())
        if held:
            yield solve(pa.Table.from_batches(held))

    return sort


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch."""
    names, kinds = ["anchor", *_PLACE, "bytes"], [*[pa.int64()] * 4, pa.binary()]
    for batch in batches:
        for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
            data = text.as_buffer()
            rows = [(w["anchor"], doc, w["start"], w["stop"], data[w["start"] : w["end"]].to_pybytes()) for w in wanted.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _with_texts(documents: DataFrame, stretches: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """The documents that hold the given stretches, each with a list of them as ``wanted``."""
    wanted = F.struct("anchor", "start", "stop", "pivot", (F.col("stop") + length).alias("end"))
    wanted = scratch.save(stretches.groupBy("doc_id").agg(F.collect_list(wanted).alias("wanted")), "wanted")
    return documents.join(bounded_broadcast(wanted), "doc_id").select("doc_id", "text", "wanted")


def _repeats_by_anchor(documents: DataFrame, found: DataFrame, length: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Repeated starts among the stretches of each anchor, and the stretches of anchors that have too many."""
    anchors = found.groupBy("anchor").agg(F.count("*").alias("_times")).where("_times > 1").select("anchor")
    shared = scratch.save(found.join(anchors, "anchor"), "shared")
    scratch.drop(found)
    classes = shared.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), F.min(F.struct(*_PLACE, "pivot")).alias("first"))
    classes = scratch.save(classes, "classes")
    copies = shared.join(classes.where("times > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(*_PLACE)

    # Anchors with different stretches around them: one of each is compared with the others.
    variants = classes.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    different = scratch.save(classes.join(variants, "anchor").select("anchor", "variants", "first.*"), "different")
    few = different.where(F.col("variants") <= MOST_STRETCHES)
    cut = _with_texts(documents, few, length, scratch).mapInArrow(
        _cut_out, "anchor long, doc_id long, start long, stop long, bytes binary"
    )
    shards = cut.repartition("anchor").sortWithinPartitions("anchor")
    solved = scratch.save(shards.mapInArrow(_sort_shards(length), "doc_id long, start long, stop long"), "solved")
    return copies.unionByName(solved), different.where(F.col("variants") > MOST_STRETCHES)


def repeated_strings(documents: DataFrame, length: int = LEAST_BYTES) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: runs ``start`` to ``stop`` by ``doc_id``."""
    scratch = Scratch(documents.sparkSession, "suffixes")
    found = scratch.save(documents.mapInArrow(_stretches(length), _STRETCH_TYPES), "stretches")
    repeats, crowded = _repeats_by_anchor(documents, found, length, scratch)
    for width in FINER_STARTS:
        if crowded.isEmpty():
            break
        finer = _with_texts(documents, crowded, length, scratch).mapInArrow(_finer_stretches(length, width), _STRETCH_TYPES)
        more, crowded = _repeats_by_anchor(documents, scratch.save(finer, "finer"), length, scratch)
        repeats = repeats.unionByName(more)
    return repeats


def _joined(runs: DataFrame, length: int) -> DataFrame:
    """One run for each stretch of text that the strings of ``runs`` cover.

    Copied text has a run for every anchor in it, so there are far fewer after this.
    """
    so_far = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before + length, 0).otherwise(1)
    numbered = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(so_far))
    return numbered.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for block in text_blocks(whole["text"]):  # what is left goes out a block at a time, however large the batch
                batch, rows = whole.slice(block.first, block.rows), []
                for start, end, runs in zip(block.offsets[:-1], block.offsets[1:], batch["runs"]):
                    data = block.data[start:end]
                    gone = np.zeros(len(data), bool)
                    for run in runs.as_py() or ():
                        gone[run["start"] : run["stop"] + length] = True
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                size, removed, spans, kept = zip(*rows)
                columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (size, removed, spans)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def without_repeated_strings(documents: DataFrame, length: int = LEAST_BYTES) -> DataFrame:
    """Every document less all bytes in a string of ``length`` bytes that also starts elsewhere.

    ``documents`` has a unique ``doc_id`` and ``text``; other columns are
    ignored.  All copies go, the first too; strings never cross documents.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the bytes left, which may cut characters.  NULL and short
    texts stay as they are.  Exactly repeated rows repeat each other's strings.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = _joined(repeated_strings(texts, length), length)
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    runs = Scratch(documents.sparkSession, "suffixes").save(runs, "runs")
    return texts.join(bounded_broadcast(runs), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
