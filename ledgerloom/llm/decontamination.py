"""Benchmark passages in documents, edited ones included.

Edits move words, so texts can't be compared place by place.  Random walks mend
that (the embedding of Chakraborty, Goldenberg and Koucky): at each step a walk
notes its word, and a random bit that belongs to the word and the step says if
it moves on.  Two walks that an edit has set apart soon meet again and agree
from there on, so few edits leave most noted words equal.

Sampling some steps of a walk gives a key.  Walks start at every word of every
document and at places all over each item; several seeds make it likely that a
passage within the edit limit shares a key with its item wherever the edits
are.  Around each shared key a window of the item's size is compared: those
with too few of the item's words are dropped, the others are verified by their
exact edit distance in words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import LOWER, mix, row_ids, run_hashes, span_hashes, text_blocks, word_spans

SAMPLED = (0, 3, 6, 9)  # steps of a walk whose words make its key
WALKS = 8  # seeds; tests hold recall at the edit limit to 0.9 and more
STARTS = 12  # places of an item where walks of one seed start
EXACT_WORDS = 7  # items up to this length are matched word for word
EDIT_PERCENT = 20
ITEMS_PER_PASS = 20_000
LOOKUPS = 1 << 20  # words around places that are looked up at once


def _moves(words: np.ndarray, seed: int) -> np.ndarray:
    """Random bits of every word: bit ``k`` says if a walk moves on from it at step ``k``."""
    return mix(words + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64))


def walk_keys(words: np.ndarray, seed: int) -> np.ndarray:
    """The key of the walk from every word, worked out from the last step to the first.

    Before its last steps, a walk is the walk from its own or the next word.
    """
    bits = _moves(words, seed)
    keys = np.zeros(len(words), np.uint64)
    for step in range(SAMPLED[-1], -1, -1):
        moves = np.uint64(0) - ((bits[:-1] >> np.uint64(step)) & np.uint64(1))  # all bits of a number, or none
        keys[:-1] ^= (keys[1:] ^ keys[:-1]) & moves
        if step in SAMPLED:
            keys = keys * np.uint64(0xBF58476D1CE4E5B9) + words
    return keys


def _walk_starts(words: np.ndarray, seed: int) -> np.ndarray:
    """Where an item's walks start: evenly spread, among walks that stay inside and note different words."""
    bits = _moves(words, seed)
    at, noted = np.arange(len(words)), []
    for step in range(SAMPLED[-1] + 1):
        if step in SAMPLED:
            noted.append(at)
        at = np.minimum(at + ((bits[np.minimum(at, len(words) - 1)] >> np.uint64(step)) & np.uint64(1)).astype(np.int64), len(words))
    good = np.flatnonzero((np.diff(noted, axis=0) > 0).all(axis=0) & (noted[-1] < len(words)))
    return good[np.unique(np.arange(STARTS) * len(good) // STARTS)] if len(good) else good


class Items:
    """Benchmark items, found by the keys of their walks."""

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        self.words, self.ids = [], []
        for block in text_blocks(pa.array(texts, pa.string())):
            data = LOWER[block.data]
            starts, ends, bounds = word_spans(block)
            hashes = span_hashes(data, starts, ends)
            for k in range(block.rows):
                if bounds[k + 1] > bounds[k]:
                    self.words.append(hashes[bounds[k] : bounds[k + 1]])
                    self.ids.append(ids[block.first + k])
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.most = np.where(self.lengths > EXACT_WORDS, self.lengths * percent // 100, 0)
        # Keys of items by how they are made: the length of a short item, or a seed below zero.
        keys: dict[int, list[tuple[int, int, int]]] = {}
        for item, words in enumerate(self.words):
            if len(words) <= EXACT_WORDS:
                keys.setdefault(len(words), []).append((int(run_hashes(words, len(words))[0]), item, 0))
                continue
            for seed in range(WALKS):
                starts = _walk_starts(words, seed)
                made = walk_keys(words, seed)[starts]
                keys.setdefault(-1 - seed, []).extend(zip(made.tolist(), [item] * len(starts), starts.tolist()))
        self.keys = {}
        for kind, found in keys.items():
            if found:
                hashes, items, places = zip(*sorted(found))
                self.keys[kind] = np.array(hashes, np.uint64), np.array(items, np.int32), np.array(places, np.int32)
        own = [_of_item(words, np.full(len(words), item)) for item, words in enumerate(self.words)]
        self.own_words = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)

    def places(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and the stretches of words that may hold them: each item, first word and end.

        ``bounds`` has the first word of each text, and the end.  Stretches of
        one item don't overlap.
        """
        rows, found = row_ids(bounds), [np.zeros((3, 0), np.int64)]
        for kind, (hashes, items, offsets) in self.keys.items():
            made = run_hashes(words, kind) if kind > 0 else walk_keys(words, -1 - kind)
            at = np.flatnonzero(_among(made, hashes))
            first, last = np.searchsorted(hashes, made[at]), np.searchsorted(hashes, made[at], "right")
            which, at = _ranges(first, last), np.repeat(at, last - first)
            item, start = items[which].astype(np.int64), at - offsets[which]
            low = np.maximum(start - self.most[item], bounds[rows[at]])
            high = np.minimum(start + self.lengths[item] + self.most[item], bounds[rows[at] + 1])
            found.append(np.stack([item, low, high]))
        # Walks of one passage mostly name the same window.
        item, low, high = np.unique(np.concatenate(found, axis=1), axis=1)
        enough = np.zeros(len(item), bool)
        lookups = np.cumsum(high - low) // LOOKUPS
        for some in np.split(np.arange(len(item)), np.flatnonzero(np.diff(lookups)) + 1):
            if len(some):
                sizes = high[some] - low[some]
                own = _among(_of_item(words[_ranges(low[some], high[some])], np.repeat(item[some], sizes)), self.own_words)
                same = np.add.reduceat(own, np.cumsum(sizes) - sizes, dtype=np.int64)
                enough[some] = same >= self.lengths[item[some]] - self.most[item[some]]
        item, low, high = item[enough], low[enough], high[enough]
        # Windows that overlap become one: from where the ends so far are passed.  An item's words come after the last item's.
        span = item * (len(words) + 1)
        apart = np.flatnonzero(np.append(True, (low + span)[1:] >= np.maximum.accumulate(high + span)[:-1])[: len(item)])
        ends = np.maximum.reduceat(high, apart) if len(item) else high
        return item[apart], low[apart], ends


def _of_item(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hashes of words as words of certain items."""
    return mix(words + mix(items.astype(np.uint64) + np.uint64(1)))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``last``, one range after another."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``; most are dropped by a small table."""
    if not len(known):
        return np.zeros(len(values), bool)
    shift = np.uint64(64 - max(16, min(24, len(known).bit_length() + 3)))
    table = np.zeros(1 << (64 - int(shift)), bool)
    table[(known >> shift).astype(np.int64)] = True
    out = table[(values >> shift).astype(np.int64)]
    some = np.flatnonzero(out)
    if len(some):
        at = np.minimum(np.searchsorted(known, values[some]), len(known) - 1)
        out[some] = known[at] == values[some]
    return out


def closest_passage(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some passage of ``text``, and where that begins.

    More than ``most`` edits count as ``most + 1``.
    """
    edit = len(text) + 1  # a cell is the edits times this, plus the first word of the passage
    steps = np.arange(edit) * edit
    row = np.arange(edit)
    for word in item:
        changed = row[:-1] + edit * (text != word)
        row = np.concatenate([row[:1] + edit, np.minimum(changed, row[1:] + edit)])
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() >= (most + 1) * edit:
            return most + 1, 0
    return divmod(int(row.min()), edit)


def _search(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                data = LOWER[block.data]
                starts, ends, bounds = word_spans(block)
                words = span_hashes(data, starts, ends)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for item, low, high in zip(*(part.tolist() for part in items.places(words, bounds))):
                    row = int(np.searchsorted(bounds, low, "right")) - 1
                    most = int(items.most[item])
                    edits, start = closest_passage(items.words[item], words[low:high], most)
                    if edits <= most:
                        here = edits, low + start
                        best[row, item] = min(best.get((row, item), here), here)
                rows = [(block.first + row, items.ids[item], int(at - bounds[row]), edits) for (row, item), (edits, at) in sorted(best.items())]
                row, item, word, edits = zip(*rows) if rows else ((),) * 4
                columns = [batch["doc_id"].take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in (item, word, edits))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start_word", "edits"])

    return search


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id``, ``item_id``, ``start_word``, ``edits``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  An item is found where at most
    ``percent`` percent of its words would have to be changed, added or
    removed, whatever the case of A-Z; the closest place is reported.  Items
    under eight words are found word for word only.  NULL texts and items
    without words match nothing.  Repeated rows on either
    side each give rows.  The benchmark is dealt with in passes of bounded
    size, each one scan of the documents without a shuffle.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        search = _search(Items([r["item_id"] for r in rows], [r["text"] for r in rows], percent))
        part = texts.mapInArrow(search, "doc_id long, item_id long, start_word long, edits long")
        found = part if found is None else found.unionByName(part)
    return found
