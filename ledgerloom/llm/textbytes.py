"""Words, lines and their hashes, for whole blocks of texts at once.

Tasks receive texts as Arrow arrays; these helpers read the UTF-8 buffer
directly and find words and hash them with a few array passes, so no Python
object is made per word.  A word is a maximal run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int) -> np.ndarray:
    powers = np.full(_SEGMENT + 1, base % 2**64, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWER = _power_table(_BASE)
_INVERSE = _power_table(pow(_BASE, -1, 2**64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans are in order and don't overlap.

    Prefix sums of a polynomial hash give every span of a segment at once.
    Spans longer than a segment are hashed one by one.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + _SEGMENT, "right"))
        if to <= at:
            out[at] = xxhash.xxh3_64_intdigest(data[base : ends[at]].tobytes())
            at += 1
            continue
        segment = data[base : ends[to - 1]]
        sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[segment] * _POWER[: len(segment)], out=sums[1:])
        first, last = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[last] - sums[first]) * _INVERSE[first]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class TextBlock:
    """Consecutive texts of a batch: rows ``first`` to ``first + rows`` as one run of bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray  # rows + 1 positions in data

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the byte flags are set in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``most`` bytes; a longer text is a block of its own.

    NULL texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield TextBlock(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a block, and the index of each text's first word.

    The third array has one more entry than there are texts: text ``k`` has
    words ``bounds[k]`` to ``bounds[k + 1]``.
    """
    inside = ~SPACE[block.data]
    cut = np.zeros(len(inside) + 1, bool)
    cut[block.offsets] = True
    before, after = np.ones(len(inside), bool), np.ones(len(inside), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | cut[:-1]))
    ends = np.flatnonzero(inside & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def line_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (split at line feeds), and each text's first line.

    Every text has one line more than it has line feeds.
    """
    feeds = np.flatnonzero(block.data == 10)
    counts = np.diff(np.searchsorted(feeds, block.offsets))
    bounds = np.zeros(block.rows + 1, np.int64)
    np.cumsum(counts + 1, out=bounds[1:])
    starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    opens = np.ones(bounds[-1], bool)
    opens[bounds[:-1]] = False
    starts[bounds[:-1]] = block.offsets[:-1]
    starts[opens] = feeds + 1
    closes = np.ones(bounds[-1], bool)
    closes[bounds[1:] - 1] = False
    ends[bounds[1:] - 1] = block.offsets[1:]
    ends[closes] = feeds
    return starts, ends, bounds


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive values (row ends are not respected)."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def row_ids(bounds: np.ndarray) -> np.ndarray:
    """The row of each element, from the rows' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans ``data[start:end]`` as an Arrow column of strings."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at])))
    return texts.cast(pa.string())
