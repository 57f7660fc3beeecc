"""Quality rules from how well a text compresses.

Repeated wording compresses far better than prose, random characters far
worse.  Each text is compressed whole and in fixed chunks with zstandard; the
compressed share of its bytes must lie within limits that depend on its
length, since short texts give the compressor little to work with.  Chunks
count one by one, so junk in a part of a text isn't made up for by the rest.  Simple
counts (words, symbols, repeated lines and phrases) are taken in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import SPACE, line_spans, mix, row_ids, run_hashes, span_hashes, text_blocks, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHUNK_BYTES = 4096
PART_BYTES = 1024  # junk shorter than a chunk shows in these, held to the limits of whole texts of their length
LEVEL = 3
WINDOW_WORDS = 8
ODD_CHUNKS = 0.1  # greatest share of chunks outside their limits

# Texts from so many bytes on: least and greatest compressed share of the whole
# text, and of a chunk.  Prose of one language lies well inside.
BANDS = (
    (0, 0.00, 9.9, 0.00, 9.9),
    (200, 0.45, 0.95, 0.45, 0.95),
    (500, 0.42, 0.85, 0.42, 0.85),
    (1000, 0.42, 0.75, 0.42, 0.75),
    (2000, 0.40, 0.70, 0.40, 0.70),
    (4000, 0.38, 0.65, 0.38, 0.70),
    (8000, 0.36, 0.65, 0.38, 0.70),
    (20000, 0.34, 0.65, 0.38, 0.70),
    (100000, 0.30, 0.65, 0.38, 0.70),
)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " ratio double, chunk_ratio double, odd_chunks double, base_failed boolean, kept boolean"
)


def _counts(block) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated phrases, per text."""
    starts, ends, bounds = word_spans(block)
    words = np.diff(bounds)
    chars = block.per_row(~SPACE[block.data] & ((block.data & 0xC0) != 0x80))

    line_starts, line_ends, line_bounds = line_spans(block)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_rows = row_ids(line_bounds)[filled]
    keys = mix(span_hashes(block.data, line_starts, line_ends)[filled] + line_rows.astype(np.uint64))
    firsts = np.unique(keys, return_index=True)[1]
    dup_lines = np.bincount(line_rows, minlength=block.rows) - np.bincount(line_rows[firsts], minlength=block.rows)

    rows = row_ids(bounds)
    keys = run_hashes(span_hashes(block.data, starts, ends), WINDOW_WORDS)
    at = np.flatnonzero(rows[: len(keys)] == rows[WINDOW_WORDS - 1 :])
    keys = mix(keys[at] + rows[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(rows) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW_WORDS, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return [words, chars, block.per_row(SYMBOLS[block.data]), dup_lines, np.bincount(rows[covered], minlength=block.rows)]


def _chunks(text: memoryview, size: int, compressor) -> np.ndarray:
    """Compressed share of each chunk; the last one ends with the text and may overlap the one before."""
    cuts = [*range(0, len(text) - size, size), len(text) - size]
    return np.array([len(compressor.compress(text[c : c + size])) for c in cuts]) / size


def _ratios(block, band: np.ndarray, compressor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed share of each whole text and of its median chunk, and the share of chunks or parts outside the limits."""
    least, greatest = next(b[1:3] for b in reversed(BANDS) if b[0] <= PART_BYTES)
    whole, chunked, odd = np.ones(block.rows), np.ones(block.rows), np.zeros(block.rows)
    for k in range(block.rows):
        text = memoryview(block.data[block.offsets[k] : block.offsets[k + 1]])
        if len(text):
            whole[k] = len(compressor.compress(text)) / len(text)
        chunks = _chunks(text, CHUNK_BYTES, compressor) if len(text) > CHUNK_BYTES else whole[k : k + 1]
        chunked[k] = np.median(chunks)
        odd[k] = np.mean((chunks < band[k, 3]) | (chunks > band[k, 4]))
        if len(text) > PART_BYTES:
            parts = _chunks(text, PART_BYTES, compressor)
            odd[k] = max(odd[k], np.mean((parts < least) | (parts > greatest)))
    return whole, chunked, odd


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    limits = np.array(BANDS)
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            counts = _counts(block)
            words, repeated = counts[0], counts[4]
            band = limits[np.searchsorted(limits[:, 0], np.diff(block.offsets), "right") - 1]
            whole, chunked, odd = _ratios(block, band, compressor)
            failed = (words < 20) | (100 * repeated > 30 * words)
            fits = (whole >= band[:, 1]) & (whole <= band[:, 2]) & (odd <= ODD_CHUNKS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows), *map(pa.array, (*counts, whole, chunked, odd, failed, fits & ~failed))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "chunk_ratio", "odd_chunks", "base_failed", "kept"],
            )


def compression_quality(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, compression ratios and verdict.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    NULL or empty text has no words, ratio 1 and fails.  A text fails the base
    rules with under 20 words or over 30% of its words in repeated 8-word
    phrases; ``kept`` also needs the whole text, and all but a tenth of its chunks, within
    the limits of its length.
    Repeated rows each get a row.  One pass, no shuffle.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, SCHEMA)


def compressible_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``compression_quality`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch["text"]], ["doc_id", "text"])
                yield batch.filter(pa.concat_arrays([part["kept"] for part in _scan(iter([texts]))]))

    return documents.mapInArrow(keep, documents.schema)
