"""Scoring texts with a subword unigram model, over all ways to split each word.

The subword vocabulary is an existing one; how likely each piece is gets
learned from the corpus.  A word's probability is the sum over all its
segmentations into pieces, found by a forward recursion in log space, and a
text's is the product over its words and one end mark.  Work is done once per
distinct word: words are counted over the corpus, scored, and their scores
summed per text.  The commonest words' scores travel to every task in a table
of fixed size; the others meet their texts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import LOWER, row_ids, span_hashes, span_texts, text_blocks, word_spans
from ledgerloom.sources.scratch import Scratch

ROUNDS = 2  # of expectation maximisation
HEAD_WORDS = 1 << 19
SEGMENT = 255  # pieces are kept for so many places of a word at a time
COUNT_BLOCK = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SMOOTHING = 0.1


class Pieces:
    """A vocabulary of byte strings with log probabilities, looked up by hash."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        hashes, beginnings = np.zeros(len(pieces), np.uint64), set()
        for k, piece in enumerate(pieces):
            value = 0
            for byte in piece:
                value = (value * int(_BASE) + byte + 1) % 2**64
                beginnings.add(value >> 42)
            hashes[k] = value
        order = np.argsort(hashes)
        self.hashes, self.log_p = hashes[order], log_p[order]
        self.longest = max(map(len, pieces))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(hashes >> np.uint64(44)).astype(np.int64)] = True
        self.begun = np.zeros(1 << 22, bool)  # spans that no piece begins with aren't made longer
        self.begun[list(beginnings)] = True

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Pieces of a SentencePiece file with byte fallback; a word starts with a space.

        Pieces start out likelier the better their place in the vocabulary.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        found: dict[bytes, float] = {}
        for k in range(model.get_piece_size()):
            if model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                continue
            text = model.id_to_piece(k)
            piece = bytes([int(text[3:5], 16)]) if model.is_byte(k) else text.replace("▁", " ").encode()
            found.setdefault(piece, -math.log(2 - model.get_score(k)))
        for byte in range(256):
            found.setdefault(bytes([byte]), -math.log(len(found)))
        log_p = np.array(list(found.values()))
        return cls(list(found), log_p - np.logaddexp.reduce(log_p))

    def _arcs(self, words: np.ndarray, first: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words and pieces for every span of a segment that is a piece.

        ``words`` has a row of bytes each.  Spans start in the segment from
        ``first`` on and may end after it.
        """
        for start in range(first, min(words.shape[1], first + SEGMENT)):
            on, value = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(words.shape[1], start + self.longest) + 1):
                value = value * _BASE + words[on, end - 1] + np.uint64(1)
                begun = self.begun[(value >> np.uint64(42)).astype(np.int64)]
                on, value = on[begun], value[begun]
                if not len(on):
                    break
                maybe = np.flatnonzero(self.seen[(value >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.hashes, value[maybe]), len(self.hashes) - 1)
                real = self.hashes[at] == value[maybe]
                if real.any():
                    yield start, end, on[maybe[real]], at[real]

    def forward(self, words: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word, all segmentations together.

        With ``weights`` also how often each piece is expected in so many
        occurrences of the words.
        """
        n = words.shape[1]
        ahead = np.full((n + 1, len(words)), -np.inf)
        ahead[0] = 0
        for first in range(0, n, SEGMENT):
            arcs = []
            for start, end, rows, at in self._arcs(words, first):
                ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.log_p[at])
                if weights is not None:
                    arcs.append((start, end, rows, at))
        if weights is None:
            return ahead[n], None
        behind = np.full((n + 1, len(words)), -np.inf)
        behind[n] = 0
        expected = np.zeros(len(self.hashes))
        for first in reversed(range(0, n, SEGMENT)):
            if first + SEGMENT < n:
                arcs = list(self._arcs(words, first))  # those of the last segment are at hand
            for start, end, rows, at in reversed(arcs):
                through = behind[end, rows] + self.log_p[at]
                behind[start, rows] = np.logaddexp(behind[start, rows], through)
                share = np.exp(ahead[start, rows] + through - ahead[n, rows]) * weights[rows]
                expected += np.bincount(at, share, len(expected))
        return ahead[n], expected

    def score(self, words: list[bytes], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``forward`` for words of any lengths; each gets a leading space."""
        words = [b" " + word for word in words]
        lengths = np.array([len(w) for w in words], np.int64)
        log_p, expected = np.zeros(len(words)), np.zeros(len(self.hashes))
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for at in range(0, len(same), 1 + (1 << 20) // int(length)):
                some = same[at : at + 1 + (1 << 20) // int(length)]
                table = np.frombuffer(b"".join(words[k] for k in some), np.uint8).reshape(len(some), length)
                found, counts = self.forward(table, None if weights is None else weights[some])
                log_p[some] = found
                if counts is not None:
                    expected += counts
        return log_p, expected


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learned = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"], COUNT_BLOCK):
            data = LOWER[block.data]
            starts, ends, bounds = word_spans(block)
            _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            counts = np.bincount(which, learned[block.first + row_ids(bounds)], len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([span_texts(data, starts[first], ends[first]), pa.array(counts)], ["word", "n"])


def _expect(pieces: Pieces):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.hashes))
        for batch in batches:
            total += pieces.score([w.encode() for w in batch["word"].to_pylist()], batch["n"].to_numpy().astype(float))[1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "expected"])

    return expect


def _score_words(pieces: Pieces):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_p = pieces.score([w.encode() for w in batch["word"].to_pylist()])[0] / math.log(10)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(log_p)], ["word", "n", "model"])

    return score


def _sum_texts(head):
    """Per text the sums over its common words; each other word comes out as a row of its own."""
    names = ["row", "doc_id", "held_out", "word", "n_tokens", "n_known", "base", "model"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, base, model = head.value
        for batch in batches:
            for block in text_blocks(batch["text"]):
                data = LOWER[block.data]
                starts, ends, bounds = word_spans(block)
                rows, words = row_ids(bounds), span_hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
                common = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
                total = lambda values: np.bincount(rows[common], values, block.rows)
                own = [c.slice(block.first, block.rows) for c in (batch["row"], batch["doc_id"], batch["held_out"])]
                marks = pa.array([f" {r}" for r in own[0].to_pylist()], pa.string())  # no word has a space
                known = total(None).astype(np.int64)
                counts = [np.diff(bounds), known, *(total(v[at[common]]).astype(float) for v in (base, model))]
                yield pa.RecordBatch.from_arrays([*own, marks, *map(pa.array, counts)], names)
                rare = np.flatnonzero(~common)
                nothing = [pa.array(np.zeros(len(rare), k)) for k in (np.int64, np.int64, float, float)]
                own = [c.take(pa.array(rows[rare])) for c in own]
                yield pa.RecordBatch.from_arrays([*own, span_texts(data, starts[rare], ends[rare]), *nothing], names)

    return sums


def _common_words(words: DataFrame, most: int) -> DataFrame:
    """The words seen at least so often that no more than ``most`` qualify."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    sizes = words.where("n > 0").groupBy(power).agg(F.count("*").alias("words")).orderBy(F.desc("power")).collect()
    least, total = None, 0
    for row in sizes:
        total += row["words"]
        if total > most:
            break
        least = 2 ** row["power"]
    return words.where(F.col("n") >= least) if least else words.limit(0)


def score_texts(documents: DataFrame, vocabulary: str, rounds: int = ROUNDS, head_words: int = HEAD_WORDS) -> DataFrame:
    """Log10 probabilities of every text under the subword model and a plain word model.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``; other columns are
    ignored.  Both models learn from the texts that aren't held out.
    ``vocabulary`` is a SentencePiece file.  Letters A-Z count as small ones.
    Tokens are the words and one end; a NULL or empty text is just an end.
    ``base_score`` is the word model's sum of log10((count + 0.1) / (tokens +
    0.1 * (distinct + 1))), ``score`` the subword model's.  Repeated rows get a
    row each.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "lattice")
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("text").cast("string"),
    )
    words = texts.select("text", "held_out").mapInArrow(_count_words, "word string, n long")
    words = scratch.save(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = texts.where("NOT held_out").count()
    train_tokens, distinct = tokens + ends, distinct + (ends > 0)

    pieces = Pieces.load(vocabulary)
    for _ in range(rounds if tokens else 0):
        expected = words.where("n > 0").mapInArrow(_expect(pieces), "piece long, expected double")
        rows = expected.groupBy("piece").agg(F.sum("expected").alias("expected")).collect()  # at most the vocabulary
        counts = np.full(len(pieces.hashes), _SMOOTHING)
        counts[[r["piece"] for r in rows]] += [r["expected"] for r in rows]
        # An end follows the pieces of a text; it shares their probability.
        pieces.log_p = np.log(counts / (counts.sum() + ends))
    end_model = math.log10(ends / (counts.sum() + ends)) if tokens and rounds and ends else math.log10(0.5)

    floor = train_tokens + _SMOOTHING * (distinct + 1)
    word_base = F.log10((F.col("n") + _SMOOTHING) / floor)
    scored = words.mapInArrow(_score_words(pieces), "word string, n long, model double")
    scored = scratch.save(scored.withColumn("base", word_base), "scored")
    common = _common_words(scored, head_words).select("word", "base", "model").toArrow()
    names = common["word"].combine_chunks() if common.num_rows else pa.array([], pa.string())
    block = next(text_blocks(names, 1 << 62), None)
    hashes = span_hashes(block.data, block.offsets[:-1], block.offsets[1:]) if block else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    head = spark.sparkContext.broadcast((hashes[order], *(common[c].to_numpy()[order] for c in ("base", "model"))))

    sums = texts.mapInArrow(
        _sum_texts(head), "row long, doc_id long, held_out boolean, word string, n_tokens long, n_known long, base double, model double"
    )
    rare = scored.select("word", (F.col("n") > 0).cast("long").alias("_known"), F.col("base").alias("_base"), F.col("model").alias("_model"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    met = sums.join(rare, "word", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + zero("_known")).alias("n_known"),
        F.sum(F.col("base") + zero("_base")).alias("base_score"),
        F.sum(F.col("model") + zero("_model")).alias("score"),
    )
    return met.select(
        "doc_id",
        "held_out",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((ends + _SMOOTHING) / floor)).alias("base_score"),
        (F.col("score") + end_model).alias("score"),
    )
