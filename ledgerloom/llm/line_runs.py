"""Runs of lines that repeat across documents, found with a suffix array.

The corpus is one long sequence of line ids.  Prefix doubling sorts its
suffixes: knowing the order by the first h lines, the order by 2h lines
follows from pairs of ranks.  Only lines that occur more than once take part,
which is a small share of a corpus.  A run counts from a number of words on;
suffixes that begin with the same shortest such run stand together as one
interval of the array.  The first of them in the corpus is the original, the
others are copies and lose that run.  The shortest runs that begin at each line
and those that end at each line together cover the maximal repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.textbytes import line_spans, span_hashes, text_blocks, word_spans
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

LEAST_WORDS = 50
_PLACE = ["doc_id", "line"]


def _lines(least_words: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each line's id, and the lengths in lines of the runs to compare from it on.

        These are the shortest run of ``least_words`` words that begins at the
        line, and every run from it that is the shortest to end at its last line.
        """
        for batch in batches:
            for block in text_blocks(batch["text"]):
                starts, ends, bounds = line_spans(block)
                words = np.searchsorted(word_spans(block)[0], np.append(starts, len(block.data) + 1))
                rows = np.repeat(np.arange(block.rows), np.diff(bounds))
                last = np.searchsorted(words, words[:-1] + least_words)  # first line start that leaves enough behind
                first = np.searchsorted(words[:-1], words[1:] - least_words, "right") - 1  # last line start that has enough ahead
                line = np.arange(len(rows))
                begun, ended = np.flatnonzero(last <= bounds[rows + 1]), np.flatnonzero(first >= bounds[rows])
                runs = np.stack([np.append(line[begun], first[ended]), np.append(last[begun] - begun, ended + 1 - first[ended])])
                runs = np.unique(runs, axis=1)
                needed = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[0], np.arange(len(rows) + 1)), pa.int32()), pa.array(runs[1]))
                ids = span_hashes(block.data, starts, ends).view(np.int64)
                doc = batch["doc_id"].slice(block.first, block.rows).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([doc, pa.array(line - bounds[rows]), pa.array(ids), needed], ["doc_id", "line", "rank", "needed"])

    return lines


def _order(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Ranks that sort like the pairs (``rank``, ``next_rank``), equal for equal pairs.

    Rows are numbered along a global sort; a pair's rank is its first number.
    Places are part of the sort key, so a very common pair spreads over parts.
    """
    key = ["rank", "next_rank"]
    numbered = pairs.repartitionByRange(*key, *_PLACE).sortWithinPartitions(*key, *_PLACE)
    numbered = scratch.save(numbered.withColumn("_number", F.monotonically_increasing_id()), "sorted")
    firsts = numbered.groupBy(*key).agg(F.min("_number").alias("_rank"), F.count("*").alias("_same")).where("_same > 1")
    return numbered.join(firsts, key).select(*_PLACE, F.col("_rank").alias("rank"), "needed")


def _ahead(places: DataFrame, ranks: DataFrame, lines) -> DataFrame:
    """``places`` with the rank so many lines further on as ``next_rank``."""
    later = ranks.select("doc_id", F.col("line").alias("_later"), F.col("rank").alias("next_rank"))
    return places.withColumn("_later", F.col("line") + lines).join(later, ["doc_id", "_later"]).drop("_later")


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id`` and ``lines``, the sorted numbers (from 0) of lines in later copies.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Of
    equal runs of lines with at least ``least_words`` words the one with the
    smallest ``doc_id`` and line stays.  Lines are equal byte for byte.  NULL
    and empty texts have no run.  ``doc_id`` must be unique; exactly repeated
    rows count once, and rows without an id are left alone.
    """
    scratch = Scratch(documents.sparkSession, "line-runs")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    lines = scratch.save(texts.mapInArrow(_lines(least_words), "doc_id long, line long, rank long, needed array<long>"), "lines")
    common = lines.groupBy("rank").agg(F.count("*").alias("_same")).where("_same > 1").select("rank")
    ranks = scratch.save(lines.join(bounded_broadcast(scratch.save(common, "common")), "rank").select(*_PLACE, "rank", "needed").distinct(), "ranks")

    length, copies = 1, None
    while not ranks.isEmpty():
        # Two overlapping stretches of ``length`` lines make a run of up to twice that.
        due = F.filter("needed", lambda lines: (lines >= length) & (lines < 2 * length))
        runs = _ahead(ranks.withColumn("needed", F.explode(due)), ranks, F.col("needed") - length).select(*_PLACE, "needed", "rank", "next_rank")
        runs = scratch.save(runs, "runs")
        run = ["needed", "rank", "next_rank"]
        first = runs.groupBy(*run).agg(F.min(F.struct(*_PLACE)).alias("_first"), F.count("*").alias("_same")).where("_same > 1")
        later = runs.join(first, run).where(F.struct(*_PLACE) != F.col("_first")).select(*_PLACE, "needed")
        copies = later if copies is None else copies.unionByName(later)
        if ranks.where(F.array_max("needed") >= 2 * length).isEmpty():
            break
        doubled = scratch.save(_order(_ahead(ranks, ranks, F.lit(length)), scratch), "ranks")
        scratch.drop(ranks)
        ranks, length = doubled, 2 * length
    if copies is None:
        copies = ranks.select(*_PLACE, F.explode("needed").alias("needed"))
    covered = copies.select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("needed") - 1)).alias("line"))
    return covered.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs deleted, and ``n_removed``, the lines deleted.

    All columns and rows stay; a text of ``least_words`` words or more that is a
    copy as a whole ends up empty.
    An existing column ``n_removed`` is replaced.
    """
    removed = repeated_runs(documents, least_words).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    removed = Scratch(documents.sparkSession, "line-runs").save(removed, "removed")
    joined = documents.join(bounded_broadcast(removed), F.col("doc_id") == F.col("_doc"), "left")
    # The lines are split once and looked up by number, so the time grows with the text and not with its square.
    numbers = lambda lines: F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), "_lines")
    left = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(numbers(lines), lambda at: F.get(lines, at.cast("int"))))[0]
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias("text") if c == "text" else documents[c] for c in documents.columns if c != "n_removed"]
    return joined.select(*columns, F.greatest(F.size("_lines"), F.lit(0)).cast("long").alias("n_removed"))
