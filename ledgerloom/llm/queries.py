"""Runnable jobs: each applies one operator to a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` and returns its whole result.  Tables
are ``documents``, ``pages``, ``benchmark`` and ``embeddings``, as ``{tables_dir}/{name}.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.compression_bands import compression_quality
from ledgerloom.llm.decontamination import benchmark_passages
from ledgerloom.llm.exact_dedup import exact_duplicates, normalised
from ledgerloom.llm.lattice_lm import score_texts
from ledgerloom.llm.line_runs import without_repeated_runs
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.secrets import secret_report
from ledgerloom.llm.source_mixing import mix_sources
from ledgerloom.llm.suffix_dedup import without_repeated_strings
from ledgerloom.llm.vector_codes import compress_vectors
from ledgerloom.llm.warc import read_archives, resolved_headers, write_archives
from ledgerloom.llm.whitening import whiten
from ledgerloom.sources.scratch import Scratch

# Subword vocabulary for text scores, in the folder that TOKENIZER_DIR names.
SUBWORDS = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_by_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    return compression_quality(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is kept."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its web archive holds it: a response, or a revisit of one."""
    scratch = Scratch(spark, "archives")
    path = scratch.new_path("warc")
    write_archives(_table(spark, tables_dir, "pages"), path)
    return resolved_headers(read_archives(spark, path))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by randomness."""
    return secret_report(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document; a tenth of them, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    return score_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], SUBWORDS))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place and the number of edits."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without later copies of runs of lines."""
    return without_repeated_runs(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    left = without_repeated_strings(_table(spark, tables_dir, "documents"))
    # A cut may leave part of a character, which is shown as a replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts, and the digest of every text."""
    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    return exact_duplicates(_table(spark, tables_dir, "documents"), ["doc_id", digest])


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with a digest of the codebooks that it refers to."""
    codes, codebooks = compress_vectors(_table(spark, tables_dir, "embeddings"))
    numbers = ",".join(str(component) for book in codebooks for component in book.ravel().tolist())
    return codes.withColumn("codebooks_sha256", F.lit(hashlib.sha256(numbers.encode()).hexdigest()))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(_table(spark, tables_dir, "embeddings"))
