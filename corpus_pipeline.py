"""From raw documents to a training mix, in five stages.

Texts that are repetitive or incompressible go, then lines copied from other
documents, near-duplicates and documents that quote a benchmark; what is left
is mixed to the sources' target weights.  Each stage's result is written to
the shared folder and read again, so a failure repeats one stage only.

    corpus_pipeline.run(spark, "s3a://bucket/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.compression_bands import compressible_documents
from ledgerloom.llm.decontamination import benchmark_passages
from ledgerloom.llm.line_runs import without_repeated_runs
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.source_mixing import repeat_documents, word_count
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

LEAST_ITEM_WORDS = 8


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` less those with a ``doc_id`` in ``ids``."""
    dropped = Scratch(documents.sparkSession, "dropped").save(ids.select("doc_id").distinct(), "ids")
    return documents.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(*documents.columns)


def _rows_once(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each ``doc_id`` and text; only texts of repeated ids are moved."""
    repeated = documents.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1").select("doc_id")
    repeated = Scratch(documents.sparkSession, "repeated").save(repeated, "ids")
    if repeated.isEmpty():
        return documents
    repeated = bounded_broadcast(repeated)
    once = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text compresses like prose."""
    return compressible_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines copied from earlier ones; those that were nothing else go."""
    left = without_repeated_runs(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed)
    return left.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of it."""
    docs = _rows_once(docs)
    return _without(docs, near_duplicate_groups(docs).where("NOT kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of eight words or more; shorter ones occur in ordinary text."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(word_count(F.col("text")) >= LEAST_ITEM_WORDS)
    return _without(docs, benchmark_passages(docs, items))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, repeated or left out until each source has its share."""
    return repeat_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``{sf_dir}/documents.parquet``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
