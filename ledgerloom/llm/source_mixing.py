"""Mixing sources to target weights by repeating documents.

Every source gets a share of all words in proportion to its weight, but never
more than a few times what it holds; what it can't take goes to the others by
weight.  A source's target over its size is its repetition rate: each document
is taken floor(rate) times, plus once more with a probability equal to the
fraction.  That extra copy is decided by a seeded hash of the document, so
reruns agree.  Of a fixed number of seeds, each source uses the one whose draw
comes nearest its target; sources with few or very uneven documents, which may
still miss it, try many more.

Only DataFrame operations: one aggregate per source, whose result is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SEEDS = 32
MORE_SEEDS = 2000  # tried by sources that are off their target by more than the tolerance
TOLERANCE = 0.01
_SOURCE = ["source_text", "source_missing"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source, from columns ``source_text``, ``source_missing`` and ``source_size``.

    Weights are dealt to the sources in code point order, NULL last, and
    repeat.  Targets add up to the total size: ``level * weight``, but at most
    ``most`` times the source's own size, with the level raised until nothing
    is left to reshare.
    """
    spark = sources.sparkSession
    ordered = sources.orderBy("source_missing", "source_text")
    ordered = Scratch(spark, "sources").save(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # Ids grow along the order, with a gap between partitions: subtract each partition's gap.
    parts = ordered.groupBy(F.shiftright("_at", 33).alias("_part")).agg(F.count("*").alias("_rows"))
    # One row per partition goes through this window, however many sources there are.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    weighed = ordered.join(F.broadcast(before), F.shiftright("_at", 33) == F.col("_part"))
    weighed = weighed.select(*_SOURCE, "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))

    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        taken, open_weight = weighed.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return weighed.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level)))


def _source(documents: DataFrame) -> list[Column]:
    return [F.coalesce(documents["source"], F.lit("")).alias("source_text"), documents["source"].isNull().alias("source_missing")]


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed only."""
    return F.pmod(F.xxhash64(doc_id.cast("long"), seed.cast("int")), F.lit(1 << 40)) / float(1 << 40)


def _copies(doc_id: Column, seed: Column) -> Column:
    rate = F.col("rate")
    return (F.floor(rate) + F.when(_draw(doc_id, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def source_rates(sized: DataFrame, weights: tuple[float, ...], most: int, seeds: int) -> DataFrame:
    """Target, repetition rate and seed of every source, from documents' ids, sizes and sources."""
    scratch = Scratch(sized.sparkSession, "rates")
    sources = source_targets(sized.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = scratch.save(sources.withColumn("rate", rate), "sources")
    # Words that each seed would take from a source, then the seed that comes nearest the target.
    tried = sized.join(sources.select(*_SOURCE, "rate"), _SOURCE).groupBy(*_SOURCE).agg(
        *(F.sum(F.col("size") * _copies(F.col("doc_id"), F.lit(k))).alias(f"_{k}") for k in range(seeds))
    )
    errors = F.array(*(F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("error"), F.lit(k).alias("seed")) for k in range(seeds)))
    seeded = sources.join(tried, _SOURCE).withColumn("best", F.array_min(errors))
    seeded = scratch.save(seeded.select(*_SOURCE, "source_size", "target", "rate", "best"), "seeds")
    missed = seeded.where((F.col("best.error") > TOLERANCE * F.col("target")) & (F.col("rate") != F.floor("rate")))
    if missed.isEmpty():
        return seeded.select("*", F.col("best.seed").alias("seed")).drop("best")
    # Equal sizes and draws aside, only small sources come here: in large ones the draws even out.
    again = sized.join(missed.select(*_SOURCE, "rate", "target"), _SOURCE)
    again = again.withColumn("seed", F.explode(F.sequence(F.lit(seeds), F.lit(seeds + MORE_SEEDS - 1))))
    taken = again.groupBy(*_SOURCE, "target", "seed").agg(F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("seed"))).alias("taken"))
    better = taken.groupBy(*_SOURCE).agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("error"), "seed")).alias("better"))
    chosen = F.least("best", F.coalesce("better", "best"))["seed"]
    return scratch.save(seeded.join(better, _SOURCE, "left").select(*_SOURCE, "source_size", "target", "rate", chosen.alias("seed")), "chosen")


def _sizes(documents: DataFrame) -> DataFrame:
    sized = documents.select(F.col("doc_id").cast("long"), word_count(F.col("text")).alias("size"), *_source(documents))
    return Scratch(documents.sparkSession, "mix").save(sized, "sizes")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  One row per input row, repeated rows included; rows with the same
    ``doc_id`` and source get the same draw.  A NULL text has size 0, a NULL
    source is a source of its own.  ``taken`` is the size times the copies.
    """
    sized = _sizes(documents)
    copies = _copies(F.col("doc_id"), F.col("seed"))
    return sized.join(source_rates(sized, weights, most, seeds), _SOURCE).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def repeat_documents(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS
) -> DataFrame:
    """The mixed corpus itself: each row of ``documents`` as often as ``mix_sources`` takes it."""
    rates = source_rates(_sizes(documents), weights, most, seeds)
    text, missing = _source(documents)
    joined = documents.join(rates, (text == rates["source_text"]) & (missing == rates["source_missing"]))
    copies = F.array_repeat(F.lit(0), _copies(documents["doc_id"], rates["seed"]))
    return joined.select(*(documents[c] for c in documents.columns), F.explode(copies).alias("_copy")).drop("_copy")
