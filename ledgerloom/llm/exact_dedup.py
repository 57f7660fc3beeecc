"""Exact duplicates by progressive refinement.

Texts that are equal have equal lengths, then equal openings, then equal
contents.  Rows are grouped by length, what is left by a hash of the opening,
and only texts that still share both are read and hashed in full.  No text is
ever moved: the openings that recur are marked in a bitmap, which the scan
looks up.  Two openings may share a bit, which costs a hash and changes nothing.

Only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.groups import join_groups
from ledgerloom.operators.joins import bounded_broadcast
from ledgerloom.sources.scratch import Scratch

OPENING_CHARS = 256
BITS_PER_OPENING = 16
# 256 MB, the largest bitmap that is sent to every executor.
MOST_BITS = 1 << 31
# Bits in one row of a bitmap, as Spark's bitmap functions deal them.
ROW_BITS = 32768

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and no other letter changed; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def _recurring(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1").select(*keys)


def _marked(openings: DataFrame) -> tuple[DataFrame, int]:
    """A bitmap with one bit set for each of ``openings``, and its number of bits."""
    bits = ROW_BITS
    while bits < min(MOST_BITS, openings.count() * BITS_PER_OPENING):
        bits *= 2
    bit = F.pmod("opening", F.lit(bits))
    rows = openings.groupBy(F.bitmap_bucket_number(bit).alias("_bucket"))
    return rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bitmap")), bits


def _is_marked(opening: Column, bits: int) -> Column:
    position = F.bitmap_bit_position(F.pmod(opening, F.lit(bits)))
    byte = F.substring("_bitmap", (position / 8).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1, F.lit(False))


def exact_duplicates(documents: DataFrame, columns: Sequence[str | Column] = ("doc_id",), opening_chars: int = OPENING_CHARS) -> DataFrame:
    """Which text each document repeats: ``columns``, ``keep_id``, ``group_size`` and ``kept``.

    ``documents`` has ``doc_id`` and ``text``; ``columns`` names what else to
    return of it, ``doc_id`` always included.  Texts are equal when they are
    identical after lower-casing A-Z; NULL counts as empty.  Of equal texts the
    row with the largest ``doc_id`` stays, and one row only if that id is
    repeated.  A NULL ``doc_id`` stays only if no equal text has an id.
    """
    scratch = Scratch(documents.sparkSession, "exact-duplicates")
    length = F.octet_length(F.coalesce("text", F.lit("")))
    opening = F.xxhash64(length, normalised(F.substring("text", 1, opening_chars)))

    openings = scratch.save(documents.select(length.alias("length"), opening.alias("opening")), "openings")
    lengths = scratch.save(_recurring(openings, "length"), "lengths")
    same_length = openings.join(bounded_broadcast(lengths), "length", "left_semi")
    bitmap, bits = _marked(scratch.save(_recurring(same_length, "opening"), "recurring"))

    # At most MOST_BITS / ROW_BITS rows of 4 KB each are broadcast.
    bucket = F.bitmap_bucket_number(F.pmod(opening, F.lit(bits)))
    found = documents.join(F.broadcast(bitmap), bucket == F.col("_bucket"), "left")
    digest = F.when(_is_marked(opening, bits), F.unhex(F.sha2(normalised(F.col("text")), 256)))
    rows = found.select(*columns, digest.alias("_digest"), F.monotonically_increasing_id().alias("_row"))
    rows = scratch.save(rows, "digests")

    stays = F.struct("doc_id", "_row")
    groups = rows.where("_digest IS NOT NULL").groupBy("_digest")
    groups = groups.agg(F.count("*").alias("group_size"), F.max(stays).alias("_stays"))
    groups = scratch.save(groups, "groups")

    read = join_groups(rows.where("_digest IS NOT NULL"), groups, "_digest", "group_size")
    read = read.withColumn("keep_id", F.col("_stays.doc_id")).withColumn("kept", F.col("_row") == F.col("_stays._row"))
    alone = rows.where("_digest IS NULL").withColumn("group_size", F.lit(1).cast("long"))
    alone = alone.withColumn("keep_id", F.col("doc_id")).withColumn("kept", F.lit(True))
    returned = [c for c in rows.columns if not c.startswith("_")] + ["keep_id", "group_size", "kept"]
    return read.select(returned).unionByName(alone.select(returned))
