"""Exact duplicates against a plain grouping of the same texts."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from ledgerloom.llm import exact_dedup, groups
from ledgerloom.llm.exact_dedup import CAPITALS, exact_duplicates, normalised

SCHEMA = "doc_id long, text string, length int, opening string, kept int, keep_id int, group_size int"


def documents(spark, rows):
    """A documents table whose extra columns have names that the operator uses inside."""
    return spark.createDataFrame([(*row, 1, "o", 2, 3, 4) for row in rows], SCHEMA)


def plain(rows):
    lower = str.maketrans(CAPITALS, CAPITALS.lower())
    same = collections.defaultdict(list)
    for doc_id, text in rows:
        same[(text or "").translate(lower)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, text in rows
        for ids in [same[(text or "").translate(lower)]]
    )


def test_equal_texts_are_found_at_every_stage(spark):
    long = "same opening " * 40
    texts = [None, "", "a", "A", "b", "É", "é", "ÉA", "Éa", "İ", long + "x", long + "y", long.upper() + "X", long + "xy", "ab" * 200_000, "AB" * 200_000]
    rows = list(enumerate(texts))
    assert sorted(map(tuple, exact_duplicates(documents(spark, rows)).collect())) == plain(rows)


def test_crowds_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(groups, "CROWD_SHARE", 4)  # groups of over a quarter of the rows count as crowds
    draw = random.Random(5)
    rows = [(k, "the crowd") for k in range(400)] + [(400 + k, f"text {draw.randint(0, 300)}") for k in range(500)]
    draw.shuffle(rows)
    assert sorted(map(tuple, exact_duplicates(documents(spark, rows).repartition(7)).collect())) == plain(rows)


def test_a_full_bitmap_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_BITS", 1)
    rows = [(k, f"text {k % 700}") for k in range(1000)]
    assert sorted(map(tuple, exact_duplicates(documents(spark, rows), opening_chars=5).collect())) == plain(rows)


def test_repeated_ids_keep_one_row_and_columns_are_passed_on(spark):
    table = documents(spark, [(1, "twice"), (1, "Twice"), (None, "twice"), (None, "alone")])
    found = exact_duplicates(table, ["doc_id", F.upper(normalised(F.col("text"))).alias("loud")]).collect()
    assert sorted((r["loud"], r["keep_id"], r["group_size"], r["kept"]) for r in found if r["loud"] == "TWICE") == [
        ("TWICE", 1, 3, False), ("TWICE", 1, 3, False), ("TWICE", 1, 3, True)
    ]
    assert [(r["doc_id"], r["keep_id"], r["kept"]) for r in found if r["loud"] == "ALONE"] == [(None, None, True)]
    assert exact_duplicates(documents(spark, [])).count() == 0
