"""Sorts, cuts, ranks and key reshaping on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from ledgerloom.operators import (
    count_by,
    dense_rank_by,
    flatten_key,
    limit_rows,
    mean_by,
    slice_by,
    sort_by_label,
    sort_by_measure,
    sort_chronologically,
    sum_at_grains,
    sum_by,
    sum_columns,
    top_k,
)


def months(spark):
    rows = [("02/2016", 5), ("01/2019", 7), ("12/2017", 7), ("01/2018", 1)]
    return spark.createDataFrame(rows, "month string, n long")


def test_label_order_is_text_order(spark):
    assert [r.month for r in sort_by_label(months(spark), "month").collect()] == ["01/2018", "01/2019", "02/2016", "12/2017"]


def test_chronological_order(spark):
    assert [r.month for r in sort_chronologically(months(spark)).collect()] == ["02/2016", "12/2017", "01/2018", "01/2019"]


def test_measure_order_and_ties(spark):
    got = [r.month for r in sort_by_measure(months(spark), "n", ["month"]).collect()]
    assert got == ["01/2019", "12/2017", "02/2016", "01/2018"]
    assert [r.month for r in top_k(months(spark), "n", 1, ["month"]).collect()] == ["01/2019"]
    assert [r.n for r in limit_rows(months(spark), 2, ["n"]).collect()] == [1, 5]


def test_dense_rank_shares_and_has_no_gaps(spark):
    ranked = dense_rank_by(months(spark), "n").orderBy("rank", "month").collect()
    assert [(r.month, r.rank) for r in ranked] == [("01/2019", 1), ("12/2017", 1), ("02/2016", 2), ("01/2018", 3)]


def test_flatten_and_slice(spark):
    df = spark.createDataFrame([(("Phishing", "01/2018"), 3)], "key struct<category:string, month:string>, total long")
    flat = flatten_key(df, "key", {"category": "scam_category"})
    assert flat.columns == ["scam_category", "month", "total"]
    assert slice_by(flat, "scam_category", ["Scamming"]).count() == 0
    assert slice_by(flat, "scam_category", None).count() == 1


def test_aggregates(spark):
    big = Decimal(10**20)
    df = spark.createDataFrame([("a", "x", big), ("a", "y", big), ("b", "x", Decimal(0))], "k string, s string, v decimal(38,0)")
    assert {r.k: r["count"] for r in count_by(df, ["k"]).collect()} == {"a": 2, "b": 1}
    assert {r.k: int(r.total) for r in sum_by(df, "k", "v").collect()} == {"a": 2 * 10**20, "b": 0}
    assert {r.k: r.mean for r in mean_by(df, ["k"], "v").collect()} == {"a": 1e20, "b": 0.0}
    assert int(sum_columns(df, ["v"]).first().v) == 2 * 10**20
    grains = sum_at_grains(df, [["k"], ["k", "s"]], "v").collect()
    coarse = {r.k: int(r.total) for r in grains if r.grouping_id == 1}
    fine = {(r.k, r.s): int(r.total) for r in grains if r.grouping_id == 0}
    assert coarse == {"a": 2 * 10**20, "b": 0}
    assert fine == {("a", "x"): 10**20, ("a", "y"): 10**20, ("b", "x"): 0}
    assert all(r.s is None for r in grains if r.grouping_id == 1)
