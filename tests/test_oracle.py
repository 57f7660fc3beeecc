"""Each analysis with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from ledgerloom import jobs
from ledgerloom.plans.sql import load_all
from tests.compare import assert_same_rows, duck

SQL = load_all()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, sample):
    root = os.path.join(data_dir, sample)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duck(root, SQL[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_published_set_matches_single_analyses(spark, data_dir, sample):
    from ledgerloom.plans import activity, fraud
    from ledgerloom.sources.tables import read_table

    root = os.path.join(data_dir, sample)
    tx, scams = read_table(spark, root, "eth_transactions"), read_table(spark, root, "scam_reports")
    shared = jobs.published_analyses(spark, root, activity.monthly_basis(tx), fraud.scam_takings_three_grains(tx, scams))
    for name, df in shared.items():
        if name in SQL:
            cols, expected = duck(root, SQL[name])
            assert df.columns == cols, name
            assert_same_rows(df.collect(), expected)
