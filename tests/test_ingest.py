"""Export ingestion laws: full coverage, idempotent merge, incremental counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans.activity import monthly_transaction_count


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_incremental_counts_equal_recount(spark, root):
    merged = jobs.upsert_export_into_transactions(spark, root)
    recount = sorted(tuple(r) for r in monthly_transaction_count(merged).collect())
    assert sorted(tuple(r) for r in jobs.incremental_monthly_counts(spark, root).collect()) == recount
