"""Held-out quality of the scam classifier and shape of the behaviour clusters."""

from __future__ import annotations

import os

import pytest

from ledgerloom.models.clusters import BEHAVIOURS, address_behavior_clusters
from ledgerloom.models.scam_classifier import train_scam_classifier
from ledgerloom.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return {t: read_table(spark, root, t) for t in ("eth_transactions", "scam_reports", "eth_contracts")}


def test_classifier_held_out_auc(tables):
    fitted = train_scam_classifier(tables["eth_transactions"], tables["scam_reports"])
    assert fitted.held_out_auc >= 0.75
    scores = fitted.scores.collect()
    assert all(0.0 <= r.score <= 1.0 for r in scores)
    assert len({r.address for r in scores}) == len(scores)


def test_classifier_is_reproducible(tables):
    a = train_scam_classifier(tables["eth_transactions"], tables["scam_reports"]).scores
    b = train_scam_classifier(tables["eth_transactions"], tables["scam_reports"]).scores
    left = {r.address: r.score for r in a.collect()}
    right = {r.address: r.score for r in b.collect()}
    assert left.keys() == right.keys()
    assert all(abs(left[k] - right[k]) < 1e-9 for k in left)


def test_clusters_cover_every_address(tables):
    out = address_behavior_clusters(tables["eth_transactions"], tables["eth_contracts"])
    rows = out.select("address", "behaviour").collect()
    assert {r.behaviour for r in rows} == set(BEHAVIOURS)
    assert len({r.address for r in rows}) == len(rows)


def test_runs_are_recorded_and_models_load(spark, data_dir, tables, tmp_path):
    from pyspark.ml import PipelineModel

    from ledgerloom import jobs
    from ledgerloom.models.scam_classifier import held_out_auc, labelled_addresses

    root, runs_dir = os.path.join(data_dir, "sf0.1"), str(tmp_path / "runs")
    first = jobs.scam_classifier_runs(spark, root, runs_dir, seeds=[1]).collect()
    both = jobs.scam_classifier_runs(spark, root, runs_dir, seeds=[2]).collect()
    assert len(first) == 1 and len(both) == 2 and first[0] in both
    assert len({r["run_id"] for r in both}) == len({r["model_path"] for r in both}) == 2
    data = labelled_addresses(tables["eth_transactions"], tables["scam_reports"])
    for row in both:
        assert row["auc"] >= 0.75
        assert abs(held_out_auc(PipelineModel.load(row["model_path"]), data) - row["auc"]) < 1e-6


def test_no_area_without_held_out_addresses(spark, tables):
    odd_only = tables["scam_reports"].where("id % 2 = 1")
    assert train_scam_classifier(tables["eth_transactions"], odd_only).held_out_auc is None
