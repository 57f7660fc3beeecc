"""A lasting record of scam-classifier runs: one saved model and one table row per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.scam_classifier import train_scam_classifier
from ledgerloom.sources.results import new_run_id

RUNS = "run_id string, model_path string, auc double"


def add_run(tx: DataFrame, scams: DataFrame, runs_dir: str, seed: int) -> str:
    """Train a classifier, save its model under ``runs_dir`` and append its row to the table of runs; return the run id.

    The row is written last, so a run that fails leaves none.  Earlier rows
    and models stay as they are.
    """
    run_id, spark = new_run_id(), tx.sparkSession
    fitted = train_scam_classifier(tx, scams, seed)
    model_path = f"{runs_dir}/models/{run_id}"
    fitted.model.save(model_path)
    row = spark.createDataFrame([(run_id, model_path, fitted.held_out_auc)], RUNS)
    row.coalesce(1).write.mode("append").parquet(f"{runs_dir}/runs")
    return run_id


def recorded_runs(spark: SparkSession, runs_dir: str) -> DataFrame:
    """The table of runs: ``run_id``, ``model_path`` and held-out area under the ROC curve.

    Load a model with ``PipelineModel.load(model_path)`` and measure it again
    with ``scam_classifier.held_out_auc``.
    """
    return spark.read.schema(RUNS).parquet(f"{runs_dir}/runs")
