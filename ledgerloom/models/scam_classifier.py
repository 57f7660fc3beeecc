"""Score receiving addresses for how likely they are scam addresses.

Positives are addresses listed in scam reports.  Reports with odd ids
train; addresses listed only in even-id reports are held out entirely
(neither positives nor negatives in training) and, together with all
unreported addresses, measure the model by the area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.features import FEATURES, address_features
from ledgerloom.operators.joins import bounded_broadcast

MIN_ROWS = 3

# Unreported addresses that take part in training, per reported one.
NEGATIVES_PER_POSITIVE = 20


@dataclass
class ScamScores:
    scores: DataFrame
    model: PipelineModel
    held_out_auc: float | None


def labelled_addresses(tx: DataFrame, scams: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Receiving addresses with at least ``min_rows`` incoming rows, features and split labels.

    ``split`` is 'train' (odd-report positives and unreported negatives),
    'held_out' (addresses only in even reports) or both for the negatives,
    which take part in training and in the held-out measure.
    """
    listed = scams.where(F.col("address").isNotNull()).groupBy(F.col("address").alias("_s")).agg(
        F.max(F.when(F.col("id") % 2 == 1, 1).otherwise(0)).alias("_odd")
    )
    feats = address_features(tx).where(F.col("n_in") >= min_rows)
    joined = feats.join(bounded_broadcast(listed, bound=scams), feats["address"] == listed["_s"], "left")
    return joined.select(
        "address",
        *FEATURES,
        F.when(F.col("_s").isNotNull(), 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("_s").isNull(), "negative").when(F.col("_odd") == 1, "train").otherwise("held_out").alias("split"),
    )


def held_out_auc(model: PipelineModel, data: DataFrame) -> float | None:
    """Area under the ROC curve of held-out reported addresses against unreported ones; NULL if either kind is missing.

    ``data`` is the table of ``labelled_addresses``.  Equal scores count half.
    """
    held_out = data.where(F.col("split").isin("held_out", "negative"))
    if held_out.select("label").distinct().count() < 2:
        return None
    scored = model.transform(held_out).withColumn("score", vector_to_array("probability")[1])
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scored)


def train_scam_classifier(tx: DataFrame, scams: DataFrame, seed: int = 7) -> ScamScores:
    """Fit a class-weighted logistic regression and score every eligible address.

    Trained on every reported address of an odd report and on up to
    ``NEGATIVES_PER_POSITIVE`` times as many others, which ``seed`` draws by a hash
    of the address.  Positives are weighted up to balance the classes.  The
    model is fitted on the executors (MLlib), and the scores stay a DataFrame.
    """
    data = labelled_addresses(tx, scams).persist()
    try:
        train = data.where(F.col("split").isin("train", "negative"))
        counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
        share = min(1.0, NEGATIVES_PER_POSITIVE * pos / neg) if pos and neg else 1.0
        drawn = F.pmod(F.xxhash64("address", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)
        train = train.where((F.col("label") == 1.0) | drawn)
        weight = share * neg / pos if pos else 1.0
        weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                LogisticRegression(weightCol="weight", regParam=0.01, maxIter=200),
            ]
        )
        model = pipeline.fit(weighted)
        scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
        auc = held_out_auc(model, data)
        scores = scored.select("address", "score").persist()
        scores.count()
    finally:
        data.unpersist()
    return ScamScores(scores=scores, model=model, held_out_auc=auc)
