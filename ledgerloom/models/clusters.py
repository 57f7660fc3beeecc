"""Behaviour clusters of addresses: exchange-like, contract-heavy, dormant, scam-like."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.features import FEATURES, address_features

BEHAVIOURS = ("exchange-like", "contract-heavy", "dormant", "scam-like")


def _name_clusters(centres: list) -> dict[int, str]:
    """Name the four clusters from their mean features, most distinctive trait first.

    dormant: least activity; contract-heavy: highest share of calls to
    contracts; exchange-like: most counterparties; scam-like: the rest
    (value in, little call data).
    """
    left = {c["prediction"]: c for c in centres}
    names = {}

    def take(name, key, reverse):
        pick = sorted(left.values(), key=key, reverse=reverse)[0]["prediction"]
        names[pick] = name
        del left[pick]

    take("dormant", lambda c: c["log_in"] + c["log_out"], False)
    take("contract-heavy", lambda c: c["contract_call_share"] + c["log_mean_in_input"] / 5, True)
    take("exchange-like", lambda c: c["log_senders"] + c["log_recipients"], True)
    for k in left:
        names[k] = "scam-like"
    return names


def address_behavior_clusters(tx: DataFrame, contracts: DataFrame, seed: int = 11) -> DataFrame:
    """Cluster every address into four behaviour groups with k-means on scaled features.

    Only the four cluster centres reach the driver, to name the clusters.
    """
    feats = address_features(tx, contracts).persist()
    try:
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                KMeans(k=len(BEHAVIOURS), seed=seed, maxIter=50),
            ]
        )
        assigned = pipeline.fit(feats).transform(feats).select("address", "prediction", *FEATURES).persist()
        assigned.count()
    finally:
        feats.unpersist()
    centres = assigned.groupBy("prediction").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    names = _name_clusters([r.asDict() for r in centres])
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return assigned.select(
        "address", F.col("prediction").cast("int").alias("cluster"), mapping[F.col("prediction")].alias("behaviour"),
        *FEATURES,
    )
