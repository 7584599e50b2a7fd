"""Cluster agents by talk time, hold time and customer sentiment to identify working styles for coaching."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop, struct

from ringmeter.plans.workforce import handled_by_agents
from ringmeter.sources.scratch import materialize_checkpoint

_FEATURES = {
    "avg_talk_seconds": "avg(talk_seconds)",
    "avg_hold_seconds": "avg(hold_seconds)",
    "avg_sentiment": "coalesce(avg(sentiment_score), 0)",
}

# A feature whose standard deviation is at most this is effectively constant and cannot separate agents.
_EPSILON = 1e-12


def cluster_agents(
    calls: DataFrame, n_clusters: int = 4, min_calls: int = 10, seed: int = 0
) -> DataFrame:
    """Return the features and k-means ``cluster`` (on z-scores) of agents who handled at least ``min_calls``."""
    feature_exprs = [expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()]
    agent_stats = (
        handled_by_agents(calls)
        .groupBy("agent_id")
        .agg(count("*").alias("calls_count"), *feature_exprs)
    )
    profiles = materialize_checkpoint(
        agent_stats.filter(col("calls_count") >= min_calls)
    )

    moments = [struct(avg(name), stddev_pop(name)) for name in _FEATURES]
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, profiles.agg(*moments).first())
        if stddev and stddev > _EPSILON
    ]
    if not z_scores:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
