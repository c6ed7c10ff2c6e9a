"""K-means clustering of symbols on three price behaviour features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lag,
    lit,
    median,
    signum,
    stddev_pop,
)

from barflow.functions.prices import ratio_or_zero
from barflow.operators.features import bar_return
from barflow.operators.frames import make_struct
from barflow.operators.series import Series
from barflow.session import materialize

BEHAVIOUR_FEATURES = ("typical_move", "flat_share", "trend_share")

# K-means initialization samples per partition, so partitioning must depend only on the data.
_SYMBOLS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4
_SEEDS_TO_TRY = 20


@dataclass(frozen=True)
class Clustering:
    """Per-symbol ``cluster_no`` assignments, cluster centres and feature scaling statistics."""

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def compute_behaviour_features(hourly: Series, min_returns: int = 20) -> DataFrame:
    """Compute features for each symbol with at least ``min_returns`` returns.

    The features are the median absolute return, the share of zero returns, and the share of
    returns that continue in the same direction as the previous one.
    """
    returns = col("returns")
    with_returns = hourly.look_back(
        2,
        lambda window: {"returns": bar_return(window)},
        lambda window: {
            "runs_on": signum(returns) * signum(lag(returns).over(window)) > 0
        },
    )
    features_df = with_returns.aggregate(
        n_returns=count(returns),
        typical_move=median(F.abs(returns)),
        flat_share=avg((returns == 0).cast("int")),
        trend_share=avg(col("runs_on").cast("int")),
    )
    return features_df.where(col("n_returns") >= min_returns).drop("n_returns")


def cluster_symbols(features_df: DataFrame, k: int = 4) -> Clustering:
    """Fit ``k`` clusters on the standardised features, numbered by ascending ``typical_move``.

    Returns fewer clusters only if there are fewer than ``k`` distinct feature vectors.
    """
    features_df = materialize(features_df)
    scaling = materialize(
        features_df.agg(
            count("*").alias("n_symbols"),
            count_distinct(*BEHAVIOUR_FEATURES).alias("n_points"),
            *(
                make_struct(mean=avg(c), std=stddev_pop(c)).alias(c)
                for c in BEHAVIOUR_FEATURES
            ),
        )
    )
    stats = scaling.first()
    scaled = array(
        *(
            ratio_or_zero(col(c) - stats[c]["mean"], lit(stats[c]["std"]))
            for c in BEHAVIOUR_FEATURES
        )
    )
    n_partitions = max(
        _MIN_PARTITIONS, math.ceil(stats["n_symbols"] / _SYMBOLS_PER_PARTITION)
    )
    vectors_df = (
        features_df.repartition(n_partitions, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector(scaled))
    )

    predictions, cluster_order = _assign_clusters(vectors_df, min(k, stats["n_points"]))
    cluster_no = (
        array_position(lit(cluster_order).cast("array<int>"), col("prediction")) - 1
    )
    members = predictions.select(
        "symbol", *BEHAVIOUR_FEATURES, cluster_no.cast("int").alias("cluster_no")
    )
    centres = members.groupBy("cluster_no").agg(
        count("*").alias("n_symbols"), *(avg(c).alias(c) for c in BEHAVIOUR_FEATURES)
    )
    return Clustering(members, centres, scaling)


def _assign_clusters(vectors_df: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Return the rows with a ``prediction``, and the cluster ids by ascending ``typical_move``."""
    if k < 2:
        return vectors_df.withColumn("prediction", lit(0)), [0]
    for seed in range(_SEEDS_TO_TRY):
        predictions = (
            KMeans(k=k, seed=seed, maxIter=300, tol=1e-3)
            .fit(vectors_df)
            .transform(vectors_df)
        )
        centres = predictions.groupBy("prediction").avg(*BEHAVIOUR_FEATURES).collect()
        if len(centres) == k:
            centres.sort(key=lambda centre: centre[1:])
            return predictions, [centre["prediction"] for centre in centres]
    raise RuntimeError(f"k-means left one of {k} clusters empty from every start.")
