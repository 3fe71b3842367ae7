"""K-means clustering with Spark ML."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit, stddev_pop, struct

_SEEDS = range(1, 11)
_MAX_ITERATIONS = 100
# The fit converges when no centroid moves more than this many standard deviations.
_TOLERANCE = 0.005

_log = logging.getLogger(__name__)


def with_cluster(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Add a cluster ID in ``[0, k)``, fitted on features standardized to mean 0 and variance 1.

    A fit that leaves a cluster empty is retried with a new seed so that all ``k`` IDs are used,
    given enough distinct points. ``df`` is scanned several times, so it should be materialized.
    """
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    row_count, *feature_stats = df.agg(count("*"), *stat_exprs).first()
    if not row_count:
        return df.withColumn(output_col, lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = df.withColumn("_point", array_to_vector(array(*scaled)))

    # The block solver, which Spark may select automatically, fails on fewer than k distinct points.
    kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, solver="row")
    kmeans.setFeaturesCol("_point").setPredictionCol(output_col)
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).setInitSteps(1 + seed).fit(features_df)
        non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty == k
            or non_empty == features_df.select("_point").distinct().count()
        ):
            break
    else:
        _log.warning(
            "Only %d of %d clusters have members after %d fits",
            non_empty,
            k,
            len(_SEEDS),
        )
    return model.transform(features_df).drop("_point")
