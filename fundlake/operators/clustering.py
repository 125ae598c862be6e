"""K-means clustering."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fundlake.runtime import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
RESTARTS = 5


def fit_centres(points: DataFrame, vector_col: str, k: int, seed: int) -> np.ndarray:
    """Fit up to ``k`` cluster centres to an array column. Points are deduplicated and weighted by their count.

    Centres are initialised far apart and refined until convergence. A fit that produces an empty cluster is
    retried with a different seed. If there are at most ``k`` distinct points, they are returned as the centres.
    """
    point_counts = materialize(points.groupBy(vector_col).count())
    if point_counts.count() <= k:
        return np.array(sorted(row[vector_col] for row in point_counts.collect()))
    weighted_points = point_counts.select(
        array_to_vector(vector_col).alias("features"), "count"
    )
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="count")
    for attempt in range(RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(weighted_points)
        centres = [
            centre
            for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
            if size > 0
        ]
        if len(centres) == k:
            break
    log.info(
        "k-means found %d centres in %d iterations", len(centres), model.summary.numIter
    )
    return np.array(centres)
