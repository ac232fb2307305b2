"""Cluster vertices by link counts into roles such as directory, authority, link exchanger or leaf."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    explode,
    lit,
    log1p,
)

from linkloom.models.features import link_counts
from linkloom.models.training import MAX_PASSES, check_converged
from linkloom.plans.scratch import save

COUNTS = ["in_links", "out_links", "mutual_links"]
ROWS_PER_POINT = 20


def vertex_roles(edges: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return the three link counts and k-means `cluster` of every vertex that has a neighbour.

    The feature vector is ln(1 + count) of each count. Most vertices share their vector with many
    others, so k-means is fitted on the distinct points, weighted by their number of vertices.
    """
    counts = link_counts(edges).filter("in_links + out_links > 0")
    points = save(counts.groupBy(COUNTS).count().orderBy(COUNTS))
    mean_count = points.agg(avg("count")).first()[0]
    if mean_count is None:
        return counts.withColumn("cluster", lit(0))
    # Spark ignores weights when initializing centroids and would waste them on rare hubs.
    # To compensate, replicate frequent points and split their weight across the replicas.
    replicas = ceil(col("count") / max(1, mean_count / ROWS_PER_POINT)).cast("int")
    weighted = points.withColumn(
        "weight", explode(array_repeat(col("count") / replicas, replicas))
    )
    feature_vector = array_to_vector(array(*(log1p(name) for name in COUNTS)))
    k_means = KMeans(
        k=num_clusters, weightCol="weight", predictionCol="cluster", seed=seed
    )
    model = k_means.setMaxIter(MAX_PASSES).fit(
        weighted.withColumn("features", feature_vector)
    )
    check_converged("clustering", model.summary.numIter)
    return model.transform(counts.withColumn("features", feature_vector)).drop(
        "features"
    )
