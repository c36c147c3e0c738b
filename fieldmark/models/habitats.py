"""Habitat types: k-means clusters of the sites' land cover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    exists,
    expr,
    isnull,
    size,
    xxhash64,
)

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions.sampling import SEED
from fieldmark.layout import COVER_CLASSES
from fieldmark.models.classifiers import num_fit_partitions
from fieldmark.operators.sites import parse_numbers
from fieldmark.sources.scratch import materialize


def cluster_sites(
    sites: DataFrame, num_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster the sites that have complete 2011 land cover data into habitats.

    Returns each site's habitat and its squared distance from the cluster centroid.
    """
    parsed = with_columns_evaluated_once(sites, cover=parse_numbers("cover_2011"))
    is_complete = (size("cover") == COVER_CLASSES) & ~exists("cover", isnull)
    covers = materialize(
        parsed.filter(is_complete).select("loc_id", "cover").distinct()
    )
    site_count, distinct_count = covers.agg(
        count("*"), count_distinct(xxhash64("cover"))
    ).first()
    if distinct_count < 2:
        return covers.selectExpr("loc_id", "0 AS habitat", "0D AS squared_distance")

    vectors = covers.withColumn("features", array_to_vector(col("cover")))
    partitioned = vectors.repartition(num_fit_partitions(site_count), "loc_id")
    k_means = KMeans(
        k=min(num_clusters, distinct_count),
        # Spark fails if initialization finds fewer than k centroids, which can happen with few
        # steps and few distinct vectors.
        initSteps=num_clusters,
        # Cover is in percent, so centroids that move by less than this have converged.
        tol=0.05,
        maxIter=100,
        seed=seed,
        predictionCol="habitat",
    )
    clustered = k_means.fit(partitioned.sortWithinPartitions("loc_id")).transform(
        vectors
    )

    class_indices = range(COVER_CLASSES)
    centroid = array(*(avg(col("cover")[i]) for i in class_indices))
    centroids = clustered.groupBy("habitat").agg(centroid.alias("mean"))
    distance = expr(
        " + ".join(f"pow(cover[{i}] - mean[{i}], 2)" for i in class_indices)
    )
    return clustered.join(broadcast(centroids), "habitat").select(
        "loc_id", "habitat", distance.alias("squared_distance")
    )
