"""Build a time-of-day delay profile for each route and cluster the profiles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    var_pop,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import is_weekday, local_hour
from kerbwatch.operators.delays import DELAY_COLUMN, filter_reported_delays
from kerbwatch.scale.quantiles import quantile, rank_histogram
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_STUDY, Study

BANDS = ("morning", "midday", "evening", "off_peak")

_FIT_PARTITIONS = 4

# A training cost above this fraction of the total sum of squares suggests a poor initialisation.
_GOOD_FIT_THRESHOLD = 0.5
_MAX_INITIALIZATIONS = 5


def build_delay_profiles(
    observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each route's median weekday delay per band minus its all-day median, in seconds."""
    band_by_hour = ["off_peak"] * 24
    for band, (start, end) in zip(
        BANDS, (study.morning, (study.morning[1], study.evening[0]), study.evening)
    ):
        band_by_hour[start:end] = [band] * (end - start)
    histogram = (
        filter_reported_delays(observations)
        .filter(is_weekday("service_date"))
        .withColumn("band", lit(band_by_hour)[local_hour("first_seen_at", study.zone)])
        .groupingSets(
            [["route_id", "band", DELAY_COLUMN], ["route_id", DELAY_COLUMN]],
            "route_id",
            "band",
            DELAY_COLUMN,
        )
        .count()
    )

    def median_if(condition: Column) -> Column:
        return quantile(when(condition, col(DELAY_COLUMN).cast("long")), 50)

    all_day_median = median_if(col("band").isNull())
    return (
        rank_histogram(histogram, ["route_id", "band"], DELAY_COLUMN)
        .groupBy("route_id")
        .agg(
            *(
                zeroifnull(median_if(col("band") == band) - all_day_median).alias(band)
                for band in BANDS
            )
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster_id`` to each profile using k-means.

    Spark's k-means stops within a tolerance and may leave a cluster empty. Lloyd's iterations are
    therefore continued until convergence, reseeding an empty cluster with the furthest profile.
    """
    profiles = checkpoint(profiles)
    num_clusters = profiles.select(*BANDS).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    centroids = _rough_centres(profiles, num_clusters)
    while True:
        distances = _squared_distances(centroids)
        nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        )
        assigned = profiles.withColumn("cluster_id", nearest_cluster)
        means = assigned.groupBy("cluster_id").agg(
            *(F.sum(band) / count("*") for band in BANDS)
        )
        new_centroids = [tuple(mean) for _, *mean in sorted(means.collect())]
        if len(new_centroids) < num_clusters:
            outliers = profiles.orderBy(
                array_min(_squared_distances(new_centroids)).desc(), *BANDS
            )
            new_centroids.append(tuple(outliers.select(*BANDS).first()))
        elif new_centroids == centroids:
            return assigned
        centroids = new_centroids


def _squared_distances(centroids: list[tuple[float, ...]]) -> Column:
    def squared_distance(centroid: tuple[float, ...]) -> Column:
        return sum((col(band) - value) ** 2 for band, value in zip(BANDS, centroid))

    return array(*map(squared_distance, centroids))


def _rough_centres(profiles: DataFrame, num_clusters: int) -> list[tuple[float, ...]]:
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    partitioned = profiles.repartition(
        _FIT_PARTITIONS, "route_id"
    ).sortWithinPartitions("route_id")
    features = VectorAssembler(inputCols=list(BANDS), outputCol="features").transform(
        partitioned
    )
    (total_sum_of_squares,) = profiles.agg(
        count("*") * sum(map(var_pop, BANDS))
    ).first()
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(KMeans(k=num_clusters, seed=seed).fit(features))
        if (
            models[-1].summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        tuple(centroid.round(6).tolist()) for centroid in best_model.clusterCenters()
    )
