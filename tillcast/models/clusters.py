"""Cluster machines by their weekday demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID
from tillcast.functions.calendar import WEEKDAY_NAMES
from tillcast.functions.numbers import finite_or_null
from tillcast.logs import log
from tillcast.session import cached

SHARE_COLUMNS = tuple(f"share_{name}" for name in WEEKDAY_NAMES)
_PROFILES_PER_TASK = 200_000


def weekday_profiles(amounts_df: DataFrame, min_per_weekday: int = 4) -> DataFrame:
    """Return each weekday's share of average weekly demand, for machines with positive demand and enough data."""
    weekday_amounts = [F.when(F.weekday(DAY) == dow, F.col(AMOUNT)) for dow in range(7)]
    means_df = amounts_df.groupBy(ATM_ID).agg(
        F.least(*(F.count(amount) for amount in weekday_amounts)).alias("fewest"),
        *(
            F.avg(amount).alias(name)
            for amount, name in zip(weekday_amounts, SHARE_COLUMNS)
        ),
    )
    weekly_total = finite_or_null(sum(F.col(name) for name in SHARE_COLUMNS))
    eligible_df = means_df.filter(
        (F.col("fewest") >= min_per_weekday) & (weekly_total > 0)
    )
    return eligible_df.select(
        ATM_ID, *((F.col(name) / weekly_total).alias(name) for name in SHARE_COLUMNS)
    )


def fit_centroids(
    profiles_df: DataFrame, n_clusters: int = 5, n_init: int = 3, max_iter: int = 1000
) -> DataFrame:
    """Run k-means ``n_init`` times and return the centroids of the lowest-cost run, numbered by ``cluster_id``.

    K-means initialization samples by row position, so profiles are first partitioned and sorted deterministically
    to make results reproducible. A warning is logged if the best run reaches ``max_iter`` iterations.
    """
    n_profiles, centroids = profiles_df.count(), []
    if n_profiles:
        sorted_df = profiles_df.repartition(
            n_profiles // _PROFILES_PER_TASK + 1, ATM_ID
        ).sortWithinPartitions(ATM_ID)
        with cached(
            sorted_df.select(array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"))
        ) as features_df:
            models = [
                KMeans(k=n_clusters, seed=seed, maxIter=max_iter, tol=1e-9).fit(
                    features_df
                )
                for seed in range(n_init)
            ]
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        if best_model.summary.numIter >= max_iter:
            log.warning(
                "weekday clusters: the centres had not settled after %d steps", max_iter
            )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    exploded_centroids = F.posexplode(
        F.lit(centroids).cast("array<array<double>>")
    ).alias("cluster_id", "centre")
    centroids_df = profiles_df.sparkSession.range(1, numPartitions=1).select(
        exploded_centroids
    )
    return centroids_df.select(
        "cluster_id",
        *(F.col("centre")[dow].alias(name) for dow, name in enumerate(SHARE_COLUMNS)),
    )


def assign_clusters(profiles_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid to each profile, including those not seen in training."""

    def compute_distance(centroid: Column) -> Column:
        squared_distance = sum(
            (F.col(name) - centroid[name]) ** 2 for name in SHARE_COLUMNS
        )
        return F.struct(
            squared_distance.alias("distance"),
            centroid["cluster_id"].alias("cluster_id"),
        )

    with_centroids_df = profiles_df.withColumn(
        "centres",
        centroids_df.agg(F.collect_list(F.struct(*centroids_df.columns))).scalar(),
    )
    nearest = F.array_min(F.transform("centres", compute_distance))
    return with_centroids_df.select(
        ATM_ID, nearest["cluster_id"].alias("cluster_id"), *SHARE_COLUMNS
    )
