"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import ratio, sum_or_zero
from tillbook.sources.storage import materialize


def customer_behaviour(lines: DataFrame) -> DataFrame:
    """Compute order count, revenue and mean discount per customer; 0 if all values are null."""
    customers = lines.dropna(subset="customer_id").groupBy("customer_id")
    return customers.agg(
        F.count_distinct("order_id").alias("orders"),
        sum_or_zero("sales").alias("revenue"),
        F.zeroifnull(ratio("sum(discount)", "count(discount)")).alias("avg_discount"),
    )


def cluster(
    customers: DataFrame, num_clusters: int = 5, seed: int = 42, num_runs: int = 2
) -> DataFrame:
    """Add a zero-based ``cluster`` ID to the output of ``customer_behaviour``.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    customers = materialize(customers, "behaviour")
    features = _feature_columns().values()
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(
            *[
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
                for feature in features
            ]
        ),
    ).first()
    if not count:
        return customers.withColumn("cluster", F.lit(0))

    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    points = customers.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed + run,
            maxIter=50,
            tol=0.01,
            predictionCol="cluster",
        )
        for run in range(num_runs)
    ]
    best_model = min(
        (kmeans.fit(points) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the unstandardised feature space."""
    centroid = [
        F.avg(feature).alias(name) for name, feature in _feature_columns().items()
    ]
    return clustered.groupBy("cluster").agg(F.count("*").alias("customers"), *centroid)


def _feature_columns() -> dict[str, Column]:
    """Return the features, log-scaling counts and amounts because they span orders of magnitude."""
    return {
        "log_orders": F.log1p("orders"),
        "log_revenue": F.log1p(F.greatest("revenue", F.lit(0))),
        "avg_discount": F.col("avg_discount"),
    }
