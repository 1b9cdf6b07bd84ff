"""Clustering areas by their growth profile, beyond the four fixed quadrants.

Areas with both growth rates are described by their debt rate, population
rate and the gap between them, standardised, and clustered with Spark ML's
k-means (k-means|| initialisation, fixed seed).  Fitting and assignment run
on the executors; only the k cluster centres come back to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ("debt_cagr", "pop_cagr", "gap_debt_minus_pop")


def growth_profile_clusters(growth: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Per area with both rates: its cluster, distance to the centre and the centre's rates."""
    rated = growth.where(F.col("debt_cagr").isNotNull() & F.col("pop_cagr").isNotNull())
    assembled = VectorAssembler(inputCols=list(PROFILE), outputCol="_raw").transform(rated)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    spark = growth.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(v) for v in centre]) for i, centre in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    features = vector_to_array("_features")
    joined = assigned.join(F.broadcast(centres), "cluster")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(features, F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    profiles = joined.select(
        "cbsa",
        "CBSA_NAME",
        "bucket",
        F.col("cluster").cast("int"),
        *PROFILE,
        distance.alias("distance"),
    )
    centre_rates = profiles.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.avg("debt_cagr").alias("cluster_debt_cagr"),
        F.avg("pop_cagr").alias("cluster_pop_cagr"),
    )
    return profiles.join(F.broadcast(centre_rates), "cluster").select(
        "cbsa",
        "CBSA_NAME",
        "bucket",
        "cluster",
        "debt_cagr",
        "pop_cagr",
        "gap_debt_minus_pop",
        "distance",
        F.col("cluster_size").cast("bigint"),
        "cluster_debt_cagr",
        "cluster_pop_cagr",
    )
