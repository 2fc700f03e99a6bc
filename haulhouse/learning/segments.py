"""Clusters customers by shipment frequency, weight and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.clock import to_date
from haulhouse.model import views
from haulhouse.sources.scratch import materialize


def segment_customers(
    shipments_df: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's ``shipments``, ``mean_tons``, ``idle_days`` and k-means ``segment``.

    The three features are log-transformed and standardized so that no large customer or feature scale dominates.
    Segments are numbered in ascending order of shipment frequency.
    """
    activity_df = materialize(
        views.departures(shipments_df)
        .filter(F.col("weight_tons") > 0)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("shipments"),
            (F.sum("weight_tons").cast("double") / F.count("*")).alias("mean_tons"),
            F.unix_date(to_date(F.max("departed_at"))).alias("last_day"),
        )
    )
    last_day = activity_df.agg(F.max("last_day")).first()[0]
    profiles_df = activity_df.withColumn(
        "idle_days", F.lit(last_day or 0) - F.col("last_day")
    ).drop("last_day")

    features = [F.log("shipments"), F.log("mean_tons"), F.log1p("idle_days")]
    stats = profiles_df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev and stddev > 1e-12
    ]
    if not scaled:
        return profiles_df.withColumn("segment", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(F.array(*scaled)))

    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = F.lit([sorted(centers).index(center) for center in centers])
    return model.transform(features_df).select(
        *profiles_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )
