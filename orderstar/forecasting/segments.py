"""Customer segmentation using k-means on recency, order frequency and sales (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.reports.customers import customer_activity
from orderstar.star.model import Star


def build_customer_profiles(star: Star, as_of: date) -> DataFrame:
    """Return ``customer_id, recency_days, order_count, total_sales`` per customer with order lines."""
    return customer_activity(star).select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_day").alias("recency_days"),
        "order_count",
        "total_sales",
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel | None:
    """Fit the feature scaling and k-means pipeline, or return None if there are no customers."""
    if profiles.isEmpty():
        return None
    stages = [
        StandardScaler(inputCol="behaviour", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="cluster_id",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_log_features(profiles))


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid, for both known and new customers."""
    return model.transform(_with_log_features(profiles)).select(
        *profiles.columns, "cluster_id"
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    """Add the feature vector, log-scaling order count and sales so outliers don't dominate."""
    log_sales = F.log1p(F.greatest("total_sales", F.lit(0)))
    features = F.array("recency_days", F.log1p("order_count"), log_sales)
    return profiles.withColumn("behaviour", array_to_vector(features))
