"""Predict each order line's late delivery probability from features available at order time."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.spellings import with_match_keys
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star
from orderstar.star.slicing import slice_star

ORDER_TIME_COLUMNS = (
    "shipping_mode",
    "days_for_shipment_scheduled",
    "market",
    "order_region",
    "order_day",
)
LINE_COLUMNS = (
    "order_item_id",
    "order_date_key",
    "is_late_delivery",
    *ORDER_TIME_COLUMNS,
)
FEATURES = ("shipping_mode", "schedule", "market", "region", "month", "weekday")
# Feature hashing avoids a pass to index categories, and gives null and unseen values no weight.
HASHED_FEATURES = 2**13
# Regularization strength: the weight, in order lines, of the prior that a feature has no effect.
PRIOR_LINES = 10.0


def _with_features(lines: DataFrame) -> DataFrame:
    return with_match_keys(
        lines, ["shipping_mode", "market", "order_region"]
    ).withColumns(
        {
            "schedule": F.col("days_for_shipment_scheduled").cast("string"),
            "region": F.concat_ws("/", "market", "order_region"),
            "month": F.month("order_day").cast("string"),
            "weekday": F.weekday("order_day").cast("string"),
        }
    )


def get_labelled_lines(star: Star) -> DataFrame:
    """Return order lines that have a valid late delivery label, with ``ORDER_TIME_COLUMNS``."""
    lines = star.lines("order_item_id", "is_late_delivery", *ORDER_TIME_COLUMNS)
    return lines.filter("is_late_delivery IN (0, 1)")


def train_lateness_model(lines: DataFrame) -> tuple[PipelineModel, float | None]:
    """Fit a logistic regression on ``get_labelled_lines`` output; return the model and late rate.

    Lines with the same features and label are aggregated into one weighted example. The fit is
    unchanged, but each iteration scans the distinct combinations instead of every line.
    """
    label = F.col("is_late_delivery").cast("long").alias("label")
    examples = checkpoint(
        _with_features(lines).groupBy(*FEATURES, label).agg(F.count("*").alias("lines"))
    )
    total_count, late_count = examples.agg(
        F.sum("lines"), F.sum(F.col("lines") * F.col("label"))
    ).first()
    # Add one example with null features per class so the fit is defined even if a class is missing.
    labels_df = lines.sparkSession.range(2, numPartitions=1)
    synthetic_examples = labels_df.selectExpr("id AS label", "1L AS lines")
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="lines",
            regParam=PRIOR_LINES / (total_count or 1),
            standardization=False,
            maxIter=40,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(examples.unionByName(synthetic_examples, True))
    return model, late_count / total_count if total_count else None


def score_lateness(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add a ``late_probability`` column. ``lines`` must include ``ORDER_TIME_COLUMNS``."""
    probability = vector_to_array(F.col("probability"))[1]
    scored_df = model.transform(_with_features(lines))
    return scored_df.select(*lines.columns, probability.alias("late_probability"))


def late_delivery_prediction(
    star: Star, cutoff: date
) -> tuple[PipelineModel, DataFrame]:
    """Train on lines ordered before ``cutoff`` and score those ordered on or after it.

    The ``baseline`` column is the late delivery rate of the training set.
    """
    model, late_rate = train_lateness_model(
        get_labelled_lines(slice_star(star, last_day=cutoff - timedelta(1)))
    )
    scored_df = score_lateness(
        model, get_labelled_lines(slice_star(star, first_day=cutoff))
    )
    return model, scored_df.select(
        "order_item_id",
        "is_late_delivery",
        "late_probability",
        F.lit(late_rate).cast("double").alias("baseline"),
    )
