"""Forecast daily sales per market from a trend and weekly and yearly seasonality."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import Calendar
from orderstar.functions.measures import zero_if_null
from orderstar.reports.sales import daily_market_sales
from orderstar.sources.scratch import checkpoint
from orderstar.star.dimensions import date_spine
from orderstar.star.model import Star

# Half-life of the exponential decay weights used to estimate a market's current sales level.
HALF_LIFE_DAYS = 365
# Added to every day's index so that its logarithm is defined even for a season with no sales.
INDEX_FLOOR = 0.001


def sales_forecast(star: Star, horizon: Calendar) -> DataFrame:
    """Forecast each market's sales on every day of ``horizon``, from earlier orders only.

    A single market's daily sales are too noisy to estimate seasonality, so the seasonal index is
    fitted on all markets and scaled by each market's level. Returns ``market, full_date,
    actual_sales, forecast_sales`` and ``baseline``, the market's mean daily sales before the horizon.
    """
    history = Calendar(star.calendar.start, horizon.start - timedelta(1))
    daily_sales = checkpoint(daily_market_sales(star))
    past_sales = daily_sales.filter(history.covers("full_date"))
    seasonal_index = _fit_seasonal_index(past_sales, history, horizon)

    weight = F.pow(0.5, F.datediff(F.lit(history.end), "full_date") / HALF_LIFE_DAYS)
    weighted_index_sum = (
        seasonal_index.filter("observed").agg(F.sum(weight * F.col("index"))).first()[0]
    )
    sales = F.col("day_sales").cast("double")
    market_levels = past_sales.groupBy("market").agg(
        F.greatest(F.sum(weight * sales) / weighted_index_sum, F.lit(0.0)).alias(
            "level"
        ),
        (zero_if_null(F.sum(sales)) / history.day_count).alias("baseline"),
    )
    horizon_days = F.sequence(F.lit(horizon.start), F.lit(horizon.end))
    forecast = (
        market_levels.withColumn("full_date", F.explode(horizon_days))
        # Broadcast the seasonal index, which has only one row per calendar day.
        .join(F.broadcast(seasonal_index), "full_date")
        .join(daily_sales, ["market", "full_date"], "left")
        .select(
            "market",
            "full_date",
            zero_if_null("day_sales").alias("actual_sales"),
            (F.col("level") * F.col("index")).alias("forecast_sales"),
            "baseline",
        )
    )
    return star.spelled(forecast, "market")


def _fit_seasonal_index(
    past_sales: DataFrame, history: Calendar, horizon: Calendar
) -> DataFrame:
    """Estimate each day's sales as an ``index`` relative to mean daily sales.

    Poisson regression makes the trend, weekday and month effects multiplicative. ``observed`` flags
    the training days. Days before the first order are excluded, as the business hadn't started.
    """
    daily_totals = past_sales.groupBy("full_date").agg(
        F.sum("day_sales").cast("double").alias("sales")
    )
    first_day, mean_sales = daily_totals.agg(
        F.min("full_date"), F.avg(F.abs("sales"))
    ).first()
    features = F.array(
        F.datediff("full_date", F.lit(history.end)) / 365,
        *[(F.weekday("full_date") == weekday).cast("double") for weekday in range(7)],
        *[(F.month("full_date") == month).cast("double") for month in range(1, 13)],
    )
    daily_features = checkpoint(
        date_spine(past_sales.sparkSession, Calendar(history.start, horizon.end))
        .join(daily_totals, "full_date", "left")
        .select(
            "full_date",
            F.col("full_date")
            .between(first_day or history.start, history.end)
            .alias("observed"),
            (F.greatest("sales", F.lit(0)) / (mean_sales or 1) + INDEX_FLOOR).alias(
                "label"
            ),
            array_to_vector(features).alias("features"),
        )
    )
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=0.002, tol=0.001, predictionCol="index"
    )
    model = regression.fit(daily_features.filter("observed"))
    return model.transform(daily_features).select("full_date", "observed", "index")
