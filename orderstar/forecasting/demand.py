"""Monthly product demand forecasts using per-series smoothing or a global regression model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import year_month
from orderstar.functions.measures import zero_if_null
from orderstar.sources.scratch import checkpoint
from orderstar.star.model import Star

HORIZON_MONTHS = 3
# Forecast origins for the training examples, in months before the last observed month.
BACKTEST_LAGS = (3, 6, 9, 12)


def aggregate_monthly_units(
    star: Star, keys: Sequence[str] = ("product_card_id",)
) -> DataFrame:
    """Return each key's monthly ``units`` and its ``first_month`` and ``last_month`` with orders.

    Months are indexed from 0 at the start of the calendar. ``units`` is a dense array with one
    entry per calendar month, so its length does not depend on a product's sales volume.
    """
    start = star.calendar.start
    month_index = (
        (F.year("order_day") - start.year) * 12 + F.month("order_day") - start.month
    )
    all_months = F.sequence(F.lit(0), F.lit(_months_between(start, star.calendar.end)))
    monthly_df = checkpoint(
        star.lines(*keys, "order_day", "order_item_quantity")
        .groupBy(*keys, month_index.alias("month"))
        .agg(F.sum("order_item_quantity").alias("units"))
        .groupBy(*keys)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias(
                "units"
            ),
        )
    )
    return monthly_df.withColumn(
        "units", F.transform(all_months, lambda m: zero_if_null(F.col("units")[m]))
    )


def product_demand_smoothing(
    star: Star,
    level_weight: float = 0.5,
    trend_weight: float = 0.25,
    keys: Sequence[str] = ("product_card_id",),
) -> DataFrame:
    """Forecast next month's units using exponential smoothing with a trend (Holt's method).

    Each series runs from its own first month through the last month with any order, and is
    initialized with its first value and zero trend. The weights are the smoothing factors for the
    level and the trend.
    """
    series = aggregate_monthly_units(star, keys)
    last_month = series.agg(F.max("last_month")).first()[0] or 0

    def build_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("final_level"), trend.alias("final_trend"))

    def update_state(prev: Column, units: Column) -> Column:
        level = level_weight * units + (1 - level_weight) * (
            prev.final_level + prev.final_trend
        )
        trend = (
            trend_weight * (level - prev.final_level)
            + (1 - trend_weight) * prev.final_trend
        )
        return build_state(level, trend)

    first_month = F.col("first_month")
    initial_state = build_state(F.get("units", first_month).cast("double"), F.lit(0.0))
    smoothed = F.aggregate(
        F.slice("units", first_month + 2, last_month - first_month),
        initial_state,
        update_state,
    )
    next_units = F.greatest(F.col("final_level") + F.col("final_trend"), F.lit(0.0))
    return series.select(
        *keys,
        (last_month - first_month + 1).alias("month_count"),
        F.inline(F.array(smoothed)),
    ).withColumn("next_month_units", next_units)


@dataclass(frozen=True)
class DemandHistory:
    """Product series from ``aggregate_monthly_units``, with unit ``totals`` per observed month."""

    series: DataFrame
    totals: list[int]
    start: date

    @classmethod
    def before(cls, star: Star, cutoff: date) -> "DemandHistory":
        """Build the demand history observed before the month of ``cutoff``."""
        start = star.calendar.start
        num_months = _months_between(start, cutoff)
        if num_months < 1:
            raise ValueError(
                f"the calendar has no month before {cutoff:%Y-%m} to learn from"
            )
        series = aggregate_monthly_units(star)
        monthly_df = series.select(F.posexplode("units").alias("month", "units"))
        totals = dict(monthly_df.groupBy("month").agg(F.sum("units")).collect())
        return cls(series, [totals.get(month, 0) for month in range(num_months)], start)


def train_demand_model(history: DemandHistory) -> PipelineModel:
    """Fit a linear regression that predicts a product's share of total units from past shares.

    All products use the same coefficients, so low-volume products benefit from the trend and
    seasonality of the others. Examples are weighted as count data, whose variance grows with demand.
    """
    last_month = len(history.totals) - 1
    backtest_cases = [
        (
            last_month - lag,
            last_month - lag + horizon,
            history.totals[last_month - lag + horizon],
        )
        for lag in BACKTEST_LAGS
        for horizon in range(1, HORIZON_MONTHS + 1)
        if lag <= last_month
    ]
    # Two synthetic products with constant demand act as a prior that demand stays unchanged.
    examples = history.series.sparkSession.range(1, 3, numPartitions=1).select(
        F.array_repeat(F.col("id").cast("double"), len(_lookback_periods(0, 1))).alias(
            "estimates"
        ),
        F.col("id").alias("actual_units"),
    )
    if backtest_cases:
        examples = examples.unionByName(
            _build_examples(history, backtest_cases).select(*examples.columns)
        )
    regression = LinearRegression(
        labelCol="actual_units",
        weightCol="weight",
        fitIntercept=False,
        regParam=0.001,
        solver="normal",
    )
    training_df = examples.withColumns(
        {
            "features": array_to_vector(F.col("estimates")),
            "weight": 1 / (1 + F.abs(F.array_max("estimates"))),
        }
    )
    return Pipeline(stages=[regression]).fit(checkpoint(training_df))


def predict_demand(model: PipelineModel, history: DemandHistory) -> DataFrame:
    """Predict monthly units over the forecast horizon for each product with sales history.

    Returns ``product_card_id, year_month, actual_units, predicted_units`` and ``baseline``,
    the product's historical monthly mean.
    """
    num_months = len(history.totals)
    target_months = range(num_months, num_months + HORIZON_MONTHS)
    cases = [
        (num_months - 1, month, _forecast_total_units(history.totals, month))
        for month in target_months
    ]
    examples = _build_examples(history, cases).withColumn(
        "features", array_to_vector(F.col("estimates"))
    )
    return model.transform(examples).select(
        "product_card_id",
        year_month(F.add_months(F.lit(history.start), "target")),
        "actual_units",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_units"),
        F.expr(f"{_sum_units_sql(range(num_months))} / {num_months}").alias("baseline"),
    )


def _build_examples(
    history: DemandHistory, cases: Sequence[tuple[int, int, float]]
) -> DataFrame:
    """Build one row per product and (forecast origin, target month, target total units) case.

    Each of the ``estimates`` applies the product's share in one lookback period to the target total.
    """
    struct_exprs = []
    for origin, target, total in cases:
        estimates = []
        for months in _lookback_periods(origin, target):
            if sum(history.totals[month] for month in months) <= 0:
                months = range(origin + 1)
            scale = total / max(sum(history.totals[month] for month in months), 1)
            estimates.append(f"{_sum_units_sql(months)} * {scale!r}D")
        struct_exprs.append(
            f"struct({origin}, {target}, array({', '.join(estimates)}))"
        )
    inline_expr = (
        f"inline(array({', '.join(struct_exprs)})) AS (origin, target, estimates)"
    )
    return (
        history.series.selectExpr("*", inline_expr)
        .filter("first_month <= origin")
        .withColumn("actual_units", zero_if_null(F.get("units", "target")))
    )


def _lookback_periods(origin: int, target: int) -> list[range]:
    """Return the month ranges used to compute features, clipped to the observed history.

    These are the full history, the trailing year, the trailing quarter, and the 3-month and
    12-month windows around the target month in the previous year.
    """
    bounds = [
        (0, origin),
        (origin - 11, origin),
        (origin - 2, origin),
        (target - 13, target - 11),
        (target - 18, target - 7),
    ]
    return [range(max(first, 0), min(last, origin) + 1) for first, last in bounds]


def _sum_units_sql(months: range) -> str:
    return f"aggregate(slice(units, {months.start + 1}, {len(months)}), 0L, (a, b) -> a + b)"


def _forecast_total_units(totals: Sequence[int], target: int) -> float:
    """Forecast a month's total units from the same month in prior years, adjusted for growth."""
    same_month_units = volume_ratio_sum = 0.0
    for lag in range(12, len(totals), 12):
        prior_period = totals[:-lag][-12:]
        current_period = totals[-len(prior_period) :]
        if sum(prior_period) > 0 and sum(current_period) > 0:
            same_month_units += totals[target - lag]
            volume_ratio_sum += sum(prior_period) / sum(current_period)
    recent = totals[-HORIZON_MONTHS:]
    return max(
        (
            same_month_units / volume_ratio_sum
            if volume_ratio_sum
            else sum(recent) / len(recent)
        ),
        0.0,
    )


def _months_between(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month
