"""Jobs that train each model on the star schema and save its predictions."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from orderstar.forecasting import demand, lateness, replenishment, sales, segments
from orderstar.forecasting.results import save_model, store_predictions
from orderstar.functions.dates import Calendar
from orderstar.sources.inputs import Feeds
from orderstar.sources.scratch import checkpoint
from orderstar.sources.warehouse import Update
from orderstar.star.model import Star

QUARTER_DAYS = 92


def forecast_sales(update: Update, star: Star, horizon: Calendar) -> None:
    """Save ``sales_forecast`` and its error metrics."""
    forecast = sales.sales_forecast(star, horizon)
    store_predictions(
        update, "sales_forecast", forecast, "actual_sales", "forecast_sales"
    )


def forecast_quarter(update: Update, star: Star, cutoff: date) -> None:
    """Run ``forecast_sales`` for the quarter starting on ``cutoff``."""
    forecast_sales(update, star, Calendar(cutoff, cutoff + timedelta(QUARTER_DAYS - 1)))


def predict_demand(update: Update, star: Star, cutoff: date) -> None:
    """Save ``demand_prediction`` for three months from ``cutoff``, its error metrics and model."""
    history = demand.DemandHistory.before(star, cutoff)
    model = demand.train_demand_model(history)
    predictions = demand.predict_demand(model, history)
    store_predictions(
        update, "demand_prediction", predictions, "actual_units", "predicted_units"
    )
    save_model(update, "demand_prediction", model)


def predict_lateness(update: Update, star: Star, cutoff: date) -> None:
    """Save ``late_delivery_prediction`` for orders from ``cutoff``, its error metrics and model."""
    name = "late_delivery_prediction"
    model, predictions = lateness.late_delivery_prediction(star, cutoff)
    store_predictions(update, name, predictions, "is_late_delivery", "late_probability")
    save_model(update, name, model)


def cluster_customers(update: Update, star: Star) -> None:
    """Save ``customer_clusters`` and its model, as of the day after the calendar ends."""
    profiles = checkpoint(
        segments.build_customer_profiles(star, star.calendar.end + timedelta(1))
    )
    model = segments.fit_segments(profiles)
    if model is None:
        update.store("customer_clusters", profiles.withColumn("cluster_id", F.lit(0)))
        return
    update.store("customer_clusters", segments.assign_segments(model, profiles))
    save_model(update, "customer_clusters", model)


def plan_inventory(update: Update, star: Star, feeds: Feeds) -> None:
    """Save next month's purchases and transfers as ``inventory_plan``."""
    update.store("inventory_plan", replenishment.inventory_optimization(star, feeds))
