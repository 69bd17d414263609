"""Registry of built-in queries by name. Each takes a SparkSession and an input table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderstar.forecasting import queries as forecasting
from orderstar.plans import queries as plans
from orderstar.quality import queries as quality
from orderstar.reports import queries as reports
from orderstar.star import queries as star
from orderstar.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, star, quality, plans, streaming, forecasting)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
