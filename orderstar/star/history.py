"""Type 2 slowly changing dimension (SCD2) history of product attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.functions.text import match_key
from orderstar.operators.dedup import first_per_key
from orderstar.star.lines import any_null, with_dates

PRODUCT_KEY = "product_card_id"
TRACKED_COLUMNS = ("product_name", "product_price", "category_id", "category_name")


def product_history(
    staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return product versions with an inclusive ``valid_from`` and an exclusive ``valid_to``.

    Uses the latest staged row per product and day, among rows with all tracked attributes and an
    order day within the calendar. A new version starts when a tracked attribute changes, ignoring
    case and accents. Deduplicating by day first limits each window partition to the number of days
    in the calendar, even for a hot product key.
    """
    complete_df = with_dates(staging.filter(~any_null([PRODUCT_KEY, *TRACKED_COLUMNS])))
    time_of_day = F.expr("int(replace(substring_index(order_date, ' ', -1), ':'))")
    daily_latest_df = first_per_key(
        complete_df.filter(calendar.covers("order_day")),
        [PRODUCT_KEY, "order_day"],
        F.struct(-time_of_day, F.bitwise_not("row_id")),
        [PRODUCT_KEY, *TRACKED_COLUMNS, "order_day"],
    )
    window = Window.partitionBy(PRODUCT_KEY).orderBy("order_day")
    values = F.struct(
        *[
            match_key(name) if name.endswith("_name") else name
            for name in TRACKED_COLUMNS
        ]
    )
    return (
        daily_latest_df.withColumn(
            "is_unchanged", values.eqNullSafe(F.lag(values).over(window))
        )
        .filter("NOT is_unchanged")
        .select(
            PRODUCT_KEY,
            F.row_number().over(window).alias("version_no"),
            *TRACKED_COLUMNS,
            F.col("order_day").alias("valid_from"),
            F.lead("order_day").over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
