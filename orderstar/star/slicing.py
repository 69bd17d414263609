"""Dashboard slicers: filtered views of a star that any report can run against."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import to_date_key
from orderstar.functions.text import matches_any
from orderstar.star.model import Star


@dataclass(frozen=True)
class Slicers:
    """Order line filters, combined with AND. A filter set to ``None`` is not applied.

    The order date range is inclusive. Names match ignoring case and accents, and null never matches.
    """

    first_day: date | None = None
    last_day: date | None = None
    markets: Collection[str] | None = None
    segments: Collection[str] | None = None
    categories: Collection[str] | None = None
    shipping_modes: Collection[str] | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, str):
                raise TypeError(
                    f"{name} takes a date or a list of names, not the text {value!r}"
                )


def slice_star(star: Star, **filters) -> Star:
    """Filter a star by any of the fields of ``Slicers``."""
    return SlicedStar(star, Slicers(**filters))


class SlicedStar(Star):
    """A view of a star with filtered order lines and unfiltered dimensions and spellings."""

    def __init__(self, base_star: Star, slicers: Slicers):
        self.whole = base_star.around(
            slicers.first_day or date.min, slicers.last_day or date.max
        )
        self.slicers = slicers
        self.calendar = base_star.calendar

    def lines(self, *columns: str, named: bool = False) -> DataFrame:
        slicers = self.slicers
        conditions, filtered_dims = {}, {}
        if slicers.first_day or slicers.last_day:
            first = slicers.first_day or date.min
            last = slicers.last_day or date.max
            # On a stored star, a predicate on the date key is pushed down to the Parquet scan.
            key = F.col("order_date_key")
            conditions["order_date_key"] = key.between(
                to_date_key(first), to_date_key(last)
            )
        if slicers.markets is not None:
            conditions["market"] = matches_any("market", *slicers.markets)
        if slicers.shipping_modes is not None:
            conditions["shipping_mode"] = matches_any(
                "shipping_mode", *slicers.shipping_modes
            )
        if slicers.segments is not None:
            in_segment = matches_any("customer_segment", *slicers.segments)
            filtered_dims["customer_id"] = self.customers("customer_segment").filter(
                in_segment
            )
        if slicers.categories is not None:
            in_category = matches_any("category_name", *slicers.categories)
            filtered_dims["product_card_id"] = self.products("category_name").filter(
                in_category
            )

        lines = self.whole.lines(
            *dict.fromkeys([*columns, *conditions, *filtered_dims]), named=named
        )
        for condition in conditions.values():
            lines = lines.filter(condition)
        # Join the smaller product dimension first to reduce the input to the customer join.
        for key, dim_df in reversed(filtered_dims.items()):
            lines = self.join_members(lines, dim_df.select(key), "left_semi")
        return lines.select(*columns)

    def customers(self, *attributes: str) -> DataFrame:
        return self.whole.customers(*attributes)

    def products(self, *attributes: str) -> DataFrame:
        return self.whole.products(*attributes)

    def spellings(self, *columns: str) -> DataFrame:
        return self.whole.spellings(*columns)

    def key_census(self) -> DataFrame:
        return self.whole.key_census()

    def join_members(
        self, lines: DataFrame, dim_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        return self.whole.join_members(lines, dim_df, how)
