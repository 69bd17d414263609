"""Star schema interface for reports, backed by a warehouse or derived from staging on demand.

A report requests the columns it needs, and only those are read, joined and shuffled. Geography and
shipping mode are returned as match keys for grouping; ``Star.spelled`` maps them to canonical names.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    from_date_key,
    to_date_key,
    parse_day,
)
from orderstar.operators.joins import SkewProfile, lookup_join, with_size_estimate
from orderstar.operators.spellings import (
    get_first_spellings,
    spelled,
    spelled_rows,
    with_match_keys,
)
from orderstar.schema import DIM_REGION, DIM_SHIPPING, LINE_NAME_COLUMNS
from orderstar.sources.inputs import read_staging
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Snapshot
from orderstar.star import dimensions
from orderstar.star.lines import order_lines


class Star(ABC):
    calendar: Calendar

    @abstractmethod
    def lines(self, *columns: str, named: bool = False) -> DataFrame:
        """Return one row per order line.

        Available columns are the fact's ids, date keys, statuses and measures, ``order_day``,
        ``ship_day``, the geography columns and ``shipping_mode``. With ``named``, geography and mode
        use their canonical spellings, for reports that list lines rather than aggregate them.
        """

    @abstractmethod
    def customers(self, *attributes: str) -> DataFrame:
        """Return one row per ``customer_id``, with attributes as they were staged."""

    @abstractmethod
    def products(self, *attributes: str) -> DataFrame:
        """Return one row per ``product_card_id``, with attributes as they were staged."""

    @abstractmethod
    def spellings(self, *columns: str) -> DataFrame:
        """Return the canonical spelling of each name in the given columns."""

    @abstractmethod
    def key_census(self) -> DataFrame:
        """Return a scan approximating the lines' id and order day distribution, to detect skew."""

    def spelled(self, totals: DataFrame, *columns: str) -> DataFrame:
        """Replace the match keys in the given columns with their canonical spellings."""
        return spelled(totals, self.spellings(*columns), columns)

    def spelled_rows(self, df: DataFrame, *columns: str) -> DataFrame:
        """Apply canonical spellings like ``spelled``, for a result with many rows per name."""
        return spelled_rows(df, self.spellings(*columns), columns)

    def join_members(
        self, lines: DataFrame, dim_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join lines to customers or products, using the first ``dim_df`` column as the join key."""
        return lookup_join(
            lines, dim_df, dim_df.columns[:1], how, like=self._member_census
        )

    def joined_lines(
        self,
        join_fn: Callable[[DataFrame], DataFrame],
        *columns: str,
        named: bool = False,
    ) -> DataFrame:
        """Apply ``join_fn`` to ``lines``. It must keep their columns and not use geography or mode.

        A star with surrogate keys looks up those names after the join, to avoid shuffling them.
        """
        return join_fn(self.lines(*columns, named=named))

    def shared(
        self,
        join_fn: Callable,
        feed: DataFrame,
        columns: Sequence[str],
        shared_columns: Sequence[str],
    ) -> DataFrame:
        """Return ``join_fn(self, feed, *columns)``. Subclasses may cache it with ``shared_columns``."""
        return join_fn(self, feed, *columns)

    def around(self, first_day: date, last_day: date) -> "Star":
        """Return a star covering at least this order date range, pruning partitions if possible."""
        return self

    @cached_property
    def _member_census(self) -> SkewProfile:
        return SkewProfile(self.key_census(), ["customer_id"], ["product_card_id"])


class StagedStar(Star):
    """A star for ad hoc queries that derives only the requested columns from staging."""

    def __init__(self, staging: DataFrame, calendar: Calendar = DEFAULT_CALENDAR):
        self.staging = staging
        self.calendar = calendar
        self._kept: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StagedStar":
        return cls(read_staging(spark, folder))

    def keeping(self, *columns: str) -> "StagedStar":
        """Return a copy with the given line columns materialized, for jobs that reread them."""
        star = StagedStar(self.staging, self.calendar)
        star._kept = materialize_as_parquet(
            order_lines(self.staging, self.calendar, columns)
        )
        return star

    def lines(self, *columns: str, named: bool = False) -> DataFrame:
        if self._kept is not None and set(columns) <= set(self._kept.columns):
            lines = self._kept.select(*columns)
        else:
            lines = order_lines(self.staging, self.calendar, columns)
        name_cols = [name for name in columns if name in LINE_NAME_COLUMNS]
        lines = with_match_keys(lines, name_cols)
        return self._named(lines) if named and name_cols else lines

    def _named(self, lines: DataFrame) -> DataFrame:
        """Look up canonical spellings with one join for geography and one for shipping mode."""
        usage = dimensions.NameUsage(self.staging)
        columns = lines.columns
        for dimension in (DIM_REGION, DIM_SHIPPING):
            if keys := [
                name for name in dimensions.natural_key(dimension) if name in columns
            ]:
                usage_df = with_match_keys(usage.of(dimension), keys)
                keys_df = (
                    usage_df.select(*keys)
                    .distinct()
                    .withColumn("keys", F.struct(*keys))
                )
                dim_df = spelled_rows(
                    keys_df, get_first_spellings(usage.rows, keys), keys
                )
                dim_df = with_size_estimate(
                    dim_df.select("keys.*", F.struct(*keys).alias("spelled"))
                )
                lines = lookup_join(
                    lines,
                    dim_df,
                    keys,
                    like=SkewProfile(usage_df, keys, weight="row_count"),
                )
                lines = lines.drop(*keys).select("*", "spelled.*").select(*columns)
        return lines

    def customers(self, *attributes: str) -> DataFrame:
        return dimensions.dim_customer(self.staging, attributes)

    def products(self, *attributes: str) -> DataFrame:
        return dimensions.dim_product(self.staging, attributes)

    def spellings(self, *columns: str) -> DataFrame:
        return get_first_spellings(self.staging, columns)

    def key_census(self) -> DataFrame:
        return self.staging.withColumn("order_day", parse_day("order_date"))

    def join_members(
        self, lines: DataFrame, dim_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        return super().join_members(lines, with_size_estimate(dim_df), how)


class StoredStar(Star):
    """A star read from a warehouse snapshot, with dates already parsed and lines deduplicated."""

    def __init__(self, snapshot: Snapshot, months: range | None = None):
        self.snapshot = snapshot
        self.calendar = get_stored_calendar(snapshot)
        self._partitions = {} if months is None else {"order_month": months}

    @cached_property
    def _fact(self) -> DataFrame:
        folders = self.snapshot.folders("fact_orders", **self._partitions)
        return self.snapshot.read("fact_orders", folders).withColumns(
            {
                "order_day": from_date_key("order_date_key"),
                "ship_day": from_date_key("ship_date_key"),
            }
        )

    @cached_property
    def _name_census(self) -> SkewProfile:
        return SkewProfile(self._fact, ["region_key"], ["shipping_mode_key"])

    def around(self, first_day: date, last_day: date) -> Star:
        months = range(to_date_key(first_day) // 100, to_date_key(last_day) // 100 + 1)
        return StoredStar(self.snapshot, months)

    def lines(self, *columns: str, named: bool = False) -> DataFrame:
        return self._with_names(self._fact, columns, named).select(*columns)

    def joined_lines(
        self,
        join_fn: Callable[[DataFrame], DataFrame],
        *columns: str,
        named: bool = False,
    ) -> DataFrame:
        keys = [
            key for key in ("region_key", "shipping_mode_key") if key not in columns
        ]
        projected_df = self._fact.select(
            *[name for name in columns if name not in LINE_NAME_COLUMNS], *keys
        )
        return self._with_names(join_fn(projected_df), columns, named).drop(*keys)

    def _with_names(
        self, lines: DataFrame, columns: Sequence[str], named: bool
    ) -> DataFrame:
        for dimension in (DIM_REGION, DIM_SHIPPING):
            if name_cols := [
                name for name in dimensions.natural_key(dimension) if name in columns
            ]:
                join_key = dimension.rules.primary_key
                dim_df = self.snapshot.read(dimension.name).select(join_key, *name_cols)
                dim_df = dim_df if named else with_match_keys(dim_df, name_cols)
                lines = lookup_join(lines, dim_df, [join_key], like=self._name_census)
        return lines

    def customers(self, *attributes: str) -> DataFrame:
        return self.snapshot.read("dim_customer").select("customer_id", *attributes)

    def products(self, *attributes: str) -> DataFrame:
        return self.snapshot.read("dim_product").select("product_card_id", *attributes)

    def spellings(self, *columns: str) -> DataFrame:
        spellings = self.snapshot.read("name_spellings")
        return spellings.filter(spellings.column_name.isin(*columns))

    def key_census(self) -> DataFrame:
        return self._fact


class CachedStar(StoredStar):
    """A stored star that materializes each feed join once and shares it across concurrent reports."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(snapshot)
        self._locks: dict[tuple, Lock] = {}
        self._joined: dict[tuple, DataFrame] = {}

    def shared(
        self,
        join_fn: Callable,
        feed: DataFrame,
        columns: Sequence[str],
        shared_columns: Sequence[str],
    ) -> DataFrame:
        cache_key = (join_fn, feed, *shared_columns)
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._joined:
                self._joined[cache_key] = materialize_as_parquet(
                    join_fn(self, feed, *shared_columns)
                )
        return self._joined[cache_key].drop(
            *[name for name in shared_columns if name not in columns]
        )


def get_stored_calendar(snapshot: Snapshot) -> Calendar:
    """Return the calendar bounds used to build the warehouse's date dimension."""
    bounds = snapshot.notes("dim_date").get("bounds")
    if bounds is None:
        raise LookupError(f"no star has been built in {snapshot.root}")
    return Calendar(*map(date.fromisoformat, bounds))


def join_fact_to_dimensions(snapshot: Snapshot, **projections: list[str]) -> DataFrame:
    """Join the stored fact table to its dimensions on the declared foreign keys.

    Each keyword names a relationship and lists the expressions to select from its dimension, as in
    ``ship_date=["full_date AS ship_day"]``.
    """
    df = snapshot.read("fact_orders")
    foreign_keys = {
        key.relationship: key for key in snapshot.rules("fact_orders").foreign_keys
    }
    skew_profile = SkewProfile(
        df, *[[foreign_keys[relationship].column] for relationship in projections]
    )
    for relationship, columns in projections.items():
        _, column, target = foreign_keys[relationship]
        key = f"{snapshot.rules(target).primary_key} AS {column}"
        df = lookup_join(
            df,
            snapshot.read(target).selectExpr(key, *columns),
            [column],
            like=skew_profile,
        )
    return df
