"""The warehouse calendar, date parsing for order files, and ``yyyymmdd`` date keys.

Everything works on dates rather than timestamps, so the session's time zone has no effect.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year, one space, hour:minute, as in 1/5/2016 3:07. Zero padding is optional.
DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d (?:[01]?\d|2[0-3]):[0-5]\d\z"


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of order and shipment dates that the warehouse accepts."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the calendar starts on {self.start}, after its end on {self.end}"
            )

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days + 1

    def covers(self, date_col: str) -> Column:
        return F.expr(
            f"{date_col} >= DATE '{self.start}' AND {date_col} <= DATE '{self.end}'"
        )


# The date range of the order history, padded to the end of the month of the last shipment.
DEFAULT_CALENDAR = Calendar(date(2015, 1, 1), date(2018, 2, 28))


def parse_day(text: str) -> Column:
    """Parse a ``DATE_PATTERN`` string into a date; null for other formats and invalid dates."""
    year = f"substring(substring_index({text}, '/', -1), 1, 4)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    iso_date = f"concat_ws('-', {year}, {month_and_day})"
    return F.expr(
        f"if({text} RLIKE r'{DATE_PATTERN}', try_cast({iso_date} AS DATE), NULL)"
    )


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer yyyymmdd key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def to_date_key(day: date) -> int:
    """Return the ``date_key`` of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def from_date_key(key: str) -> Column:
    """Convert a yyyymmdd key to a date arithmetically, avoiding a join to the calendar table."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as a yyyy-mm string."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.substring(date_col.cast("string"), 1, 7).alias("year_month")
