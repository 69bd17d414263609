"""An order and logistics warehouse on Spark: from raw order files to a star schema and reports."""

from orderstar.functions.dates import DEFAULT_CALENDAR, Calendar
from orderstar.session import build_session
from orderstar.sources.inputs import Feeds
from orderstar.sources.warehouse import Warehouse
from orderstar.star.model import StagedStar, Star, StoredStar
from orderstar.star.slicing import slice_star

__all__ = [
    "DEFAULT_CALENDAR",
    "Calendar",
    "Feeds",
    "StagedStar",
    "Star",
    "StoredStar",
    "Warehouse",
    "build_session",
    "slice_star",
]
