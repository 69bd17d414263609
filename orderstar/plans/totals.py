"""Incremental row counts and sales totals that avoid a full table scan after every batch."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.measures import money_sum
from orderstar.quality.profiling import row_counts
from orderstar.schema import MONEY_TOTAL
from orderstar.sources.warehouse import Update


@dataclass(frozen=True)
class Totals:
    """Running totals over a table's first ``folders`` folders.

    ``sales`` is stored as a string because JSON has no decimal type.
    """

    with_sales: bool
    folders: int = 0
    last_folder: str | None = None
    row_count: int = 0
    sales: str | None = None

    def plus(
        self, row_count: int, sales: Decimal | None, folders: list[str]
    ) -> "Totals":
        """Return the totals for all ``folders``, given the row count and sales of the new ones."""
        amounts = [
            Decimal(amount) for amount in (self.sales, sales) if amount is not None
        ]
        total = str(sum(amounts)) if amounts else None
        return Totals(
            self.with_sales,
            len(folders),
            folders[-1],
            self.row_count + row_count,
            total,
        )


def table_totals(
    update: Update, names: Iterable[str], with_sales: bool = False
) -> DataFrame:
    """Return ``table_name, row_count, total_sales`` for each table.

    Sales are null unless ``with_sales`` is set. Folders are immutable, so totals are cached in
    table metadata and later calls scan only new folders. If a folder has since been removed, the
    table is rescanned in full.
    """
    totals = {name: _get_cached_totals(update, name, with_sales) for name in names}
    new_rows = {}
    for name, cached in totals.items():
        if new_folders := update.folders(name)[cached.folders :]:
            df = update.read(name, new_folders)
            has_sales = with_sales and "sales" in df.columns
            new_rows[name] = df if has_sales else df.withColumn("sales", F.lit(None))
    if new_rows:
        for name, count, sales in row_counts(
            new_rows, money_sum("sales").alias("sales")
        ).collect():
            totals[name] = totals[name].plus(count, sales, update.folders(name))
            update.note(name, totals=asdict(totals[name]))
    total_structs = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(total.row_count).cast("long").alias("row_count"),
            F.lit(total.sales).cast(MONEY_TOTAL).alias("total_sales"),
        )
        for name, total in totals.items()
    ]
    return update.spark.range(1, numPartitions=1).select(
        F.inline(F.array(*total_structs))
    )


def _get_cached_totals(update: Update, name: str, with_sales: bool) -> Totals:
    """Return a table's cached totals if they are still valid, or empty totals otherwise."""
    if metadata := update.notes(name).get("totals"):
        cached = Totals(**metadata)
        # New folders are appended, so a folder keeps its index only if no earlier one was removed.
        is_valid = update.folders(name)[cached.folders - 1 : cached.folders] == [
            cached.last_folder
        ]
        if is_valid and cached.with_sales == with_sales:
            return cached
    return Totals(with_sales)
