"""Load a batch's first-seen name spellings and its region and shipping dimension members.

Surrogate keys are assigned before the dimensions are written, so the fact table can be loaded
concurrently.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.spellings import (
    SPELLING_KEY,
    get_first_spellings,
    spelled_rows,
)
from orderstar.plans.merge import MAX_FOLDERS, merge
from orderstar.schema import DIM_REGION, DIM_SHIPPING, NAME_COLUMNS, Table
from orderstar.session import run_concurrently
from orderstar.sources.warehouse import Update
from orderstar.star.dimensions import (
    NameUsage,
    with_dimension_match_keys,
    natural_key,
    surrogate_keys,
)

NAME_KEYED_DIMENSIONS = (DIM_REGION, DIM_SHIPPING)


@dataclass(frozen=True)
class NameLoadResult:
    """Each dimension's ``known`` and ``new`` members, with surrogate keys and names as match keys.

    ``respelled`` is true if the batch contains an earlier spelling of an existing name.
    """

    update: Update
    usage: NameUsage
    known: dict[str, DataFrame]
    new: dict[str, DataFrame]
    respelled: bool

    def members(self, table: Table) -> DataFrame:
        return self.known[table.name].unionByName(self.new[table.name])

    def store_dimensions(self) -> None:
        run_concurrently(
            self.update.spark,
            *[partial(self._store, table) for table in NAME_KEYED_DIMENSIONS],
        )

    def _store(self, table: Table) -> None:
        update = self.update
        new_members = self.new[table.name]
        columns = natural_key(table)
        folders = update.folders(table.name)
        spellings = update.read("name_spellings")
        if self.respelled or len(folders) >= MAX_FOLDERS:
            update.replace(
                table.name, spelled_rows(self.members(table), spellings, columns)
            )
        elif not folders or not new_members.isEmpty():
            update.append(table.name, spelled_rows(new_members, spellings, columns))


def load_names(update: Update, batch: DataFrame) -> NameLoadResult:
    """Merge spellings and assign keys to new geographies and shipping modes in one batch scan."""
    usage = NameUsage(batch, NAME_COLUMNS)
    spellings = get_first_spellings(usage.rows, NAME_COLUMNS)
    existing = {
        table.name: with_dimension_match_keys(update.read(table.name), table)
        for table in NAME_KEYED_DIMENSIONS
    }
    merge_result, *new_members = run_concurrently(
        update.spark,
        lambda: merge(
            update, "name_spellings", spellings, SPELLING_KEY, F.col("row_id")
        ),
        *[
            partial(surrogate_keys, usage.of(t), t, existing[t.name])
            for t in NAME_KEYED_DIMENSIONS
        ],
    )
    return NameLoadResult(
        update,
        usage,
        existing,
        dict(zip(existing, new_members)),
        not merge_result.removed.isEmpty(),
    )
