"""A folder of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data is validated, and cannot be
atomic across the tables of a star schema. Instead, a job writes new folders, validates them, and
commits by updating a single pointer. A job that fails or is stopped before then changes nothing.

A warehouse supports a single writer. Concurrent jobs each use their own warehouse.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstar.schema import Rules, Table
from orderstar.sources.pointer import Pointer, list_names_with_prefix
from orderstar.sources.scratch import new_scratch_path, parquet_writer

# Partition folders are named after this column, which holds the partition values joined by "_".
PARTITION_COLUMN = "part"
NO_TABLE = "none"
# Files below this size are compacted whenever their partition is rewritten.
SMALL_FILE_BYTES = 2**20


class SchemaMismatch(ValueError):
    """A DataFrame lacks the columns or types required by its target table."""


class Snapshot:
    """A point-in-time view of the warehouse."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, dict]):
        self.spark = spark
        self.root = root
        self.tables = dict(tables)

    def notes(self, name: str) -> dict:
        """Return the metadata that jobs have recorded for a table, such as its loaded batches."""
        return deepcopy(self.tables[name]["notes"]) if name in self.tables else {}

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def rules(self, name: str) -> Rules:
        return Rules.from_json(self._entry(name)["rules"])

    def partition_by(self, name: str) -> dict[str, str]:
        return dict(self._entry(name)["partition_by"])

    def partition(self, name: str) -> Column:
        """Return an expression for a row's partition, in the same format as ``partition_of``."""
        exprs = [f"string({expr})" for expr in self.partition_by(name).values()]
        return F.concat_ws("_", *map(F.expr, exprs))

    def folders(self, name: str, **filters: Collection[int]) -> list[str]:
        """List a table's folders relative to the root, optionally filtered by partition values."""

        def matches_filters(folder: str) -> bool:
            values = dict(zip(self.partition_by(name), partition_of(folder).split("_")))
            return all(
                values.get(key) and int(values[key]) in filters[key] for key in filters
            )

        return list(filter(matches_filters, self._entry(name)["folders"]))

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        folders = self.folders(name) if folders is None else folders
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self.schema(name)).limit(0)
        reader = self.spark.read.schema(self.schema(name))
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise LookupError(f"the warehouse at {self.root} has no table {name}")
        return self.tables[name]


class Update(Snapshot):
    """An open transaction. Its writes are visible only to itself until it is committed."""

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self.tables[table.name] = {
            "schema": table.schema.toNullable().jsonValue(),
            "rules": asdict(table.rules),
            "partition_by": dict(table.partition_by),
            "folders": [],
            "notes": {},
        }

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            if table.name not in self.tables:
                self.create(table)

    def write_schema(self, name: str) -> None:
        """Write an empty Parquet file so that external tools can read the table's schema."""
        folder = self.new_path(name)
        self.read(name, []).write.parquet(f"{self.root}/{folder}")
        self._swap(name, [], [folder])

    def truncate(self, name: str) -> None:
        """Remove a table's rows and notes, keeping its schema and constraints."""
        self.tables[name] = {**self._entry(name), "folders": [], "notes": {}}

    def store(self, name: str, df: DataFrame) -> None:
        """Create or replace a table from a DataFrame."""
        self.create(Table(name, df.schema))
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        new_folders = self._write(name, df)
        self._swap(name, [], new_folders)
        return self.read(name, new_folders)

    def replace(
        self,
        name: str,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        keeping: Column | None = None,
    ) -> None:
        """Overwrite a whole table, or only the given folders.

        Existing rows that match ``keeping`` are retained. They are already partitioned, so they are
        copied without a shuffle, except for rows in small files, which are compacted.
        """
        old_folders = self.folders(name) if folders is None else folders
        prepartitioned_df = None
        if keeping is not None and old_folders:
            retained_df = self.read(name, old_folders).filter(keeping)
            is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
            df = self._fitted(name, df).union(retained_df.filter(is_small_file))
            prepartitioned_df = retained_df.filter(~is_small_file)
        self._swap(name, old_folders, self._write(name, df, prepartitioned_df))

    def append_routed(self, df: DataFrame, table_name: Column) -> DataFrame:
        """Append each row to the table named by ``table_name``, evaluating ``df`` only once.

        The target tables must be unpartitioned, and each reads only its own columns of ``df``.
        Returns all rows read back from storage, including those whose table name is null.
        """
        folder = self.new_path("routed")
        routed_df = df.withColumn("table", F.coalesce(table_name, F.lit(NO_TABLE)))
        parquet_writer(routed_df).partitionBy("table").parquet(f"{self.root}/{folder}")
        for partition in list_names_with_prefix(
            self.spark, f"{self.root}/{folder}", "table="
        ):
            if (name := partition.removeprefix("table=")) != NO_TABLE:
                self._check_types(name, df)
                self._swap(name, [], [f"{folder}/{partition}"])
        return (
            self.spark.read.schema(routed_df.schema)
            .parquet(f"{self.root}/{folder}")
            .drop("table")
        )

    def note(self, name: str, **notes) -> None:
        """Record JSON metadata for a table. It is committed atomically with the table's data."""
        entry = self._entry(name)
        self.tables[name] = {**entry, "notes": {**entry["notes"], **notes}}

    @contextmanager
    def undo_on_error(self, name: str) -> Iterator[None]:
        """Roll back a block's changes to one table if it raises, so the update can continue."""
        entry = self._entry(name)
        try:
            yield
        except BaseException:
            self.tables[name] = entry
            raise

    def new_path(self, name: str) -> str:
        """Return a unique path, relative to the root, for the next version of a table or model."""
        return f"{name}/{uuid4().hex}"

    def _write(
        self, name: str, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> list[str]:
        """Write rows for a table and return the new folders, one per partition.

        ``prepartitioned_df`` holds additional rows that skip the shuffle, because each of its tasks
        already covers only a few table partitions.
        """
        folder = self.new_path(name)
        df = self._fitted(name, df)
        if not self.partition_by(name):
            df = df if prepartitioned_df is None else df.union(prepartitioned_df)
            parquet_writer(df).parquet(f"{self.root}/{folder}")
            return [folder]
        # Rebalancing writes a small partition as one file and spreads a large one across tasks.
        df = df.withColumn(PARTITION_COLUMN, self.partition(name)).hint(
            "rebalance", PARTITION_COLUMN
        )
        if prepartitioned_df is not None:
            df = df.union(
                prepartitioned_df.withColumn(PARTITION_COLUMN, self.partition(name))
            )
        parquet_writer(df).partitionBy(PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        partitions = list_names_with_prefix(
            self.spark, f"{self.root}/{folder}", f"{PARTITION_COLUMN}="
        )
        return [f"{folder}/{partition}" for partition in partitions]

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        self._check_types(name, df)
        quoted_columns = [
            f"`{column.replace('`', '``')}`" for column in self.schema(name).names
        ]
        return df.selectExpr(*quoted_columns)

    def _check_types(self, name: str, df: DataFrame) -> None:
        actual_types = {
            column.name: column.dataType for column in df.schema.toNullable()
        }
        mismatches = [
            c.simpleString()
            for c in self.schema(name)
            if actual_types.get(c.name) != c.dataType
        ]
        if mismatches:
            raise SchemaMismatch(f"rows for {name} lack {', '.join(mismatches)}")

    def _swap(
        self, name: str, old_folders: Collection[str], new_folders: Sequence[str]
    ) -> None:
        removed = set(old_folders)
        retained = [folder for folder in self.folders(name) if folder not in removed]
        self.tables[name] = {**self._entry(name), "folders": [*retained, *new_folders]}


class Warehouse:
    """The tables tracked by a pointer. A different ``pointer`` gives a job an isolated draft."""

    def __init__(self, spark: SparkSession, root: str, pointer: str = "current"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pointer = Pointer(spark, f"{self.root}/_{pointer}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.root, self._pointer.read()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Commit all changes made in the block atomically, or none if the block raises."""
        base_version, base_tables = self._pointer.read()
        update = Update(self.spark, self.root, base_tables)
        yield update
        if update.tables != base_tables:
            self._pointer.move(base_version, update.tables)


def partition_of(folder: str) -> str:
    """Return a folder's partition value, or an empty string if its table is unpartitioned."""
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]
