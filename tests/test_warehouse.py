"""Test atomic warehouse commits and enforcement of table schemas and constraints."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderstar import Warehouse
from orderstar.plans import tables
from orderstar.plans.merge import MAX_FOLDERS, merge
from orderstar.plans.staging_load import consume_new_batches
from orderstar.quality.constraints import ConstraintViolation
from orderstar.schema import (
    BIGINT,
    CORE_TABLES,
    FACT_ORDERS,
    MONEY,
    TEXT,
    Rules,
    Table,
    build_schema,
)
from orderstar.sources.pointer import ConcurrentUpdate
from orderstar.sources.scratch import get_shared_folder
from orderstar.sources.warehouse import SchemaMismatch
from tests.support import (
    LARGE_DATA_CONF,
    frame,
    collect_rows,
    settings,
    collect_sorted_rows,
    staged,
)

PRICES = Table(
    "prices",
    build_schema(id=BIGINT, label=TEXT, price=MONEY),
    Rules("id", not_null=("id",), text_limits={"label": 5}),
)
ITEMS = Table(
    "items",
    build_schema(id=BIGINT, version=BIGINT, label=TEXT),
    partition_by={"id": "id DIV 10"},
)
FIRST_PRICE = (1, "crate", Decimal("2.50"))


@pytest.fixture
def prices(spark, warehouse):
    with warehouse.update() as update:
        update.create(PRICES)
        tables.append_table(
            update, "prices", spark.sql("SELECT 1 id, 'crate' label, 2.5 price")
        )
    return warehouse


def test_uncommitted_changes_are_not_visible_to_readers(spark, prices):
    with pytest.raises(InterruptedError), prices.update() as update:
        update.store("other", spark.range(3))
        update.replace("prices", update.read("prices").limit(0))
        assert update.read("prices").count() == 0
        assert prices.read("prices").count() == 1
        raise InterruptedError
    assert list(prices.snapshot().tables) == ["prices"]
    assert collect_rows(prices.read("prices")) == [FIRST_PRICE]


def test_snapshot_is_isolated_from_later_commits(spark, prices):
    snapshot = prices.snapshot()
    for i in range(12):
        with prices.update() as update:
            update.create(PRICES)
            update.note("prices", resets=i + 1)
    assert collect_rows(snapshot.read("prices")) == [FIRST_PRICE]
    assert Warehouse(spark, prices.root).snapshot().notes("prices") == {"resets": 12}


def test_concurrent_writers_conflict_unless_using_separate_pointers(spark, warehouse):
    with pytest.raises(
        ConcurrentUpdate
    ), warehouse.update() as outer, warehouse.update() as inner:
        outer.store("a", spark.range(3))
        inner.store("b", spark.range(4))
    assert set(warehouse.snapshot().tables) == {"b"}

    draft_warehouse = Warehouse(spark, warehouse.root, pointer="draft")
    with draft_warehouse.update() as outer, warehouse.update() as inner:
        outer.store("b", spark.range(1))
        inner.store("b", spark.range(2))
    assert (draft_warehouse.read("b").count(), warehouse.read("b").count()) == (1, 2)


def test_create_warehouse_resets_existing_tables(spark, warehouse):
    unmanaged_file = Path(warehouse.root) / "staging" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("someone else's file")
    with warehouse.update() as update:
        tables.create_warehouse(update)
        tables.append_table(update, "staging", frame(spark, [staged(1)]))
        update.store("derived", update.read("staging"))
    with warehouse.update() as update:
        tables.create_warehouse(update)

    snapshot = warehouse.snapshot()
    assert collect_rows(
        tables.describe_tables(snapshot, [table.name for table in CORE_TABLES])
    ) == [
        ("staging", 53, None, 0, 0),
        ("dim_date", 12, "date_key", 0, 0),
        ("dim_customer", 8, "customer_id", 0, 0),
        ("dim_product", 8, "product_card_id", 0, 0),
        ("dim_region", 6, "region_key", 0, 0),
        ("dim_shipping", 2, "shipping_mode_key", 0, 0),
        ("fact_orders", 24, "order_item_id", 6, 0),
    ]
    assert snapshot.rules("fact_orders") == FACT_ORDERS.rules
    (path,) = snapshot.folders("fact_orders")
    assert spark.read.parquet(f"{warehouse.root}/{path}").schema == FACT_ORDERS.schema
    assert unmanaged_file.exists()
    assert "derived" not in snapshot.tables


def test_append_resolves_columns_by_name_casts_types_and_preserves_existing_files(
    spark, prices
):
    existing_files = set(prices.read("prices").inputFiles())
    with prices.update() as update:
        tables.append_table(
            update, "prices", spark.sql("SELECT '1.005' price, 2.0 id, 77 label")
        )
    assert collect_sorted_rows(prices.read("prices")) == [
        FIRST_PRICE,
        (2, "77", Decimal("1.01")),
    ]
    assert existing_files < set(prices.read("prices").inputFiles())


@pytest.mark.parametrize("load", [tables.append_table, tables.reload_table])
@pytest.mark.parametrize(
    "columns, error, message",
    [
        ("2 id, 'x' label", SchemaMismatch, r"missing columns \['price'\]"),
        (
            "2 id, 'x' label, 1 price, 1 tax",
            SchemaMismatch,
            r"unknown columns \['tax'\]",
        ),
        ("2 id, 'x' label, array(1) price", SchemaMismatch, "price"),
        (
            "2 id, 'x' label, 'abc' price",
            SchemaMismatch,
            "doesn't fit the column price",
        ),
        ("2 id, 'x' label, 1e11 price", SchemaMismatch, "doesn't fit the column price"),
        ("2.5 id, 'x' label, 1 price", SchemaMismatch, "doesn't fit the column id"),
        (
            "2 id, repeat('x', 6 + id) label, 1 price",
            SchemaMismatch,
            "fit the column label",
        ),
        ("NULL id, 'x' label, 1 price", ConstraintViolation, "not null id"),
        (
            "explode(array(2, 2)) id, 'x' label, 1 price",
            ConstraintViolation,
            "unique id",
        ),
    ],
)
def test_invalid_rows_raise_and_leave_table_unchanged(
    spark, prices, load, columns, error, message
):
    with pytest.raises(error, match=message), prices.update() as update:
        load(update, "prices", spark.sql(f"SELECT {columns} FROM range(1)"))
    assert collect_rows(prices.read("prices")) == [FIRST_PRICE]


def test_rejected_append_is_not_committed_when_error_is_caught(spark, prices):
    with prices.update() as update, pytest.raises(ConstraintViolation):
        tables.append_table(update, "prices", update.read("prices"))
    assert collect_rows(prices.read("prices")) == [FIRST_PRICE]


@pytest.mark.parametrize("rules", [Rules(), Rules("id")])
def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse, rules):
    with warehouse.update() as update:
        update.create(Table("ids", build_schema(id=BIGINT), rules))
        update.append("ids", spark.range(40, numPartitions=10))
        tables.compact_table(update, "ids")
    assert collect_sorted_rows(warehouse.read("ids")) == [(i,) for i in range(40)]
    assert len(warehouse.read("ids").inputFiles()) == 1


def test_compaction_skips_excluded_leading_folders(spark, warehouse):
    with warehouse.update() as update:
        update.create(Table("ids", build_schema(id=BIGINT)))
        tables.compact_table(update, "ids")
        for start in (0, 10, 20):
            update.append("ids", spark.range(start, start + 10))
        folders_before = update.folders("ids")
        tables.compact_table(update, "ids", settled=1)
    assert collect_sorted_rows(warehouse.read("ids")) == [(i,) for i in range(30)]
    assert [folder in folders_before for folder in update.folders("ids")] == [
        True,
        False,
    ]


def test_batches_are_consumed_once_unless_update_fails(spark, prices):
    with prices.update() as update:
        update.store("totals", spark.range(1))
    with pytest.raises(InterruptedError), prices.update() as update:
        consume_new_batches(update, "totals", table="prices")
        raise InterruptedError
    with prices.update() as update:
        assert collect_rows(consume_new_batches(update, "totals", table="prices")) == [
            FIRST_PRICE
        ]
    with prices.update() as update:
        assert consume_new_batches(update, "totals", table="prices") is None
        tables.append_table(
            update, "prices", spark.sql("SELECT 2 id, 'box' label, 1 price")
        )
        assert collect_rows(consume_new_batches(update, "totals", table="prices")) == [
            (2, "box", 1)
        ]


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_CONF])
def test_merge_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, session_settings
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with 100% odd characters"))
    target_df = spark.range(50, numPartitions=3).selectExpr(
        "id", "5L AS version", "'old' AS label"
    )
    source_df = spark.sql(
        """VALUES (3L, 4L, 'wins'), (3L, 9L, 'loses'), (15L, 6L, 'loses'), (45L, 5L, 'old'),
                  (99L, 7L, NULL), (99L, 7L, NULL), (NULL, 1L, 'no key') AS t(id, version, label)"""
    )
    with warehouse.update() as before:
        before.create(ITEMS)
        before.append("items", target_df)
    # Corrupt the partitions that should be pruned so the merge fails if it reads them.
    pruned_dirs = [
        Path(warehouse.root, folder) for folder in before.folders("items", id=[2, 3])
    ]
    backups = {
        file: file.read_bytes()
        for folder in pruned_dirs
        for file in folder.glob("part-*")
    }
    assert len(backups) == 2
    for file in backups:
        file.write_bytes(b"not Parquet")

    with settings(spark, session_settings), warehouse.update() as after:
        changes = merge(after, "items", source_df, ["id"], F.col("version"))
    assert collect_sorted_rows(changes.signed()) == [
        (3, 4, "wins", 1),
        (3, 5, "old", -1),
        (99, 7, None, 1),
    ]
    assert set(before.folders("items")) - set(after.folders("items")) == {
        *before.folders("items", id=[0])
    }
    for file, data in backups.items():
        file.write_bytes(data)
    expected_df = target_df.filter("id != 3").union(changes.added)
    assert collect_sorted_rows(warehouse.read("items")) == collect_sorted_rows(
        expected_df
    )

    with settings(spark, session_settings), warehouse.update() as update:
        assert (
            merge(update, "items", source_df, ["id"], F.col("version"))
            .signed()
            .isEmpty()
        )
        merge(update, "items", source_df.filter("id < 0"), ["id"], F.col("version"))
    assert warehouse.snapshot().tables == after.tables


def test_merge_compacts_partition_at_max_folders(spark, warehouse):
    def make_item_df(item_id):
        return spark.sql(f"SELECT {item_id}L AS id, 0L AS version, '' AS label")

    with warehouse.update() as update:
        update.create(ITEMS)
        for item_id in range(MAX_FOLDERS):
            update.append("items", make_item_df(item_id))
        merge(update, "items", make_item_df(9), ["id"], F.col("version"))
    assert (len(update.folders("items")), update.read("items").count()) == (
        1,
        MAX_FOLDERS + 1,
    )


def test_scratch_warehouse_uses_checkpoint_dir(spark):
    assert Warehouse.scratch(spark).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_store_supports_special_characters_in_column_names(spark, warehouse):
    column_names = ["two words", "a.b", "tick`", "1 + 1"]
    with warehouse.update() as update:
        update.store("odd_names", spark.sql("SELECT 1, 2, 3, 4").toDF(*column_names))
    assert warehouse.read("odd_names").first().asDict() == dict(
        zip(column_names, (1, 2, 3, 4))
    )
