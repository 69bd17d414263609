"""Warehouse and input table definitions: columns, data types and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
TEXT, DATE = StringType(), DateType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# The 53 fields of an order file, in file order, with their declared types.
SOURCE_TYPES: dict[str, DataType] = {
    "payment_type": VarcharType(20),
    "days_for_shipping_real": INT,
    "days_for_shipment_scheduled": INT,
    "benefit_per_order": MONEY,
    "sales_per_customer": MONEY,
    "delivery_status": VarcharType(30),
    "late_delivery_risk": TINYINT,
    "category_id": INT,
    "category_name": VarcharType(100),
    "customer_city": VarcharType(100),
    "customer_country": VarcharType(100),
    "customer_email": VarcharType(100),
    "customer_fname": VarcharType(100),
    "customer_id": BIGINT,
    "customer_lname": VarcharType(100),
    "customer_password": VarcharType(100),
    "customer_segment": VarcharType(30),
    "customer_state": VarcharType(50),
    "customer_street": VarcharType(150),
    "customer_zipcode": VarcharType(20),
    "department_id": INT,
    "department_name": VarcharType(100),
    "latitude": DecimalType(9, 6),
    "longitude": DecimalType(9, 6),
    "market": VarcharType(50),
    "order_city": VarcharType(100),
    "order_country": VarcharType(100),
    "order_customer_id": BIGINT,
    "order_date": VarcharType(30),
    "order_id": BIGINT,
    "order_item_cardprod_id": BIGINT,
    "order_item_discount": MONEY,
    "order_item_discount_rate": DecimalType(6, 4),
    "order_item_id": BIGINT,
    "order_item_product_price": MONEY,
    "order_item_profit_ratio": DecimalType(8, 4),
    "order_item_quantity": INT,
    "sales": MONEY,
    "order_item_total": MONEY,
    "order_profit_per_order": MONEY,
    "order_region": VarcharType(50),
    "order_state": VarcharType(50),
    "order_status": VarcharType(30),
    "order_zipcode": VarcharType(20),
    "product_card_id": BIGINT,
    "product_category_id": INT,
    "product_description": VarcharType(500),
    "product_image": VarcharType(300),
    "product_name": VarcharType(200),
    "product_price": MONEY,
    "product_status": TINYINT,
    "shipping_date": VarcharType(30),
    "shipping_mode": VarcharType(30),
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
TEXT_LIMITS = {
    name: dtype.length
    for name, dtype in SOURCE_TYPES.items()
    if isinstance(dtype, VarcharType)
}

ID_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_card_id")
GEOGRAPHY_COLUMNS = (
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
)
REQUIRED_COLUMNS = (
    *ID_COLUMNS,
    "order_date",
    "shipping_date",
    "shipping_mode",
    *GEOGRAPHY_COLUMNS,
)

CUSTOMER_ATTRIBUTES = (
    "customer_fname",
    "customer_lname",
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_zipcode",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_price",
    "product_status",
    "category_id",
    "category_name",
    "department_id",
    "department_name",
)

# String columns that reports group by. Comparisons are case- and accent-insensitive.
LINE_NAME_COLUMNS = (*GEOGRAPHY_COLUMNS, "shipping_mode")
NAME_COLUMNS = (
    *LINE_NAME_COLUMNS,
    "order_status",
    "delivery_status",
    "category_name",
    "department_name",
)

# Lineage columns: they record where a stored row came from and hold no order data.
METADATA_TYPES = {
    "row_id": BIGINT,
    "loaded_at": TimestampNTZType(),
    "first_item_id": BIGINT,
}

# Derived columns, and columns from the supplier, freight, stock and cost feeds.
OTHER_TYPES = {
    "date_key": INT,
    "full_date": DATE,
    "year_num": SMALLINT,
    "quarter_num": TINYINT,
    "quarter_name": TEXT,
    "month_num": TINYINT,
    "month_name_val": TEXT,
    "year_month": TEXT,
    "day_num": TINYINT,
    "weekday_num": TINYINT,
    "weekday_name": TEXT,
    "is_weekend": TINYINT,
    "region_key": INT,
    "shipping_mode_key": INT,
    "order_date_key": INT,
    "ship_date_key": INT,
    "delivery_days": INT,
    "is_late_delivery": TINYINT,
    "column_name": TEXT,
    "match_key": TEXT,
    "spelling": TEXT,
    "reason": TEXT,
    "line_id": BIGINT,
    "file_name": TEXT,
    "line_no": INT,
    "raw_line": BinaryType(),
    "supplier_id": BIGINT,
    "supplier_name": TEXT,
    "shipping_cost": MONEY,
    "location_id": BIGINT,
    "location_name": TEXT,
    "snapshot_date": DATE,
    "on_hand": INT,
    "offer_id": BIGINT,
    "unit_price": MONEY,
    "max_units": INT,
    "holding_cost": MONEY,
    "shortage_cost": MONEY,
    "from_location_id": BIGINT,
    "to_location_id": BIGINT,
    "unit_cost": MONEY,
}

COLUMN_TYPES = (
    SOURCE_TYPES | dict.fromkeys(TEXT_LIMITS, TEXT) | METADATA_TYPES | OTHER_TYPES
)


def build_schema(*columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from known columns, using their warehouse-wide types, plus any extra columns."""
    types = {name: COLUMN_TYPES[name] for name in columns} | extra_columns
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


class ForeignKey(NamedTuple):
    """A constraint that ``column`` references the primary key of the ``target`` table."""

    relationship: str
    column: str
    target: str


@dataclass(frozen=True)
class Rules:
    """Constraints that a table's data must satisfy before it is committed."""

    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        """The columns that must each be unique, including the primary key."""
        return (
            [self.primary_key, *self.unique] if self.primary_key else list(self.unique)
        )

    @classmethod
    def from_json(cls, data: Mapping) -> "Rules":
        return cls(
            data["primary_key"],
            tuple(data["unique"]),
            tuple(data["not_null"]),
            tuple(ForeignKey(*key) for key in data["foreign_keys"]),
            data["text_limits"],
        )


def key_range_expr(key: str) -> str:
    """Return SQL that buckets a key into ranges of 2^24 ids.

    Ids are issued in order, so a batch touches few ranges. The modulo bounds the number of
    partitions regardless of how the ids are distributed.
    """
    return f"pmod(shiftright({key}, 24), 256)"


def key_range_partitioning(key: str) -> dict[str, str]:
    return {key: key_range_expr(key)}


def get_text_limits(*columns: str) -> dict[str, int]:
    """Return the maximum length of each VARCHAR source column in ``columns``."""
    return {name: TEXT_LIMITS[name] for name in columns if name in TEXT_LIMITS}


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition_by`` maps partition keys to integer SQL expressions."""

    name: str
    schema: StructType
    rules: Rules = field(default_factory=Rules)
    partition_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names, excluding load metadata."""
        return [name for name in self.schema.names if name not in METADATA_TYPES]


STAGING = Table(
    "staging",
    build_schema("row_id", "loaded_at", *SOURCE_COLUMNS),
    Rules(text_limits=TEXT_LIMITS),
)

_CALENDAR_COLUMNS = (
    "date_key",
    "full_date",
    "year_num",
    "quarter_num",
    "quarter_name",
    "month_num",
    "month_name_val",
    "year_month",
    "day_num",
    "weekday_num",
    "weekday_name",
    "is_weekend",
)
DIM_DATE = Table(
    "dim_date",
    build_schema(*_CALENDAR_COLUMNS),
    Rules(
        "date_key",
        not_null=_CALENDAR_COLUMNS,
        text_limits={
            "quarter_name": 2,
            "month_name_val": 10,
            "year_month": 7,
            "weekday_name": 10,
        },
    ),
)


def _define_dimension_table(name: str, key: str, attributes: tuple[str, ...]) -> Table:
    rules = Rules(key, not_null=(key,), text_limits=get_text_limits(*attributes))
    schema = build_schema(key, *attributes, "first_item_id", "row_id")
    return Table(name, schema, rules, key_range_partitioning(key))


DIM_CUSTOMER = _define_dimension_table(
    "dim_customer", "customer_id", CUSTOMER_ATTRIBUTES
)
DIM_PRODUCT = _define_dimension_table(
    "dim_product", "product_card_id", PRODUCT_ATTRIBUTES
)
DIM_REGION = Table(
    "dim_region",
    build_schema("region_key", *GEOGRAPHY_COLUMNS),
    Rules(
        "region_key",
        not_null=("region_key",),
        text_limits=get_text_limits(*GEOGRAPHY_COLUMNS),
    ),
)
DIM_SHIPPING = Table(
    "dim_shipping",
    build_schema("shipping_mode_key", "shipping_mode"),
    Rules(
        "shipping_mode_key",
        unique=("shipping_mode",),
        not_null=("shipping_mode_key", "shipping_mode"),
        text_limits=get_text_limits("shipping_mode"),
    ),
)

_FACT_KEYS = (
    "order_item_id",
    "order_id",
    "order_date_key",
    "ship_date_key",
    "customer_id",
    "product_card_id",
    "region_key",
    "shipping_mode_key",
)
FACT_ORDERS = Table(
    "fact_orders",
    build_schema(
        *_FACT_KEYS,
        "order_status",
        "payment_type",
        "days_for_shipping_real",
        "days_for_shipment_scheduled",
        "delivery_days",
        "is_late_delivery",
        "delivery_status",
        "sales",
        "order_item_total",
        "order_profit_per_order",
        "order_item_profit_ratio",
        "order_item_discount",
        "order_item_discount_rate",
        "order_item_quantity",
        "order_item_product_price",
        "sales_per_customer",
        "row_id",
    ),
    Rules(
        "order_item_id",
        not_null=_FACT_KEYS,
        foreign_keys=(
            ForeignKey("order_date", "order_date_key", "dim_date"),
            ForeignKey("ship_date", "ship_date_key", "dim_date"),
            ForeignKey("customer", "customer_id", "dim_customer"),
            ForeignKey("product", "product_card_id", "dim_product"),
            ForeignKey("region", "region_key", "dim_region"),
            ForeignKey("shipping", "shipping_mode_key", "dim_shipping"),
        ),
        text_limits=get_text_limits("payment_type", "order_status", "delivery_status"),
    ),
    # Reports prune partitions by month; merges prune by line id.
    {
        "order_month": "order_date_key DIV 100",
        **key_range_partitioning("order_item_id"),
    },
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, DIM_SHIPPING)
STAR_TABLES = (*DIMENSIONS, FACT_ORDERS)
CORE_TABLES = (STAGING, *STAR_TABLES)

# PII that is excluded from both the star schema and its quarantine table.
PII_COLUMNS = ("customer_email", "customer_password", "customer_street")
NON_PII_COLUMNS = tuple(
    name for name in STAGING.schema.names if name not in PII_COLUMNS
)

NAME_SPELLINGS = Table(
    "name_spellings", build_schema("column_name", "match_key", "spelling", "row_id")
)
# Row ids increase with load time but are sparse, so load months serve as their partition ranges.
REJECTED_ROWS = Table(
    "rejected_rows",
    build_schema(*NON_PII_COLUMNS, "reason"),
    partition_by={"row_id": "coalesce(year(loaded_at) * 100 + month(loaded_at), 0)"},
)
MALFORMED_LINES = Table(
    "malformed_lines",
    build_schema("line_id", "file_name", "line_no", "raw_line", "reason"),
)
SUPPORT_TABLES = (NAME_SPELLINGS, REJECTED_ROWS, MALFORMED_LINES)

INPUT_SCHEMAS = {
    "staging_orders": STAGING.schema,
    "order_file_lines": build_schema("line_id", "file_name", "line_no", "raw_line"),
    "line_supplier": build_schema("order_item_id", "supplier_id", "supplier_name"),
    "line_freight": build_schema("order_item_id", "shipping_cost"),
    "stock_snapshots": build_schema(
        "product_card_id", "location_id", "snapshot_date", "on_hand"
    ),
    "stock_locations": build_schema("location_id", "location_name", "market"),
    "supplier_offers": build_schema(
        "offer_id",
        "product_card_id",
        "supplier_id",
        "location_id",
        "unit_price",
        "max_units",
    ),
    "inventory_costs": build_schema("product_card_id", "holding_cost", "shortage_cost"),
    "transfer_rates": build_schema("from_location_id", "to_location_id", "unit_cost"),
}
