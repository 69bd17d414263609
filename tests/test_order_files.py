"""Tests for reading order files. The malformed lines are synthetic test data."""

import csv
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import hypothesis
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType

from orderstar.plans.staging_load import load_staging_csv
from orderstar.schema import SOURCE_COLUMNS, SOURCE_TYPES, TEXT_LIMITS
from orderstar.sources.order_files import parse_lines, read_raw_lines, read_order_lines
from tests.odd_inputs import EDGE_CASE_FIELDS
from tests.support import (
    HEADER,
    file_line,
    frame,
    collect_rows,
    settings,
    collect_sorted_rows,
    staged,
)

INTEGER_BITS = {"tinyint": 8, "int": 32, "bigint": 64}
# Quotes at either end of a line, and more fractional digits than any decimal type supports.
EDGE_FIELDS = [
    *[
        {"payment_type": text, "shipping_mode": text}
        for text in ['""', '""""', '","', '""","""', r'"\N"']
    ],
    *[
        {"latitude": f"{integer_part}.{fraction}"}
        for integer_part in ("0", "-998", "999")
        for fraction in ("9" * 60, "0" * 60 + "5", "9999994" + "9" * 60, "9999995")
    ],
]


def reference_parse_line(raw_line: bytes) -> tuple[str, list | None]:
    """Return a data line's validation errors and parsed values (None if the line is invalid)."""
    text = raw_line.decode("latin-1").removesuffix("\r")
    has_valid_quoting = re.fullmatch(r'(("([^"]|"")*+"|[^",]*+),)*', text + ",")
    fields = next(csv.reader([text.replace("\r", "↩")])) if has_valid_quoting else []
    if len(fields) != len(SOURCE_COLUMNS):
        return "*:bad_layout", None
    fields = [field.replace("↩", "\r") for field in fields]
    converted = [
        convert_field(name, field) for name, field in zip(SOURCE_COLUMNS, fields)
    ]
    errors = [
        f"{name}:{error}"
        for name, (error, _) in zip(SOURCE_COLUMNS, converted)
        if error
    ]
    return ",".join(errors), None if errors else [value for _, value in converted]


def convert_field(column: str, field: str) -> tuple[str | None, object]:
    data_type = SOURCE_TYPES[column]
    if field == r"\N" or (field == "" and column not in TEXT_LIMITS):
        return None, None
    if column in TEXT_LIMITS:
        return "too_long" if len(field) > TEXT_LIMITS[column] else None, field
    is_decimal = isinstance(data_type, DecimalType)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?" if is_decimal else r"-?[0-9]+", field):
        return "not_a_number", None
    if is_decimal:
        value = Decimal(field).quantize(
            Decimal(10) ** -data_type.scale, ROUND_HALF_UP, Context(200)
        )
        in_range = abs(value) < 10 ** (data_type.precision - data_type.scale)
    else:
        value = int(field)
        limit = 2 ** (INTEGER_BITS[data_type.simpleString()] - 1)
        in_range = -limit <= value < limit
    return None if in_range else "out_of_range", value


any_field = st.one_of(
    st.text('019-.," \\Né\r', max_size=5),
    st.from_regex(r"-?[09]{1,20}(\.[0459]{1,8})?", fullmatch=True),
    st.from_regex(r'"(é|,|""){18,32}"', fullmatch=True),
    st.text("xÿ", min_size=19, max_size=31),
)
changed_fields = st.dictionaries(
    st.sampled_from(SOURCE_COLUMNS), any_field, min_size=1, max_size=2
)


@hypothesis.settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=["explicit", "generate"],
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.example(EDGE_CASE_FIELDS)
@hypothesis.example(EDGE_FIELDS)
@hypothesis.given(st.lists(changed_fields, min_size=80, max_size=80))
def test_parse_lines_matches_reference_parser(spark, changes):
    lines = [file_line(**fields) for fields in changes]
    numbered_lines = [(index, "a.csv", 2, line) for index, line in enumerate(lines)]
    parsed_rows = parse_lines(
        frame(spark, numbered_lines, "order_file_lines")
    ).collect()
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        values = (
            [row[name] for name in SOURCE_COLUMNS]
            if row.outcome == "accepted"
            else None
        )
        assert (row.problems, values) == reference_parse_line(lines[row.line_id])


def test_preserves_bytes_and_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "a 100%+.csv": [
            HEADER,
            *[file_line(n, order_city="Ülm\x85ÿ") for n in range(300)],
        ],
        "b.csv": [HEADER + b"\r", b"", b"\r", b"one\rline", file_line() + b"\r"],
        "c.csv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(
            b"\n".join(lines) + (b"" if name == "b.csv" else b"\n")
        )
    (tmp_path / "empty.csv").write_bytes(b"")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        splits_df = (
            read_raw_lines(spark.read, str(tmp_path))
            .select("file_block_start")
            .distinct()
        )
        assert splits_df.count() > 10
        lines = collect_sorted_rows(read_order_lines(spark, str(tmp_path), first_id=50))
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected, 50)]


def test_line_numbers_are_stable_when_parallelism_increases_before_collect(
    spark, tmp_path
):
    for name in "abcdef":
        (tmp_path / name).write_bytes(b"\n".join([HEADER, *map(file_line, range(50))]))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "2"}):
        lines_df = read_order_lines(spark, str(tmp_path))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "6"}):
        line_numbers = collect_sorted_rows(lines_df, "line_id", "file_name", "line_no")
    assert line_numbers == [
        (n + 1, "abcdef"[n // 51], n % 51 + 1) for n in range(6 * 51)
    ]


def test_csv_load_is_lossless_and_quarantines_malformed_lines(warehouse, tmp_path):
    valid_line = file_line(
        7, product_name='"Café, 12"""', order_state="", sales="-1.005"
    )
    malformed_line = file_line(
        8, payment_type="x" * 21, late_delivery_risk=300, sales="abc"
    )
    path = tmp_path / "orders.csv"
    path.write_bytes(b"\r\n".join([HEADER, valid_line, b"", malformed_line, b""]))
    loaded_at = datetime(2018, 5, 1, 4)
    with warehouse.update() as update:
        load_staging_csv(update, str(path), loaded_at)

    values = {"product_name": 'Café, 12"', "order_state": "", "sales": "-1.01"}
    expected = staged(2, loaded_at=loaded_at, order_item_id=7, **values)
    assert [row.asDict() for row in warehouse.read("staging").collect()] == [expected]
    reason = "payment_type:too_long,late_delivery_risk:out_of_range,sales:not_a_number"
    assert collect_rows(warehouse.read("malformed_lines")) == [
        (4, "orders.csv", 4, malformed_line + b"\r", reason)
    ]


def test_later_loads_get_higher_row_ids(warehouse, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(b"\n".join([HEADER, file_line(), b"broken"]))
    for _ in range(2):
        with warehouse.update() as update:
            load_staging_csv(update, str(path))
    assert collect_sorted_rows(warehouse.read("staging"), "row_id") == [(2,), (5,)]
    assert collect_sorted_rows(warehouse.read("malformed_lines"), "line_id") == [
        (3,),
        (6,),
    ]
