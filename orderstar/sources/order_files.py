"""Order export files: Latin-1 text, one header line, then 53 comma-separated fields per line.

A field enclosed in double quotes may contain commas and doubled quotes; any other quote makes the
line malformed. ``\\N`` is null, while an empty text field is the empty string. Spark's CSV reader
tolerates unescaped quotes and reads empty fields as null, so lines are split with string
expressions instead.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DecimalType

from orderstar.operators.joins import lookup_join, with_size_estimate
from orderstar.operators.numbering import with_running_totals
from orderstar.schema import (
    BIGINT,
    INPUT_SCHEMAS,
    INT,
    SOURCE_COLUMNS,
    SOURCE_TYPES,
    TEXT_LIMITS,
    TINYINT,
)
from orderstar.sources.scratch import materialize_as_parquet

ENCODING = "ISO-8859-1"
NULL_MARKER = r"\N"
# Not a Latin-1 character, so it cannot appear in a field.
SEPARATOR = "\N{SYMBOL FOR UNIT SEPARATOR}"
# Possessive quantifiers keep matching linear on long or malformed lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = rf"\A(?:{FIELD_PATTERN},){{{len(SOURCE_COLUMNS) - 1}}}{FIELD_PATTERN}\z"
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Maximum number of digits guaranteed to fit each integer type.
SAFE_DIGITS = {TINYINT: 2, INT: 9, BIGINT: 18}

LINE_COLUMNS = INPUT_SCHEMAS["order_file_lines"].names


def is_line_table(path: str) -> bool:
    """Return whether the path is a Parquet table of numbered lines rather than raw order files."""
    return path.rstrip("/").endswith(".parquet")


def read_order_lines(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Read an order file or folder as rows of ``line_id, file_name, line_no, raw_line``.

    Lines are numbered from ``first_id``, ordered by file and position. A path ending in
    ``.parquet`` is read as a table of numbered lines and keeps its existing ids.
    """
    if is_line_table(path):
        return spark.read.schema(INPUT_SCHEMAS["order_file_lines"]).parquet(path)
    return number_lines(read_raw_lines(spark.read, path), first_id)


def read_raw_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line as raw bytes, along with its source file and input split."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "CAST(value AS BINARY) AS raw_line",
    )


def number_lines(raw_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Number the output of ``read_raw_lines`` while still reading large files in parallel.

    The files are read once and each line is materialized with its position in its task, because a
    second read could assign the splits to different tasks and change those positions. The line
    count of each split is then used to compute the splits' starting offsets.
    """
    split_keys = ["file_path", "file_block_start"]
    sequenced_df = materialize_as_parquet(
        raw_df.withColumn("_sequence", F.monotonically_increasing_id())
    )
    split_sizes_df = sequenced_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.min("_sequence").alias("_first_sequence")
    )
    splits_df, _ = with_running_totals(
        split_sizes_df, split_keys, lines_so_far=F.col("size")
    )
    offset = F.col("lines_so_far") - F.col("size")
    offsets_df = splits_df.select(
        *split_keys,
        "_first_sequence",
        (offset + first_id).alias("_first_id"),
        (offset - F.min(offset).over(Window.partitionBy("file_path")) + 1).alias(
            "_first_no"
        ),
    )
    return lookup_join(
        sequenced_df, with_size_estimate(offsets_df), split_keys
    ).selectExpr(
        "_first_id + _sequence - _first_sequence AS line_id",
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "int(_first_no + _sequence - _first_sequence) AS line_no",
        "raw_line",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the 53 typed source columns, ``problems`` and ``outcome`` to numbered lines.

    ``outcome`` is 'skipped' for headers and empty lines, 'rejected' for lines with problems, and
    'accepted' otherwise; only accepted lines have meaningful values. ``problems`` is a
    comma-separated list of ``column:problem`` pairs. A problem is too_long, not_a_number or
    out_of_range; malformed quoting or a wrong field count gives only ``*:bad_layout``.
    """
    is_skipped = (F.col("line_no") == 1) | (F.col("_text") == "")
    problems_expr = f"""CASE
        WHEN _skipped OR _text RLIKE r'{_build_fast_path_pattern()}' THEN ''
        WHEN _text RLIKE r'{LINE_PATTERN}' THEN {_field_problems_expr()}
        ELSE '*:bad_layout' END"""
    return (
        lines_df.select(*LINE_COLUMNS, _decode_line().alias("_text"))
        .withColumn("_skipped", is_skipped)
        # Exploding a one-element array stops Spark from re-evaluating the split in later filters.
        .withColumn("fields", F.explode(F.array(_split_fields())))
        # The lambda in problems_expr excludes this projection from whole-stage codegen, where its
        # 53 casts would generate a method too large for the JVM to compile.
        .selectExpr(
            *LINE_COLUMNS,
            *[f"{_cast_field(name)} AS {name}" for name in SOURCE_COLUMNS],
            f"{problems_expr} AS problems",
            "_skipped",
        )
        .withColumn("outcome", F.explode(F.array(_classify_line())))
        .drop("_skipped")
    )


def _classify_line() -> Column:
    is_rejected = F.col("problems") != ""
    return (
        F.when(F.col("_skipped"), "skipped")
        .when(is_rejected, "rejected")
        .otherwise("accepted")
    )


def _decode_line() -> Column:
    """Decode the raw line, stripping the carriage return of a CRLF ending."""
    content = F.expr(
        "if(endswith(raw_line, X'0D'), substring(raw_line, 1, length(raw_line) - 1), raw_line)"
    )
    return F.decode(content, ENCODING)


def _split_fields() -> Column:
    """Split ``_text`` into unquoted fields. The result is undefined if the quoting is malformed.

    Splitting a line on quotes gives pieces that alternate between outside and inside quoted
    fields. Only commas outside are delimiters, and an empty piece between two inside pieces is an
    escaped (doubled) quote.
    """
    unquoted_piece = f"""CASE
        WHEN index % 2 = 1 THEN piece
        WHEN index > 0 AND piece = '' THEN '"'
        ELSE replace(piece, ',', '{SEPARATOR}') END"""
    # Append a comma so that a closing quote at the end of the line doesn't leave an empty piece.
    pieces = (
        f"""transform(split(_text || ',', '"'), (piece, index) -> {unquoted_piece})"""
    )
    quoted_fields = f"split(concat_ws('', {pieces}), '{SEPARATOR}')"
    return F.expr(f"""if(contains(_text, '"'), {quoted_fields}, split(_text, ','))""")


def _build_fast_path_pattern() -> str:
    """Build a regex for lines whose field lengths alone guarantee that the values fit their types.

    Nearly all lines match and skip the 53 per-field checks. A line that doesn't match may still be
    valid, for example with leading zeros or a quoted number.
    """
    patterns = []
    for name, dtype in SOURCE_TYPES.items():
        if name in TEXT_LIMITS:
            quantifier = f"{{0,{TEXT_LIMITS[name]}}}+"
            patterns.append(f'(?:[^",]{quantifier}|"(?:[^"]|""){quantifier}")')
            continue
        if isinstance(dtype, DecimalType):
            integer_digits = dtype.precision - dtype.scale
            # Rounding can overflow only when the integer part is all nines.
            digits = rf"(?!{'9' * integer_digits})\d{{1,{integer_digits}}}+(?:\.\d++)?+"
        else:
            digits = rf"\d{{1,{SAFE_DIGITS[dtype]}}}+"
        patterns.append(f"(?:-?{digits}|{re.escape(NULL_MARKER)})?+")
    return rf"\A{','.join(patterns)}\z"


def _cast_field(name: str) -> str:
    """Return SQL that casts a field to its declared type, rounding decimals half away from zero."""
    field = f"get(fields, {SOURCE_COLUMNS.index(name)})"
    if name in TEXT_LIMITS:
        return f"if({field} = r'{NULL_MARKER}', NULL, {field})"
    cast_expr = f"try_cast({field} AS {SOURCE_TYPES[name].simpleString()})"
    return f"if({field} IN ('', r'{NULL_MARKER}'), NULL, {cast_expr})"


def _field_problems_expr() -> str:
    """Return SQL that lists the ``column:problem`` pairs of a line with the correct field count."""
    column_specs = [
        f"""struct('{name}' AS name,
                   int({TEXT_LIMITS.get(name, "NULL")}) AS text_limit,
                   {isinstance(dtype, DecimalType)} AS is_decimal,
                   {_cast_field(name)} IS NULL AS is_null)"""
        for name, dtype in SOURCE_TYPES.items()
    ]
    problem_expr = f"""source.name || ':' || CASE
        WHEN length(field) > source.text_limit THEN 'too_long'
        WHEN source.text_limit IS NOT NULL OR field IN ('', r'{NULL_MARKER}') THEN NULL
        WHEN NOT if(source.is_decimal, field RLIKE r'{DECIMAL_PATTERN}', field RLIKE r'{INTEGER_PATTERN}')
            THEN 'not_a_number'
        WHEN source.is_null THEN 'out_of_range' END"""
    field_problems = f"zip_with(array({', '.join(column_specs)}), fields, (source, field) -> {problem_expr})"
    return f"concat_ws(',', {field_problems})"
