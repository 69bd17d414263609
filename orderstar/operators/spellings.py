"""Name normalization: group names by match key and display their first-seen spelling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.text import match_key
from orderstar.operators.dedup import first_per_key
from orderstar.operators.joins import SkewProfile, lookup_join, with_size_estimate
from orderstar.schema import NAME_SPELLINGS

SPELLING_KEY = ("column_name", "match_key")


def with_match_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the names in the given columns with their match keys."""
    return df.withColumns({name: match_key(name) for name in columns})


def get_distinct_spellings(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct spellings with match key, first ``row_id`` and ``row_count``."""
    # Avoid ``unpivot``: Spark fails to reuse the scan when it appears more than once in a plan.
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS spelling)" for name in columns
    )
    return (
        staging.selectExpr("row_id", f"inline(array({structs_sql}))")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("row_count"))
        .withColumn("match_key", match_key("spelling"))
    )


def get_first_spellings(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first-seen spelling for each column and match key, in a single scan."""
    spellings = get_distinct_spellings(staging, columns)
    return first_per_key(spellings, SPELLING_KEY, "row_id", NAME_SPELLINGS.schema.names)


def spelled(
    totals: DataFrame, spellings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Map the match keys in ``columns`` back to display names, for data aggregated by name."""
    lookup = _build_spelling_lookup(spellings)
    result = _prefix_with_column_name(totals, columns)
    for name in columns:
        result = result.join(lookup.toDF(name, f"_{name}"), name, "left")
    return _with_spellings(result, totals.columns, columns)


def spelled_rows(
    df: DataFrame, spellings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Skew-aware variant of ``spelled`` for location- or product-level rows with a few hot names."""
    lookup = with_size_estimate(_build_spelling_lookup(spellings))
    result = _prefix_with_column_name(df, columns)
    profile = SkewProfile(result, *[[name] for name in columns])
    for name in columns:
        result = lookup_join(
            result, lookup.toDF(name, f"_{name}"), [name], like=profile
        )
    return _with_spellings(result, df.columns, columns)


def _build_spelling_lookup(spellings: DataFrame) -> DataFrame:
    """Prefix match keys with their column name, so all columns share one lookup, computed once."""
    return spellings.selectExpr(
        "concat_ws(':', column_name, match_key) AS name", "spelling"
    )


def _prefix_with_column_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.expr(f"'{name}:' || {name}") for name in columns})


def _with_spellings(
    df: DataFrame, columns: Sequence[str], name_columns: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *[f"_{name} AS {name}" if name in name_columns else name for name in columns]
    )
