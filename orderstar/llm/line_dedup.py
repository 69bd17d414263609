"""Sort-based deduplication of lines across documents.

Each line is reduced to a 128-bit hash, its document and its position. These rows are
range-partitioned and sorted by all three, so a line's first occurrence precedes its duplicates.
Range boundaries fall between documents rather than between hashes, so a very frequent line is
spread over many tasks to avoid skew; the few hashes on a boundary are pre-aggregated. The result
is a run-length encoded bitmap per document, computed without shuffling any text.

Uses only DataFrame expressions.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.corpus import (
    identity,
    get_shuffle_partitions,
    select_texts,
    deterministic_uniform,
)
from orderstar.llm.ranges import quantile_splitters, range_index
from orderstar.sources.scratch import materialize_as_parquet

WHITE_SPACE = " \t\n\v\f\r"
LINE_HASH_COLUMNS = ["high", "low"]
LINES_PER_RANGE, SAMPLES_PER_RANGE = 5_000_000, 20


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Return each document's ``identity``, ``n_lines`` and ``runs`` of lines to keep and drop.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    ASCII letters. A line of at least ``min_length`` code points that appears under at least
    ``min_documents`` ids is kept only in the document with the largest id (the smallest if
    ``keep_largest_id`` is false), where all its occurrences are retained. ``runs`` alternates
    between counts of kept and dropped lines, starting with kept.

    A null or empty text counts as one empty line. Rows with the same id count as one document.
    Rows with a null id are excluded from comparison and keep all their lines.
    """
    lines = materialize_as_parquet(_hash_lines(select_texts(docs), min_length))
    doc_id = F.col("identity.doc_id")
    occurrences = lines.filter("high IS NOT NULL").withColumn(
        "precedence", F.bitwise_not(doc_id) if keep_largest_id else doc_id
    )
    duplicates = _find_duplicate_lines(occurrences, min_documents).select(
        "identity", "position"
    )
    line_counts = lines.filter("high IS NULL").selectExpr(
        "identity", "position AS n_lines"
    )
    return (
        duplicates.unionByName(line_counts, allowMissingColumns=True)
        .groupBy("identity")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            "identity",
            "n_lines",
            _run_lengths(F.col("dropped"), F.col("n_lines")).alias("runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id, n_lines, n_dropped`` and the retained ``text`` for each input row."""
    dropped_counts = F.transform("runs", lambda length, i: length * (i % 2))
    return (
        select_texts(docs, identity())
        .join(bitmaps, "identity")
        .select(
            "doc_id",
            F.col("n_lines").cast("long"),
            F.aggregate(
                dropped_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_dropped"),
            _join_retained_lines().alias("text"),
        )
    )


def drop_duplicate_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` from each row's ``text``.

    A text that is null or loses all its lines becomes empty. All rows and all other columns are
    preserved.
    """
    packed = select_texts(docs, identity(), F.struct("*").alias("row"))
    with_bitmaps = packed.join(
        build_keep_bitmaps(docs, min_length, min_documents), "identity"
    )
    return with_bitmaps.select(
        F.col("row").withField("text", _join_retained_lines()).alias("row")
    ).select("row.*")


def _join_retained_lines() -> Column:
    keep_mask = F.flatten(
        F.transform("runs", lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    retained_lines = F.zip_with(
        F.split("text", "\n"), keep_mask, lambda line, keep: F.when(keep, line)
    )
    return F.array_join(retained_lines, "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash the lines that meet ``min_length``, and end each text with a null-hash sentinel row."""
    lines = F.array_append(F.split("text", "\n"), F.lit(None).cast("string"))
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    is_eligible = F.col("identity.doc_id").isNotNull() & (
        F.length(stripped) >= min_length
    )
    hash_cols = [
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit(name), "key")).alias(name)
        for name in LINE_HASH_COLUMNS
    ]
    return (
        docs.select(identity(), "text")
        .select("identity", F.posexplode(lines).alias("position", "line"))
        .filter(F.col("line").isNull() | is_eligible)
        .withColumn("key", F.translate(stripped, ascii_uppercase, ascii_lowercase))
        .select("identity", "position", *hash_cols)
    )


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop for lines found in at least ``min_documents`` documents.

    Occurrences in the document with the lowest ``precedence`` value are not returned.
    """
    num_lines = max(1, occurrences.count())
    num_ranges = max(
        get_shuffle_partitions(occurrences.sparkSession),
        ceil(num_lines / LINES_PER_RANGE),
    )
    sampled = occurrences.filter(
        deterministic_uniform("identity", "position")
        < num_ranges * SAMPLES_PER_RANGE / num_lines
    )
    sample_counts = sampled.groupBy("high", "precedence").count().collect()
    splitters = quantile_splitters(
        [((high, precedence), n) for high, precedence, n in sample_counts], num_ranges
    )

    # Pre-aggregate the hashes on range boundaries: one row per splitter.
    boundary_stats = (
        occurrences.filter(
            f"high IN ({', '.join(str(high) for high, _ in splitters) or 'NULL'})"
        )
        .select(*LINE_HASH_COLUMNS, "precedence")
        .distinct()
        .groupBy(*LINE_HASH_COLUMNS)
        .agg(F.min("precedence").alias("owner"), F.count("*").alias("holders"))
    )
    line_window = Window.partitionBy(*LINE_HASH_COLUMNS, "range").orderBy("precedence")
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        occurrences.withColumn(
            "range", range_index(splitters, F.col("high"), F.col("precedence"))
        )
        .repartitionById(len(splitters) + 1, "range")
        .sortWithinPartitions(*LINE_HASH_COLUMNS, "range", "precedence", "position")
        .withColumn("holder", F.dense_rank().over(line_window))
        .withColumns(
            {
                "first": F.first("precedence").over(full_window),
                "seen": F.last("holder").over(full_window),
            }
        )
        .join(F.broadcast(boundary_stats), LINE_HASH_COLUMNS, "left")
        .filter(F.coalesce("holders", "seen") >= min_documents)
        .filter(F.col("precedence") != F.coalesce("owner", "first"))
    )


def _run_lengths(dropped_positions: Column, n_lines: Column) -> Column:
    """Run-length encode the dropped positions as alternating counts of kept and dropped lines."""
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    starts = F.array_except(dropped_positions, next_positions)
    ends = F.array_except(next_positions, dropped_positions)
    boundaries = F.sort_array(F.concat(starts, ends))
    return F.zip_with(
        F.array_append(boundaries, n_lines),
        F.array_prepend(boundaries, 0),
        lambda end, start: end - start,
    )
