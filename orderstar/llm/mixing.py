"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are put in a seeded random order and concatenated into a circular sequence,
which is split into blocks with equal word counts. Each block of the mix is allocated to the source
with the highest quotient target / (2 * allocated blocks + 1), and shards are filled in order, so
every shard gets a whole number of blocks from each source. A source fills its quotas starting at a
seeded block and wrapping around, so no word is repeated until all others have been used.

Uses only DataFrame expressions, and planning a mix shuffles no text. The unpartitioned windows
contain only one row per source.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.corpus import identity, select_document_copies, select_texts
from orderstar.operators.joins import lookup_join
from orderstar.operators.numbering import with_running_totals
from orderstar.sources.scratch import materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]*"
# Block size is reduced until the smallest target spans this many blocks, to limit rounding error.
MIN_BLOCKS = 200


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([*map(float, weights.values())])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources sorted in code point order, with null last."""
    return F.get(F.lit([*map(float, weights)]), F.col("source_rank") % len(weights))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: float = 3,
    shards: int = 16,
    max_block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``fraction`` times the total word count, capping each source at ``max_epochs``.

    Returns one row per input row: ``doc_id, source, size`` in words, the source's ``source_size``
    and ``target``, the number of words ``taken`` from the document, its ``identity``, and
    ``draws``, which lists the ``shard``, ``first_word`` and number of ``words`` for each use.

    Null is treated as a separate source. Texts with no words and sources without a positive weight
    are never sampled. Rows are counted individually even if their ids are duplicated or null. Ties
    between quotients go to the source that sorts first.
    """
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("origin")
    doc_sizes = materialize_as_parquet(
        select_texts(docs, source_key).select(
            "doc_id", identity(), "origin", word_count
        )
    )
    targets = materialize_as_parquet(
        _compute_capped_targets(doc_sizes, weight, fraction, max_epochs)
    )
    positive_targets = targets.filter("target > 0")
    total_target, min_target = (
        n or 0 for n in positive_targets.agg(F.sum("target"), F.min("target")).first()
    )
    block_size = max(1, min(max_block_size, int(min_target / MIN_BLOCKS)))
    quotas = apportion_blocks(
        positive_targets, round(total_target / block_size), shards
    )
    plan = targets.join(
        _select_blocks(positive_targets, quotas, block_size, seed),
        "source_rank",
        "left",
    )

    sort_keys = [
        F.asc_nulls_last("origin.name"),
        F.xxhash64(F.lit(seed), "doc_id"),
        "identity",
    ]
    cumulative_sizes, _ = with_running_totals(
        doc_sizes, sort_keys, words_so_far=F.col("size")
    )
    offset = F.col("words_so_far") - F.col("size") - F.col("words_before")
    with_draws = lookup_join(
        cumulative_sizes, materialize_as_parquet(plan), ["origin"], like=doc_sizes
    ).withColumn("draws", _document_overlaps(offset, ceil(max_epochs)))
    sampled_words = F.aggregate(
        "draws", F.lit(0).cast("long"), lambda acc, draw: acc + draw.words
    )
    return with_draws.select(
        "doc_id",
        F.col("origin.name").alias("source"),
        *[
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "identity",
            "draws",
        ],
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``mix`` samples it.

    Texts are never split. Copy counts are rounded for the partially sampled documents at the start
    and end of a source's range (at most two per source).
    """
    num_copies = F.round(F.try_divide(F.sum("taken"), F.max("size")))
    return select_document_copies(
        docs, mix.groupBy("identity").agg(num_copies.alias("copies"))
    )


def mixed_passages(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return ``shard, doc_id, source, first_word, words, text`` for each draw in ``mix``.

    Texts are split at shard boundaries, so every shard gets exactly its quotas. Passages preserve
    the whitespace after each word. Texts with no words produce no rows.
    """
    texts = select_texts(docs, identity()).drop("doc_id").dropDuplicates(["identity"])
    tokens = F.regexp_extract_all("text", F.lit(WORD + GAP), 0).alias("spaced")
    passage = F.expr(
        "array_join(slice(spaced, int(first_word + 1), int(words)), '') AS text"
    )
    return (
        mix.filter("taken > 0")
        .join(texts, "identity")
        .select("doc_id", "source", "draws", tokens)
        .select("doc_id", "source", "spaced", F.inline("draws"))
        .select("shard", "doc_id", "source", "first_word", "words", passage)
    )


def apportion_blocks(targets: DataFrame, num_blocks: int, shards: int) -> DataFrame:
    """Allocate blocks by highest quotient to rows with ``source_rank`` and a positive ``target``.

    Returns ``source_rank, shard, blocks_before, blocks``. A source's allocation never decreases as
    the total grows, so a shard's quotas are the difference between two cumulative apportionments.
    With n sources, each allocation lies between the source's share of (total - n) and of
    (total + n) blocks, so only the quotients in that range are ranked, regardless of the total.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    target_fraction = F.col("target") / F.sum("target").over(global_window)
    candidates = (
        targets.withColumns(
            {"portion": target_fraction, "rivals": F.count("*").over(global_window)}
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("dealt", F.expr(f"{num_blocks}BD * (shard + 1) DIV {shards}"))
        .withColumn("sure", F.expr("greatest(0, floor(portion * (dealt - rivals)))"))
        .withColumn("open", F.col("dealt") - F.sum("sure").over(shard_window))
        .withColumn(
            "seat",
            F.expr("explode(sequence(sure + 1, ceil(portion * (dealt + rivals))))"),
        )
    )
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), "source_rank", "seat")
    )
    blocks_before = F.lag("seats", 1, 0).over(
        Window.partitionBy("source_rank").orderBy("shard")
    )
    return (
        candidates.withColumn("won", rank <= F.col("open"))
        .groupBy("source_rank", "shard")
        .agg((F.max("sure") + F.count_if("won")).alias("seats"))
        .withColumn("blocks_before", blocks_before)
        .selectExpr(
            "source_rank", "shard", "blocks_before", "seats - blocks_before AS blocks"
        )
    )


def _compute_capped_targets(
    doc_sizes: DataFrame, weight: Column, fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by water-filling, as ``min(cap, level * weight)``.

    Sources reach their caps in order of cap / weight. The common level is the highest obtained by
    capping a prefix of the sources and distributing the remaining budget among the rest.
    """
    global_window = Window.partitionBy()
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "source_rank")
    preceding_caps = F.sum("cap").over(cap_window) - F.col("cap")
    weight_sum = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weight_sum = F.sum("weight").over(global_window) - F.coalesce(weight_sum, F.lit(0))
    budget = F.sum("source_size").over(global_window) * float(fraction)
    level = F.coalesce(F.max("level").over(global_window), F.lit(0))
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("origin.name"))
        .withColumn("source_rank", F.row_number().over(name_window) - 1)
        .withColumn(
            "words_before",
            F.sum("source_size").over(name_window) - F.col("source_size"),
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.signum("weight") * F.col("source_size") * max_epochs)
        .withColumn("level", F.try_divide(budget - preceding_caps, weight_sum))
        .withColumn("target", F.least("cap", level * F.col("weight")))
    )


def _select_blocks(
    targets: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return each source's ``stretches``: the spans of word offsets assigned to each shard."""
    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.ceil(F.col("source_size") / block_size)
    )

    def to_word_offset(num_blocks: Column) -> Column:
        return first_block * block_size + F.least(
            num_blocks * block_size, F.floor("cap")
        )

    span = F.struct(
        "shard",
        to_word_offset(F.col("blocks_before")).alias("begin"),
        to_word_offset(F.col("blocks_before") + F.col("blocks")).alias("end"),
    )
    return (
        quotas.filter("blocks > 0")
        .join(targets, "source_rank")
        .groupBy("source_rank")
        .agg(F.sort_array(F.collect_list(span)).alias("stretches"))
    )


def _document_overlaps(offset: Column, num_epochs: int) -> Column:
    """Intersect the shard spans with a document that starts ``offset`` words into its source."""

    def get_epoch_overlaps(epoch: Column) -> Column:
        doc_start = epoch * F.col("source_size") + offset

        def intersect_span(span: Column) -> Column:
            first_word = F.greatest(span.begin - doc_start, F.lit(0))
            num_words = F.least(span.end - doc_start, F.col("size")) - first_word
            return F.struct(
                span.shard.alias("shard"),
                first_word.alias("first_word"),
                num_words.alias("words"),
            )

        return F.filter(
            F.transform("stretches", intersect_span), lambda draw: draw.words > 0
        )

    return F.coalesce(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(num_epochs)), get_epoch_overlaps)
        ),
        F.array(),
    )
