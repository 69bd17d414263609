"""Queries that run each operator with its production settings on the full tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.corpus import read_table
from orderstar.llm.exact_dedup import build_index
from orderstar.llm.html_extraction import extract_pages
from orderstar.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from orderstar.llm.mixing import mix_sources, cyclic_weights
from orderstar.llm.near_dedup import cluster_near_duplicates
from orderstar.llm.nearest_neighbours import build_vector_index
from orderstar.llm.piece_encoding import encode_documents, load_vocabulary
from orderstar.llm.secret_scan import (
    RULE_KINDS,
    build_training_tokens,
    scan_secrets,
    train_models,
)
from orderstar.llm.sharding import assign_shards
from orderstar.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16
NEIGHBOURS, QUERY_EVERY = 20, 20


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def sentencepiece_nbest(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    vocabulary = load_vocabulary(get_piece_model_path(tokenizer_dir))
    return encode_documents(read_table(spark, folder, "documents"), vocabulary)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    entries = build_index(read_table(spark, folder, "documents")).entries()
    return entries.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    docs = read_table(spark, folder, "documents")
    mix = mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS), shards=SHARDS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each HTML page and add its character count."""
    articles = extract_pages(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    ``grown_shard`` is always null because adding a shard moves the boundaries.
    """
    assignments = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    law = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).drop(
        "identity"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frequent lines dropped from each document and hash the remaining text."""
    docs = read_table(spark, folder, "documents")
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, train_models(build_training_tokens(docs))).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Run a top-k inner product search over all embeddings for every twentieth id."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return build_vector_index(embeddings, NEIGHBOURS).search(queries, NEIGHBOURS)
