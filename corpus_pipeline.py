"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages except the last return complete rows and preserve the input columns, regardless of their
names. Null text is treated as empty, and empty input produces empty output. Exact deduplication
collapses rows with the same id and text; source mixing then intentionally upsamples documents.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderstar.llm.corpus import read_table
from orderstar.llm.exact_dedup import drop_exact_duplicates
from orderstar.llm.mixing import mix_sources, mixed_documents, cyclic_weights
from orderstar.llm.near_dedup import drop_near_duplicates
from orderstar.llm.piece_encoding import encode_documents, load_vocabulary
from orderstar.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    get_piece_model_path,
    read_training_labels,
)
from orderstar.llm.toxicity import drop_toxic, train_toxicity
from orderstar.session import build_session
from orderstar.sources.scratch import materialize_as_parquet
from orderstar.sources.warehouse import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words."""
    mix = mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS), shards=SHARDS)
    return mixed_documents(docs, mix)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's n-best segmentations and decode the best as a round-trip check."""
    return encode_documents(docs, load_vocabulary(get_piece_model_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def publish(warehouse: Warehouse, sf_dir: str) -> dict[str, int]:
    """Write each stage's output to a warehouse table and return the row counts.

    Each stage is published atomically. Stages already published from the same input files are
    skipped, so an interrupted run resumes at the first incomplete stage.
    """
    spark = warehouse.spark
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    input_hashes = [_table_files_hash(docs), _table_files_hash(labels)]
    counts = {"documents": docs.count()}
    for name, stage in STAGES:
        with warehouse.update() as update:
            if update.notes(name).get("inputs") != input_hashes:
                update.store(name, stage(spark, docs, sf_dir))
                update.note(name, inputs=input_hashes)
        docs = update.read(name)
        counts[name] = docs.count()
    return counts


def _table_files_hash(table: DataFrame) -> int | None:
    """Hash the table's file metadata to detect added, removed or rewritten non-empty files."""
    file_hash_sql = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return table.selectExpr(f"bit_xor(DISTINCT {file_hash_sql})").first()[0]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "warehouse", help="where the stages are kept; the same one resumes a run"
    )
    args = parser.parse_args(argv)
    counts = publish(Warehouse(build_session(), args.warehouse), args.tables)
    for name, row_count in counts.items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
