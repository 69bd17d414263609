"""Prepare training data. Each command reads a Parquet table, and writes a new folder.

A folder that exists is refused. What ``extract`` and the filters write are documents, so any of
them can be the input of the next command.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.exact_dedup import drop_exact_duplicates
from orderstar.llm.html_extraction import extract_pages
from orderstar.llm.line_dedup import drop_duplicate_lines
from orderstar.llm.mixing import (
    weights_by_source,
    mix_sources,
    mixed_documents,
    mixed_passages,
)
from orderstar.llm.near_dedup import drop_near_duplicates
from orderstar.llm.nearest_neighbours import build_vector_index
from orderstar.llm.piece_encoding import (
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from orderstar.llm.queries import NEIGHBOURS, SHARDS, get_piece_model_path
from orderstar.llm.secret_scan import build_training_tokens, scan_secrets, train_models
from orderstar.llm.sharding import write_shards
from orderstar.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, train_toxicity
from orderstar.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.run(build_session().read.parquet(options.input), options)


def extract(pages: DataFrame, options: Namespace) -> None:
    """Turn each page into a document: its article, with its host as the source."""
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    articles = extract_pages(pages).withColumnRenamed("page_id", "doc_id")
    articles.withColumn("source", host).write.parquet(options.output)


def detox(docs: DataFrame, options: Namespace) -> None:
    """Train a toxicity classifier on the documents, and keep those that it accepts."""
    labels = docs.sparkSession.read.parquet(options.labels) if options.labels else None
    drop_toxic(docs, train_toxicity(docs, labels), options.threshold).write.parquet(
        options.output
    )


def secrets(docs: DataFrame, options: Namespace) -> None:
    """List the document, place and kind of every credential, without its value."""
    read = docs.sparkSession.read
    models = train_models(
        read.parquet(options.tokens) if options.tokens else build_training_tokens(docs)
    )
    scan_secrets(docs, models).select("doc_id", F.inline("spans")).write.parquet(
        options.output
    )


def exact_dedup(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each text."""
    drop_exact_duplicates(docs).write.parquet(options.output)


def near_dedup(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each class of near-duplicates."""
    drop_near_duplicates(docs).write.parquet(options.output)


def line_dedup(docs: DataFrame, options: Namespace) -> None:
    """Leave each widespread line in only one document."""
    kept = drop_duplicate_lines(docs, options.min_length, options.min_documents)
    kept.write.parquet(options.output)


def mix(docs: DataFrame, options: Namespace) -> None:
    """Leave out and repeat documents until each source has its share of the words."""
    weight = weights_by_source(dict(options.weights), options.others)
    plan = mix_sources(
        docs,
        weight,
        options.share,
        options.max_epochs,
        options.shards,
        seed=options.seed,
    )
    mixed = mixed_passages if options.passages else mixed_documents
    mixed(docs, plan).write.parquet(options.output)


def encode(docs: DataFrame, options: Namespace) -> None:
    """Give each document its best SentencePiece segmentations."""
    vocabulary = load_vocabulary(options.model or get_piece_model_path())
    encode_documents(docs, vocabulary, options.n_best).write.parquet(options.output)


def decode(encoded: DataFrame, options: Namespace) -> None:
    """Add to each row the text that its ids spell."""
    vocabulary = load_vocabulary(options.model or get_piece_model_path())
    decode_documents(encoded, vocabulary).write.parquet(options.output)


def shard(docs: DataFrame, options: Namespace) -> None:
    """Write the documents as files with near-equal bytes of text."""
    write_shards(docs, options.output, options.shards, seed=options.seed)


def search(embeddings: DataFrame, options: Namespace) -> None:
    """Find the embeddings that have the largest inner products with each query."""
    queries = embeddings.sparkSession.read.parquet(options.queries)
    index = build_vector_index(embeddings, options.k, options.recall)
    index.search(queries, options.k).write.parquet(options.output)


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m orderstar.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, reads: str = "documents: doc_id, text") -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.add_argument("input", help=reads)
        own.add_argument("output", help="a folder that doesn't exist yet")
        own.set_defaults(run=run)
        return own.add_argument

    command(extract, "pages: page_id, url, html")

    option = command(detox)
    option("--labels", help="a table of doc_id and toxic, for some of the documents")
    option(
        "--threshold",
        type=float,
        default=TOXICITY_THRESHOLD,
        help="the score at which a document goes",
    )

    option = command(secrets)
    option("--tokens", help="a table of token and is_random to train on")

    command(exact_dedup)
    command(near_dedup)

    option = command(line_dedup)
    option("--min-length", type=int, default=20, help="shorter lines always stay")
    option(
        "--min-documents",
        type=int,
        default=3,
        help="lines in fewer documents always stay",
    )

    option = command(mix, "documents: doc_id, text, source")
    option("weights", type=source_weight, nargs="+", metavar="SOURCE=WEIGHT")
    option(
        "--others", type=float, default=0.0, help="the weight of each unlisted source"
    )
    option(
        "--share",
        type=float,
        default=1.0,
        help="the mix's words over those of the input",
    )
    option(
        "--max-epochs", type=float, default=3.0, help="how often a source may be used"
    )
    option(
        "--passages",
        action="store_true",
        help="cut texts to give each shard its exact quotas",
    )
    option("--shards", type=int, default=SHARDS)
    option("--seed", type=int, default=0)

    model_help = "a SentencePiece model file; by default the one in TOKENIZER_DIR"
    option = command(encode)
    option("--model", help=model_help)
    option("--n-best", type=int, default=4, help="how many segmentations to keep")

    option = command(decode, "rows with a list of ids")
    option("--model", help=model_help)

    option = command(shard)
    option("--shards", type=int, default=SHARDS)
    option("--seed", type=int, default=0)

    option = command(search, "embeddings: vec_id, embedding")
    option("--queries", required=True, help="a table with the same columns")
    option(
        "-k", type=int, default=NEIGHBOURS, help="how many neighbours each query gets"
    )
    option(
        "--recall",
        type=float,
        default=0.95,
        help="the share of true neighbours to tune for",
    )
    return parser
