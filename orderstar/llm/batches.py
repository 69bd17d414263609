"""Compute columns from text in Python, processing Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstar.llm.corpus import text_or_empty

# Soft limit: a slice ends with the row that crosses it. Working arrays take about 10x the text size.
SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that slices of very short texts are bounded too.
ROW_BYTES = 512


def map_texts(
    df: DataFrame, compute: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns that ``compute`` returns for an array of full texts.

    ``columns_ddl`` declares their schema, e.g. ``"score double"``. ``compute`` never receives nulls,
    and invalid UTF-8 bytes become replacement characters. All other columns pass through.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                for field, values in zip(fields, compute(chunk["text"]), strict=True):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk.drop_columns("text")
            pa.default_memory_pool().release_unused()

    schema = StructType(df.drop("text").schema.fields + added_schema.fields)
    return df.withColumn("text", F.make_valid_utf8(text_or_empty())).mapInArrow(
        process_batches, schema
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lowercase and split on whitespace, returning each word's text index and the words in order."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return word_lists.value_parent_indices().filter(non_empty).to_numpy(), words.filter(
        non_empty
    )
