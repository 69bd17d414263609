"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    bucket copies count draws identity keep_id kept key label origin owner position range rank
    repeat row runs score shard size slot spans taken target tie votes weight words
""".split()
DOCUMENT_COLUMNS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text[, source]) rows, adding ``CLASHING_NAMES``."""
    records = [dict(zip(DOCUMENT_COLUMNS.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_COLUMNS))
    return with_clashing_columns(df.repartition(3))


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "an ber cal den el for gan hol in jor ka lim mo nor os pel ra sen ti ul ver".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
