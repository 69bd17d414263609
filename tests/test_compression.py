"""Tests that Parquet output uses Zstandard unless the session configures another codec."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from orderstar.schema import STAGING
from orderstar.sources.scratch import materialize_as_parquet
from tests.support import frame, settings, staged


def read_codecs(df) -> set[str]:
    footers = [pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_tables_and_scratch_files_use_zstd_unless_overridden(spark, warehouse):
    df = frame(spark, [staged(1)])
    with warehouse.update() as update:
        update.create(STAGING)
        assert (
            read_codecs(update.append("staging", df))
            == read_codecs(materialize_as_parquet(df))
            == {"ZSTD"}
        )
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert read_codecs(materialize_as_parquet(df)) == {"GZIP"}
