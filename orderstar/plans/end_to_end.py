"""Resumable end-to-end pipeline from raw order files to published reports."""

import logging
from uuid import uuid4

from pyspark.sql import SparkSession

from orderstar.functions.dates import Calendar
from orderstar.plans.publishing import run_analysis_reports
from orderstar.plans.staging_load import load_staging_csv
from orderstar.plans.star_load import catch_up
from orderstar.plans.tables import create_warehouse
from orderstar.quality.profiling import row_counts
from orderstar.schema import CORE_TABLES
from orderstar.sources.warehouse import Update, Warehouse

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


def files_to_reports(
    input_path: str, warehouse: Warehouse, calendar: Calendar, restart: bool = False
) -> dict[str, RowCounts]:
    """Fully refresh the warehouse from the order files: staging, star schema and ten reports.

    The stages write to a draft, and readers see the old data until the last stage succeeds. A
    rerun with the same files and calendar resumes after the last completed stage; with different
    input, or with ``restart``, it starts over. Returns the row counts of every stage.
    """

    def create(update: Update) -> RowCounts:
        create_warehouse(update)
        return {table.name: 0 for table in CORE_TABLES}

    def load(update: Update) -> RowCounts:
        load_staging_csv(update, input_path)
        loaded = {name: update.read(name) for name in ("staging", "malformed_lines")}
        return dict(row_counts(loaded).collect())

    def build(update: Update) -> RowCounts:
        catch_up(update, calendar, rebuild=True)
        counts = dict(update.read("star_row_counts").collect())
        return {**counts, "rejected_rows": update.read("rejected_rows").count()}

    def report(update: Update) -> RowCounts:
        run_analysis_reports(update)
        return dict(
            update.read("report_totals").select("report_name", "row_count").collect()
        )

    fingerprint = f"{_fingerprint_files(warehouse.spark, input_path)} {calendar.start} {calendar.end}"
    draft = Warehouse(warehouse.spark, warehouse.root, pointer="draft")
    run = draft.snapshot().notes("staging").get("run")
    if restart or not run or run["subject"] != fingerprint:
        run = {"id": uuid4().hex, "subject": fingerprint, "stages": {}}

    for stage in (create, load, build, report):
        if stage.__name__ not in run["stages"]:
            with draft.update() as update:
                run["stages"][stage.__name__] = stage(update)
                update.note("staging", run=run)
        log.info("stage %s: %s", stage.__name__, run["stages"][stage.__name__])
    with warehouse.update() as update:
        if update.notes("staging").get("run") != run:
            update.tables = draft.snapshot().tables
    return run["stages"]


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the file listing to detect added, removed or modified files without reading them."""
    listing = spark.read.format("binaryFile").load(path)
    summary = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "{} files {}".format(*summary.first())
