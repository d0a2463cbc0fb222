"""Streaming jobs run to completion over the extract files that have landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.streaming import ingest
from mapwrangle.workspace import resumable_dir

LANDING_PATTERN = "osm_extract_files*.parquet"


def incremental_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the extract files of ``folder`` as a stream into the five tables; rows held per table."""
    out = resumable_dir(spark, "incremental_extract_ingest", folder)
    files = ingest.read_landing_files(spark, folder, LANDING_PATTERN)
    ingest.start_ingest(files, f"{out}/tables", f"{out}/checkpoint").awaitTermination()
    return ingest.ingested_counts(spark, f"{out}/tables")


def streaming_contributor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running element counts per contributor id over the extract files read as a stream."""
    out = resumable_dir(spark, "streaming_contributor_counts", folder)
    files = ingest.read_landing_files(spark, folder, LANDING_PATTERN)
    ingest.start_contributor_counts(files, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return ingest.read_contributor_counts(spark, f"{out}/counts")

