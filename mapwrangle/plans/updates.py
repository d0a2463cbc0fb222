"""Keeping stored tables up to date with extract files that land later.

A store is a folder with the five tables and, beside them, the current elements they were shaped from. A merge
reads one store and writes the next, so readers of the old one aren't disturbed, and a merge that fails is
simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import merge
from mapwrangle.operators.shaping import shape_all
from mapwrangle.plans.jobs import stage_extract_files
from mapwrangle.sources import tables, xml
from mapwrangle.sources.raw import read_extract_files, read_nodes, read_ways
from mapwrangle.workspace import job_dir, staging_dir

KINDS = ("node", "way")


def _write_store(spark: SparkSession, elements: dict[str, DataFrame], folder: str) -> None:
    for kind, rows in elements.items():
        rows.write.parquet(f"{folder}/elements/{kind}")
    nodes, ways = (spark.read.parquet(f"{folder}/elements/{k}").select("element.*") for k in KINDS)
    tables.write_tables(shape_all(nodes, ways), folder)


def create_store(raw_nodes: DataFrame, raw_ways: DataFrame, folder: str) -> None:
    """A store in the new folder ``folder`` with each element once, in its latest version."""
    _write_store(raw_nodes.sparkSession, {"node": merge.first_elements(raw_nodes), "way": merge.first_elements(raw_ways)}, folder)


def merge_files(store: str, files: DataFrame, folder: str) -> None:
    """The store ``store`` with the elements of extract files merged in, as a store in the new folder ``folder``.

    An element replaces the stored one, with its tags and references, if its version is higher, or equal and not
    merged before or landed later. Malformed files are listed in ``<folder>/malformed_files``."""
    spark = files.sparkSession
    with staging_dir(spark, folder) as staging:
        parsed = stage_extract_files(files, staging)
        xml.malformed_files(parsed).write.parquet(f"{folder}/malformed_files")
        merged = {}
        for kind in KINDS:
            new = merge.updates(xml.elements_of(parsed, kind, "written_at", "place"))
            merged[kind] = merge.upsert(spark.read.parquet(f"{store}/elements/{kind}"), new)
        _write_store(spark, merged, folder)


def merge_extract_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The raw elements as a store, brought up to date with all extract files; rows held afterwards, by table."""
    out = f"{job_dir(spark, 'merge_extract_updates', folder)}/{uuid.uuid4().hex}"
    create_store(read_nodes(spark, folder), read_ways(spark, folder), f"{out}/before")
    merge_files(f"{out}/before", read_extract_files(spark, folder), f"{out}/after")
    return tables.row_counts(spark, tables.read_tables(spark, f"{out}/after"))
