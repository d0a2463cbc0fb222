"""Raw element tables as delivered: every attribute a string, tags and references as ordered lists.

Each reader takes the folder holding the tables and reads one Parquet table with its declared schema,
so Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle import schemas


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw node elements (``osm_node``)."""
    return _read(spark, folder, "osm_node", schemas.RAW_NODE)


def read_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Raw way elements (``osm_way``)."""
    return _read(spark, folder, "osm_way", schemas.RAW_WAY)


def read_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw relation elements (``osm_relation``)."""
    return _read(spark, folder, "osm_relation", schemas.RAW_RELATION)


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw XML extract files, one row per file (``osm_extract_files``)."""
    return _read(spark, folder, "osm_extract_files", schemas.EXTRACT_FILES)


def read_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Local areas with the lines of their outlines (``osm_boundary``)."""
    return _read(spark, folder, "osm_boundary", schemas.BOUNDARY)
