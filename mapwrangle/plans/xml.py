"""Scanning jobs over raw XML extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.sources import xml
from mapwrangle.sources.raw import read_extract_files


def scan_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node elements of every well-formed extract file."""
    return xml.scan_nodes(xml.parse_documents(read_extract_files(spark, folder), ("node",)))


def scan_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Way elements of every well-formed extract file."""
    return xml.scan_ways(xml.parse_documents(read_extract_files(spark, folder), ("way",)))


def scan_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Relation elements of every well-formed extract file, unshaped."""
    return xml.scan_relations(xml.parse_documents(read_extract_files(spark, folder), ("relation",)))


def scan_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Node and way elements of every well-formed extract file in one table with their kind."""
    return xml.scan_by_kind(read_extract_files(spark, folder))
