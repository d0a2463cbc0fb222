"""Shaping jobs: raw elements to the rows of one typed table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import shaping
from mapwrangle.plans import sqltext as sql
from mapwrangle.sources.raw import read_nodes, read_ways


def shape_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed node rows."""
    return shaping.shape_nodes(read_nodes(spark, folder))


def shape_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Typed way rows."""
    return shaping.shape_ways(read_ways(spark, folder))


def shape_node_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Node tag rows, literal cleaning."""
    return shaping.shape_node_tags(read_nodes(spark, folder))


def shape_way_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Way tag rows, literal cleaning."""
    return shaping.shape_way_tags(read_ways(spark, folder))


def shape_way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node references of every way with their positions."""
    return shaping.shape_way_nodes(read_ways(spark, folder))


def shape_node_tags_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Node tag rows, corrected cleaning."""
    return shaping.shape_node_tags(read_nodes(spark, folder), shaping.CORRECTED)


def shape_way_tags_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Way tag rows, corrected cleaning."""
    return shaping.shape_way_tags(read_ways(spark, folder), shaping.CORRECTED)


# ---------------------------------------------------------------- DuckDB SQL stating each result

SHAPE_NODES_SQL = sql.with_([sql.shaped_nodes()], "SELECT * FROM node_t")
SHAPE_WAYS_SQL = sql.with_([sql.shaped_ways()], "SELECT * FROM way_t")
SHAPE_NODE_TAGS_SQL = sql.with_(sql.node_tags(), "SELECT * FROM node_tags_t")
SHAPE_WAY_TAGS_SQL = sql.with_(sql.way_tags(), "SELECT * FROM way_tags_t")
SHAPE_WAY_NODES_SQL = sql.with_([sql.shaped_way_nodes()], "SELECT * FROM way_nodes_t")
SHAPE_NODE_TAGS_CORRECTED_SQL = sql.with_(sql.corrected_tags("tags_t", "osm_node", False), "SELECT * FROM tags_t")
SHAPE_WAY_TAGS_CORRECTED_SQL = sql.with_(sql.corrected_tags("tags_t", "osm_way", True), "SELECT * FROM tags_t")
