"""Validation and integrity jobs over the raw elements and the tables shaped from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import quality
from mapwrangle.operators.shaping import shape_all, shape_nodes, shape_ways
from mapwrangle.plans import sqltext as sql
from mapwrangle.sources.raw import read_nodes, read_ways


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every schema violation of node and way elements, tags and references."""
    return quality.validate_schema(read_nodes(spark, folder), read_ways(spark, folder))


def validate_or_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped nodes of exactly the node elements that pass the schema."""
    return quality.validate_or_fail(read_nodes(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Node and way ids held by more than one row."""
    return quality.check_primary_keys(shape_nodes(read_nodes(spark, folder)), shape_ways(read_ways(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child references without a parent row."""
    return quality.check_foreign_keys(shape_all(read_nodes(spark, folder), read_ways(spark, folder)))


def duplicate_element_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw element rows that occur more than once exactly."""
    return quality.duplicate_element_rows(read_nodes(spark, folder), read_ways(spark, folder))


# ---------------------------------------------------------------- DuckDB SQL stating each result

VALIDATE_SCHEMA_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        [
            sql.element_violations("node", "osm_node", sql.NODE_FIELDS),
            sql.tag_violations("node", "osm_node"),
            sql.element_violations("way", "osm_way", sql.WAY_FIELDS),
            sql.tag_violations("way", "osm_way"),
            sql.reference_violations(),
        ]
    )
    + ") WHERE error IS NOT NULL"
)
VALIDATE_OR_FAIL_SQL = sql.with_(
    [f"valid AS (SELECT * FROM osm_node WHERE {sql.valid_row(sql.NODE_FIELDS, False)})", sql.shaped_nodes("node_t", "valid")],
    "SELECT * FROM node_t",
)
CHECK_PRIMARY_KEYS_SQL = sql.with_(
    [sql.shaped_nodes(), sql.shaped_ways()],
    "SELECT 'node' AS table_name, id, count(*) AS num FROM node_t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1 "
    "UNION ALL SELECT 'way', id, count(*) FROM way_t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
)


def _orphans(ref: str, child: str, column: str, parent: str) -> str:
    return (
        f"SELECT '{ref}' AS ref, c.{column} AS id, count(*) AS num FROM {child} c WHERE c.{column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column}) GROUP BY c.{column}"
    )


CHECK_FOREIGN_KEYS_SQL = sql.with_(
    sql.all_tables(),
    " UNION ALL ".join(
        [
            _orphans("node_tags.id", "node_tags_t", "id", "node_t"),
            _orphans("way_tags.id", "way_tags_t", "id", "way_t"),
            _orphans("way_nodes.id", "way_nodes_t", "id", "way_t"),
            _orphans("way_nodes.node_id", "way_nodes_t", "node_id", "node_t"),
        ]
    ),
)
DUPLICATE_ELEMENT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, id, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM "
    f"(SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY id HAVING sum(n) - count(*) > 0"
    for kind, table, cols in (
        ("node", "osm_node", 'id, lat, lon, "user", uid, version, changeset, timestamp, tags'),
        ("way", "osm_way", 'id, "user", uid, version, changeset, timestamp, tags, nds'),
    )
)
