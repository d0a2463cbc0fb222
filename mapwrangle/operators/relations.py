"""Relations as typed tables: the relations themselves, their tags and their members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.text import parse_long
from mapwrangle.operators.shaping import shape_way_tags, shape_ways


def shape_members(raw_relations: DataFrame) -> DataFrame:
    """``id, position, type, ref, role``: one row per entry of each relation's members, positions from 0."""
    members = raw_relations.select(parse_long(F.col("id")).alias("id"), F.posexplode("members").alias("position", "m"))
    return members.select("id", F.col("position").cast("int"), "m.type", parse_long(F.col("m.ref")).alias("ref"), "m.role")


def mark_found(members: DataFrame, elements: dict[str, DataFrame]) -> DataFrame:
    """``members`` with ``found``: whether the raw ``elements`` of the member's type hold its id, in any version.

    Ids are made distinct before the join, so that copies of an element never multiply a member."""
    ids = (raw.select(F.lit(kind).alias("type"), parse_long(F.col("id")).alias("ref")) for kind, raw in elements.items())
    known = reduce(DataFrame.union, ids).where("ref is not null").distinct().withColumn("known", F.lit(True))
    joined = members.join(known, ["type", "ref"], "left")
    return joined.select("id", "position", "type", "ref", "role", F.coalesce("known", F.lit(False)).alias("found"))


def shape_relations(raw_relations: DataFrame, raw_nodes: DataFrame, raw_ways: DataFrame) -> dict[str, DataFrame]:
    """The three relation tables, keyed by table name. Relations and their tags follow the rules for ways;
    members that the map lacks are kept and marked."""
    elements = {"node": raw_nodes, "way": raw_ways, "relation": raw_relations}
    return {
        "relation": shape_ways(raw_relations),
        "relation_tags": shape_way_tags(raw_relations),
        "relation_members": mark_found(shape_members(raw_relations), elements),
    }
