"""Shaping raw elements into the five typed tables.

All shaping is narrow: projections and ``explode`` on the rows of one element table, so it runs in
the scan's tasks with no shuffle, and repeated rows and older versions are kept as they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.streets import clean_street_name, clean_street_name_corrected
from mapwrangle.functions.tagkeys import split_language_key
from mapwrangle.functions.text import parse_double, parse_long, trim_text, underscores_to_spaces

LITERAL = "literal"
CORRECTED = "corrected"
PROFILES = (LITERAL, CORRECTED)


def shape_nodes(raw_nodes: DataFrame) -> DataFrame:
    """Typed node rows: numbers parsed (null when unparsable), text trimmed of ASCII whitespace."""
    return raw_nodes.select(
        parse_long(F.col("id")).alias("id"),
        parse_double(F.col("lat")).alias("lat"),
        parse_double(F.col("lon")).alias("lon"),
        trim_text(F.col("user")).alias("user"),
        parse_long(F.col("uid")).alias("uid"),
        trim_text(F.col("version")).alias("version"),
        parse_long(F.col("changeset")).alias("changeset"),
        trim_text(F.col("timestamp")).alias("timestamp"),
    )


def shape_ways(raw_ways: DataFrame) -> DataFrame:
    """Typed way rows; ``timestamp`` is kept exactly as given."""
    return raw_ways.select(
        parse_long(F.col("id")).alias("id"),
        trim_text(F.col("user")).alias("user"),
        parse_long(F.col("uid")).alias("uid"),
        trim_text(F.col("version")).alias("version"),
        parse_long(F.col("changeset")).alias("changeset"),
        F.col("timestamp"),
    )


def _street_tag(raw_key: Column, is_way: bool) -> Column:
    """Which tags the corrected street rule applies to: addr:street, and name on highway ways."""
    street = raw_key == F.lit("addr:street")
    if is_way:
        street = street | ((raw_key == F.lit("name")) & F.col("_highway"))
    return street


def _tag_value(raw_key: Column, raw_value: Column, profile: str, is_way: bool) -> Column:
    v = trim_text(raw_value)
    if profile == LITERAL:
        return clean_street_name(v)
    if profile == CORRECTED:
        v = underscores_to_spaces(v, raw_key)
        return F.when(_street_tag(raw_key, is_way), clean_street_name_corrected(v)).otherwise(v)
    raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")


def _shape_tags(raw: DataFrame, profile: str, is_way: bool) -> DataFrame:
    cols = [parse_long(F.col("id")).alias("id"), F.explode("tags").alias("t")]
    if is_way and profile == CORRECTED:
        cols.append(F.exists("tags", lambda t: t["k"] == F.lit("highway")).alias("_highway"))
    exploded = raw.select(*cols)
    k, v = F.col("t.k"), F.col("t.v")
    split = split_language_key(k)
    return exploded.select(
        "id",
        split["key"].alias("key"),
        _tag_value(k, v, profile, is_way).alias("value"),
        split["type"].alias("type"),
    )


def shape_node_tags(raw_nodes: DataFrame, profile: str = LITERAL) -> DataFrame:
    """One row per tag of every node: parent id, stored key and type, cleaned value."""
    return _shape_tags(raw_nodes, profile, is_way=False)


def shape_way_tags(raw_ways: DataFrame, profile: str = LITERAL) -> DataFrame:
    """One row per tag of every way, by the same rules; the corrected profile also cleans the names
    of ways that carry a ``highway`` tag."""
    return _shape_tags(raw_ways, profile, is_way=True)


def shape_way_nodes(raw_ways: DataFrame) -> DataFrame:
    """One row per node reference, with its 0-based position in the way's reference list."""
    exploded = raw_ways.select(parse_long(F.col("id")).alias("id"), F.posexplode("nds").alias("position", "ref"))
    return exploded.select("id", parse_long(F.col("ref")).alias("node_id"), F.col("position").cast("int"))


def shape_all(raw_nodes: DataFrame, raw_ways: DataFrame, profile: str = LITERAL) -> dict[str, DataFrame]:
    """The five tables from raw node and way elements, keyed by table name."""
    return {
        "node": shape_nodes(raw_nodes),
        "node_tags": shape_node_tags(raw_nodes, profile),
        "way": shape_ways(raw_ways),
        "way_nodes": shape_way_nodes(raw_ways),
        "way_tags": shape_way_tags(raw_ways, profile),
    }
