"""Audits of the raw text: how each distinct key or value is split, trimmed and cleaned.

Each audit deduplicates first and applies the cleaning function after, so the work grows with the
number of distinct strings rather than with the number of tag entries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.streets import clean_street_name, clean_street_name_corrected
from mapwrangle.functions.tagkeys import audit_flags, split_language_key, split_tag_key
from mapwrangle.functions.text import strip_quotes, trim_text, underscores_to_spaces


def raw_tags(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Every tag entry of nodes and ways: ``k``, ``v`` (repeats kept)."""
    def tags(df: DataFrame) -> DataFrame:
        return df.select(F.explode("tags").alias("t")).select("t.k", "t.v")

    return tags(raw_nodes).unionByName(tags(raw_ways))


def street_tags(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Street tag entries: ``addr:street`` on nodes and ways, and ``name`` on ways with a highway tag."""
    nodes = raw_nodes.select(F.explode("tags").alias("t")).where(F.col("t.k") == "addr:street")
    highway = F.exists("tags", lambda t: t["k"] == F.lit("highway"))
    ways = raw_ways.select(highway.alias("highway"), F.explode("tags").alias("t")).where(
        (F.col("t.k") == "addr:street") | ((F.col("t.k") == "name") & F.col("highway"))
    )
    return nodes.select("t.k", "t.v").unionByName(ways.select("t.k", "t.v"))


def distinct_keys(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    return raw_tags(raw_nodes, raw_ways).where(F.col("k").isNotNull()).select("k").distinct()


def split_tag_keys(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Each distinct raw key split at its first colon: ``k, type, key``."""
    s = split_tag_key(F.col("k"))
    return distinct_keys(raw_nodes, raw_ways).select("k", s["type"].alias("type"), s["key"].alias("key"))


def split_language_keys(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Each distinct raw key as stored, local-language keys kept whole: ``k, type, key``."""
    s = split_language_key(F.col("k"))
    return distinct_keys(raw_nodes, raw_ways).select("k", s["type"].alias("type"), s["key"].alias("key"))


def trimmed_texts(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Each distinct contributor name and tag value with its trimmed form: ``raw, trimmed``."""
    users = raw_nodes.select(F.col("user").alias("raw")).unionByName(raw_ways.select(F.col("user").alias("raw")))
    values = raw_tags(raw_nodes, raw_ways).select(F.col("v").alias("raw"))
    texts = users.unionByName(values).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", trim_text(F.col("raw")).alias("trimmed"))


def distinct_trimmed_values(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Each distinct trimmed non-null tag value: ``value``."""
    values = raw_tags(raw_nodes, raw_ways).where(F.col("v").isNotNull())
    return values.select(trim_text(F.col("v")).alias("value")).distinct()


def value_step(raw_nodes: DataFrame, raw_ways: DataFrame, step: Callable[[Column], Column], name: str = "result") -> DataFrame:
    """A cleaning function applied to each distinct trimmed tag value: ``value, <name>``."""
    return distinct_trimmed_values(raw_nodes, raw_ways).select("value", step(F.col("value")).alias(name))


def street_values(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Street tag entries with their trimmed non-null values: ``value``."""
    return street_tags(raw_nodes, raw_ways).where(F.col("v").isNotNull()).select(trim_text(F.col("v")).alias("value"))


def corrected_street_names(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Each distinct street value under the whole-word rule: ``value, cleaned``."""
    values = street_values(raw_nodes, raw_ways).distinct()
    return values.select("value", clean_street_name_corrected(F.col("value")).alias("cleaned"))


def street_name_changes(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Street values that either cleaning changes: ``value, literal, corrected, num``."""
    counts = street_values(raw_nodes, raw_ways).groupBy("value").agg(F.count(F.lit(1)).alias("num"))
    out = counts.select(
        "value",
        clean_street_name(F.col("value")).alias("literal"),
        clean_street_name_corrected(F.col("value")).alias("corrected"),
        "num",
    )
    return out.where((F.col("literal") != F.col("value")) | (F.col("corrected") != F.col("value")))


def quoted_values(node_tags: DataFrame, way_tags: DataFrame) -> DataFrame:
    """Distinct cleaned tag values holding an ASCII quote, and the value the table load stores."""
    values = node_tags.select("value").unionByName(way_tags.select("value"))
    quoted = values.where(F.col("value").rlike("['\"]")).distinct()
    return quoted.select("value", strip_quotes(F.col("value")).alias("stripped"))


def underscore_values(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Distinct (raw key, trimmed value) pairs with an underscore, and the de-underscored value."""
    tags = raw_tags(raw_nodes, raw_ways).where(F.col("k").isNotNull() & F.col("v").isNotNull())
    pairs = tags.select("k", trim_text(F.col("v")).alias("value")).where(F.col("value").contains("_")).distinct()
    return pairs.select("k", "value", underscores_to_spaces(F.col("value"), F.col("k")).alias("result"))


def audit_tag_keys(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Tag entries counted by the two key audit flags: ``lower_colon, problem_chars, num``."""
    lower_colon, problem = audit_flags(F.col("k"))
    tags = raw_tags(raw_nodes, raw_ways).where(F.col("k").isNotNull())
    flagged = tags.select(lower_colon.alias("lower_colon"), problem.alias("problem_chars"))
    return flagged.groupBy("lower_colon", "problem_chars").agg(F.count(F.lit(1)).alias("num"))


def tag_key_counts(node_tags: DataFrame, way_tags: DataFrame) -> DataFrame:
    """Tag rows per element kind, stored type and key: ``kind, type, key, num``."""
    rows = node_tags.select(F.lit("node").alias("kind"), "type", "key").unionByName(
        way_tags.select(F.lit("way").alias("kind"), "type", "key")
    )
    return rows.groupBy("kind", "type", "key").agg(F.count(F.lit(1)).alias("num"))
