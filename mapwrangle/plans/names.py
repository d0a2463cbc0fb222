"""Jobs that compare elements by name and by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import history, names
from mapwrangle.sources.raw import read_nodes, read_relations, read_ways


def local_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Kannada names for elements that lack one, from elements of the same name."""
    return names.local_name_suggestions(read_nodes(spark, folder), read_ways(spark, folder))


def address_street_check(spark: SparkSession, folder: str) -> DataFrame:
    """Streets named in addresses, with the number of mapped roads of that name."""
    return names.address_street_check(read_nodes(spark, folder), read_ways(spark, folder))


def misspelt_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Streets in addresses that match no mapped road, with the road names they nearly match."""
    return names.misspelt_streets(read_nodes(spark, folder), read_ways(spark, folder))


def stale_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements last edited before 2014, to survey again."""
    elements = {"node": read_nodes(spark, folder), "way": read_ways(spark, folder), "relation": read_relations(spark, folder)}
    return history.stale_elements(elements, "2014-01-01")
