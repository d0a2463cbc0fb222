"""Checks across elements that share a name: streets in addresses, and names in the local script.

Only current versions count. Names are grouped before they are joined, so a very common one is a single
row on the side that is looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.streets import clean_street_name_corrected
from mapwrangle.functions.text import parse_long, trim_text
from mapwrangle.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def current_tags(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """``kind, id, tags`` of each node and way in its highest version; rows without a numeric id or
    version are left out."""
    def rows(raw: DataFrame, kind: str) -> DataFrame:
        return raw.select(F.lit(kind).alias("kind"), parse_long(F.col("id")).alias("id"), parse_long(F.col("version")).alias("version"), "tags")

    both = rows(raw_nodes, "node").union(rows(raw_ways, "way")).where("id is not null and version is not null")
    return both.groupBy("kind", "id").agg(F.max_by("tags", "version").alias("tags"))


def _first_value(key: str) -> Column:
    """The first value of ``key`` that isn't null or empty, trimmed."""
    values = F.transform(F.filter("tags", lambda t: t["k"] == key), lambda t: trim_text(t["v"]))
    return F.get(F.filter(values, lambda v: v != ""), 0)


def local_name_suggestions(raw_nodes: DataFrame, raw_ways: DataFrame, language: str = "kn") -> DataFrame:
    """``kind, id, name, suggestion, votes`` for each named element without a name in ``language``.

    The suggestion is the local name that most elements of the same name carry, whatever the ASCII case;
    ties go to the smallest. Without any it is null, with 0 votes.
    """
    named = current_tags(raw_nodes, raw_ways).select("kind", "id", _first_value("name").alias("name"), _first_value(f"name:{language}").alias("local"))
    named = named.where("name is not null").withColumn("same", F.translate("name", UPPER, LOWER))
    votes = named.where("local is not null").groupBy("same", "local").agg(F.count("*").alias("n"))
    best = votes.groupBy("same").agg(F.min(F.struct((-F.col("n")).alias("n"), "local")).alias("best"))
    found = named.where("local is null").join(best, "same", "left")
    return found.select("kind", "id", "name", F.col("best.local").alias("suggestion"), F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("votes"))


def _named_streets(raw_nodes: DataFrame, raw_ways: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(street, addresses)`` over all elements with an address, and ``(street, roads)`` over mapped roads."""
    current = current_tags(raw_nodes, raw_ways)

    def streets(rows: DataFrame, key: str, num: str) -> DataFrame:
        values = rows.select("kind", "id", F.explode("tags").alias("t")).where(F.col("t.k") == key)
        cleaned = clean_street_name_corrected(F.translate(trim_text(F.col("t.v")), "_", " "))
        each = values.select("kind", "id", F.translate(cleaned, UPPER, LOWER).alias("street")).where("street <> ''").distinct()
        return each.groupBy("street").agg(F.count("*").alias(num))

    roads = current.where((F.col("kind") == "way") & F.exists("tags", lambda t: t["k"] == "highway"))
    return streets(current, "addr:street", "addresses"), streets(roads, "name", "roads")


def address_street_check(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """``street, addresses, roads``: how many elements have an address in each street, and how many
    mapped roads bear its name. Both are compared after the corrected street cleaning, in lower case."""
    addresses, roads = _named_streets(raw_nodes, raw_ways)
    both = addresses.join(roads, "street", "left")
    return both.select("street", "addresses", F.coalesce("roads", F.lit(0)).cast("bigint").alias("roads"))


def misspelt_streets(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """``street, suggestion, addresses, roads``: streets in addresses that no mapped road is named after, with the
    road names that differ in one character. A street with other digits is another street, not a misspelt one.

    Names that differ in one character are equal once one is deleted from each, or from the longer. So every name
    is entered in an index under its digits and what each such deletion leaves, and only names that share an entry
    are compared."""
    addresses, roads = (stored(rows, "streets") for rows in _named_streets(raw_nodes, raw_ways))

    def entries(rows: DataFrame) -> DataFrame:
        name = F.col("street")
        left = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
        return rows.select("street", F.regexp_replace(name, "[^0-9]", "").alias("digits"), F.explode(F.array_union(F.array(F.xxhash64(name)), left)).alias("entry"))

    unknown = addresses.join(roads, "street", "left_anti")
    pairs = entries(unknown).join(entries(roads).withColumnRenamed("street", "suggestion"), ["digits", "entry"]).select("street", "suggestion").distinct()
    near = pairs.where(F.levenshtein("street", "suggestion", 1) == 1)
    return near.join(addresses, "street").join(roads.withColumnRenamed("street", "suggestion"), "suggestion").select("street", "suggestion", "addresses", "roads")
