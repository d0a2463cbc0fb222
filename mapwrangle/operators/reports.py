"""The report queries over the five tables: language coverage, amenities, banks, cuisines, roads,
busiest nodes, table sizes and contributors.

Every report takes shaped DataFrames and returns a small DataFrame. Constants of the questions (the
language code, the search words, the value lists, k) are keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapwrangle.operators.topk import (
    contains_ignoring_ascii_case,
    count_rows,
    latest_version,
    top_counts,
    top_k,
)

# Tag values that mark a place to eat, as the literal profile stores them.
FOOD_VALUES = ("restaurant", "cafe", "fast_food")
# The same under the corrected profile, where underscores have become spaces.
FOOD_VALUES_CORRECTED = ("restaurant", "cafe", "fast food")
# Keys whose values name a bank.
BANK_KEYS = ("name", "operator", "brand")


def language_tags(tags: DataFrame, language: str = "kn") -> DataFrame:
    """Tag rows whose stored key contains ':<language>' (ASCII case ignored), counted."""
    return count_rows(tags.where(contains_ignoring_ascii_case(F.col("key"), ":" + language)))


def top_amenities(node_tags: DataFrame, k: int = 10, word: str = "amenity") -> DataFrame:
    """Most common values of node tags whose key contains ``word``."""
    return top_counts(node_tags.where(contains_ignoring_ascii_case(F.col("key"), word)), "value", k)


def top_banks(node_tags: DataFrame, k: int = 10, word: str = "bank", keys: Sequence[str] = BANK_KEYS) -> DataFrame:
    """Most common values containing ``word`` under the name-like keys; tag rows are counted."""
    banks = node_tags.where(F.col("key").isin(list(keys)) & contains_ignoring_ascii_case(F.col("value"), word))
    return top_counts(banks, "value", k)


def food_node_ids(node_tags: DataFrame, values: Sequence[str] = FOOD_VALUES) -> DataFrame:
    """Distinct ids of nodes carrying any tag whose value is one of ``values``."""
    return node_tags.where(F.col("value").isin(list(values)) & F.col("id").isNotNull()).select("id").distinct()


def top_cuisines(node_tags: DataFrame, k: int = 10, values: Sequence[str] = FOOD_VALUES) -> DataFrame:
    """Most common ``cuisine`` values among food nodes (every cuisine row of a food id counts).

    Cuisine rows are first counted per (id, value), so repeats of one element collapse before the
    semi-join shuffle; the food ids are deduplicated the same way.
    """
    cuisines = node_tags.where(F.col("key") == "cuisine").groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
    food = food_node_ids(node_tags, values)
    matched = cuisines.join(food, "id", "left_semi")
    counts = matched.groupBy("value").agg(F.sum("n").alias("num"))
    return top_k(counts, "value", k)


def road_count(way_tags: DataFrame, word: str = "road") -> DataFrame:
    """Way tag rows whose value contains ``word`` (ASCII case ignored)."""
    return count_rows(way_tags.where(contains_ignoring_ascii_case(F.col("value"), word)))


def reference_counts(way_nodes: DataFrame) -> DataFrame:
    """References per non-null node id: ``node_id``, ``num``."""
    return way_nodes.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(F.count(F.lit(1)).alias("num"))


def existing_ids(nodes: DataFrame, candidates: DataFrame, column: str) -> DataFrame:
    """Rows of a small ``candidates`` frame (at most k rows) whose ``column`` is a node id.

    The candidates are broadcast into a semi-join over the node ids, so the node table is scanned but
    never shuffled; the broadcast side is bounded by the top-k cut that produced it.
    """
    ids = candidates.select(F.col(column).alias("id"))
    found = nodes.select("id").join(F.broadcast(ids), "id", "left_semi").distinct()
    return candidates.join(F.broadcast(found.withColumnRenamed("id", column)), column, "left_semi")


def busiest_nodes(way_nodes: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """The k most referenced node ids, then only those present among the nodes (cut first)."""
    top = top_k(reference_counts(way_nodes), "node_id", k)
    kept = existing_ids(nodes, top, "node_id")
    return kept.select(F.col("node_id").alias("id"), "num")


def busiest_node_tags(busy: DataFrame, node_tags: DataFrame) -> DataFrame:
    """All tag rows of the busy nodes, with the busy id repeated as ``node_id``."""
    ids = F.broadcast(busy.select(F.col("id").alias("node_id")))
    return node_tags.join(ids, node_tags["id"] == ids["node_id"]).select("id", "key", "value", "type", "node_id")


def node_locations(nodes: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """lat and lon of the highest-version row of each id in a small ``ids`` frame."""
    wanted = F.broadcast(ids.select(F.col(id_column).alias("id")).distinct())
    rows = nodes.join(wanted, "id", "left_semi")
    return latest_version(rows, "id", "version", "lat", "lon")


def busiest_node_locations(way_nodes: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Coordinates of the busiest nodes: ``id, lat, lon, num``.

    The top-k cut is broadcast into one pass over the node table that both finds which of the ids
    exist and takes their latest coordinates.
    """
    top = top_k(reference_counts(way_nodes), "node_id", k).withColumnRenamed("node_id", "id")
    located = node_locations(nodes, top)
    return top.join(F.broadcast(located), "id").select("id", "lat", "lon", "num")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``num``."""
    out = None
    for name, df in tables.items():
        part = count_rows(df).select(F.lit(name).alias("table_name"), "num")
        out = part if out is None else out.unionByName(part)
    return out


def contributor_rows(nodes: DataFrame, ways: DataFrame, *columns: str) -> DataFrame:
    """The given columns of every node row and every way row, as one bag."""
    return nodes.select(*columns).unionByName(ways.select(*columns))


def distinct_contributors(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Exact number of distinct non-null uids over nodes and ways."""
    uids = contributor_rows(nodes, ways, "uid").where(F.col("uid").isNotNull())
    return uids.agg(F.count_distinct("uid").alias("num"))


def top_contributors(nodes: DataFrame, ways: DataFrame, k: int = 10) -> DataFrame:
    """The k user names with most node plus way rows; names are not merged by uid."""
    return top_counts(contributor_rows(nodes, ways, "user"), "user", k)


def map_report(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """All fifteen report answers as one long table: ``query, row, item, num``.

    ``item`` is the answer's label (a tag value, a node id, a user name, or a busy node's tag as
    ``id type:key=value``) and ``num`` its count (for tags, how many tag rows carry it);
    single-number answers have no item.
    """
    node, node_tags, way = tables["node"], tables["node_tags"], tables["way"]
    way_nodes, way_tags = tables["way_nodes"], tables["way_tags"]
    busy = busiest_nodes(way_nodes, node, k)

    def numbers(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("query"), F.lit(None).cast("string").alias("item"), F.col("num").cast("bigint"))

    def ranked(name: str, df: DataFrame, item) -> DataFrame:
        return df.select(F.lit(name).alias("query"), item.cast("string").alias("item"), F.col("num").cast("bigint"))

    # Tags of the busy nodes, counted per distinct tag: copies of a busy element collapse here, so
    # the per-answer numbering below never meets more rows than distinct tags of k nodes.
    tag_label = F.concat_ws("", F.col("id").cast("string"), F.lit(" "), F.col("type"), F.lit(":"), F.col("key"), F.lit("="), F.col("value"))
    tags = (
        busiest_node_tags(busy, node_tags).groupBy(tag_label.alias("item")).agg(F.count(F.lit(1)).alias("num"))
        .select(F.lit("busiest_node_tags").alias("query"), "item", "num")
    )
    parts = [
        numbers("language_node_tags", language_tags(node_tags)),
        numbers("language_way_tags", language_tags(way_tags)),
        ranked("top_amenities", top_amenities(node_tags, k), F.col("value")),
        ranked("top_banks", top_banks(node_tags, k), F.col("value")),
        ranked("top_cuisines", top_cuisines(node_tags, k), F.col("value")),
        numbers("road_count", road_count(way_tags)),
        ranked("busiest_nodes", busy, F.col("id")),
        tags,
        numbers("count_nodes", count_rows(node)),
        numbers("count_node_tags", count_rows(node_tags)),
        numbers("count_ways", count_rows(way)),
        numbers("count_way_nodes", count_rows(way_nodes)),
        numbers("count_way_tags", count_rows(way_tags)),
        numbers("distinct_contributors", distinct_contributors(node, way)),
        ranked("top_contributors", top_contributors(node, way, k), F.col("user")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = Window.partitionBy("query").orderBy(F.col("num").desc_nulls_last(), F.col("item").asc_nulls_first())
    return out.withColumn("row", F.row_number().over(order)).select("query", "row", "item", "num")


def answers(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The rows of all fifteen report answers in one table: ``report, id, key, value, type, num``.

    Columns that an answer lacks are null; a contributor's name stands in ``value``.
    """
    node, node_tags, way = tables["node"], tables["node_tags"], tables["way"]
    way_nodes, way_tags = tables["way_nodes"], tables["way_tags"]
    busy = busiest_nodes(way_nodes, node, k)
    parts = {
        "language_node_tags": language_tags(node_tags), "language_way_tags": language_tags(way_tags),
        "top_amenities": top_amenities(node_tags, k), "top_banks": top_banks(node_tags, k), "top_cuisines": top_cuisines(node_tags, k),
        "road_count": road_count(way_tags), "busiest_nodes": busy, "busiest_node_tags": busiest_node_tags(busy, node_tags),
        "count_nodes": count_rows(node), "count_node_tags": count_rows(node_tags), "count_ways": count_rows(way),
        "count_way_nodes": count_rows(way_nodes), "count_way_tags": count_rows(way_tags),
        "distinct_contributors": distinct_contributors(node, way),
        "top_contributors": top_contributors(node, way, k).withColumnRenamed("user", "value"),
    }
    types = {"id": "bigint", "key": "string", "value": "string", "type": "string", "num": "bigint"}
    out = None
    for name, df in parts.items():
        columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        rows = df.select(F.lit(name).alias("report"), *columns)
        out = rows if out is None else out.union(rows)
    return out
