"""Declared schemas of the raw element tables and of the five shaped tables.

Raw elements carry every attribute as a string, exactly as an XML extract delivers them; nothing is
ever inferred (inference would, for instance, turn ``version`` into a number).
"""

from pyspark.sql import types as T

TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
TAGS = T.ArrayType(TAG)
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

_EDIT_FIELDS = ["id", "user", "uid", "version", "changeset", "timestamp"]


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


RAW_NODE = T.StructType(
    _strings(["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"])
    + [T.StructField("tags", TAGS)]
)
RAW_WAY = T.StructType(
    _strings(_EDIT_FIELDS)
    + [T.StructField("tags", TAGS), T.StructField("nds", T.ArrayType(T.StringType()))]
)
RAW_RELATION = T.StructType(
    _strings(_EDIT_FIELDS)
    + [T.StructField("tags", TAGS), T.StructField("members", T.ArrayType(MEMBER))]
)
EXTRACT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
BOUNDARY = T.StructType(
    [
        T.StructField("relation_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("members", T.ArrayType(T.StructType(_strings(["role"]) + [T.StructField("points", T.ArrayType(_POINT))]))),
    ]
)

# The five stored tables, in their fixed column order (also the CSV column order).
NODE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("user", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
TAG_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
WAY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
WAY_NODE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

TABLES = {
    "node": NODE,
    "node_tags": TAG_ROW,
    "way": WAY,
    "way_nodes": WAY_NODE,
    "way_tags": TAG_ROW,
}
TABLE_NAMES = list(TABLES)

# Relations are stored beside the five tables, with one row per entry of their member lists.
RELATION_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("found", T.BooleanType()),
    ]
)
RELATION_TABLES = {"relation": WAY, "relation_tags": TAG_ROW, "relation_members": RELATION_MEMBER}

# Join key each table is bucketed on when stored as a bucketed catalog table: element ids, and the
# referenced node for way_nodes, so joins and aggregations on those keys need no shuffle.
BUCKET_KEYS = {"node": "id", "node_tags": "id", "way": "id", "way_nodes": "node_id", "way_tags": "id"}


def ddl(schema: T.StructType) -> str:
    """Column list of a table as SQL DDL, e.g. ``id BIGINT, key STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
