"""Validation and integrity checks on raw elements and shaped tables.

Schema rules are column expressions evaluated row by row in the scan's tasks, so validation costs no
shuffle; only the key checks (primary, foreign, duplicates) group or join on ids, and those first
aggregate per task so that a repeated id never travels as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.text import is_float_text, is_integer_text, trim_text
from mapwrangle.operators.shaping import shape_nodes
from mapwrangle.operators.tasks import SHARES, tasks_for

INTEGER_FIELDS = ("id", "uid", "changeset")
FLOAT_FIELDS = ("lat", "lon")
NODE_FIELDS = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
WAY_FIELDS = ("id", "user", "uid", "version", "changeset", "timestamp")


class ValidationError(ValueError):
    """Raised by a strict load when an element breaks the schema."""


def _field_error(c: Column, field: str) -> Column:
    err = F.when(c.isNull(), F.lit("required"))
    if field in INTEGER_FIELDS:
        err = err.when(~is_integer_text(trim_text(c)), F.lit("integer"))
    elif field in FLOAT_FIELDS:
        err = err.when(~is_float_text(trim_text(c)), F.lit("float"))
    return err


def _reference_error(ref: Column) -> Column:
    return F.when(ref.isNull(), F.lit("required")).when(~is_integer_text(trim_text(ref)), F.lit("integer"))


def _field_checks(fields: tuple[str, ...]) -> Column:
    """Array of ``struct(field, error)``, one per attribute, error null when the attribute passes."""
    return F.array(*[F.struct(F.lit(f).alias("field"), _field_error(F.col(f), f).alias("error")) for f in fields])


def element_errors(fields: tuple[str, ...]) -> Column:
    """Array of ``struct(field, error)`` for the element's own attributes; empty when valid."""
    return F.filter(_field_checks(fields), lambda x: x["error"].isNotNull())


def _fields_valid(fields: tuple[str, ...]) -> Column:
    ok = F.lit(True)
    for f in fields:
        ok = ok & _field_error(F.col(f), f).isNull()
    return ok


def _no_nulls(values: Column) -> Column:
    return F.coalesce(F.size(F.array_compact(values)) == F.size(values), F.lit(True))


def _tags_valid(tags: Column) -> Column:
    # Field arrays of the tag structs, so no lambda runs per row.
    return _no_nulls(tags["k"]) & _no_nulls(tags["v"])


def _refs_valid(nds: Column) -> Column:
    return F.coalesce(F.forall(nds, lambda r: r.isNotNull() & is_integer_text(trim_text(r))), F.lit(True))


def is_valid_node(kind_fields: tuple[str, ...] = NODE_FIELDS) -> Column:
    """True when a raw node row and all its tags pass the schema."""
    return _fields_valid(kind_fields) & _tags_valid(F.col("tags"))


def is_valid_way() -> Column:
    """True when a raw way row, its tags and its references pass the schema."""
    return _fields_valid(WAY_FIELDS) & _tags_valid(F.col("tags")) & _refs_valid(F.col("nds"))


def all_errors(is_way: bool) -> Column:
    """Every violation of one raw element row, its tags and references, as ``struct(table_name, field,
    error)``; used to keep the reasons next to a quarantined row."""
    kind = "way" if is_way else "node"
    own = F.transform(
        element_errors(WAY_FIELDS if is_way else NODE_FIELDS),
        lambda e: F.struct(F.lit(kind).alias("table_name"), e["field"], e["error"]),
    )

    def tag_errors(t):
        return F.array(
            F.struct(F.lit(f"{kind}_tags").alias("table_name"), F.lit("key").alias("field"),
                     F.when(t["k"].isNull(), F.lit("required")).alias("error")),
            F.struct(F.lit(f"{kind}_tags").alias("table_name"), F.lit("value").alias("field"),
                     F.when(t["v"].isNull(), F.lit("required")).alias("error")),
        )

    tags = F.flatten(F.transform(F.coalesce(F.col("tags"), F.array().cast("array<struct<k:string,v:string>>")), tag_errors))
    parts = [own, tags]
    if is_way:
        refs = F.transform(
            F.coalesce(F.col("nds"), F.array().cast("array<string>")),
            lambda r: F.struct(F.lit("way_nodes").alias("table_name"), F.lit("node_id").alias("field"),
                               _reference_error(r).alias("error")),
        )
        parts.append(refs)
    return F.filter(F.concat(*parts), lambda e: e["error"].isNotNull())


def _element_violations(raw: DataFrame, kind: str, fields: tuple[str, ...]) -> DataFrame:
    errs = raw.select(F.col("id"), F.explode(_field_checks(fields)).alias("e")).where(F.col("e.error").isNotNull())
    return errs.select(F.lit(kind).alias("table_name"), "id", F.col("e.field"), F.col("e.error"))


def _tag_violations(raw: DataFrame, table: str) -> DataFrame:
    tags = raw.select("id", F.explode("tags").alias("t"))
    checks = F.array(
        F.struct(F.lit("key").alias("field"), F.when(F.col("t.k").isNull(), F.lit("required")).alias("error")),
        F.struct(F.lit("value").alias("field"), F.when(F.col("t.v").isNull(), F.lit("required")).alias("error")),
    )
    errs = tags.select("id", F.explode(checks).alias("e")).where(F.col("e.error").isNotNull())
    return errs.select(F.lit(table).alias("table_name"), "id", F.col("e.field"), F.col("e.error"))


def _reference_violations(raw_ways: DataFrame) -> DataFrame:
    refs = raw_ways.select("id", F.explode("nds").alias("ref"))
    return refs.select(
        F.lit("way_nodes").alias("table_name"), "id", F.lit("node_id").alias("field"), _reference_error(F.col("ref")).alias("error")
    ).where(F.col("error").isNotNull())


def node_violations(raw_nodes: DataFrame) -> DataFrame:
    """Violations of node rows and their tags: ``table_name, id, field, error``."""
    return _element_violations(raw_nodes, "node", NODE_FIELDS).unionByName(_tag_violations(raw_nodes, "node_tags"))


def way_violations(raw_ways: DataFrame) -> DataFrame:
    """Violations of way rows, their tags and their references."""
    return (
        _element_violations(raw_ways, "way", WAY_FIELDS)
        .unionByName(_tag_violations(raw_ways, "way_tags"))
        .unionByName(_reference_violations(raw_ways))
    )


def validate_schema(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Every schema violation of node and way elements, their tags and references.

    Attributes, tags and references are checked in separate projections: each reads its own Parquet
    columns (plus ``id``), so together they read each table about once, and none of them needs a
    higher-order function, which would run outside generated code.
    """
    return node_violations(raw_nodes).unionByName(way_violations(raw_ways))


def fail_on_violations(violations: DataFrame) -> None:
    """Raise :class:`ValidationError` naming a violation when there is any; reads one row at most."""
    first = violations.limit(1).collect()
    if first:
        v = first[0]
        raise ValidationError(
            f"element of table '{v['table_name']}' (id {v['id']!r}) breaks the schema: field "
            f"'{v['field']}' has error '{v['error']}'"
        )


def validate_or_fail(raw_nodes: DataFrame, strict: bool = False) -> DataFrame:
    """Shaped node rows of the elements that pass the schema, tags included.

    With ``strict`` the call raises before anything is delivered when any node-side violation
    exists, naming its table, field and error.
    """
    if strict:
        fail_on_violations(node_violations(raw_nodes))
    return shape_nodes(raw_nodes.where(is_valid_node()))


def check_primary_keys(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Node and way ids held by two or more rows of their table: ``table_name, id, num``."""
    ids = nodes.select(F.lit("node").alias("table_name"), "id").unionByName(
        ways.select(F.lit("way").alias("table_name"), "id")
    )
    counts = ids.where(F.col("id").isNotNull()).groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("num"))
    return counts.where(F.col("num") > 1)


FOREIGN_KEYS = (
    ("node_tags.id", "node_tags", "id", "node"),
    ("way_tags.id", "way_tags", "id", "way"),
    ("way_nodes.id", "way_nodes", "id", "way"),
    ("way_nodes.node_id", "way_nodes", "node_id", "node"),
)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child values with no parent row: ``ref, id, num`` (child rows holding the value).

    Parents and the values that refer to them are counted together by id, without a join. An id that repeats
    very often is counted in shares first.
    """
    parent_rows = {p: tables[p].select(F.lit(p).alias("parent"), "id", F.lit(None).cast("string").alias("ref")) for *_, p in FOREIGN_KEYS}
    child_rows = [tables[child].select(F.lit(p).alias("parent"), F.col(column).alias("id"), F.lit(ref).alias("ref")) for ref, child, column, p in FOREIGN_KEYS]
    rows = reduce(DataFrame.unionByName, [*parent_rows.values(), *child_rows]).where("id is not null")
    tasks = tasks_for(rows)
    shares = rows.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(SHARES))).repartition(tasks, "id", "share")
    refs = [ref for ref, *_ in FOREIGN_KEYS]
    counted = shares.groupBy("parent", "id", "share").agg(
        F.count_if(F.col("ref").isNull()).alias("parents"), *(F.count_if(F.col("ref") == ref).alias(f"n{i}") for i, ref in enumerate(refs))
    )
    whole = counted.repartition(tasks, "id").groupBy("parent", "id").agg(F.sum("parents").alias("parents"), *(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(refs))))
    found = F.array(*(F.struct(F.lit(ref).alias("ref"), F.col(f"n{i}").alias("num")) for i, ref in enumerate(refs)))
    return whole.where("parents = 0").select("id", F.explode(found).alias("e")).where("e.num > 0").select("e.ref", "id", "e.num")


def duplicate_element_rows(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """Raw ids whose table holds some row more than once, compared whole: ``kind, id, copies``."""
    out = None
    for kind, raw in (("node", raw_nodes), ("way", raw_ways)):
        rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = rows.groupBy("id").agg((F.sum("n") - F.count(F.lit(1))).alias("copies"))
        part = per_id.where(F.col("copies") > 0).select(F.lit(kind).alias("kind"), "id", "copies")
        out = part if out is None else out.unionByName(part)
    return out
