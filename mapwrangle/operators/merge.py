"""Keeping one row per element, its latest version, while updates come in.

An element's rank is its version, then when its file landed, then the file's id, then its place in the file.
The highest rank wins, so it doesn't matter in which order updates arrive, or how often. Elements carry their
rank with them; those that no file brought rank below all others of the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.functions.text import parse_long

LOWEST = -(1 << 63)


def _ranked(raw: DataFrame, landed: Column, file_id: Column, place: Column) -> DataFrame:
    order = F.struct(parse_long(F.col("version")).alias("version"), *(F.coalesce(c.cast("long"), F.lit(LOWEST)).alias(n) for c, n in ((landed, "landed"), (file_id, "file_id"), (place, "place"))))
    others = [c for c in raw.columns if c not in ("id", "file_id", "written_at", "place")]
    numbered = raw.select(parse_long(F.col("id")).alias("key"), order.alias("rank"), F.struct("id", *others).alias("element"))
    return numbered.where("key is not null and rank.version is not null")


def _latest(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("key").agg(F.max("rank").alias("rank"), F.max_by("element", "rank").alias("element"))


def first_elements(raw: DataFrame) -> DataFrame:
    """``key, rank, element``: each raw element in its latest version; rows without a numeric id or version are
    left out."""
    none = F.lit(None)
    return _latest(_ranked(raw, none, none, none))


def updates(raw: DataFrame) -> DataFrame:
    """The same for elements from extract files, which also have ``file_id``, ``written_at`` and ``place``."""
    return _latest(_ranked(raw, F.unix_micros("written_at"), F.col("file_id"), F.col("place")))


def upsert(known: DataFrame, new: DataFrame) -> DataFrame:
    """``known(key, rank, element)`` with the elements of ``new`` that rank higher put in, each whole, in place of
    the older ones. Both hold every key once.

    Few updates are broadcast, as Spark measures them, and the known elements then don't move."""
    ranks = new.select("key", F.col("rank").alias("new_rank"))
    stays = F.col("new_rank").isNull() | (F.col("new_rank") <= F.col("rank"))
    kept = known.join(ranks, "key", "left").where(stays).select("key", "rank", "element")
    beaten = known.select("key", "rank").join(ranks, "key").where(stays).select("key")
    return kept.unionByName(new.join(beaten, "key", "left_anti"))
