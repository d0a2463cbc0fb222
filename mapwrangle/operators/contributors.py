"""Contributors: ranking by edits, renamed accounts, and sketch-based estimates for huge extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapwrangle.operators.reports import contributor_rows, existing_ids
from mapwrangle.operators.topk import top_k
from mapwrangle.workspace import shared_dir


def contributor_ranking(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Per uid: node rows, way rows, their total, distinct names, and rank by total.

    ``rank`` is 1 + the number of uids with a strictly larger total. It is computed from the
    histogram of distinct totals rather than a window over all uids: distinct totals t1 < ... < tD
    each need a uid of their own, so their sum is at least D(D+1)/2 and D is below sqrt(2N) for N
    element rows. That bounded histogram is ranked in one small window and broadcast back.
    """
    rows = nodes.select("uid", "user", F.lit(1).alias("is_node")).unionByName(
        ways.select("uid", "user", F.lit(0).alias("is_node"))
    ).where(F.col("uid").isNotNull())
    per_name = rows.groupBy("uid", "user").agg(
        F.sum("is_node").alias("nodes"), F.count(F.lit(1)).alias("total")
    )
    per_uid = per_name.groupBy("uid").agg(
        F.sum("nodes").alias("nodes"),
        F.sum("total").alias("total"),
        F.count("user").alias("names"),
    ).withColumn("ways", F.col("total") - F.col("nodes"))
    # Used twice below: stored once, so that the elements are read once.
    shared_dir(nodes.sparkSession)
    per_uid = per_uid.checkpoint()
    histogram = per_uid.groupBy("total").agg(F.count(F.lit(1)).alias("uids"))
    larger = Window.orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select("total", (F.coalesce(F.sum("uids").over(larger), F.lit(0)) + 1).alias("rank"))
    return per_uid.join(F.broadcast(ranks), "total").select(
        "uid", "nodes", "ways", "total", "names", F.col("rank").cast("bigint")
    )


def user_uid_conflicts(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Uids seen under two or more names, with the names of their earliest and latest rows.

    Rows are first reduced to one per (uid, name) with that name's earliest and latest timestamp;
    ties on a timestamp go to the smaller name.
    """
    rows = contributor_rows(nodes, ways, "uid", "user", "timestamp").where(
        F.col("uid").isNotNull() & F.col("user").isNotNull()
    )
    ts = F.btrim(F.col("timestamp"), F.lit(" \t\n\r\f\v"))
    per_name = rows.groupBy("uid", "user").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
    latest = Window.partitionBy("uid").orderBy(F.col("last_ts").desc_nulls_last(), F.col("user").asc())
    ranked = per_name.withColumn("_last", F.row_number().over(latest) == 1)
    out = ranked.groupBy("uid").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("rows").alias("rows"),
        F.min(F.struct(F.col("first_ts").isNull(), "first_ts", "user"))["user"].alias("first_name"),
        F.max_by("user", F.col("_last")).alias("last_name"),
    )
    return out.where(F.col("names") >= 2).select("uid", "names", "rows", "first_name", "last_name")


def approx_distinct_contributors(nodes: DataFrame, ways: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null uids (relative standard deviation ``rsd``)."""
    uids = contributor_rows(nodes, ways, "uid").where(F.col("uid").isNotNull())
    return uids.agg(F.approx_count_distinct("uid", rsd).alias("num"))


# Counters kept by each frequent-items sketch; the count error is at most about 3.5 / this of the rows.
SKETCH_ITEMS = 10000


def _approx_top(df: DataFrame, key: str, k: int, max_items: int) -> DataFrame:
    """Top-k by a mergeable frequent-items sketch (one sketch per task, merged); nulls are one item."""
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max_items))
    items = df.agg(sketch.alias("items")).select(F.explode("items").alias("i"))
    return top_k(items.select(F.col("i.item").alias(key), F.col("i.count").alias("num")), key, k)


def approx_top_contributors(nodes: DataFrame, ways: DataFrame, k: int = 10, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Estimated top-k user names by node plus way rows."""
    out = _approx_top(contributor_rows(nodes, ways, "user"), "user", k, max_items)
    return out.select("user", F.col("num").cast("bigint"))


def approx_busiest_nodes(way_nodes: DataFrame, nodes: DataFrame, k: int = 10, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Estimated k most referenced node ids, then only those present among the nodes."""
    refs = way_nodes.where(F.col("node_id").isNotNull()).select("node_id")
    top = _approx_top(refs, "node_id", k, max_items)
    kept = existing_ids(nodes, top, "node_id")
    return kept.select(F.col("node_id").alias("id"), F.col("num").cast("bigint"))
