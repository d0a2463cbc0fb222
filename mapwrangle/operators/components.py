"""Connected components of a link table, by alternating star contraction.

Each round hands every node's larger neighbours to its smallest neighbour, then every node's smaller
neighbours likewise. Long chains shrink by a constant factor a round, so a few rounds suffice. All work
is grouping and joining; neither links nor components visit the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots; the root is the component's
    smallest node. Repeated links, both directions and links of a node to itself are allowed; links
    with a null end are ignored."""
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        if not now[0]:
            break
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("u", "v")
    low = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("node"), F.col("low").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low).distinct()
