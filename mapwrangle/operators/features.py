"""The current map as features for map software: points, lines and polygons, also as GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.operators.history import current_elements
from mapwrangle.operators.roads import located, paths

FEATURE = ("kind", "id", "shape", "coordinates", "tags")


def map_features(raw_nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """``kind, id, shape, coordinates, tags`` of every tagged node and every way with a path.

    A way that ends where it began, over at least four nodes, is a polygon unless it is a road; other ways are
    lines. Nodes without coordinates are skipped. Tags are those delivered, in their order."""
    place = lambda c: F.struct(c["lon"].alias("lon"), c["lat"].alias("lat"))
    tagged = located(current_elements(raw_nodes, "lat", "lon", "tags")).where(F.size("tags") > 0)
    points = tagged.select(F.lit("node").alias("kind"), "id", F.lit("point").alias("shape"), F.array(F.struct("lon", "lat")).alias("coordinates"), "tags")

    ways = current_elements(raw_ways, "tags", "nds")
    steps = paths(ways.select("id", "nds"), raw_nodes).groupBy("way_id")
    path = steps.agg(F.array_sort(F.collect_list(F.struct("position", "node_id", "lon", "lat"))).alias("path")).where(F.size("path") > 1)
    road = F.coalesce(F.exists("tags", lambda t: t["k"] == "highway"), F.lit(False))
    closed = (F.size("path") >= 4) & (F.element_at("path", 1)["node_id"] == F.element_at("path", -1)["node_id"])
    shape = F.when(closed & ~road, "polygon").otherwise("line")
    drawn = ways.select("id", "tags").join(path, F.col("id") == F.col("way_id"))
    return points.union(drawn.select(F.lit("way"), "id", shape, F.transform("path", place), "tags"))


def _clockwise(ring: Column) -> Column:
    """Whether a closed ring of ``lon, lat`` runs clockwise, by the sign of its area."""
    following = F.slice(ring, 2, F.size(ring) - 1)
    strips = F.zip_with(F.slice(ring, 1, F.size(ring) - 1), following, lambda a, b: (b["lon"] - a["lon"]) * (b["lat"] + a["lat"]))
    return F.aggregate(strips, F.lit(0.0), lambda total, s: total + s) > 0


def geojson(features: DataFrame) -> DataFrame:
    """``value``: each feature as a GeoJSON object of one line. Polygons run counter-clockwise, as the format
    asks. The properties hold kind, id and the tags as a list, since a key may occur twice."""
    pairs = lambda c: F.transform(c, lambda p: F.array(p["lon"], p["lat"]))
    ring = F.when(_clockwise(F.col("coordinates")), F.reverse("coordinates")).otherwise(F.col("coordinates"))

    def whole(shape: str, coordinates: Column) -> Column:
        geometry = F.struct(F.lit(shape).alias("type"), coordinates.alias("coordinates"))
        parts = (F.lit("Feature").alias("type"), F.concat_ws("/", "kind", "id").alias("id"), geometry.alias("geometry"), F.struct("kind", "id", "tags").alias("properties"))
        return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})

    point = whole("Point", F.element_at(pairs("coordinates"), 1))
    polygon, line = whole("Polygon", F.array(pairs(ring))), whole("LineString", pairs("coordinates"))
    return features.select(F.when(F.col("shape") == "point", point).when(F.col("shape") == "polygon", polygon).otherwise(line).alias("value"))
