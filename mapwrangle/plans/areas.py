"""Jobs over local areas and their outlines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import areas
from mapwrangle.sources.raw import read_boundaries, read_nodes
from mapwrangle.workspace import job_dir, stored


def write_areas(boundaries: DataFrame, folder: str) -> DataFrame:
    """Writes the closed areas with their polygons to ``<folder>/areas`` and the coordinates of the others' loose
    ends to ``<folder>/loose_ends``, both new; returns all areas."""
    found = stored(areas.boundary_areas(boundaries), "areas")
    found.where("closed").select("relation_id", "name", "square_metres", "polygons").write.parquet(f"{folder}/areas")
    found.where("not closed").selectExpr("relation_id", "name", "explode(loose) as place").select("relation_id", "name", "place.*").write.parquet(f"{folder}/loose_ends")
    return found


def boundary_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Local areas as polygons with their surface, and outlines that stay open."""
    found = write_areas(read_boundaries(spark, folder), f"{job_dir(spark, 'boundary_areas', folder)}/{uuid.uuid4().hex}")
    return found.drop("loose", "polygons")


def addresses_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """The local areas that each address lies in."""
    return areas.containing_areas(areas.addresses(read_nodes(spark, folder)), areas.boundary_areas(read_boundaries(spark, folder)))
