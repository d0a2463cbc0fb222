"""Local areas: boundary lines joined into closed rings, and the areas that places lie in.

Coordinates are whole numbers here, in units of the seventh decimal, so that no result depends on rounding. One
area's lines are joined in a small Python helper; all areas are worked on in parallel.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.operators.history import current_elements
from mapwrangle.operators.roads import SPHERE_M, located
from mapwrangle.workspace import stored

UNIT = 10**7
POINT = "struct<lat:double,lon:double>"
AREA = (
    f"relation_id long, name string, closed boolean, loose_ends long, outer_rings long, inner_rings long, square_metres double, "
    f"loose array<{POINT}>, polygons array<array<array<{POINT}>>>"
)

Place = tuple[int, int]


def _place(point: dict | None) -> Place | None:
    """A point as whole numbers, or None if it lacks a finite coordinate."""
    values = (point["lat"], point["lon"]) if point else (None,)
    return None if any(v is None or not math.isfinite(v) for v in values) else tuple(round(v * UNIT) for v in values)


def distinct_lines(members: list[dict | None] | None) -> list[list[Place | None]]:
    """The lines of an outline, each once, whatever its direction."""
    lines: dict[tuple, None] = {}
    for member in members or ():
        line = tuple(map(_place, (member or {}).get("points") or ()))
        if line[::-1] not in lines:
            lines[line] = None
    return [list(line) for line in lines]


def rings(lines: list[list[Place]]) -> list[list[Place]]:
    """Closed rings from lines whose ends all meet. A ring that comes back to a line end is cut there, so rings
    that touch in one point are separate."""
    at = defaultdict(list)
    for i, line in enumerate(lines):
        at[line[0]].append(i)
        at[line[-1]].append(i)
    used, found = set(), []
    for start, line in enumerate(lines):
        if start in used:
            continue
        path, left, here = [], {line[0]: 0}, line[0]  # the lines gone along, and where each place was left
        while True:
            i = next(i for i in at[here] if i not in used)
            used.add(i)
            path.append(lines[i] if lines[i][0] == here else lines[i][::-1])
            here = path[-1][-1]
            if here in left:
                loop = path[left[here] :]
                found.append([loop[0][0], *(p for part in loop for p in part[1:])])
                del path[left[here] :]
                left = {p: n for p, n in left.items() if n <= len(path)}
                if not path:
                    break
            else:
                left[here] = len(path)
    return found


def side(ring: np.ndarray, place: np.ndarray) -> int:
    """1 if the place is inside the ring, an array of places, 0 if on it, -1 if outside."""
    (y1, x1), (y2, x2), (y, x) = ring[:-1].T, ring[1:].T, place
    a, b = (y - y1) * (x2 - x1), (x - x1) * (y2 - y1)
    on = (a == b) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
    if on.any():
        return 0
    crossed = ((y1 > y) != (y2 > y)) & ((a > b) == (y2 > y1))
    return 1 if crossed.sum() % 2 else -1


def _within(inner: np.ndarray, outer: np.ndarray) -> bool:
    """Whether a ring lies inside another that it doesn't cross; they may touch."""
    if (inner.min(0) < outer.min(0)).any() or (inner.max(0) > outer.max(0)).any():
        return False
    middles = inner[1:] + inner[:-1]  # in half units
    tries = [(outer, p) for p in inner] + [(2 * outer, p) for p in middles]
    return next((found > 0 for ring, p in tries if (found := side(ring, p))), False)


def surface(ring: np.ndarray) -> float:
    """Square metres inside a ring with edges that are straight in latitude and longitude."""
    lat, lon = np.radians(ring.T / UNIT)
    half, middle = np.diff(lat) / 2, (lat[1:] + lat[:-1]) / 2
    around = (np.diff(lon) + np.pi) % (2 * np.pi) - np.pi
    return abs(float((around * (np.sin(middle) * np.sinc(half / np.pi) - np.sin(lat[0]))).sum())) * SPHERE_M**2


def _area(members: list[dict | None] | None) -> dict:
    lines = distinct_lines(members)
    ends = Counter(p for line in lines if line for p in (line[0], line[-1]) if p)
    loose = sorted(p for p, n in ends.items() if n % 2)
    whole = bool(lines) and not loose and all(len(line) > 1 and None not in line for line in lines)
    degrees = lambda places: [{"lat": y / UNIT, "lon": x / UNIT} for y, x in places]
    area = {"closed": whole, "loose_ends": len(loose), "loose": degrees(loose)}
    if whole:
        found = [np.array(r, np.int64) for r in rings(lines)]
        around = [[j for j, other in enumerate(found) if j != i and _within(ring, other)] for i, ring in enumerate(found)]
        outer = [i for i, outside in enumerate(around) if len(outside) % 2 == 0]
        holes = lambda i: [j for j, outside in enumerate(around) if i in outside and len(outside) == len(around[i]) + 1]
        area |= {
            "outer_rings": len(outer), "inner_rings": len(found) - len(outer),
            "square_metres": sum(surface(r) * (-1) ** len(outside) for r, outside in zip(found, around)),
            "polygons": [[degrees(found[j].tolist()) for j in (i, *holes(i))] for i in outer],
        }
    return area


def boundary_areas(boundaries: DataFrame) -> DataFrame:
    """For each row of ``boundaries(relation_id, name, members)``: whether its lines make up ``closed`` rings, the
    places where an odd number of line ends meet (``loose_ends``, with coordinates in ``loose``) and, of closed
    areas, the numbers of outer and inner rings, the surface in ``square_metres`` and the ``polygons``, each an
    outer ring followed by its holes."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"relation_id": r["relation_id"], "name": r["name"], **_area(r["members"])} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    point = pa.struct([("lat", pa.float64()), ("lon", pa.float64())])
    counts = [(n, pa.int64()) for n in ("loose_ends", "outer_rings", "inner_rings")]
    schema = pa.schema([("relation_id", pa.int64()), ("name", pa.string()), ("closed", pa.bool_()), *counts, ("square_metres", pa.float64()), ("loose", pa.list_(point)), ("polygons", pa.list_(pa.list_(pa.list_(point))))])
    return boundaries.select("relation_id", "name", "members").mapInArrow(join, AREA)


def containing_areas(places: DataFrame, areas: DataFrame) -> DataFrame:
    """``id, relation_id, name``: each of ``places(id, lat, lon)`` with every closed area of ``areas``, as
    :func:`boundary_areas` gives them, that contains it or has it on its border; with nulls if there is none.

    An area is entered in the cells of a grid that are at least as large as it is, four at most, and places are
    compared with the areas in their cells only."""
    units = lambda c: F.round(c * UNIT).cast("long")
    edge = lambda p, q: F.struct(units(p["lat"]).alias("y1"), units(p["lon"]).alias("x1"), units(q["lat"]).alias("y2"), units(q["lon"]).alias("x2"))
    ring_edges = lambda r: F.zip_with(F.slice(r, 1, F.size(r) - 1), F.slice(r, 2, F.size(r) - 1), edge)
    shapes = areas.where("closed").select("relation_id", "name", F.flatten(F.transform(F.flatten("polygons"), ring_edges)).alias("edges"))
    ends = lambda c, pick: pick(F.transform("edges", lambda e: e[c]))
    shapes = shapes.select("*", *(ends(c, f).alias(n) for c, f, n in (("y1", F.array_min, "south"), ("y1", F.array_max, "north"), ("x1", F.array_min, "west"), ("x1", F.array_max, "east"))))
    shapes = stored(shapes.withColumn("level", F.length(F.bin(F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"))))), "shapes")
    levels = [r.level for r in shapes.select("level").distinct().collect()]  # as many as a number has bits, at most

    cell = lambda level, y, x: F.struct(level.alias("level"), F.call_function("shiftright", y, level).alias("y"), F.call_function("shiftright", x, level).alias("x"))
    corners = [cell(F.col("level"), F.col(y), F.col(x)) for y in ("south", "north") for x in ("west", "east")]
    by_cell = shapes.withColumn("cell", F.explode(F.array_distinct(F.array(*corners))))
    on_earth = places.where("abs(lat) <= 90 and abs(lon) <= 180").select("id", units(F.col("lat")).alias("y"), units(F.col("lon")).alias("x"))
    at = on_earth.withColumn("cell", F.explode(F.array(*(cell(F.lit(n), F.col("y"), F.col("x")) for n in levels)).cast("array<struct<level:int,y:bigint,x:bigint>>")))
    near = at.join(by_cell, "cell").where("y between south and north and x between west and east")

    y, x = F.col("y"), F.col("x")
    a, b = (lambda e: (y - e["y1"]) * (e["x2"] - e["x1"])), (lambda e: (x - e["x1"]) * (e["y2"] - e["y1"]))
    between = lambda v, p, q: (F.least(p, q) <= v) & (v <= F.greatest(p, q))
    on = F.exists("edges", lambda e: (a(e) == b(e)) & between(x, e["x1"], e["x2"]) & between(y, e["y1"], e["y2"]))
    crossed = F.filter("edges", lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((a(e) > b(e)) == (e["y2"] > e["y1"])))
    found = near.where(on | (F.size(crossed) % 2 == 1)).select("id", "relation_id", "name")
    return places.select("id").join(found, "id", "left")


def addresses(raw_nodes: DataFrame) -> DataFrame:
    """``id, lat, lon`` of the current nodes that have an address."""
    placed = located(current_elements(raw_nodes, "lat", "lon", "tags"))
    return placed.where(F.exists("tags", lambda t: t["k"] == "addr:street")).select("id", "lat", "lon")
