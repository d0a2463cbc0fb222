"""Relation tables, features for map software and distances by road, against plain versions."""

import heapq
import json
import math
import random
from pathlib import Path

import pytest
from pyarrow import parquet

from mapwrangle import schemas
from mapwrangle.operators import features, relations
from mapwrangle.plans import jobs
from mapwrangle.sources.raw import read_nodes, read_relations, read_ways
from mapwrangle.sources.tables import read_tables
from mapwrangle.workspace import job_dir
from tests import plain_map
from tests.conftest import data_dir


def _node(i, lat, lon, tags=None, version="1"):
    return (str(i), str(lat), str(lon), "u", "1", version, "1", "2016-01-01T00:00:00Z", tags)


def _way(i, nds, tags=None, version="1"):
    return (str(i), "u", "1", version, "1", "2016-01-01T00:00:00Z", tags, nds)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_relation_members(spark, name):
    folder = data_dir(name)
    raw = {"node": read_nodes(spark, folder), "way": read_ways(spark, folder), "relation": read_relations(spark, folder)}
    ids = {kind: {plain_map.number(r.id) for r in df.select("id").collect()} - {None} for kind, df in raw.items()}
    expected = []
    for r in raw["relation"].collect():
        for position, m in enumerate(r.members or []):
            kind, ref, role = m or (None, None, None)
            expected.append((plain_map.number(r.id), position, kind, plain_map.number(ref), role, plain_map.number(ref) in ids.get(kind, ())))
    found = jobs.relations_to_tables(spark, folder)
    assert found.columns == [f.name for f in schemas.RELATION_MEMBER.fields]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    jobs.relations_to_tables(spark, folder)  # a second run replaces the first
    tables = read_tables(spark, job_dir(spark, "relations_to_tables", folder), schemas.RELATION_TABLES)
    assert tables["relation"].count() == raw["relation"].count() and tables["relation_members"].count() == len(expected)
    assert tables["relation_tags"].count() == sum(len(r.tags or []) for r in raw["relation"].collect())


def test_members_are_looked_up_by_type(spark):
    members = [("way", "1", "outer"), ("node", " 1 ", ""), ("Node", "1", None), ("relation", "5", "x"), ("node", "abc", "x"), None, ("node", "1", "")]
    frames = spark.createDataFrame([_way(5, members), _way("x", None)], schemas.RAW_RELATION), spark.createDataFrame([_node(1, 0, 0), _node(1, 0, 0, None, "2")], schemas.RAW_NODE), spark.createDataFrame([], schemas.RAW_WAY)
    found = sorted(relations.shape_relations(*frames)["relation_members"].collect(), key=lambda r: r.position)
    assert [(r.position, r.ref, r.role, r.found) for r in found] == [(0, 1, "outer", False), (1, 1, "", True), (2, 1, None, False), (3, 5, "x", True), (4, None, "x", False), (5, None, None, False), (6, 1, "", True)]


def _features(nodes, ways):
    where, found = plain_map.places(nodes), {}
    tags = lambda r: None if r["tags"] is None else [t and tuple(t) for t in r["tags"]]
    turned = lambda n: (where[n][1], where[n][0])
    for i, r in plain_map.current(nodes).items():
        if i in where and r["tags"]:
            found["node", i] = ("point", [turned(i)], tags(r))
    for i, r in plain_map.current(ways).items():
        path = [n for n in map(plain_map.number, r["nds"] or []) if n in where]
        path = [n for k, n in enumerate(path) if not k or path[k - 1] != n]
        if len(path) > 1:
            area = len(path) >= 4 and path[0] == path[-1] and not plain_map.has(r, "highway")
            found["way", i] = ("polygon" if area else "line", [turned(n) for n in path], tags(r))
    return found


def test_polygons_run_counter_clockwise(spark):
    nodes = [_node(i, *p) for i, p in enumerate([(0, 0), (0, 1), (1, 1), (1, 0)])]
    ways = [_way(1, ["0", "1", "2", "3", "0"]), _way(2, ["0", "3", "2", "1", "0"]), _way(3, ["0", "1", "0"]), _way(4, ["0", "1", "2", "0"], [("highway", "x")])]
    drawn = features.map_features(spark.createDataFrame(nodes, schemas.RAW_NODE), spark.createDataFrame(ways, schemas.RAW_WAY))
    assert {r.id: r["shape"] for r in drawn.collect()} == {1: "polygon", 2: "polygon", 3: "line", 4: "line"}
    rings = [json.loads(r.value)["geometry"]["coordinates"][0] for r in features.geojson(drawn.where("shape = 'polygon'")).collect()]
    assert rings == [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]] * 2


def _distances(links, starts, points):
    near = {}
    for a, b, m in links:
        near.setdefault(a, []).append((b, m))
        near.setdefault(b, []).append((a, m))
    best, queue = {}, [(0.0, s) for s in starts]
    while queue:
        so_far, node = heapq.heappop(queue)
        if node not in best:
            best[node] = so_far
            for to, m in near.get(node, ()):
                heapq.heappush(queue, (so_far + m, to))
    return {p: best.get(p) for p in points}


def _same(found, expected):
    assert len(found) == len(expected) and {r.node_id for r in found} == set(expected)
    for r in found:
        want = expected[r.node_id]
        assert r.metres == want or want is not None and math.isclose(r.metres, want, rel_tol=1e-9, abs_tol=1e-6)
