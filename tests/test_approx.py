"""Sketch-based estimates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from mapwrangle.operators import contributors, reports
from mapwrangle.operators.shaping import shape_nodes, shape_way_nodes, shape_ways
from mapwrangle.sources.raw import read_nodes, read_ways
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shaped(spark, request):
    folder = data_dir(request.param)
    return shape_nodes(read_nodes(spark, folder)), shape_ways(read_ways(spark, folder)), shape_way_nodes(read_ways(spark, folder))


def _check_top(approx, exact_counts, key, n, value_tol, rank_tol):
    exact = {r[key]: r.num for r in exact_counts.collect()}
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    rows = approx.collect()
    listed = {r[key]: r.num for r in rows}
    assert len(listed) == len(rows) <= 10
    for k, num in listed.items():
        assert abs(num - exact[k]) <= value_tol * n
        assert exact[k] >= tenth - rank_tol * n
    for k, num in exact.items():
        if num > tenth + rank_tol * n:
            assert k in listed


def test_distinct_contributors_within_five_percent(shaped):
    nodes, ways, _ = shaped
    exact = reports.distinct_contributors(nodes, ways).collect()[0].num
    approx = contributors.approx_distinct_contributors(nodes, ways).collect()[0].num
    assert abs(approx - exact) <= 0.05 * exact


def test_top_contributors(shaped):
    nodes, ways, _ = shaped
    rows = reports.contributor_rows(nodes, ways, "user")
    n = rows.count()
    exact = rows.groupBy("user").agg(F.count(F.lit(1)).alias("num"))
    _check_top(contributors.approx_top_contributors(nodes, ways), exact, "user", n, 0.005, 0.01)


def test_busiest_nodes(shaped):
    nodes, _, way_nodes = shaped
    n = way_nodes.count()
    approx = contributors.approx_busiest_nodes(way_nodes, nodes)
    exact = reports.reference_counts(way_nodes).withColumnRenamed("node_id", "id")
    existing = exact.join(nodes.select("id"), "id", "left_semi")
    listed = {r.id: r.num for r in approx.collect()}
    exact_map = {r.id: r.num for r in exact.collect()}
    tenth = sorted(exact_map.values(), reverse=True)[:10][-1]
    for k, num in listed.items():
        assert abs(num - exact_map[k]) <= 0.001 * n
        assert exact_map[k] >= tenth - 0.002 * n
    for r in existing.collect():
        if r.num > tenth + 0.002 * n:
            assert r.id in listed
