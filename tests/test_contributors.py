"""Contributor ranking and renamed accounts on hand-made rows, ties included."""

from mapwrangle import schemas
from mapwrangle.operators import contributors
from mapwrangle.operators.shaping import shape_nodes, shape_ways


def _node(user, uid, ts):
    return ("1", "12.9", "77.5", user, uid, "1", "1", ts, None)


def _way(user, uid, ts):
    return ("1", user, uid, "1", "1", ts, None, None)


def test_renamed_accounts_and_ties(spark):
    nodes = spark.createDataFrame(
        [
            _node("zed", "7", "2016-01-01T00:00:00Z"),
            _node("amy", "7", "2016-01-01T00:00:00Z"),  # same earliest time as zed: the smaller name wins
            _node(" amy ", "7", "2017-05-05T00:00:00Z"),
            _node("bob", "8", "2015-01-01T00:00:00Z"),
            _node(None, "8", "2019-01-01T00:00:00Z"),  # no name: not counted in rows or names
            _node("cy", None, "2015-01-01T00:00:00Z"),
        ],
        schemas.RAW_NODE,
    )
    ways = spark.createDataFrame(
        [_way("yan", "7", " 2017-05-05T00:00:00Z"), _way("bob_old", "8", "2014-01-01T00:00:00Z")],  # ties on the latest time
        schemas.RAW_WAY,
    )
    got = {r.uid: tuple(r)[1:] for r in contributors.user_uid_conflicts(shape_nodes(nodes), shape_ways(ways)).collect()}
    assert got == {7: (3, 4, "amy", "amy"), 8: (2, 2, "bob_old", "bob")}


def test_rank_counts_strictly_larger_totals(spark):
    nodes = spark.createDataFrame(
        [_node("a", "1", "t")] * 3 + [_node("b", "2", "t")] * 3 + [_node("c", "3", "t")] + [_node("a2", "1", "t")],
        schemas.RAW_NODE,
    )
    ways = spark.createDataFrame([_way("c", "3", "t")] * 2 + [_way("d", "4", "t")], schemas.RAW_WAY)
    got = {r.uid: tuple(r)[1:] for r in contributors.contributor_ranking(shape_nodes(nodes), shape_ways(ways)).collect()}
    assert got == {1: (4, 0, 4, 2, 1), 2: (3, 0, 3, 1, 2), 3: (1, 2, 3, 1, 2), 4: (0, 1, 1, 1, 4)}
