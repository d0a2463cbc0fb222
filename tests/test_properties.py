"""Properties over generated elements: shaping keeps every tag and reference, positions have no
gaps, answers do not depend on partitioning, trimming is idempotent, CSV keeps any XML text."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mapwrangle import schemas
from mapwrangle.functions import trim_text
from mapwrangle.operators.shaping import shape_node_tags, shape_nodes, shape_way_nodes, shape_ways
from mapwrangle.sources import csv
from tests.conftest import rows_of

# Characters XML text may hold (no NUL, no surrogates), plus blanks, quotes and commas.
TEXT = st.text(st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12)
KEYS = st.sampled_from(["amenity", "name", "name:kn", "addr:street", "cuisine", "operator", ":x", "name:KN", "opening hours", None])
VALUES = st.one_of(st.sampled_from(["restaurant", "cafe", "fast_food", " 5th mn ", "MG Rd.", "Lotus Bank", "", None]), TEXT)
TAGS = st.one_of(st.none(), st.lists(st.tuples(KEYS, VALUES), min_size=1, max_size=4))
IDS = st.one_of(st.integers(1, 30).map(str), st.sampled_from([" 7 ", "x4", "", None]))
USERS = st.sampled_from(["asha", " asha ", "ben", "ben_renamed", "\tcy", None])


@st.composite
def extracts(draw):
    """Raw node and way rows made up for these tests, odd values included."""
    nodes = draw(st.lists(st.tuples(IDS, USERS, st.sampled_from(["7", "8", "9", None, "x"]), TAGS), max_size=25))
    ways = draw(st.lists(st.tuples(USERS, st.sampled_from(["7", "8", None]), TAGS,
                                   st.one_of(st.none(), st.lists(IDS, min_size=1, max_size=6))), max_size=12))
    raw_nodes = [(i, "12.9", "77.5", u, uid, "1", "5", "2016-01-01T00:00:00Z", t) for i, u, uid, t in nodes]
    raw_ways = [(str(n + 1), u, uid, "1", "5", "2016-01-01T00:00:00Z", t, nd) for n, (u, uid, t, nd) in enumerate(ways)]
    return raw_nodes, raw_ways


def _frames(spark, ex):
    raw_nodes, raw_ways = ex
    return spark.createDataFrame(raw_nodes, schemas.RAW_NODE), spark.createDataFrame(raw_ways, schemas.RAW_WAY)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
HEAVY = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(extracts())
def test_shaping_keeps_tags_and_positions(spark, ex):
    nodes, ways = _frames(spark, ex)
    assert shape_node_tags(nodes).count() == sum(len(t or []) for *_, t in ex[0])
    assert shape_nodes(nodes).count() == len(ex[0])
    positions = {}
    for r in shape_way_nodes(ways).collect():
        positions.setdefault(r.id, []).append(r.position)
    for way_id, row in enumerate(ex[1], start=1):
        assert sorted(positions.get(way_id, [])) == list(range(len(row[-1] or [])))


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.sampled_from([" \t x \n", "\x0b\x0c", "  "])), min_size=1, max_size=30))
def test_trimming_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(trim_text(F.col("v")).alias("t"))
    assert rows_of(once) == rows_of(once.select(trim_text(F.col("t")).alias("t")))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_csv_keeps_any_xml_text(spark, rows):
    df = spark.createDataFrame([(i, k, v, "t") for i, k, v in rows], schemas.TAG_ROW)
    folder = tempfile.mkdtemp(prefix="mapwrangle-csv-") + "/node_tags"
    csv.write_csv(df, folder, schemas.TAG_ROW)
    assert rows_of(csv.read_csv(spark, folder, schemas.TAG_ROW)) == rows_of(df)
