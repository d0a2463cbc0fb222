"""Names, streets and ages on small hand-made elements; reports over stored tables."""

from mapwrangle import schemas
from mapwrangle.operators import names
from mapwrangle.operators.reports import answers
from mapwrangle.operators.shaping import shape_all
from mapwrangle.plans import jobs
from mapwrangle.sources import tables
from mapwrangle.sources.raw import read_nodes, read_ways
from tests.conftest import data_dir


def _node(i, tags, version="1", ts="2016-01-01T00:00:00Z"):
    return (i, "12.9", "77.5", "u", "1", version, "1", ts, tags)


def _way(i, tags, version="1", ts="2016-01-01T00:00:00Z"):
    return (i, "u", "1", version, "1", ts, tags, ["1"])


def _frames(spark, nodes, ways):
    return spark.createDataFrame(nodes, schemas.RAW_NODE), spark.createDataFrame(ways, schemas.RAW_WAY)


def test_local_names_come_from_elements_of_the_same_name(spark):
    nodes = [
        _node("1", [("name", " Lake View ")]), _node("2", [("name", "LAKE VIEW"), ("name:kn", "ಬ")]), _node("3", [("name", "lake view"), ("name:kn", "ಅ")]),
        _node("4", [("name", "Other"), ("name:kn", " ")]), _node("5", [("name", None), ("name", "Old")], "1"), _node("5", [("note", "x")], "2"), _node("x6", [("name", "Lake View")]), _node("7", None),
    ]
    ways = [_way("1", [("name", ""), ("name", "Lake view")])]
    rows = names.local_name_suggestions(*_frames(spark, nodes, ways)).collect()
    assert {tuple(r) for r in rows} == {("node", 1, "Lake View", "ಅ", 1), ("node", 4, "Other", None, 0), ("way", 1, "Lake view", "ಅ", 1)}


def test_streets_in_addresses_and_roads(spark):
    nodes = [_node("1", [("addr:street", "5th mn"), ("addr:street", "5TH MAIN ROAD, Hosanagar")]), _node("2", [("addr:street", "Elm_Rd.")]), _node("3", [("addr:street", " ")])]
    ways = [_way("1", [("name", "5th Main Road"), ("highway", "x")]), _way("2", [("name", "5th Main Road")]), _way("3", [("addr:street", "5th Main")])]
    rows = names.address_street_check(*_frames(spark, nodes, ways)).collect()
    assert {tuple(r) for r in rows} == {("5th main road", 2, 1), ("elm road", 1, 0)}


def _one_character_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[i + (len(short) == len(long)) :] == long[i + 1 :]


def _misspelt(checked, roads):
    digits = lambda s: [c for c in s if c in "0123456789"]
    return {(r.street, name, r.addresses, n) for r in checked if not r.roads for name, n in roads.items() if _one_character_apart(r.street, name) and digits(r.street) == digits(name)}


def test_misspelt_streets_of_an_extract(spark):
    folder = data_dir("sf0.01")
    raw = read_nodes(spark, folder), read_ways(spark, folder)
    checked, roads = names.address_street_check(*raw).collect(), {r.street: r.roads for r in names._named_streets(*raw)[1].collect()}
    found = names.misspelt_streets(*raw).collect()
    assert {tuple(r) for r in found} == _misspelt(checked, roads) and len(found) == len(set(found))


def test_misspelt_streets(spark):
    roads = ["Elm Road", "5th Main Road", "Ünter Road", "ab", "x", "Elms Road", "aab"]
    streets = ["Elm Road", "Elmm Road", "Elt Road", "6th Main Road", "5th Maim Road", "Unter Road", "ba", "b", "a😀b", "Em Rooad", "y", ""]
    nodes = [_node(str(i), [("addr:street", s)]) for i, s in enumerate(streets * 2)]
    ways = [_way(str(i), [("name", s), ("highway", "x")]) for i, s in enumerate(roads)]
    found = names.misspelt_streets(*_frames(spark, nodes, ways)).collect()
    assert sorted((r.street, r.suggestion) for r in found) == sorted([
        ("elmm road", "elm road"), ("elmm road", "elms road"), ("elt road", "elm road"), ("5th maim road", "5th main road"), ("unter road", "Ünter road"),
        ("b", "ab"), ("b", "x"), ("a😀b", "ab"), ("a😀b", "aab"), ("y", "x"),
    ])
    assert {(r.addresses, r.roads) for r in found} == {(2, 1)}


def test_report_reads_stored_tables_only(spark, tmp_path):
    shaped = shape_all(*_frames(spark, [_node("1", [("amenity", "cafe"), ("name", "A")])], [_way("7", [("name", "x road")]), _way("8", None)]))
    tables.write_tables(shaped, str(tmp_path))
    before = sorted(p for p in tmp_path.rglob("*"))
    rows = [tuple(r) for r in jobs.stored_tables_report(spark, str(tmp_path)).collect()]
    assert sorted(rows, key=str) == sorted((tuple(r) for r in answers(shaped).collect()), key=str)
    assert {("top_amenities", None, None, "cafe", None, 1), ("busiest_nodes", 1, None, None, None, 2), ("busiest_node_tags", 1, "name", "A", "regular", None), ("top_contributors", None, None, "u", None, 3), ("count_ways", None, None, None, None, 2)} <= set(rows)
    assert sorted(p for p in tmp_path.rglob("*")) == before
