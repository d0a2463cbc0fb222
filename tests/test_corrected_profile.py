"""The corrected profile end to end against a plain-Python model over the raw rows: tag shaping,
cuisines of food nodes, and the street-name audit."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mapwrangle.plans import cleaning, reports, shaping
from tests.conftest import data_dir, rows_of
from tests.test_corrected_rule import corrected

SPACE = " \t\n\r\x0b\x0c"


def trim(s):
    return None if s is None else s.strip(SPACE)


def parse_long(s):
    t = trim(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def split_key(k):
    if k is None:
        return None, None
    p = k.find(":")
    if p < 0 or k[p + 1 : p + 3] == "kn":
        return "regular", k.strip(SPACE)
    return k[:p].strip(SPACE), k[p + 1 :].strip(SPACE)


def corrected_tags(rows, is_way):
    out = Counter()
    for r in rows:
        tags = r["tags"] or []
        highway = any(t["k"] == "highway" for t in tags)
        for t in tags:
            k, v = t["k"], trim(t["v"])
            if v is not None:
                if k != "created_by":
                    v = v.replace("_", " ")
                if k == "addr:street" or (is_way and k == "name" and highway):
                    v = corrected(v)
            type_, key = split_key(k)
            out[(parse_long(r["id"]), key, v, type_)] += 1
    return out


_I = re.IGNORECASE | re.ASCII


def literal(v):
    """The literal street rules, step by step, with ASCII-only case folding."""
    v = re.sub("road", "Road", v, flags=_I)
    if re.search("cross", v, _I):
        v = re.sub("road", "Cross", v, flags=_I)
    if re.search("main", v, _I):
        v = re.sub("road", "Main", v, flags=_I)
    if re.search(r" rd\.", v, _I):
        v = re.sub(r" rd\\\.", " Road", v, flags=_I)
    else:
        v = re.sub(" rd", " Road", v, flags=_I)
    for abbr, word, extra in (("mn", "Main", None), ("crs", "Cross", "cros")):
        if word not in v:
            if re.search(rf"(th|st|nd|rd) {abbr}\.", v, _I):
                v = re.sub(rf"{abbr}\.", word, v, flags=_I)
            elif re.search(rf"(th|st|nd|rd) {abbr}", v, _I):
                v = re.sub(abbr, word, v, flags=_I)
            elif extra and re.search(extra, v, _I):
                v = re.sub(abbr, word, v, flags=_I)
        if f"{word} Road" not in v:
            v = v.replace(word, f"{word} Road")
    if "Road" in v:
        v = v[: v.index("Road") + 4]
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request):
    folder = data_dir(request.param)
    return folder, pq.read_table(f"{folder}/osm_node.parquet").to_pylist(), pq.read_table(f"{folder}/osm_way.parquet").to_pylist()


def test_corrected_tag_rows(spark, raw):
    folder, nodes, ways = raw
    assert rows_of(shaping.shape_node_tags_corrected(spark, folder)) == corrected_tags(nodes, False)
    assert rows_of(shaping.shape_way_tags_corrected(spark, folder)) == corrected_tags(ways, True)


def test_corrected_cuisines(spark, raw):
    folder, nodes, _ = raw
    tags = corrected_tags(nodes, False)
    food = {i for (i, _, v, _), _ in tags.items() if v in ("restaurant", "cafe", "fast food") and i is not None}
    counts = Counter()
    for (i, key, v, _), n in tags.items():
        if key == "cuisine" and i in food:
            counts[v] += n
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, (kv[0] or "").encode("utf-8")))[:10]
    got = [tuple(r) for r in reports.top_cuisines_corrected(spark, folder).collect()]
    assert got == top


def test_street_name_changes(spark, raw):
    folder, nodes, ways = raw
    counts = Counter()
    for rows, is_way in ((nodes, False), (ways, True)):
        for r in rows:
            tags = r["tags"] or []
            highway = any(t["k"] == "highway" for t in tags)
            for t in tags:
                if t["v"] is not None and (t["k"] == "addr:street" or (is_way and t["k"] == "name" and highway)):
                    counts[trim(t["v"])] += 1
    expected = Counter()
    for v, n in counts.items():
        lit, cor = literal(v), corrected(v)
        if lit != v or cor != v:
            expected[(v, lit, cor, n)] += 1
    assert rows_of(cleaning.street_name_changes(spark, folder)) == expected
    assert expected
