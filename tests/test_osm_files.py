"""Reading .osm files from disk: whole documents, and one large file split into byte ranges."""

import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mapwrangle.operators import quality
from mapwrangle.plans import jobs
from tests.conftest import data_dir


def _rows(df, drop):
    def norm(x):
        if isinstance(x, list):
            return tuple(norm(v) for v in x)
        if hasattr(x, "asDict"):
            return tuple(norm(v) for v in x)
        return x

    rows = df.drop(drop) if drop else df
    return Counter(tuple(norm(v) for v in r) for r in rows.collect())


@pytest.fixture(scope="module")
def extract_folder():
    """The sf0.01 extract documents written out as .osm files, plus one large file holding all
    their elements in one document."""
    root = tempfile.mkdtemp(prefix="mapwrangle-osm-")
    os.makedirs(f"{root}/files")
    docs = pq.read_table(f"{data_dir('sf0.01')}/osm_extract_files.parquet").to_pylist()
    bodies = []
    for d in docs:
        with open(f"{root}/files/{d['file_id']}.osm", "w", encoding="utf-8") as f:
            f.write(d["content"])
        inner = re.sub(r"^.*?<bounds[^>]*/>", "", d["content"], flags=re.S)
        bodies.append(inner.rsplit("</osm>", 1)[0])
    with open(f"{root}/large.osm", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6">\n')
        f.write("".join(bodies))
        f.write("</osm>\n")
    return root


def _node(i, **changes):
    values = {"id": i, "lat": "12.9", "lon": "77.5", "user": "a -->", "uid": "7", "version": "1", "changeset": "3", "timestamp": "2016-01-01T00:00:00Z"}
    return "<node " + " ".join(f'{k}="{v}"' for k, v in (values | changes).items()) + "/>"


# Made up for these tests: elements in comments, long and short, and files that are broken on purpose.
COMMENTED = f"<osm><!-- {_node(1, user='b')} -->{_node(2)}<!-- <node id='3'> {'x' * 500} <way id='4'> -->\n{_node(5)}<way id='6'><!--</way>--><nd ref='2'/></way></osm>\n<!-- end -->"
BROKEN = {
    "no end": f"<osm>{_node(1)}{_node(2)}",
    "cut off in an element": f"<osm>{_node(1)}<way id='2'><nd ref",
    "text after the root": f"<osm>{_node(1)}</osm> more",
    "a second root": f"<osm>{_node(1)}</osm><osm>{_node(2)}</osm>",
    "no quote": f"<osm>{_node(1)}<node id=2/>{_node(3)}</osm>",
    "an open comment": f"<osm>{_node(1)}<!-- {_node(2, user='b')}</osm>",
    "empty": "",
}


@pytest.mark.parametrize("fault", BROKEN)
def test_broken_file_is_reported_and_nothing_stored(spark, tmp_path, fault):
    (tmp_path / "a.osm").write_text(BROKEN[fault])
    for split_bytes in (60, 1 << 20):
        with pytest.raises(jobs.MalformedFileError, match="not well-formed"):
            jobs.osm_file_to_tables_at(spark, f"{tmp_path}/a.osm", f"{tmp_path}/out", split_bytes=split_bytes)
    assert not os.path.exists(tmp_path / "out") or not os.listdir(tmp_path / "out")


def test_strict_load_of_a_file_fails_on_an_invalid_element(spark, tmp_path):
    (tmp_path / "a.osm").write_text(f"<osm>{_node(1)}{_node('x2')}</osm>")
    with pytest.raises(quality.ValidationError, match="'id'"):
        jobs.osm_file_to_tables(spark, f"{tmp_path}/a.osm", f"{tmp_path}/strict", strict=True)
    found = jobs.osm_file_to_tables(spark, f"{tmp_path}/a.osm", f"{tmp_path}/out")
    assert {r.table_name: r.num for r in found.collect()} == {
        "node": 1, "node_tags": 0, "way": 0, "way_nodes": 0, "way_tags": 0, "rejected_node": 1, "rejected_way": 0,
    }
