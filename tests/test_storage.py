"""CSV round trips, table loads and reloads, and the validated job."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from mapwrangle import schemas, workspace
from mapwrangle.operators import quality
from mapwrangle.operators.reports import reference_counts
from mapwrangle.operators.shaping import shape_all
from mapwrangle.sources import catalog, csv, tables
from mapwrangle.sources.raw import read_nodes, read_ways
from mapwrangle.plans import jobs
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def shaped(spark):
    folder = data_dir("odd")
    return shape_all(read_nodes(spark, folder), read_ways(spark, folder))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mapwrangle-test-")


def test_csv_round_trip_is_lossless(spark, shaped, scratch):
    awkward = spark.createDataFrame(
        [(1, "k", None, "regular"), (2, "k", "", "regular"), (3, "k", ' a,b "q" \n x ', "t"), (4, "k", "ರಸ್ತೆ 007", "t"), (5, None, "\\", None)],
        schemas.TAG_ROW,
    )
    tables_ = dict(shaped, node_tags=shaped["node_tags"].unionByName(awkward))
    csv.export_tables(tables_, scratch)
    for name, df in tables_.items():
        back = csv.read_csv(spark, f"{scratch}/{name}", schemas.TABLES[name])
        assert back.columns == df.columns
        assert rows_of(back) == rows_of(df), name


def test_csv_header_and_replacement(spark, shaped, scratch):
    csv.export_tables(shaped, scratch)
    with pytest.raises(Exception, match="already exists"):
        csv.export_tables({"way_nodes": shaped["way_nodes"]}, scratch)
    csv.export_tables({"way_nodes": shaped["way_nodes"].limit(3)}, scratch, mode="overwrite")
    parts = [p for p in os.listdir(f"{scratch}/way_nodes") if p.startswith("part-")]
    lines = "".join(open(f"{scratch}/way_nodes/{p}", encoding="utf-8").read() for p in parts).splitlines()
    assert lines[0] == "id,node_id,position"
    assert csv.read_csv(spark, f"{scratch}/way_nodes", schemas.WAY_NODE).count() == 3


def test_import_matches_columns_by_header(spark, scratch):
    df = spark.createDataFrame([("v1", "t", 5, "k")], "value string, type string, id long, key string")
    df.write.options(**csv.WRITE_OPTIONS).csv(f"{scratch}/x")
    assert [tuple(r) for r in csv.read_csv(spark, f"{scratch}/x", schemas.TAG_ROW).collect()] == [(5, "k", "v1", "t")]


def test_load_strips_quotes_and_reload_changes_nothing(spark, shaped, scratch):
    csv.export_tables(shaped, scratch)
    database = f"test_load_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, database, f"{scratch}/{database}.db")
    catalog.load_tables(spark, scratch, database)
    loaded = catalog.read_tables(spark, database)
    expected = catalog.unquote(shaped["node_tags"])
    assert rows_of(loaded["node_tags"]) == rows_of(expected)
    assert loaded["node_tags"].where(F.col("value").rlike("['\"]")).count() == 0
    assert shaped["node_tags"].where(F.col("value").rlike("['\"]")).count() > 0
    catalog.load_tables(spark, scratch, database)
    assert loaded["way_nodes"].count() == 2 * shaped["way_nodes"].count()
    catalog.load_tables(spark, scratch, database, replace=True)
    catalog.load_tables(spark, scratch, database, replace=True)
    for name, df in catalog.read_tables(spark, database).items():
        assert df.count() == shaped[name].count(), name


def test_bucketed_tables_aggregate_without_shuffle(spark, shaped, scratch):
    csv.export_tables(shaped, f"{scratch}/csv")
    database = f"test_bucketed_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, database, f"{scratch}/{database}.db")
    catalog.load_tables(spark, f"{scratch}/csv", database, buckets=4)
    catalog.load_tables(spark, f"{scratch}/csv", database, replace=True, buckets=4)
    assert all(len(t.inputFiles()) <= 4 for t in catalog.read_tables(spark, database).values())
    loaded = catalog.read_tables(spark, database)
    for name, df in loaded.items():
        assert df.count() == shaped[name].count(), name
    counts = reference_counts(loaded["way_nodes"])
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert rows_of(counts) == rows_of(reference_counts(shaped["way_nodes"]))


def test_create_tables_keeps_existing_rows(spark, shaped, scratch):
    database = f"test_create_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, database, f"{scratch}/{database}.db")
    shaped["way"].write.saveAsTable(f"{database}.way")
    catalog.create_tables(spark, database)
    catalog.create_tables(spark, database)
    assert spark.table(f"{database}.way").count() == shaped["way"].count()
    assert spark.table(f"{database}.node").count() == 0
    cols = catalog.table_columns(spark, database).collect()
    assert len(cols) == 25
    assert ("way_nodes", 3, "position", "int") in [tuple(r) for r in cols]


def test_written_tables_replace_and_append(spark, shaped, scratch):
    tables.write_tables(shaped, scratch)
    with pytest.raises(Exception, match="already exists"):
        tables.write_tables({"way": shaped["way"]}, scratch)
    tables.write_tables(shaped, scratch, mode="overwrite")
    assert tables.read_tables(spark, scratch)["way_tags"].count() == shaped["way_tags"].count()
    tables.write_tables({"way": shaped["way"]}, scratch, mode="append")
    assert tables.read_tables(spark, scratch, ["way"])["way"].count() == 2 * shaped["way"].count()


def test_strict_validation_names_the_error(spark):
    raw = read_nodes(spark, data_dir("odd"))
    with pytest.raises(quality.ValidationError, match=r"table '(node|node_tags)'.*field '\w+' has error '(required|integer|float)'"):
        quality.validate_or_fail(raw, strict=True)
    clean = raw.where(quality.is_valid_node())
    assert quality.validate_or_fail(clean, strict=True).count() == clean.count()


def test_strict_load_writes_nothing_on_a_violation(spark, scratch):
    folder = data_dir("odd")
    with pytest.raises(quality.ValidationError):
        jobs.elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), f"{scratch}/tables", strict=True)
    assert not os.path.exists(f"{scratch}/tables")
    raw_nodes = read_nodes(spark, folder).where(quality.is_valid_node())
    raw_ways = read_ways(spark, folder).where(quality.is_valid_way())
    jobs.elements_to_tables_at(raw_nodes, raw_ways, f"{scratch}/tables", strict=True)
    assert tables.read_tables(spark, f"{scratch}/tables")["node"].count() == raw_nodes.count()


def test_quarantine_keeps_rejected_rows_with_reasons(spark):
    folder = data_dir("odd")
    out = jobs.job_dir(spark, f"test_validated_{uuid.uuid4().hex[:8]}")
    counts = jobs.validated_elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), out)
    rejected = spark.read.parquet(f"{out}/rejected_way")
    assert counts["rejected_way"] == rejected.count() > 0
    assert rejected.where(F.size("violations") == 0).count() == 0
    violations = quality.way_violations(read_ways(spark, folder)).select("id").distinct().count()
    assert rejected.select("id").distinct().count() == violations


def test_files_of_one_export_must_agree_on_their_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,key,value,type\n1,name,x,regular\n")
    (tmp_path / "b.csv").write_text("id,value,key,type\n2,y,name,regular\n")
    both = csv.read_csv(spark, str(tmp_path), schemas.TABLES["node_tags"])
    with pytest.raises(Exception, match="(?i)header"):
        both.collect()
    assert [tuple(r) for r in csv.read_csv(spark, str(tmp_path / "b.csv"), schemas.TABLES["node_tags"]).collect()] == [(2, "name", "y", "regular")]


def test_resuming_jobs_find_their_folder_again(spark):
    before = spark.conf.get("spark.checkpoint.dir", None)
    if before:
        assert workspace.resumable_dir(spark, "job", "/in").startswith(before)
    assert workspace.resumable_dir(spark, "job", "/in") == workspace.resumable_dir(spark, "job", "/in/")
    assert workspace.resumable_dir(spark, "job", "/in") != workspace.resumable_dir(spark, "job", "/other")


def test_reload_reads_compressed_csv(spark, shaped):
    held = {r.table_name: r.num for r in jobs.reload_tables(spark, data_dir("odd")).collect()}
    assert held == {name: df.count() for name, df in shaped.items()}
    names = spark.read.format("binaryFile").load(f"{workspace.job_dir(spark, 'reload_tables', data_dir('odd'))}/csv/*").select("path").collect()
    assert names and all(r.path.endswith(".csv.gz") for r in names)
