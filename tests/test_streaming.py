"""Streaming ingest: stop and restart lose and repeat nothing; a replayed batch does not double."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapwrangle.functions.text import parse_long
from mapwrangle.plans import streams
from mapwrangle.sources.raw import read_extract_files
from mapwrangle.streaming import ingest
from tests.conftest import data_dir, rows_of


def _land(folder, rows, name):
    """Drop a group of extract files into the landing folder as one Parquet file."""
    src = pq.read_table(f"{data_dir('sf0.01')}/osm_extract_files.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=src.schema), os.path.join(folder, name))


@pytest.fixture()
def landing():
    files = pq.read_table(f"{data_dir('sf0.01')}/osm_extract_files.parquet").to_pylist()
    files.sort(key=lambda r: r["written_at"])
    root = tempfile.mkdtemp(prefix="mapwrangle-stream-")
    os.makedirs(f"{root}/landing")
    return root, files


def test_replayed_batch_replaces_its_own_output(spark, landing):
    root, files = landing
    batch = spark.createDataFrame(files, read_extract_files(spark, data_dir("sf0.01")).schema)
    ingest._write_batch(batch, 0, f"{root}/tables")
    once = ingest.read_ingested(spark, f"{root}/tables", "node_tags").count()
    ingest._write_batch(batch, 0, f"{root}/tables")
    assert ingest.read_ingested(spark, f"{root}/tables", "node_tags").count() == once > 0


def test_older_contributor_counts_are_removed(spark, landing):
    root, files = landing
    for i in range(4):
        _land(f"{root}/landing", files[i::4], f"part-{i}.parquet")
    stream = ingest.read_landing_files(spark, f"{root}/landing", files_per_batch=1)
    ingest.start_contributor_counts(stream, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    kept = {f for f in os.listdir(f"{root}/counts") if f.startswith(ingest.BATCH_COLUMN)}
    assert len(kept) == 2 and f"{ingest.BATCH_COLUMN}=0" not in kept
    whole = ingest.contributor_counts(read_extract_files(spark, data_dir("sf0.01")))
    assert rows_of(ingest.read_contributor_counts(spark, f"{root}/counts")) == rows_of(whole)


def test_nothing_landed_gives_no_counts(spark, landing):
    root, _ = landing
    assert streams.streaming_contributor_counts(spark, f"{root}/landing").collect() == []
