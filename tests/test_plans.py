"""Plan shape: cleaning and reports stay in the JVM, and the street cleaner stays small."""

import re

from pyspark.sql import functions as F

from mapwrangle.__main__ import available_jobs
from mapwrangle.operators.shaping import CORRECTED, shape_node_tags, shape_way_tags
from mapwrangle.plans import reports
from mapwrangle.sources.raw import read_nodes, read_ways
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_cleaning_or_reports(spark):
    folder = data_dir("sf0.001")
    frames = [
        shape_node_tags(read_nodes(spark, folder)),
        shape_way_tags(read_ways(spark, folder), CORRECTED),
        reports.top_cuisines(spark, folder),
        reports.busiest_node_locations(spark, folder),
        reports.contributor_ranking(spark, folder),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_street_cleaner_plan_is_bounded_under_a_filter(spark):
    tags = shape_node_tags(read_nodes(spark, data_dir("sf0.001")))
    plain = tags._jdf.queryExecution().optimizedPlan().toString()
    # One regexp_replace per replacement rule of the nine steps, and one more copy at most when a
    # filter on the cleaned value is pushed below the cleaning.
    assert len(re.findall("regexp_replace", plain)) <= 12
    filtered = tags.where(F.col("value").rlike("(?i)bank"))
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("regexp_replace", plan)) <= 24


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(reports.count_ways(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<>" in plan or "ReadSchema: struct<id" in plan
    tags_plan = _plan(reports.top_banks(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<tags:array<struct<k:string,v:string>>>" in tags_plan
    assert "PushedFilters: [IsNotNull(tags)]" in tags_plan


def test_busiest_nodes_broadcasts_only_the_cut(spark):
    plan = _plan(reports.busiest_nodes(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastExchange" in plan


def test_command_line_lists_every_job():
    jobs = available_jobs()
    for name in ("top_amenities", "elements_to_tables", "incremental_extract_ingest", "scan_by_kind", "way_lengths"):
        assert name in jobs
    assert "stored_tables" not in jobs
