"""Counts by id are spread over more tasks when there are more rows, also the rows of a single busy id."""

from mapwrangle import schemas
from mapwrangle.operators import quality, tasks


def test_foreign_keys_are_checked_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 20)
    ids = spark.range(100).select("id")
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    tables |= {"node": ids, "way_nodes": spark.range(150).selectExpr("cast(null as long) as id", "least(id, 120) as node_id")}
    found = quality.check_foreign_keys(tables)
    assert found.rdd.getNumPartitions() == 13  # 250 rows
    assert {tuple(r) for r in found.collect()} == {("way_nodes.node_id", i, 30 if i == 120 else 1) for i in range(100, 121)}
