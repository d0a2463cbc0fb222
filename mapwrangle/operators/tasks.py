"""How many tasks to deal rows to, so that none needs more memory when there are more rows.

Ids shrink so much in a shuffle that Spark, which goes by bytes, puts very many of them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows for one task, about.
TASK_ROWS = 500_000
#: Parts in which the rows of one key are counted before they come together.
SHARES = 64


def tasks_for(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` to, about :data:`TASK_ROWS` each. Counts the rows."""
    return max(1, -(-rows.count() // TASK_ROWS))
