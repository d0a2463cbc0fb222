"""Counting and top-k helpers shared by the reports.

Counts group with partial (map-side) aggregation, so a key holding a large share of the rows leaves
each task as one partial count; the top-k cut then runs as ``TakeOrderedAndProject``, which keeps k
rows per task and merges those, never sorting the whole input. Ties are broken by the group key in
code-point order with nulls first, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``num``: the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("num"))


def contains_ignoring_ascii_case(c: Column, text: str) -> Column:
    """Substring test that folds ASCII case only."""
    return c.rlike("(?i)\\Q" + text + "\\E")


def top_k(counts: DataFrame, key: str, k: int, num: str = "num") -> DataFrame:
    """The k rows with the largest ``num``; ties by ``key`` ascending, nulls first."""
    return counts.orderBy(F.col(num).desc(), F.col(key).asc_nulls_first()).limit(k)


def top_counts(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most frequent values of ``key`` with their row counts ``num``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("num"))
    return top_k(counts, key, k)


def latest_version(rows: DataFrame, key: str = "id", version: str = "version", *values: str) -> DataFrame:
    """Per ``key``, the ``values`` of its row with the highest numeric version.

    Rows equal in key and version are copies of one another, so each value can be taken with its own
    ``max_by``; with primitive values and a numeric ordering the aggregation stays hash-based and
    combines partially in every task.
    """
    v = F.col(version).try_cast("bigint")
    return rows.groupBy(key).agg(*[F.max_by(F.col(c), v).alias(c) for c in values])
