"""The stored tables as Parquet folders: write them, read them back, count them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwrangle import schemas

SCHEMAS = schemas.TABLES | schemas.RELATION_TABLES


def run_concurrently(actions: Iterable[Callable[[], None]], threads: int = 5) -> None:
    """Run independent Spark actions from a few driver threads, so that small jobs share the cluster
    instead of queueing; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def write_tables(tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists") -> None:
    """Write each table to ``<folder>/<name>``. By default an existing table is an error; pass
    ``overwrite`` to replace earlier content or ``append`` to add to it. The writes are independent
    jobs and run concurrently."""
    def writer(name: str, df: DataFrame) -> Callable[[], None]:
        cols = [f.name for f in SCHEMAS[name].fields]
        return lambda: df.select(*cols).write.mode(mode).parquet(f"{folder.rstrip('/')}/{name}")

    run_concurrently(writer(n, df) for n, df in tables.items())


def read_tables(spark: SparkSession, folder: str, names=schemas.TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: spark.read.schema(SCHEMAS[n]).parquet(f"{folder.rstrip('/')}/{n}") for n in names}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, num`` for each table; Parquet answers a plain count from file footers."""
    counts: dict[str, int] = {}

    def counter(name: str, df: DataFrame) -> Callable[[], None]:
        return lambda: counts.__setitem__(name, df.count())

    run_concurrently(counter(n, df) for n, df in tables.items())
    return spark.createDataFrame([(n, counts[n]) for n in tables], "table_name string, num bigint")


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, num bigint").select(
        "table_name", F.col("num").cast("bigint")
    )


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Register each table as a temporary view (``<prefix><name>``) for ad hoc ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
