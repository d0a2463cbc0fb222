"""The five tables as catalog tables: create them when absent, load CSV exports into them.

Tables are Parquet tables in a database of the session catalog; on a cluster the database sits in
the shared warehouse or checkpoint folder, so every executor reads and writes the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapwrangle import schemas
from mapwrangle.functions.text import strip_quotes
from mapwrangle.sources.csv import read_csv


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str, buckets: int | None = None) -> None:
    """Create the five typed tables when absent; existing tables keep their rows and columns.

    With ``buckets``, new tables are bucketed on their join key (``schemas.BUCKET_KEYS``) into that
    many buckets, so later joins and aggregations on the key read co-located files instead of
    shuffling.
    """
    for name, schema in schemas.TABLES.items():
        clustered = f" CLUSTERED BY (`{schemas.BUCKET_KEYS[name]}`) INTO {buckets} BUCKETS" if buckets else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({schemas.ddl(schema)}) USING parquet{clustered}")


def table_columns(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, position, column_name, data_type`` of the five tables, from the catalog."""
    rows = []
    for name in schemas.TABLE_NAMES:
        for pos, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            rows.append((name, pos, col.name, col.dataType.lower()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def unquote(df: DataFrame) -> DataFrame:
    """Every string field loses its ASCII quote characters, as the table load stores them."""
    return df.select(
        *[
            strip_quotes(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def load_tables(
    spark: SparkSession, csv_folder: str, database: str, replace: bool = False, buckets: int | None = None
) -> None:
    """Load ``<csv_folder>/<name>`` into ``database.<name>`` for the five tables.

    Tables are created when absent (bucketed when ``buckets`` is given). By default the rows are
    appended; with ``replace`` each table's contents are replaced, so a repeated load leaves exactly
    one copy of the data.
    """
    create_tables(spark, database, buckets)
    for name, schema in schemas.TABLES.items():
        rows = unquote(read_csv(spark, f"{csv_folder.rstrip('/')}/{name}", schema))
        if buckets:
            # Dealt as the buckets are, so that each bucket's rows come from one task, in one file.
            rows = rows.repartition(buckets, schemas.BUCKET_KEYS[name])
        writer = rows.write.mode("overwrite" if replace else "append")
        if replace:
            writer.insertInto(f"`{database}`.`{name}`", overwrite=True)
        else:
            writer.insertInto(f"`{database}`.`{name}`")


def read_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{database}`.`{name}`") for name in schemas.TABLE_NAMES}
