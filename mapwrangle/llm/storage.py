"""Intermediate tables, written to the folder that all executors share.

A written table cuts the lineage: executors that are lost later cost nothing that is already stored.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.workspace import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run's own, not yet made, in the shared folder."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and a function that makes its path objects."""
    jvm = spark.sparkContext._jvm
    make = jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make
