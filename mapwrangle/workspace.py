"""Where jobs put the tables and progress logs they write.

Written tables live in the shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor can read them and a lost executor costs nothing. The setting is read from the session; only a
local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which is unique to the running application."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext: use the configured folder with the
        # application's id, which is just as unique.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return f"{configured.rstrip('/')}/{spark.conf.get('spark.app.id', 'mapwrangle')}"
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="mapwrangle-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def resumable_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for a job that goes on where an earlier application stopped: the same for every
    application with the same ``spark.checkpoint.dir``. Without that setting it lasts for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{configured.rstrip('/')}/mapwrangle/{job}/{_digest(source)}"


def _digest(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for one job's outputs inside the shared folder; jobs over different source folders
    (and their streaming checkpoints) never share one."""
    base = f"{shared_dir(spark)}/mapwrangle/{job}"
    if source is None:
        return base
    return f"{base}/{_digest(source)}"


@contextmanager
def staging_dir(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder of this run's own under ``folder``, removed with all it holds when the block ends."""
    path = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared folder and read from there, which cuts its
    lineage: executors that are lost later cost nothing that is already stored."""
    path = f"{shared_dir(df.sparkSession)}/mapwrangle/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and a function that makes its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make
