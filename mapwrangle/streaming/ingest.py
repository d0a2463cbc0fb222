"""Ingest XML extract files as a stream, exactly once, into the five tables; and keep running
per-contributor element counts.

The source is a folder that extract files land in, as Parquet files of (file_id, file_name,
written_at, content) rows; Spark's file source picks up new files in landing order and records in
the checkpoint which files each micro-batch took.

Exactly-once writing: each micro-batch writes every table into its own ``ingest_batch=<id>``
partition with overwrite. A batch that is replayed after a crash (its commit not yet recorded in the
checkpoint) therefore replaces its own earlier partial output instead of adding to it, and a restart
resumes with the first batch not committed. Late files are simply new files: nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwrangle import schemas
from mapwrangle.functions.text import parse_long
from mapwrangle.operators.shaping import shape_all
from mapwrangle.sources import xml
from mapwrangle.sources.tables import run_concurrently
from mapwrangle.workspace import file_system, staging_dir

BATCH_COLUMN = "ingest_batch"
OUTPUTS = (*schemas.TABLE_NAMES, "malformed_files")


def read_landing_files(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream of extract files landing in ``folder`` (optionally only names matching ``pattern``, be they files or
    folders of files, as Spark writes tables)."""
    reader = spark.readStream.schema(schemas.EXTRACT_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def _write_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    spark = batch.sparkSession

    def writer(name: str, df: DataFrame):
        return lambda: df.write.mode("overwrite").parquet(f"{target}/{name}/{BATCH_COLUMN}={batch_id}")

    with staging_dir(spark, target) as staging:
        xml.by_element(xml.parse_documents(batch, ("node", "way"))).write.parquet(staging)
        parsed = spark.read.parquet(staging)
        outputs = shape_all(xml.scan_nodes(parsed), xml.scan_ways(parsed)) | {"malformed_files": xml.malformed_files(parsed)}
        run_concurrently(writer(n, df) for n, df in outputs.items())


def start_ingest(files: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query: each micro-batch of landed files is parsed once, shaped, and its
    rows written to ``<target>/<table>``. Returns the running ``StreamingQuery``."""
    writer = files.writeStream.foreachBatch(lambda df, i: _write_batch(df, i, target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One ingested table, all batches together (the batch column dropped)."""
    path = f"{target}/{name}"
    return spark.read.option("basePath", path).parquet(f"{path}/{BATCH_COLUMN}=*").drop(BATCH_COLUMN)


def ingested_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows held per ingested table, plus the malformed files set aside."""
    rows = []
    for name in OUTPUTS:
        try:
            n = read_ingested(spark, target, name).count()
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            n = 0
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, num bigint")


def contributor_counts(files: DataFrame) -> DataFrame:
    """Streaming aggregation of node and way elements per uid over well-formed files.

    The state holds one row per contributor id; no watermark is set, so files that land late still
    count in full.
    """
    parsed = xml.parse_documents(files, ("node", "way"))
    elements = parsed.select(
        F.explode(
            F.concat(
                F.transform(F.coalesce("node", F.array()), lambda e: F.struct(F.lit("node").alias("kind"), e["_uid"].alias("uid"))),
                F.transform(F.coalesce("way", F.array()), lambda e: F.struct(F.lit("way").alias("kind"), e["_uid"].alias("uid"))),
            )
        ).alias("e")
    ).select(F.col("e.kind").alias("kind"), parse_long(F.col("e.uid")).alias("uid"))
    counted = elements.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count_if(F.col("kind") == "node").alias("nodes"),
        F.count_if(F.col("kind") == "way").alias("ways"),
    )
    return counted.withColumn("total", F.col("nodes") + F.col("ways"))


def start_contributor_counts(files: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep the running per-uid counts under ``target``. Each micro-batch writes the complete result,
    taken from the checkpointed state, into its own ``ingest_batch=<id>`` folder; a replayed batch
    replaces only its own folder, so nothing is counted twice. :func:`read_contributor_counts` reads
    the newest complete result. Of the results that this stream wrote, the last two stay: the newest, and
    the one that readers may still have open."""
    written: list[int] = []

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")
        written.append(batch_id)
        while len(written) > 2:
            fs, make = file_system(df.sparkSession, target)
            fs.delete(make(f"{target}/{BATCH_COLUMN}={written.pop(0)}"), True)

    writer = contributor_counts(files).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_contributor_counts(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete per-uid counts written by :func:`start_contributor_counts`; none before anything landed."""
    schema = "uid bigint, nodes bigint, ways bigint, total bigint"
    fs, make = file_system(spark, target)
    if not fs.exists(make(target)):
        return spark.createDataFrame([], schema)
    batches = spark.read.option("basePath", target).schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(f"{target}/{BATCH_COLUMN}=*")
    newest = batches.agg(F.max(BATCH_COLUMN).alias("newest"))
    return batches.join(F.broadcast(newest), batches[BATCH_COLUMN] == newest["newest"]).select("uid", "nodes", "ways", "total")
