"""From raw documents to packed training sequences, in stages that each write a table.

A stage takes the session, its documents and the folder of the corpus tables, and returns what it keeps
with the columns it got; the last one returns the packed pieces. Stages hand over Parquet tables, so a run
that loses executors goes on from the last finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwrangle.llm.decontamination import find_passages
from mapwrangle.llm.line_dedup import drop_repeated_lines
from mapwrangle.llm.packing import pack
from mapwrangle.llm.quality_rules import clean_lines
from mapwrangle.llm.simhash import near_duplicates
from mapwrangle.llm.storage import stored


#: Words as the quality rules count them, and how many a document has at least.
WORD, MIN_WORDS = r"[^\x20\x09-\x0D]+", 50
#: A column name that no documents have.
KEY = "__row_key"


def _with_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``doc`` with the new ``text`` and its length."""
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in columns))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that fail a rule, and documents that fail or lose too much."""
    return _with_text(clean_lines(docs).where("kept"), docs.columns)


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that 10 documents or more share, but for their first occurrence, so that one copy of a
    text stays whole however often the text is repeated. What is left of the others goes if it is too short."""
    found = drop_repeated_lines(docs, min_docs=10, keep_first=True)
    long_enough = F.regexp_count("text", F.lit(WORD)) >= MIN_WORDS
    return _with_text(found.where((F.col("n_dropped") == 0) | long_enough), docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id, rows without one last."""
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, max_bits=2)
    classes = found.select(F.col("doc_id").alias("key"), "component_id").distinct()
    rows = stored(docs.groupBy(key.alias("key")).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n")), "row-keys")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "n")).alias("first")
    stays = stored(rows.join(classes, "key").groupBy("component_id").agg(first).select("first.key", "first.n"), "first-copies")
    gone = rows.join(stays, "key", "left_anti").select("key").union(stays.where("n > 1").select("key"))
    keyed = docs.withColumn(KEY, key)
    kept = keyed.join(stored(gone.withColumnRenamed("key", KEY), "copies"), KEY, "left_anti").select(docs.columns)
    repeated = stays.where("n > 1").select(F.col("key").alias(KEY))
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns))


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_passages(docs, benchmark, width=10).where("n_hit = 0").select("doc.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents' tokens, which come along as ``ids``, into sequences of at most 2048."""
    return pack(docs, capacity=2048, with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
