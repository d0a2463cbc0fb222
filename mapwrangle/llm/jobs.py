"""One job per operator over a folder of corpus tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwrangle.llm import decontamination, exact_dedup, language_id, line_dedup, masked_lm, packing, phrases, quality_rules, sharding, simhash, storage, toxicity, warc, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over 3-word shingles and its class under links of 2 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that 10 documents or more share."""
    found = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), min_docs=10, keep_first=False)
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of 10 words or more from benchmark items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it survives line cleaning."""
    return quality_rules.clean_lines(_table(spark, folder, "documents")).select("doc.doc_id", "*").drop("doc", "text")


def size_bounded_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard; none holds over 16 MiB of text."""
    return sharding.assign_shards(_table(spark, folder, "documents"), max_bytes=16 << 20).drop("doc").withColumnRenamed("key", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probabilities of low quality and of toxicity, predicted in this order."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train(docs.join(labels, "doc_id"), ["low_quality", "toxic"])
    found = docs.select("doc_id", toxicity.category_probabilities(F.col("text"), chain).alias("p"))
    p = F.col("p")
    return found.select("doc_id", p[0].alias("p_low_quality"), p[1].alias("p_toxic"), (p[1] > 0.5).alias("toxic"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in sequences of at most 2048."""
    return packing.pack(_table(spark, folder, "documents"), capacity=2048).drop("island")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pseudo-likelihood under a network trained on all documents."""
    return masked_lm.score_documents(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives into the shared folder and reads them back."""
    path = storage.new_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path, max_bytes=16 << 20)
    return warc.read_archives(spark, path).drop("url", "html")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays of it."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language's documents."""
    return phrases.collocations(_table(spark, folder, "documents"), least=30, top=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of each embedding, in steps of 1/64, with the fit's quality beside them.

    The fit takes each distinct vector once. ``deviation``, the squared distance from the mean times n squared,
    is exact; it is null beyond 64 bits."""
    step = lambda c: F.floor(c.cast("double") * 64) + 1_000_000
    rows = whitening.usable(_table(spark, folder, "embeddings"), "embedding", below=1e17).select("vec_id", F.transform("embedding", step).alias("x"))
    distinct = storage.stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = whitening.fit(distinct, components=16)
    error = whitening.identity_error(distinct, fitted)
    shares = F.lit([float(v / fitted.total_variance) for v in fitted.variances]).cast("array<double>")
    found = rows.select("vec_id", fitted.squared_deviation(F.col("x")).alias("deviation"), F.posexplode(fitted.apply(F.col("x"))).alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
