"""Shards of bounded size by extendible hashing.

Shards are named by the leading bits of their rows' hashed keys. A bucket that holds too many bytes splits
on one more bit; all others stay as they are, so shards end at different depths. Instead of splitting in
turns, the bytes of fine cells are summed up for all depths at once, and each cell belongs to the
shallowest bucket that fits. The cells with their shards are the directory: a key's shard is found by the
leading bits of its hash. All steps are groupings and joins of built-in functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.llm.storage import stored

BITS = 63
#: The directory has about so many cells for each shard.
CELLS = 64


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", content: str = "text") -> DataFrame:
    """``(key, doc, shard, n_bytes, shard_bytes)`` for every row of ``docs``; ``doc`` is the whole row as a
    struct, so that the shards can be written from the result.

    ``shard`` is the string of leading hash bits; it is empty if everything fits one shard. No shard has
    more than ``max_bytes`` of ``content`` in UTF-8, but for single rows that do by themselves. A null
    content has no bytes, a null key is a key. Rows of one key share a shard unless they are too many: once
    the key's own bits are used up, bits drawn for each row follow.
    """
    row = (F.coalesce(F.octet_length(content), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(F.col(key)).alias("h"), F.xxhash64(F.monotonically_increasing_id()).alias("own"))
    rows = stored(docs.select(F.col(key).alias("key"), F.struct("*").alias("doc"), *row), "rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    width = min(20, math.ceil(math.log2(max(1, total / max_bytes) * CELLS)))
    done, rest = [], rows.withColumn("shard", F.lit(""))
    for bits, used in [("h", n) for n in range(0, BITS, width)] + [("own", n) for n in range(0, BITS, width)]:
        rest = rest.withColumn("cell", F.shiftrightunsigned(F.shiftleft(F.col(bits), used), 64 - width))
        directory = stored(_directory(rest, width, max_bytes), "directory")
        found = rest.join(directory, ["shard", "cell"])
        done.append(found.where("fits").select("key", "doc", F.concat("shard", "bits").alias("shard"), "n_bytes", "shard_bytes"))
        if directory.where("not fits").isEmpty():
            break
        rest = found.where("not fits").select("key", "doc", "n_bytes", "h", "own", F.concat("shard", "bits").alias("shard"))
    return reduce(DataFrame.union, done)


def _directory(rows: DataFrame, width: int, max_bytes: int) -> DataFrame:
    """``(shard, cell, bits, shard_bytes, fits)``: for each cell the shallowest bucket that fits, given by
    the bits that follow ``shard``, or the cell itself if none does."""
    cells = rows.groupBy("shard", "cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(width))))
    bits = F.substring(F.lpad(F.bin("cell"), width, "0"), F.lit(1), F.col("depth"))
    levels = levels.withColumn("bits", bits)
    fits = (F.sum("n_bytes") <= max_bytes) | (F.sum("n_rows") == 1)
    buckets = levels.groupBy("shard", "bits").agg(F.sum("n_bytes").alias("shard_bytes"), fits.alias("fits"))
    bucket = F.struct((~F.col("fits")).alias("over"), F.when(F.col("fits"), F.col("depth")).otherwise(-F.col("depth")).alias("rank"), "bits", "shard_bytes")
    best = levels.join(buckets, ["shard", "bits"]).groupBy("shard", "cell").agg(F.min(bucket).alias("b"))
    return best.select("shard", "cell", "b.bits", "b.shard_bytes", (~F.col("b.over")).alias("fits"))
