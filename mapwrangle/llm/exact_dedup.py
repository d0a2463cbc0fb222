"""Removing documents with equal texts by two passes of Bloom filters.

The first pass gives every text's hash one of many cells and counts the texts per cell, combined in every
task before the counts move. Most cells hold one text, which is thereby known to be unique. The others are
entered in a Bloom filter of bounded size, which is broadcast. In the second pass each document looks itself up
there: one that isn't found passes straight through, and only the rest is shuffled and grouped by its full
digest. A filter that is too small for its cells lets more documents through to the shuffle, and changes no
result. All steps are built-in functions.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.llm.storage import stored

#: Cells of the first filter for each document.
CELLS = 32
#: Bits of one bitmap of the second filter: the size that Spark's bitmap functions make.
BITMAP = 8 * 4096
#: Bits of the second filter for each cell that holds several texts, and how many of them the cell sets.
BITS, PLACES = 16, 4
#: Groups with at least this share of the shuffled rows are looked up by broadcast; so there can't be more than its inverse.
LARGE = 0.001


def digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text with A-Z in lower case, in hexadecimal; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def _places(cell: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(cell, F.lit(i)), F.lit(BITMAP)) for i in range(PLACES)]


def _crowded(cells: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The second filter: bitmaps ``(number, bits)`` with the cells of ``cells(cell)`` that occur twice or more,
    and how many bitmaps share the cells."""
    crowded = stored(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell"), "crowded-cells")
    bitmaps = max(1, min(BITS * crowded.count(), 8 * max_bytes) // BITMAP)
    numbered = crowded.select(F.pmod(F.xxhash64("cell"), F.lit(bitmaps)).alias("number"), F.explode(F.array(*_places(F.col("cell")))).alias("place"))
    # The numbers move before they become bitmaps, so that each bitmap is made by one task only.
    return numbered.repartition("number").groupBy("number").agg(F.bitmap_construct_agg("place").alias("bits")), bitmaps


def _holds(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_filter_bytes: int = 32 << 20) -> DataFrame:
    """``(doc, digest, keep_id, group_size, kept)`` for every row of ``docs``; ``doc`` is the whole row as a struct.

    Texts are equal if they are identical once A-Z are in lower case; a null text is an empty one. Of equal
    texts the row with the largest id is ``kept``, one of them if several rows share it; ``keep_id`` is its id.
    A row without an id is kept only if no equal one has any. ``max_filter_bytes`` bounds what is broadcast.
    """
    # Texts that are equal but for the case of A-Z are also equal in lower case, which is faster to make.
    hashed = F.xxhash64(F.lower(F.coalesce(F.col(text), F.lit(""))))
    cell = F.shiftrightunsigned(hashed, 64 - min(63, math.ceil(math.log2(CELLS * max(1, docs.count())))))
    crowded, bitmaps = _crowded(docs.select(cell.alias("cell")), max_filter_bytes)
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("text"), cell.alias("cell"))
    found = rows.withColumn("number", F.pmod(F.xxhash64("cell"), F.lit(bitmaps))).join(F.broadcast(crowded), "number", "left")
    repeated = F.coalesce(reduce(Column.__and__, (_holds(F.col("bits"), p) for p in _places(F.col("cell")))), F.lit(False))

    unique = found.where(~repeated).select("doc", digest(F.col("text")).alias("digest"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    # Stored with numbers that tell equal rows apart, and so stay the same when a task runs again.
    maybe = stored(found.where(repeated).select("doc", "id", digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")), "possibly-repeated")
    groups = stored(maybe.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size")), "groups")
    large = groups.where(F.col("group_size") >= max(2, math.ceil(LARGE * maybe.count())))
    marked = maybe.join(F.broadcast(large), "digest").unionByName(maybe.join(F.broadcast(large.select("digest")), "digest", "left_anti").join(groups, "digest"))
    return unique.union(marked.select("doc", "digest", "last.id", "group_size", F.col("row") == F.col("last.row")))
