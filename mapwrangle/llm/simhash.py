"""Near-duplicate documents by SimHash fingerprints, linked through per-segment bit counts.

A fingerprint's 64 bits are cut into 16 segments of 4 bits. The vector of set bits per segment is a
point on a grid, and the Manhattan distance between two such points never exceeds the number of
differing bits. Two points within distance 2r share a grid cell within r of both, so each fingerprint
is entered in the cells within r of its own and fingerprints are compared only within a cell. Cells
that hold more than two fingerprints are split on: their fingerprints are entered again in a grid of
single-bit segments, whose cells hold at most 65 fingerprints (for 2 bits), all of them close. No step
compares all pairs of a large group, and none drops a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwrangle.operators.components import connected_components
from mapwrangle.llm.storage import stored

BLOCK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit fingerprint of a UTF-8 text as a signed integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)] if words else [])
    ones, n = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(g, 42) for g in islice(grams, BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [simhash(t.as_py(), shingle) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs(doc_id, text)``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Each run of ``shingle``
    words counts as often as it occurs; a shorter text is one shingle."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, fingerprint long")


def _counts(x: Column) -> Column:
    """Set bits of each 4-bit segment, as the 4-bit segments of one number."""
    odd, pairs = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    a, b = x.bitwiseAND(odd), F.shiftrightunsigned(x, 1).bitwiseAND(odd)
    two = a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))
    return two.bitwiseAND(pairs) + F.shiftrightunsigned(two, 2).bitwiseAND(pairs)


def _count_steps(c: Column) -> Column:
    """Grid points at Manhattan distance 1 or less from ``c``."""
    steps = [c]
    for k in range(0, 64, 4):
        digit = F.shiftrightunsigned(c, k).bitwiseAND(F.lit(15))
        steps += [F.when(digit < 4, c + F.lit(1 << k)), F.when(digit > 0, c - F.lit(1 << k))]
    return F.array_compact(F.array(*steps))


def _bit_steps(c: Column) -> Column:
    """The same on the grid of single-bit segments: ``c`` with at most one bit changed."""
    return F.array(c, *(c.bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0))) for k in range(64)))


def _cells(points: DataFrame, start: Column, steps, radius: int) -> DataFrame:
    cells = points.withColumn("cell", start)
    for step in range(radius):
        cells = cells.withColumn("cell", F.explode(steps(F.col("cell"))))
        cells = cells.distinct() if step else cells
    return cells


def links(points: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(a, b)``: links that join all ``points(node, fingerprint)`` within ``max_bits`` of each other,
    directly or through other points. Fingerprints must be distinct and ``max_bits`` even."""
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be an even number")
    point, radius = F.struct("node", "fingerprint"), max_bits // 2
    close = F.bit_count(F.col("p.fingerprint").bitwiseXOR(F.col("q.fingerprint"))) <= max_bits
    link = (F.col("p.node").alias("a"), F.col("q.node").alias("b"))

    grid = _cells(points, _counts(F.col("fingerprint")), _count_steps, radius)
    shared = stored(grid.groupBy("cell").agg(F.count("*").alias("n"), F.min(point).alias("p"), F.max(point).alias("q")).where("n > 1"), "cells")
    crowded = grid.join(shared.where("n > 2").select("cell"), "cell", "left_semi").select("node", "fingerprint").distinct()
    fine = _cells(crowded, F.col("fingerprint"), _bit_steps, radius).groupBy("cell").agg(F.collect_list(point).alias("all"))
    stars = fine.where(F.size("all") > 1).select(F.array_min("all").alias("p"), F.explode("all").alias("q"))
    return shared.where("n = 2").where(close).select(*link).union(stars.where("p.node <> q.node").where(close).select(*link))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits. Texts without words, null ones included, have fingerprint 0 and are linked like any other.
    Repeated rows and rows that share an id come back as often as they went in. A row without an id
    takes part, and its component_id is null if no row with an id is reachable through it.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "points")
    roots = connected_components(links(points.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    linked = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked = stored(linked, "linked")
    # Stored before the join, so that Spark can split the rows of a very large class there.
    first = stored(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "first-ids")
    found = linked.join(first, "root").select("fingerprint", "component_id")
    return prints.join(stored(found, "classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")
