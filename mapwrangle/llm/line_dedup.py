"""Removing lines that many documents share. They are found without moving the text.

Only hashes of the lines are sorted, by key, then document, then position, and range-partitioned in that
order, so that a very common line spreads over several partitions. Each partition streams through its
runs of equal keys and names the lines to drop. A run at a partition's edge may go on next door; it
holds back its first few rows, which are settled once the counts of both sides are known. What comes out
is one compressed bitmap per document that loses lines, with a set bit for every line that stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from mapwrangle.llm.storage import stored

WHITE_SPACE = b"\t\n\x0b\x0c\r "
KEY = ["hi", "lo"]
LINE = ["doc", "row", "position", "n_lines"]
SCHEMA = "hi long, lo long, doc long, row long, position long, n_lines long"


def _identity(doc_id: str, text: str) -> list[Column]:
    """Two numbers that tell documents apart; rows equal in id and text are one document. Rows without an id come last."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row")]


def _lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, positions, totals = [], [], [], []
        for i, text in enumerate(batch.column(2)):
            lines = (text.as_py() or b"").lower().split(b"\n")
            for position, line in enumerate(lines):
                key = line.strip(WHITE_SPACE)
                if len(key) >= min_chars and (min_chars < 2 or len(key.decode(errors="replace")) >= min_chars):
                    digests.append(xxhash.xxh3_128_digest(key))
                    rows.append(i)
                    positions.append(position)
                    totals.append(len(lines))
        key = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        rows = np.array(rows, np.int64)
        ids = [batch.column(c).to_numpy()[rows] for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x), pa.int64()) for x in (key[:, 0], key[:, 1], *ids, positions, totals)], KEY + LINE)


def _changes(frame: pd.DataFrame, columns: list[str]) -> np.ndarray:
    values = frame[columns].to_numpy()
    return np.r_[True, (values[1:] != values[:-1]).any(1)]


def _repeats(frames: Iterator[pd.DataFrame], min_docs: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Rows to drop, from rows sorted by key, document and position.

    ``sure`` is null where that is settled. The partition's first and last runs may go on next door: of
    each, either the first row comes with ``sure`` true, if this side alone has enough documents, or all
    of its few rows come with ``sure`` false.
    """
    first, held, done = True, None, None  # the open run: its rows while short of documents, then its first row
    for frame in frames:
        if done is not None:
            same = (frame[KEY].to_numpy() == done[KEY].to_numpy()).all(1)
            n = len(same) if same.all() else int(same.argmin())
            yield frame[:n].assign(sure=None)
            if n == len(frame):
                continue
            frame, done, first = frame[n:], None, False
        frame = frame if held is None else pd.concat([held, frame])
        if not len(frame):
            continue
        starts = _changes(frame, KEY)
        run = np.cumsum(starts) - 1
        enough = np.bincount(run, _changes(frame, [*KEY, "doc", "row"])) >= min_docs
        at_edge = first & (run == 0)
        yield frame[enough[run] & (~starts | ((not keep_first) & ~at_edge))].assign(sure=None)
        if first and enough[0]:
            yield frame[:1].assign(sure=True)
        elif first and run[-1] > 0:
            yield frame[at_edge].assign(sure=False)
        first = first and run[-1] == 0
        last = frame[run == run[-1]]
        held, done = (None, last[:1]) if enough[-1] else (last, None)
    if done is not None:
        yield done.assign(sure=True)
    if held is not None:
        yield held.assign(sure=False)


def line_bitmaps(docs: DataFrame, min_docs: int = 2, keep_first: bool = True, min_chars: int = 1) -> DataFrame:
    """``(doc, row, n_lines, n_dropped, keep)`` for the documents of ``docs(doc_id, text)`` that lose lines.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower case. Keys of at
    least ``min_chars`` characters that occur in at least ``min_docs`` documents lose all their lines, or
    all but the first by document id and position if ``keep_first``. ``keep`` is a compressed bitmap with
    one bit a line. A null text is one empty line. Rows equal in id and text count as one document.
    """
    rows = docs.select(*_identity("doc_id", "text"), F.col("text").cast("binary"))
    order = [*KEY, *LINE[:3]]
    lines = rows.mapInArrow(partial(_lines, min_chars=min_chars), SCHEMA).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(lines.mapInPandas(partial(_repeats, min_docs=min_docs, keep_first=keep_first), f"{SCHEMA}, sure boolean"), "repeated-lines")
    edge = found.where("sure is not null")
    keys = edge.groupBy(*KEY).agg(
        (F.max("sure") | (F.count_distinct("doc", "row") >= min_docs)).alias("drop"), F.min(F.struct(*LINE[:3])).alias("first")
    )
    settled = edge.join(keys.where("drop"), KEY)
    settled = settled.where(F.struct(*LINE[:3]) != F.col("first")) if keep_first else settled
    dropped = found.where("sure is null").select(*LINE).union(settled.select(*LINE))
    lost = dropped.groupBy("doc", "row").agg(F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("lost"))
    return lost.select("doc", "row", "n_lines", F.size("lost").cast("long").alias("n_dropped"), _bitmap("lost", "n_lines").alias("keep"))


@F.pandas_udf(BinaryType())
def _bitmap(lost: pd.Series, n_lines: pd.Series) -> pd.Series:
    def one(positions, n):
        keep = np.ones(n, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([one(p, n) for p, n in zip(lost, n_lines)], dtype=object)


@F.pandas_udf(StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def one(t, k):
        if k is None or t is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8))
        return "\n".join(line for line, bit in zip(t.split("\n"), bits) if bit)

    return pd.Series([one(t, k) for t, k in zip(text, keep)], dtype=object)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rule) -> DataFrame:
    """``(doc, text, n_lines, n_dropped)`` for every row of ``docs``: ``doc`` is the whole row as a struct,
    ``text`` what is left of its text after the rule of :func:`line_bitmaps`.

    A text that loses no line comes back as it is, null as null. One that loses all lines becomes empty.
    """
    rows = docs.select(F.struct("*").alias("whole"), *_identity(doc_id, text), F.col(text).alias("text"))
    bitmaps = line_bitmaps(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), **rule)
    both = rows.join(bitmaps, ["doc", "row"], "left")
    kept = F.when(F.col("keep").isNull(), F.col("text")).otherwise(_kept(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep")))
    n_lines = F.coalesce("n_lines", (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long"), F.lit(1).cast("long"))
    return both.select(F.col("whole").alias("doc"), kept.alias("text"), n_lines.alias("n_lines"), F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"))
