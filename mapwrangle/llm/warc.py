"""Writing pages as WARC archives of bounded size, the same files for the same pages every time.

A first pass measures the records in a narrow table: digests tell which page answers and which ones revisit
it, and running totals of the compressed sizes in page order tell where each archive ends. A second pass
builds the records with regenerated headers, moves each to its archive's task and lets Spark write them.
The archives get their final names only when all are complete, and a manifest, written last, lists them;
readers follow the manifest. A task or executor that is lost is simply run again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapwrangle.llm.storage import file_system, new_folder, stored

MANIFEST = "manifest.json"
DATE = "1970-01-01T00:00:00Z"
#: Counted for a revisit record, which holds headers only.
REVISIT_BYTES = 400
#: A revisit's payload still travels to its archive's task, so an archive also ends once this many times its
#: bytes have been moved there.
MOVED = 8
#: The writer ends every record with this byte. A gzip member ends with the high byte of its length, which
#: is zero below 16 MiB; longer records are followed by an empty member.
LAST = b"\0"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, n_bytes: int, refers_to: int | None = None, level: int = 6) -> bytes:
    """One gzip member with a response record, or a revisit record if ``payload`` is None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    uri = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}", f"WARC-Target-URI: {uri}"]
    if payload is None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload or b'')}"]
    whole = "\r\n".join(headers).encode(errors="replace") + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"
    member = gzip.compress(whole, level, mtime=0)
    return member if member.endswith(LAST) else member + EMPTY_MEMBER


def records(archive: bytes, piece: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of a gzipped archive; HTTP headers are part of the content."""
    at = 0
    while at < len(archive):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(archive):
                raise EOFError("the archive is cut off")
            parts.append(member.decompress(archive[at : at + piece]))
            at = min(at + piece, len(archive))
        at -= len(member.unused_data)
        if whole := b"".join(parts):
            head, _, content = whole.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, content[: int(headers["Content-Length"])]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            digest = payload_digest(html or b"")
            rows.append((page_id, digest, len(html or b""), len(record(page_id, url, html or b"", digest, len(html or b"")))))
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], ["page_id", "digest", "n_bytes", "size"])


def _first_pages(sizes: DataFrame, max_bytes: int) -> list[int]:
    """The first page of each archive but the first, from running totals of ``sizes(page_id, size, moved)``."""
    parts = stored(sizes.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("size"), F.sum("moved").alias("moved"))
    offsets = totals.select("part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("size", "moved")))
    within = Window.partitionBy("part").orderBy("page_id")
    running = lambda c: F.sum(c).over(within) - F.col(c) + F.col(f"{c}_before")
    archive = F.floor(running("size") / max_bytes).alias("written"), F.floor(running("moved") / (MOVED * max_bytes)).alias("moved")
    firsts = parts.join(offsets, "part").select("page_id", *archive).groupBy("written", "moved").agg(F.min("page_id").alias("first"))
    return [r[0] for r in firsts.select("first").distinct().orderBy("first").collect()][1:]


def write_archives(pages: DataFrame, path: str, max_bytes: int = 64 << 20, min_revisit_bytes: int = 0) -> None:
    """Archives of the rows of ``pages(page_id, url, html)`` in the new folder ``path``, in page order.

    A new archive begins once the last one has ``max_bytes``, compressed. Of pages with equal payloads of at
    least ``min_revisit_bytes``, that with the largest page_id is a response and the others revisit it. A null
    html is an empty payload. Rows without an id come first and are all responses, and so are rows that share
    the largest id.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    measured = stored(rows.mapInArrow(_measured, "page_id long, digest string, n_bytes long, size long"), "measured")
    same = measured.where((F.col("n_bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    latest = same.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(same.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    sizes = measured.join(revisits, ["page_id", "digest"], "left").select("page_id", F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(REVISIT_BYTES).alias("size"), F.col("size").alias("moved"))
    firsts = np.array(_first_pages(sizes.where("page_id is not null"), max_bytes), np.int64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
                html = html or b""
                digest = payload_digest(html)
                out.append((page_id, digest, url, len(html), record(page_id, url, html, digest, len(html))))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], ["page_id", "digest", "url", "n_bytes", "record"])

    @F.pandas_udf("int")
    def archive(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, page_id, "right"))

    @F.arrow_udf("binary")
    def revisit(*columns: pa.Array) -> pa.Array:
        return pa.array([None if r is None else record(p, u, None, d, n, r) for p, u, d, n, r in zip(*(c.to_pylist() for c in columns))], pa.binary())

    # The revisits travel as rows of their own, so that the records move only once.
    both = rows.mapInArrow(build, "page_id long, digest string, url string, n_bytes long, record binary").unionByName(revisits, allowMissingColumns=True)
    both = both.withColumn("archive", archive(F.coalesce("page_id", F.lit(-(1 << 63))))).repartitionById(len(firsts) + 1, "archive")
    page = Window.partitionBy("archive", "page_id", "digest")
    marked = both.withColumn("refers_to", F.max("refers_to").over(page)).where("record is not null")
    final = F.when(F.col("refers_to").isNull(), F.col("record")).otherwise(revisit(*(F.when(F.col("refers_to").isNotNull(), F.col(c)).alias(c) for c in ("page_id", "url", "digest", "n_bytes", "refers_to"))))
    written = marked.select("archive", "page_id", "digest", final.alias("record")).sortWithinPartitions("archive", "page_id", "digest")
    temporary = f"{path}/_temporary-{new_folder(spark, 'archives').rpartition('-')[2]}"
    lines = written.select("archive", F.expr(f"substring(record, 1, octet_length(record) - {len(LAST)})").cast("string").alias("value"))
    lines.write.partitionBy("archive").option("lineSep", LAST.decode()).text(temporary)
    _commit(spark, temporary, path)


def _commit(spark: SparkSession, temporary: str, path: str) -> None:
    fs, make = file_system(spark, path)
    names = []
    for folder in sorted(fs.listStatus(make(temporary)), key=lambda s: s.getPath().getName()):
        if folder.isDirectory():
            number = int(folder.getPath().getName().partition("=")[2])
            for part, file in enumerate(sorted(fs.listStatus(folder.getPath()), key=lambda s: s.getPath().getName())):
                names.append({"file": f"pages-{number:06d}-{part:02d}.warc.gz", "bytes": file.getLen()})
                if not fs.rename(file.getPath(), make(f"{path}/{names[-1]['file']}")):
                    raise OSError(f"can't rename {file.getPath()}")
    fs.delete(make(temporary), True)
    out = fs.create(make(f"{path}/_{MANIFEST}"), False)
    out.write(bytearray("".join(json.dumps(n) + "\n" for n in names).encode()))
    out.close()
    fs.rename(make(f"{path}/_{MANIFEST}"), make(f"{path}/{MANIFEST}"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, html)`` for every record of the
    archives that the manifest of ``path`` lists. The digest of a response is computed anew from its payload;
    a revisit has those of the page it refers to, and no html."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda uri: int(uri) if (uri := uri.removeprefix("<urn:page:").removesuffix(">")) else None
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for headers, content in records(memoryview(archive.as_buffer())):
                    http, _, payload = content.partition(b"\r\n\r\n")
                    known = headers["WARC-Type"] == "response"
                    n_bytes = len(payload) if known else int(http.rpartition(b": ")[2])
                    digest = payload_digest(payload) if known else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = None if known else number(headers["WARC-Refers-To"])
                    rows.append((number(headers["WARC-Record-ID"]), n_bytes, digest, headers["WARC-Type"], refers_to, headers["WARC-Target-URI"], payload if known else None))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], NAMES)

    files = [f"{path}/{json.loads(r.value)['file']}" for r in spark.read.text(f"{path}/{MANIFEST}").toLocalIterator()]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html binary"
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(parse, schema).withColumn("html", F.col("html").cast("string"))


NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
