"""Round trips: pages through archives, documents through packed sequences."""

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mapwrangle.llm import warc
from mapwrangle.llm.packing import evolve, pack


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>page {i % 40}</p>" * (i % 7)) for i in range(300)]
    pages += [(900, None, None), (901, "http://example.com/a b\r\nX: y", "ü\r\n\r\nWARC/1.1\r\n"), (902, "http://example.com/long", os.urandom(9_000_000).hex()), (None, "http://example.com/none", "no id")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    for name in ("a", "b"):
        warc.write_archives(df, f"{tmp_path}/{name}", max_bytes=4_000)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    rows = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert len(rows) == len(pages)
    html = {i: h or "" for i, _, h in pages}
    for r in rows:
        own = html[r.page_id]
        first = r.page_id is None or last[own] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(own.encode()), warc.payload_digest(own.encode()))
        assert (r.record_type, r.refers_to, r.html) == (("response", None, own) if first else ("revisit", last[own], None))
    files = [{os.path.basename(f): open(f, "rb").read() for f in glob.glob(f"{tmp_path}/{n}/*.warc.gz")} for n in "ab"]
    assert files[0] == files[1] and len(files[0]) > 5
    assert not glob.glob(f"{tmp_path}/a/*temporary*")


def test_small_payloads_are_no_revisits_and_no_pages(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "same, longer"), (4, "u", "same, longer")], "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_path}/a", min_revisit_bytes=5)
    assert {(r.page_id, r.refers_to) for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == {(1, None), (2, None), (3, 4), (4, None)}
    warc.write_archives(df.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_sequences_hold_every_token_once(docs, texts, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack(docs, capacity=capacity).toPandas()
    ids = {}
    for i, text, _ in texts:
        if i is not None:
            ids[i] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
    assert set(rows.doc_id.dropna()) == set(ids)
    repeated = next(i for i in ids if sum(t[0] == i for t in texts) > 1)
    for i, pieces in rows[rows.doc_id.notna() & (rows.doc_id != repeated)].groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert pieces.piece.tolist() == list(range(len(pieces))) and (pieces.length[1:] == capacity).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids[i])
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[i][s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)]
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= capacity
    assert rows.sequence_id.nunique() <= 1.02 * -(-rows.length.sum() // capacity) + 1


def test_texts_without_words_or_without_blanks(spark):
    rng = np.random.default_rng(3)
    texts = [" " * 1_000_000, "\n" * 1_000_000, f"Some words {' ' * 300_000}\t go on.", "".join(chr(c) for c in rng.integers(0x4E00, 0x5000, 20_000)), "x" * 50_000, "<|endoftext|>" + " " * 200_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_ids=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        pieces = [r for r in rows if r.doc_id == i]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)


def test_evolution_never_loses_items_and_helps():
    lengths = np.random.default_rng(1).integers(300, 1100, 600).tolist()
    plain, evolved = evolve(lengths, 2048, children=0), evolve(lengths, 2048, patterns=[[1024, 1024], lengths[:2]], children=20)
    assert sorted(i for b in evolved for i in b) == list(range(600))
    assert max(sum(lengths[i] for i in b) for b in evolved) <= 2048 and len(evolved) <= len(plain)


def test_no_documents(docs):
    assert pack(docs.limit(0)).count() == 0
