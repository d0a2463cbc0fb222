"""The columns that the corpus jobs return, against plain versions over whole tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash

from mapwrangle.llm import jobs

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
BLANK = " \t\n\v\f\r"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()}
    last = {html: i for i, html in sorted(pages.items())}
    found = _by_id(jobs.archived_pages(spark, folder), "page_id")
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        kind = ("response", None) if last[html] == i else ("revisit", last[html])
        assert tuple(found[i])[:5] == (i, len(html), digest, *kind)


def test_document_languages(spark, folder, documents):
    found = _by_id(jobs.document_languages(spark, folder))
    assert found.keys() == documents.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, documents[i] or "")))


def test_benchmark_passages(spark, folder, documents):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(r.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(r.item_id))
    found, sizes = _by_id(jobs.benchmark_passages(spark, folder)), {len(w) for w in windows}
    assert found.keys() == documents.keys()
    for i, text in documents.items():
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= ids
        assert tuple(found[i])[:6] == (i, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_line_quality(spark, folder, documents):
    found = _by_id(jobs.line_quality(spark, folder))
    assert found.keys() == documents.keys()
    for i, text in documents.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = len({k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)})
        lines = [line for line in (text or "").split("\n") if line.strip(BLANK)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum(map((text or "").count, "#*$%&|<>")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w)) and not (r.kept and r.base_failed)


def test_packed_sequences(spark, folder, documents):
    rows = jobs.packed_sequences(spark, folder).toPandas()
    assert set(rows.doc_id) == set(documents) and rows.length.max() <= 2048
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    ordered = rows.sort_values(["doc_id", "piece"])
    assert (ordered.start == ordered.groupby("doc_id").length.cumsum() - ordered.length).all()


def test_near_duplicate_classes(spark, folder, documents):
    prints = {}
    for i, text in documents.items():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for start in sorted(prints):
        reached = [start] if start not in component else []
        while reached:
            i = reached.pop()
            if i not in component:
                component[i] = start
                reached += [j for j in prints if j not in component and (prints[i] ^ prints[j]).bit_count() <= 2]
    found = _by_id(jobs.near_duplicate_classes(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_shared_lines(spark, folder, documents):
    key = lambda line: line.strip(BLANK).translate(LOWER)
    lines = {i: (text or "").split("\n") for i, text in documents.items()}
    docs = Counter(k for own in lines.values() for k in {key(line) for line in own})
    found = _by_id(jobs.shared_lines(spark, folder))
    assert found.keys() == lines.keys()
    for i, own in lines.items():
        kept = [line for line in own if not key(line) or docs[key(line)] < 10]
        assert tuple(found[i])[:4] == (i, len(own), len(own) - len(kept), sha("\n".join(kept)))
