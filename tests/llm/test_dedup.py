"""Near duplicates and shared lines against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from mapwrangle.operators.components import connected_components
from mapwrangle.llm.line_dedup import drop_repeated_lines
from mapwrangle.llm.simhash import links, near_duplicates

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_simhash(text):
    words = (text or "").translate(LOWER).encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("without_id", [lambda i: False, lambda i: i % 3 == 0])
def test_classes_match_brute_force(spark, texts, without_id):
    rows = [(None if r[0] is None or without_id(r[0]) else r[0], r[1]) for r in texts]
    prints = {text: plain_simhash(text) for _, text in rows}
    distinct = sorted(set(prints.values()))
    root = roots(distinct, [(p, q) for p in distinct for q in distinct if p < q and (p ^ q).bit_count() <= 2])
    smallest = {}
    for doc_id, text in rows:
        if doc_id is not None:
            smallest[root[prints[text]]] = min(doc_id, smallest.get(root[prints[text]], doc_id))
    expected = Counter((doc_id, prints[text], smallest.get(root[prints[text]])) for doc_id, text in rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected


def test_crowded_cells_lose_no_link(spark):
    rng = random.Random(3)
    center = rng.getrandbits(64)
    prints = {center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.getrandbits(3) << 61) for _ in range(400)} | {rng.getrandbits(64) for _ in range(100)}
    points = list(enumerate(sorted(prints)))
    expected = roots([i for i, _ in points], [(i, j) for i, p in points for j, q in points if i < j and (p ^ q).bit_count() <= 2])
    df = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in points], "node long, fingerprint long")
    found = {r.node: r.root for r in connected_components(links(df)).collect()}
    assert {i: found.get(i, i) for i, _ in points} == expected


def test_long_chains_and_no_links(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame([*zip(order, order[1:]), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 200)}
    assert connected_components(chain.limit(0)).count() == 0


@pytest.mark.parametrize("min_docs, keep_first", [(10, False), (2, True), (1, False), (3, True)])
def test_lines_match_brute_force(docs, texts, min_docs, keep_first):
    key = lambda line: line.strip(WHITE_SPACE).translate(LOWER)
    order = sorted(set(texts), key=lambda r: (1 << 63) - 1 if r[0] is None else r[0])
    counts = Counter(k for r in order for k in {key(line) for line in (r[1] or "").split("\n")} if k)
    expected, seen = {}, set()
    for r in order:
        kept = []
        for line in (r[1] or "").split("\n"):
            k = key(line)
            if not k or counts[k] < min_docs or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        expected[r[0], r[1]] = (None if r[1] is None else "\n".join(kept), (r[1] or "").count("\n") + 1, (r[1] or "").count("\n") + 1 - len(kept))
    rows = drop_repeated_lines(docs, min_docs=min_docs, keep_first=keep_first).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if not (keep_first and r.doc.doc_id is None):  # rows without an id have no order among themselves
            assert (r.text, r.n_lines, r.n_dropped) == expected[r.doc.doc_id, r.doc.text]


def test_one_line_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(i, f"same line\nown {i}\nsame line") for i in range(3000)], "doc_id long, text string")
        first, *rest = sorted(drop_repeated_lines(docs).select("doc.doc_id", "text").collect())
        assert first.text == "same line\nown 0"
        assert all(r.text == f"own {r.doc_id}" for r in rest)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_tables(docs):
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_repeated_lines(docs.limit(0)).count() == 0
