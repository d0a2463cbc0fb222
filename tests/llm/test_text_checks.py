"""Decontamination, line quality and shards against brute-force versions."""

import re
from collections import Counter, defaultdict

import pytest

from mapwrangle.llm import decontamination
from mapwrangle.llm.decontamination import find_passages
from mapwrangle.llm.quality_rules import clean_lines
from mapwrangle.llm.sharding import assign_shards

LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("block", [200_000, 3])
def test_passages_match_brute_force(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    plain = {r[0]: r[1] for r in texts if r[0] is not None}
    passage = " ".join(plain[20].split()[3:30]).upper().replace(" ", ", ")
    items = [(1, passage), (2, " ".join(plain[21].split()[:12])), (2, None), (10, "Zwei-Wörter!"), (None, " ".join(plain[22].split()[:11])), (5, " ... "), (6, "never seen in any of these documents at all, truly never")]
    windows = defaultdict(set)
    for i, t in items:
        w = WORD.findall((t or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    rows = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w, hit, ids = WORD.findall((r.doc.text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    ids |= found
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids - {None}))
        in_spans = [x for s in r.spans for x in WORD.findall(r.doc.text[s.start : s.end].translate(LOWER))]
        assert in_spans == [w[k] for k in sorted(hit)]
    assert sum(r.n_hit > 0 for r in rows) >= 4


def test_empty_benchmark_still_counts_words(spark, docs):
    rows = find_passages(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert max(r.n_words for r in rows) >= 30_000 and not any(r.n_hit for r in rows)


def test_counts_match_brute_force(docs, texts):
    rows = clean_lines(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r.doc.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_line_rules(spark):
    body = "\n".join(f"Sentence{i} of{i} an{i} ordinary{i} text{i}, with{i} its{i} own{i} words{i}." for i in range(12))
    cases = {
        "plain": (body, True, body),
        "menu": (body + "\nHome | News | Sport | Help | About |", True, body),
        "notice": ("All Rights Reserved.\n" + body, True, body),
        "fragment": (body + "\nmore words without any end of sentence", True, body),
        "blank lines stay": (body + "\n\n", True, body + "\n\n"),
        "junk": (body[:200] + "\n" + "\n".join("BUY NOW CHEAP %%% $$$ *** ###" + str(i) * 20 for i in range(30)), False, None),
        "null": (None, False, None),
    }
    docs = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "doc_id string, text string")
    for r in clean_lines(docs).collect():
        _, kept, text = cases[r.doc.doc_id]
        assert r.kept == kept, r.doc.doc_id
        assert text is None or r.text == text, r.doc.doc_id


@pytest.mark.parametrize("max_bytes", [2_000, 50_000, 1 << 40])
def test_shards_fit_and_part_all_rows(docs, texts, max_bytes):
    rows = assign_shards(docs, max_bytes).collect()
    assert Counter((r.key, r.n_bytes) for r in rows) == Counter((r[0], len((r[1] or "").encode())) for r in texts)
    held = defaultdict(list)
    for r in rows:
        held[r.shard, r.shard_bytes].append(r.n_bytes)
    assert all(sum(sizes) == total and (total <= max_bytes or len(sizes) == 1) for (_, total), sizes in held.items())
    names = sorted(name for name, _ in held)
    assert len(names) == len(held) and not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_rows_of_one_key_split_when_too_many(spark):
    docs = spark.createDataFrame([(7, "x" * 100)] * 400, "doc_id long, text string")
    rows = assign_shards(docs, 1000).collect()
    assert len(rows) == 400 and max(r.shard_bytes for r in rows) <= 1000


def test_shards_hold_the_whole_rows(spark):
    docs = [(i, f"text {i} " * 10, "web") for i in range(300)]
    rows = assign_shards(spark.createDataFrame(docs, "doc_id long, text string, source string"), 1000, key="source").collect()
    assert sorted(tuple(r.doc) for r in rows) == docs
    held = Counter()
    for r in rows:
        held[r.shard] += len(r.doc.text)
    assert len(held) > 1 and all(held[r.shard] == r.shard_bytes <= 1000 for r in rows)


def test_empty_tables(docs):
    assert clean_lines(docs.limit(0)).count() == assign_shards(docs.limit(0), 10).count() == 0
