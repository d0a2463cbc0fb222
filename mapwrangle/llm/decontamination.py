"""Finding passages of benchmark questions and answers in documents, with one Aho-Corasick automaton.

The automaton works on words, not characters: each word of the benchmark has a number, any other word is
zero, and a document is scanned once as a sequence of numbers. A match is then a range of words, which is
mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.llm.storage import stored

#: A-Z in lower case; any other ASCII character but a-z and 0-9 parts words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SPAN = "struct<first_word:int,last_word:int,start:int,end:int>"
#: Windows that one automaton holds at most; a larger benchmark is scanned for in blocks, one after another.
BLOCK_WINDOWS = 200_000


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def _blocks(benchmark: DataFrame, width: int) -> Iterator[dict[tuple, set]]:
    """The items' windows with the ids of their items, in blocks of bounded size."""
    block: dict[tuple, set] = {}
    full = False
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        w = words(bytes(text or b""))
        for i in range(max(1, len(w) - width + 1) if w else 0):
            ids = block.setdefault(tuple(w[i : i + width]), set())
            if item_id is not None:
                ids.add(item_id)
        if len(block) >= BLOCK_WINDOWS:
            yield block
            block = {}
            full = True
    if block or not full:  # words are counted in any case
        yield block


def _scanner(block: dict[tuple, set], kind: str):
    """Column function ``(text, found so far) -> found`` for one block of windows."""

    @F.arrow_udf(f"struct<n_words:bigint,spans:array<{SPAN}>,items:array<{kind}>>")
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers = {w: i for i, w in enumerate({w for window in block for w in window}, 1)}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, ids in block.items():
            automaton.add_word(tuple(numbers[w] for w in window), (len(window), ids))
        automaton.make_automaton()
        for texts, before in columns:
            results = []
            for text, old in zip(texts, before):
                found, old = words(raw := text.as_py()), old.as_py()
                hits = list(automaton.iter(tuple(map(numbers.get, found, repeat(0))))) if found and block else []
                if hits:
                    ranges = [(end - n + 1, end) for end, (n, _) in hits] + [(s["first_word"], s["last_word"]) for s in old["spans"]]
                    ids = {i for _, (_, ids) in hits for i in ids} | set(old["items"])
                    old = {"spans": _original(raw.decode(errors="replace"), len(found), ranges), "items": sorted(ids)}
                results.append(old | {"n_words": len(found)})
            yield pa.array(results, before.type)

    return scan.asNondeterministic()  # or a filter on its result would run it again


def _original(text: str, n: int, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges, joined where they touch, with their offsets in ``text``."""
    hit = np.zeros(n + 1, np.int8)
    for first, last in ranges:
        hit[first : last + 1] = 1
    edges = np.flatnonzero(np.diff(np.r_[0, hit])).reshape(-1, 2)
    at = [m.span() for m in WORD.finditer(text)]
    return [{"first_word": int(a), "last_word": int(b) - 1, "start": at[a][0], "end": at[b - 1][1]} for a, b in edges]


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 10) -> DataFrame:
    """``(doc, n_words, n_hit, spans, items)`` for every row of ``docs``; ``doc`` is the whole row.

    Every ``width`` consecutive words of an item of ``benchmark(item_id, text)`` are searched for, and an
    item of fewer words as a whole. ``n_hit`` counts the document's words inside any occurrence, ``spans``
    has the ranges of such words with their offsets in the original text, ``items`` the ids found, in order.
    Null texts have no words. Items without an id mark words but aren't listed; repeated ids are one item.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{SPAN}>").alias("spans"), F.array().cast(f"array<{kind}>").alias("items"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("binary").alias("text"), found.alias("found"))
    for number, block in enumerate(_blocks(benchmark, width)):
        if number:  # no task holds two automata at once
            rows = stored(rows, "passages")
        rows = rows.withColumn("found", _scanner(block, kind)("text", "found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return rows.select("doc", "found.n_words", n_hit.alias("n_hit"), "found.spans", "found.items")
