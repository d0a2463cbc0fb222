"""Finding collocations: word sequences that occur often, and mostly together.

Every word's place starts a suffix, cut after a few words. Suffixes are routed over the cluster by their leading
words, in ranges of about equal size, so that a very common beginning spreads over several tasks. They travel
as compressed batches, with equal ones of a batch counted already. Each task sorts pointers to its suffixes by
multikey three-way quicksort, and the size of an equal part is the count of the words that its suffixes share. A
part with too few suffixes is abandoned, whatever would follow. Phrases on a range's edge may go on next door,
so their counts are added up across tasks.

Words that are too rare to be in any phrase end a suffix. They are known from the word counts, as a bitmap of
fixed size in which rare words may pass for common ones, but not the other way round.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwrangle.llm.storage import stored

#: A-Z in lower case, and every character that ends a piece as a full stop.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
PHRASE = "lang string, w1 binary, w2 binary, w3 binary, w4 binary, n long"
#: Distinct words counted, and places held, by a task at a time.
COUNTED, HELD = 1 << 19, 1 << 20
#: Places that one range of suffixes has, about, and how many of them are looked at to find its limits.
RANGE, SAMPLED = 1 << 21, 64
#: Bits of the bitmap of common words, and of each part that Spark makes of it.
BITS, PART = 1 << 26, 8 * 4096


def _tokens(text: bytes | None) -> list[bytes]:
    """The text's words in order, with a full stop between pieces."""
    return (text or b"").translate(NORMAL).replace(b".", b" . ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, n)`` over all rows of ``texts(lang, text)``. Besides, a few suffixes come as rows of their own,
    with their words joined by blanks and an ``n`` of 0."""
    step = max(1, RANGE // SAMPLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, dict[bytes, int]] = {}
        place = 0

        def rows() -> pa.RecordBatch:
            langs = [lang for lang, words in seen.items() for _ in words]
            words, n = [w for words in seen.values() for w in words], [n for words in seen.values() for n in words.values()]
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, found = seen.setdefault(lang, {}), _tokens(text.as_py())
                for w in found:
                    words[w] = words.get(w, 0) + 1
                for i in range(-place % step, len(found), step):
                    if b"." not in found[i : i + 2] and i + 1 < len(found):
                        words.setdefault(b" ".join(found[i : i + LONGEST]), 0)
                place += len(found)
            if sum(map(len, seen.values())) > COUNTED:
                yield rows()
                seen.clear()
        yield rows()

    return texts.mapInArrow(count, "lang string, word binary, n long").where(F.col("word") != F.lit(b".")).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def range_limits(sample: DataFrame, ranges: int) -> list[tuple[str, list[bytes]]]:
    """The first suffix of each range but the first, as language and words, from a sample in the form of
    :func:`word_counts`."""
    words = F.split(F.col("word").cast("string"), " ", -1).alias("words")
    spread = sample.select("lang", words).repartitionByRange(ranges, "lang", "words").groupBy(F.spark_partition_id()).agg(F.min(F.struct("lang", "words")).alias("first"))
    return sorted((r.first.lang, [w.encode() for w in r.first.words]) for r in spread.collect())[1:]


def common_words(frequent: DataFrame) -> np.ndarray:
    """The bitmap of ``frequent(word)`` by the words' checksums; the driver gets no more than its ``BITS``."""
    place = F.crc32("word") % BITS
    parts = frequent.select(F.floor(place / PART).alias("part"), (place % PART).alias("place")).distinct().repartition("part")
    bitmap = np.zeros(BITS // PART * (PART // 8), np.uint8)
    for part, bits in parts.groupBy("part").agg(F.bitmap_construct_agg("place")).toLocalIterator():
        bitmap[part * PART // 8 : (part + 1) * PART // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


class _Numbers(dict):
    """Numbers of common words, in order of appearance; 0 for all that ends a suffix."""

    def __init__(self, common: np.ndarray):
        self.common, self.words = common, [b"."]
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        place = zlib.crc32(word) % BITS
        number = 0
        if self.common[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number


def _cuts(keys: list[np.ndarray], words: list[bytes], lang: str, limits: list[tuple[str, list[bytes]]]) -> list[int]:
    """Where each limit falls among suffixes in order, given as numbers of the sorted ``words`` from 1."""
    cuts = []
    for other, first in limits:
        low, high = (0, len(keys[0])) if other == lang else (0, 0) if other < lang else (len(keys[0]),) * 2
        for key, word in zip(keys, first):
            number = bisect_left(words, word) + 1
            known = number <= len(words) and words[number - 1] == word
            low, high = low + np.searchsorted(key[low:high], [number, number + known])
            if low == high:
                break
        cuts.append(int(low))
    return cuts


def _distinct_suffixes(places: np.ndarray, words: list[bytes], lang: str, limits: list) -> pa.RecordBatch:
    """The suffixes of two words or more that start in ``places``, with how often each occurs there, as one
    compressed table for each range that they fall into."""
    order = sorted(range(1, len(words)), key=words.__getitem__)
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.arange(1, len(words))
    words = [words[i] for i in order]
    row = np.r_[rank[places], np.zeros(LONGEST, np.int64)]
    starts = np.flatnonzero((row[:-LONGEST] > 0) & (row[1 : 1 - LONGEST] > 0))
    keys = [row[starts + i] for i in range(LONGEST)]
    keys[3] = np.where(keys[2] > 0, keys[3], 0)
    # Each pair of words becomes one number, and the two numbers one key, in the words' order.
    pairs = [np.unique(keys[i] << 32 | keys[i + 1], return_inverse=True)[1] for i in (0, 2)]
    _, first, n = np.unique(pairs[0] << 32 | pairs[1], return_index=True, return_counts=True)
    keys = [k[first] for k in keys]
    edges = [0, *_cuts(keys, words, lang, limits), len(n)]
    found = [(i, _packed([k[a:b] for k in keys], n[a:b], words)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int32()), pa.array([lang] * len(found), pa.string()), pa.array([p for _, p in found], pa.binary())], ["range", "lang", "suffixes"])


def _packed(keys: list[np.ndarray], n: np.ndarray, words: list[bytes]) -> bytes:
    columns = []
    for key in keys:
        used, number = np.unique(key, return_inverse=True)
        names = pa.array([words[i - 1] for i in used if i], pa.binary())
        number = number - (len(used) > len(names))  # a missing word is -1 now
        columns.append(pa.DictionaryArray.from_arrays(pa.array(number.astype(np.int32), mask=number < 0), names))
    batch = pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int32())], [*WORDS, "n"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def suffixes(texts: DataFrame, common: np.ndarray, limits: list) -> DataFrame:
    """``(range, lang, suffixes)``: compressed tables of the suffixes of ``texts(lang, text)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, _Numbers] = {}
        held: dict[str, list[np.ndarray]] = {}
        n = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                yield _distinct_suffixes(np.concatenate(parts), numbers[lang].words, lang, limits)
            held.clear()
            numbers.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = [b".", *_tokens(text.as_py())]
                known = numbers.get(lang) or numbers.setdefault(lang, _Numbers(common))
                held.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
                n += len(found)
                if n > HELD:
                    yield from rows()
                    n = 0
        yield from rows()

    return texts.mapInArrow(cut, "range int, lang string, suffixes binary")


def equal_parts(keys: list[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to rows of ``keys``, to their full depth.

    Yields ``(row, depth, weight)`` for every set of rows that share their first ``depth`` keys and weigh ``least``
    or more together, ``row`` being one of them. A key of 0 ends a row."""
    open_parts = [(np.arange(len(weights)), 0)]
    while open_parts:
        at, depth = open_parts.pop()
        key = keys[depth][at]
        pivot = key[len(key) // 2]
        for side in (at[key < pivot], at[key > pivot]):
            if len(side) and weights[side].sum() >= least:
                open_parts.append((side, depth))
        if pivot:
            same = at[key == pivot]
            weight = int(weights[same].sum())
            if weight >= least:
                yield int(same[0]), depth + 1, weight
                if depth + 1 < len(keys):
                    open_parts.append((same, depth + 1))


def _ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Numbers in the order of the column's values, from 1; 0 for null."""
    coded = column.combine_chunks()
    rank = np.zeros(len(coded.dictionary) + 1, np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(1, len(rank))
    return rank[coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)]


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of one range of suffixes with their counts; those on its edges come whatever their count."""
    tables = []
    for batch in batches:
        for lang, packed in zip(batch.column(1).to_pylist(), batch.column(2)):
            part = pa.ipc.open_stream(packed.as_buffer()).read_all()
            tables.append(part.add_column(0, "lang", pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(part), np.int32)), [lang])))
    if not tables:
        return
    table = pa.concat_tables(tables).unify_dictionaries()
    keys, weights = [_ranks(table.column(c)) for c in ("lang", *WORDS)], table.column("n").to_numpy().astype(np.int64)

    def shared(pick) -> np.ndarray:
        """How many leading keys each row shares with the first or last row in order."""
        among, depth, same = np.ones(len(weights), bool), np.zeros(len(weights), np.int64), np.ones(len(weights), bool)
        for key in keys:
            edge = pick(key[among])
            among &= key == edge
            same &= (key == edge) & (edge > 0)
            depth += same
        return depth

    low, high = shared(np.min), shared(np.max)
    found = [(row, depth, n) for row, depth, n in equal_parts(keys, weights, least) if depth > 2 and low[row] < depth and high[row] < depth]
    for depth in range(3, len(keys) + 1):
        for edge in (low, np.where(low >= depth, 0, high)):
            if (edge >= depth).any():
                found.append((int(np.argmax(edge >= depth)), depth, int(weights[edge >= depth].sum())))
    rows, depths, n = np.array(found, np.int64).reshape(-1, 3).T
    chosen = table.take(pa.array(rows))
    columns = [chosen.column("lang").cast(pa.string())] + [pc.if_else(pa.array(depths > i), chosen.column(w).cast(pa.binary()), None) for i, w in enumerate(WORDS, 1)]
    yield from pa.table([*columns, pa.array(n)], ["lang", *WORDS, "n"]).to_batches()


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, phrase, n)`` for every phrase of ``texts(lang, text)`` of up to four words that occurs
    ``least`` times or more in its language, overlaps included; and ``(lang, total)``, the languages' words.

    Letters A-Z count in lower case. A phrase doesn't go beyond a punctuation mark or the end of a line."""
    counted = stored(word_counts(texts), "word-counts")
    counts = counted.where("n > 0")
    frequent = counts.where(F.col("n") >= least)
    ranges = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // RANGE)
    limits = range_limits(counted.where("n = 0"), ranges)
    routed = suffixes(texts, common_words(frequent), limits).repartitionById(len(limits) + 1, "range")
    found = routed.mapInArrow(partial(_frequent, least=least), PHRASE).groupBy("lang", *WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    text = lambda *names: F.array_compact(F.array(*(F.col(c).cast("string") for c in names))).alias("words")
    both = frequent.select("lang", text("word"), "n").union(found.select("lang", text(*WORDS), "n"))
    phrases = stored(both.select("lang", "words", _phrase(F.col("words")).alias("phrase"), "n"), "phrases")
    return phrases, counts.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, part_of_longer: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    ``a`` is the phrase's count, at least ``least``, and ``n`` that of all the language's words. Cut in two, with
    ``l`` and ``r`` the counts of its parts, a phrase scores ``a`` of the parts' mean, in millionths, rounded down; its
    weakest cut counts, the first of several. Phrases that occur inside a single longer one in ``part_of_longer``
    percent of their places or more are left out. Ties go by count, then by the phrase. A null language is
    ``und``, a null text has no words. Equal rows count each by itself.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    phrases, totals = phrase_counts(texts, least)
    size, whole = F.size("words"), lambda c: F.col(c).cast("decimal(20,0)")
    longer = phrases.where(size > 1)

    spans = [(i, n) for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)]
    inside = F.array_compact(F.array(*(F.when((size > n) & (size >= i + n - 1), _phrase(F.slice("words", i, n))) for i, n in spans)))
    within = longer.where(size > 2).select("lang", "n", F.explode(F.array_distinct(inside)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = longer.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (whole("longer") * 100 < whole("n") * part_of_longer))

    cuts = alone.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _phrase(F.slice("words", 1, F.col("k"))).alias("first"), _phrase(F.slice("words", F.col("k") + 1, F.lit(LONGEST))).alias("rest"))
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    scored = cuts.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = F.struct((-F.col("cut.score")).alias("s"), (-F.col("a")).alias("a"), "phrase")
    return _ranked(weakest.withColumn("order", order), top).join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def _ranked(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language; tasks drop the rest before anything moves."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))
