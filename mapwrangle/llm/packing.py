"""Packing tokenised documents into sequences of fixed length with a grouping genetic algorithm.

Pieces are dealt to islands of some thousand. Each island evolves a few packings of its own pieces:
crossover puts whole well-filled sequences of one packing into another, drops the sequences that now hold a
piece twice and packs what that displaces again by best fit. Between the epochs the islands' best-filled
sequences migrate as patterns of lengths, which the next island fills with pieces of its own.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mapwrangle.llm.storage import stored

#: How the byte-level vocabulary parts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END = np.zeros(1, "<u4").tobytes()
ISLAND = 4096
#: Stands for a missing id, since pandas would turn a column with nulls into floats.
NO_ID = -(1 << 63)
#: Words kept with their tokens: how many, and of how many characters at most.
KEPT_WORDS, KEPT_LENGTH = 400_000, 40
#: ``tiktoken`` fails on much longer runs of white space; texts that have one go through ``tokenizers``.
LONG_BLANK = 100_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
IDS = "ids binary"


class _SpaceBeside(Exception):
    """A space next to other white space, where texts can't be parted."""


class TokenIds(dict):
    """From a text without its leading space to the token ids of both, as little-endian 32-bit numbers.

    The tokenizer never merges across a single space between other characters, so texts are looked up word
    by word, and only new words are tokenised."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole_file, self.whole = f"{os.path.splitext(path)[0]}.json", None

    def encode(self, text: str) -> bytes:
        if len(text) > LONG_BLANK and any(m.end() - m.start() > LONG_BLANK for m in re.finditer(r"\s+", text)):
            if self.whole is None:
                self.whole = Tokenizer.from_file(self.whole_file)
                self.whole.encode_special_tokens = True
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpaceBeside
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self.encode(" " + word)
        if len(word) <= KEPT_LENGTH:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except _SpaceBeside:
            return self.encode(text)


_loaded: dict[str, TokenIds] = {}


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokens = _loaded.get(vocabulary) or _loaded.setdefault(vocabulary, TokenIds(vocabulary))
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = tokens.of(text.as_py() or "") + END
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = memoryview(ids)[4 * a : 4 * b]
                rows.append((doc_id, i, a, b - a, zlib.crc32(part), part if with_ids else None))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        yield pa.RecordBatch.from_arrays(columns[: 5 + with_ids], names[: 5 + with_ids])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The documents of ``docs(doc_id, text)`` as token ids with a closing 0, cut where they are longer than
    ``capacity``: all pieces but the first are full. A null text is an empty one. ``with_ids`` adds the ids, as
    little-endian 32-bit numbers."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(partial(_pieces, vocabulary=vocabulary, capacity=capacity, with_ids=with_ids), f"{PIECE}, {IDS}" if with_ids else PIECE)


def best_fit(order: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """``bins`` with the items of ``order`` added, each where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for b, items in enumerate(bins):
        room = capacity - sum(lengths[i] for i in items)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in order:
        fitting = rooms >> lengths[i]
        room = lengths[i] + (fitting & -fitting).bit_length() - 1 if fitting else capacity
        if fitting:
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            b = len(bins)
            bins.append([i])
        by_room[room - lengths[i]].append(b)
        rooms |= 1 << (room - lengths[i])
    return bins


def _inject(packing: list[list[int]], chosen: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Crossover: ``chosen`` bins enter whole; bins that share an item with them dissolve."""
    taken = {i for b in chosen for i in b}
    kept, displaced = [list(b) for b in chosen], []
    for b in packing:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(sorted(displaced, key=lengths.__getitem__, reverse=True), lengths, kept, capacity)


def _realise(patterns: list[list[int]], lengths: list[int]) -> list[list[int]]:
    """Bins of own items for as many of the patterns of lengths as the items allow."""
    stock: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        stock.setdefault(n, []).append(i)
    bins = []
    for pattern in patterns:
        if all(len(stock.get(n, ())) >= pattern.count(n) for n in pattern):
            bins.append([stock[n].pop() for n in pattern])
    return bins


def evolve(lengths: list[int], capacity: int, start: list[list[int]] | None = None, patterns: list[list[int]] = (), children: int = 12, seed: int = 7) -> list[list[int]]:
    """Bins of item numbers. Stops early at the fewest bins that the total length allows."""
    rng, least = np.random.default_rng(seed), -(-sum(lengths) // capacity)
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    fullness = lambda b: sum(lengths[i] for i in b)
    quality = lambda p: (-len(p), sum(fullness(b) ** 2 for b in p))
    packings = [start or best_fit(order, lengths, [], capacity)]
    if len(packings[0]) <= least:
        return packings[0]
    if patterns:
        packings.append(_inject(packings[0], _realise(patterns, lengths), lengths, capacity))
    for _ in range(2):
        noisy = np.array(lengths) * rng.uniform(0.8, 1.2, len(lengths))
        packings.append(best_fit(np.argsort(-noisy, kind="stable").tolist(), lengths, [], capacity))
    for _ in range(children):
        packings.sort(key=quality, reverse=True)
        if len(packings[0]) <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        full = sorted(packings[b], key=fullness, reverse=True)[: max(1, len(packings[b]) // 2)]
        chosen = [full[i] for i in rng.choice(len(full), max(1, len(full) // 3), replace=False)]
        packings = [*packings[:4], _inject(packings[a], chosen, lengths, capacity)]
    return max(packings, key=quality)


PACKED = f"{PIECE}, key long, island long, sequence_id long, offset long"


def _epoch(pieces: pd.DataFrame, patterns: pd.DataFrame | None, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
    lengths, island = pieces["length"].tolist(), int(pieces["island"].iloc[0])
    start = None if patterns is None else [g.tolist() for g in pieces.groupby("sequence_id").groups.values()]
    migrants = [] if patterns is None else [list(p) for p in patterns.sort_values("rank")["pattern"]]
    sequence, offset = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    for b, items in enumerate(evolve(lengths, capacity, start, migrants, seed=island)):
        at = 0
        for i in items:
            sequence[i], offset[i] = (island << 24) + b, at
            at += lengths[i]
    return pieces.assign(sequence_id=sequence, offset=offset)


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, epochs: int = 2, migrants: int = 32, with_ids: bool = False) -> DataFrame:
    """A row per piece of the documents of ``docs(doc_id, text)``: ``doc_id, piece, start, length,
    ids_crc32, island, sequence_id, offset``.

    ``vocabulary`` is a file of byte-level BPE ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names. Sequences hold at most ``capacity`` tokens without gaps. Repeated rows and equal
    ids are packed as documents of their own. ``with_ids`` adds the pieces' token ids, ``ids``, as
    little-endian 32-bit numbers.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Stored with keys, so that these stay the same when a task runs again.
    whole = stored(token_pieces(docs, vocabulary, capacity, with_ids).withColumn("key", F.monotonically_increasing_id()), "pieces")
    pieces = whole.drop("ids")
    islands = max(1, round(pieces.count() / ISLAND))
    dealt = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", "key"), F.lit(islands)))
    packed = dealt.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    packed = packed.groupBy("island").applyInPandas(lambda p: _epoch(p, None, capacity), PACKED)
    best = Window.partitionBy("island").orderBy(F.desc("filled"), "sequence_id")
    for _ in range(epochs - 1):
        packed = stored(packed, "packed")
        bins = packed.groupBy("island", "sequence_id").agg(F.sum("length").alias("filled"), F.sort_array(F.collect_list("length")).alias("pattern"))
        elite = bins.where(F.size("pattern") > 1).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= migrants)
        moved = elite.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "rank", "pattern")
        packed = packed.groupBy("island").cogroup(moved.groupBy("island")).applyInPandas(partial(_next_epoch, capacity=capacity), PACKED)
    if with_ids:
        packed = packed.join(whole.select("key", "ids"), "key")
    return packed.drop("key").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _next_epoch(pieces: pd.DataFrame, patterns: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return _epoch(pieces, patterns, capacity) if len(pieces) else pieces
