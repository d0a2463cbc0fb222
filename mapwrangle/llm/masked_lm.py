"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on each side. A document's score is the sum of the
log-probabilities that its words get this way. The network knows the most frequent words of the whole corpus
by themselves; each of the others belongs to one of a fixed number of groups. A word's probability is that of
its group times the word's share of the group's occurrences. The counts of all words are a table that grows
with the corpus, and documents get the shares by a join, except for those of a fixed number of words, the most
frequent ones, which every task has at hand.

Training takes the whole corpus once, in rounds: in each, every partition trains a copy on its share of the
documents with numpy, and the copies are averaged. Sums of copies are formed on the executors first.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwrangle.llm.decontamination import words
from mapwrangle.llm.storage import stored

SIDES = (-2, -1, 1, 2)
GAP = max(SIDES)
GROUPS = 32  # words are numbered group * GROUPS + member; number 0 stands for the ends of a text
RARE = 256
COMMON = GROUPS * GROUPS - RARE - 1
SIZE = 16
COUNTED = 200_000
SCORED = 1000  # texts scored at a time
NEAR = 200_000  # words whose shares are at hand when texts are scored; the others' come by the join


class Vocabulary(dict):
    """Word numbers; a word that isn't listed gets one of the last ``RARE``."""

    def __missing__(self, word: bytes) -> int:
        return 1 + COMMON + zlib.crc32(word) % RARE

    def numbers(self, found: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of texts, given as words, in one row with ends between them, and each text's word count."""
        row = np.zeros(sum(map(len, found)) + GAP * (len(found) + 1), np.int64)
        at = GAP
        for w in found:
            row[at : at + len(w)] = np.fromiter(map(self.__getitem__, w), np.int64, len(w))
            at += len(w) + GAP
        return row, np.array([len(w) for w in found], np.int64)


@dataclass
class WindowNetwork:
    sides: np.ndarray  # (4, words, SIZE)
    bias: np.ndarray
    group: np.ndarray  # (SIZE + 1, GROUPS)
    member: np.ndarray  # (SIZE, GROUPS)
    member_bias: np.ndarray  # (GROUPS, GROUPS)

    @classmethod
    def new(cls, seed: int = 7) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(draw(len(SIDES), GROUPS**2, SIZE), draw(SIZE), draw(SIZE + 1, GROUPS), draw(SIZE, GROUPS), draw(GROUPS, GROUPS) * 0)

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def to_bytes(self) -> bytes:
        return b"".join(a.tobytes() for a in self.arrays())

    def filled(self, flat: np.ndarray) -> WindowNetwork:
        cuts = np.cumsum([a.size for a in self.arrays()])[:-1]
        return WindowNetwork(*(p.reshape(a.shape).astype(np.float32) for p, a in zip(np.split(flat, cuts), self.arrays())))

    def _forward(self, row: np.ndarray, at: np.ndarray):
        hidden = self.bias + self.sides[0].take(row[at + SIDES[0]], 0)
        for k, side in enumerate(SIDES[1:], 1):
            hidden += self.sides[k].take(row[at + side], 0)
        np.tanh(hidden, out=hidden)
        group, member = np.divmod(row[at], GROUPS)
        p_group = _softmax(hidden @ self.group[:-1] + self.group[-1])
        p_member = _softmax(hidden @ self.member + self.member_bias.take(group, 0))
        return hidden, group, member, p_group, p_member

    def log_probabilities(self, row: np.ndarray, at: np.ndarray, block: int = 1 << 14) -> np.ndarray:
        """Log-probability of the words at places ``at`` of ``row`` given their neighbours."""
        out = np.empty(len(at))
        for i in range(0, len(at), block):
            _, group, member, p_group, p_member = self._forward(row, part := at[i : i + block])
            n = np.arange(len(part))
            out[i : i + block] = np.log(p_group[n, group] * p_member[n, member] + 1e-30)
        return out

    def train(self, row: np.ndarray, at: np.ndarray, pace: list[np.ndarray], rate: float = 0.1, batch: int = 2048) -> None:
        """One pass of Adagrad over the places ``at``, in an order of their own."""
        at = np.random.default_rng(len(at)).permutation(at)
        for i in range(0, len(at), batch):
            part = at[i : i + batch]
            hidden, group, member, p_group, p_member = self._forward(row, part)
            n = np.arange(len(part))
            p_group[n, group] -= 1
            p_member[n, member] -= 1
            back = (p_group @ self.group[:-1].T + p_member @ self.member.T) * (1 - hidden * hidden)
            sides = np.stack([_sums(row[part + side], back, GROUPS**2) for side in SIDES])
            gradients = [sides, back.sum(0), np.vstack([hidden.T @ p_group, p_group.sum(0)]), hidden.T @ p_member, _sums(group, p_member, GROUPS)]
            for value, seen, gradient in zip(self.arrays(), pace, gradients):
                gradient = (gradient / len(part)).astype(np.float32)
                seen += gradient * gradient
                value -= rate * gradient / (np.sqrt(seen) + 1e-6)


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ``index``."""
    return np.stack([np.bincount(index, column, n) for column in np.ascontiguousarray(values.T)], 1)


def _softmax(z: np.ndarray) -> np.ndarray:
    z -= z.max(1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(1, keepdims=True)
    return z


def _places(counts: np.ndarray) -> np.ndarray:
    """Where the words stand in a row of texts of these word counts."""
    return np.arange(counts.sum()) + np.repeat(GAP * np.arange(1, len(counts) + 1), counts)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for every word over all rows of ``texts(text)``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words(text))
                if len(seen) > COUNTED:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return stored(texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words of ``counts(word, n)``, in order; ties go by the word."""
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON)
    return Vocabulary({bytes(r.word): i for i, r in enumerate(top.collect(), 1)})


def log_shares(counts: DataFrame, known: Vocabulary) -> DataFrame:
    """``(word, log_share, n)`` for every word of ``counts(word, n)`` that is not in ``known``: the logarithm of
    its share of the occurrences of its group."""
    common = counts.sparkSession.createDataFrame([(w,) for w in known], "word binary")
    rare = counts.join(F.broadcast(common), "word", "left_anti").withColumn("group", F.crc32("word") % RARE)
    totals = rare.groupBy("group").agg(F.sum("n").alias("total"))
    return rare.join(F.broadcast(totals), "group").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"), "n")


def train(texts: DataFrame, known: Vocabulary, rounds: int = 4) -> WindowNetwork:
    """The network after one pass over all rows of ``texts(text, share)``; ``share`` is a row's round."""
    network = WindowNetwork.new()

    for r in range(rounds):

        def fit(frames: Iterator[pd.DataFrame], start=network) -> Iterator[pd.DataFrame]:
            own = start.filled(np.concatenate([a.ravel() for a in start.arrays()]))
            pace, n = [np.zeros_like(a) for a in own.arrays()], 0
            for frame in frames:
                row, counts = known.numbers([words(t) for t in frame["text"]])
                own.train(row, _places(counts), pace)
                n += int(counts.sum())
            if n:
                yield pd.DataFrame({"weights": [own.to_bytes()], "n": [n]})

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, n = 0.0, 0
            for frame in frames:
                for weights, words_seen in zip(frame["weights"], frame["n"]):
                    total = total + np.frombuffer(weights, np.float32).astype(np.float64) * words_seen
                    n += words_seen
            if n:
                yield pd.DataFrame({"weights": [(total / n).astype(np.float32).tobytes()], "n": [n]})

        part = texts.where(F.col("share") == r).select("text")
        sums = max(1, math.isqrt(part.rdd.getNumPartitions()))
        copies = part.mapInPandas(fit, "weights binary, n long").repartition(sums).mapInPandas(add, "weights binary, n long")
        averaged = list(add(pd.DataFrame([c.asDict()]) for c in copies.toLocalIterator()))
        if averaged:
            network = network.filled(np.frombuffer(averaged[0]["weights"][0], np.float32))
    return network


def score_documents(docs: DataFrame, rounds: int = 4) -> DataFrame:
    """``(doc_id, n_tokens, log_likelihood, mean_log_likelihood)`` for every row of ``docs(doc_id, text)``.

    Scores are natural logarithms. A null text or one without words has no tokens, a likelihood of 0 and a
    null mean. Repeated rows are scored, and learned from, each by itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = word_counts(texts.select("text"))
    known = vocabulary(counts)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)).alias("share")
    network = train(texts.where("text is not null").select("text", share), known, rounds)

    shares = stored(log_shares(counts, known), "shares")
    near = {bytes(r.word): r.log_share for r in shares.orderBy(F.desc("n"), "word").limit(NEAR).toLocalIterator()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), SCORED):
                part = batch.slice(i, SCORED)
                found = [words(t) for t in part.column(1).to_pylist()]
                row, n_words = known.numbers(found)
                ends = np.r_[0, np.cumsum(n_words)]
                total = np.r_[0, np.cumsum(network.log_probabilities(row, _places(n_words)))]
                rest = [[w for w in f if w not in known] for f in found]
                at_hand = np.array([sum(near.get(w, 0.0) for w in r) for r in rest])
                rare = [Counter(w for w in r if w not in near) for r in rest]
                columns = [part.column(0), pa.array(n_words), pa.array(total[ends[1:]] - total[ends[:-1]] + at_hand)]
                columns += [pa.array([list(r) for r in rare], pa.list_(pa.binary())), pa.array([list(r.values()) for r in rare], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "by_group", "words", "times"])

    schema = "doc_id long, n_tokens long, by_group double, words array<binary>, times array<long>"
    # Stored with their numbers, so that these stay the same when a task runs again.
    scored = stored(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", "w.words", "w.times").withColumnRenamed("words", "word")
    within = rare.join(shares, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("log_share")).alias("within"))
    whole = scored.select("row", "doc_id", "n_tokens", "by_group").join(within, "row", "left")
    whole = whole.select("doc_id", "n_tokens", (F.col("by_group") + F.coalesce("within", F.lit(0.0))).alias("log_likelihood"))
    return whole.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
