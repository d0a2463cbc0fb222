"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each filter's highest response in a window
is kept, and a softmax layer turns these into language probabilities. Since a byte has 256 values, a
filter's response is a sum of table entries, so the trained network is applied by looking up byte pairs.
Training is plain numpy on the driver over a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates for letters: numerals such as a half or a Roman eight are among them.
LETTER = re.compile(r"[^\W\d_]")
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def windows(text: str) -> np.ndarray:
    """The text's UTF-8 bytes, A-Z in lower case, in rows of ``WINDOW``; zeros fill the last row."""
    raw = text.encode(errors="replace").lower()
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[w]``: ``(w, 256, FILTERS)``, the responses of width-``w`` filters to each byte at each place."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    _pairs: dict = field(default_factory=dict, repr=False)

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        return cls(languages, filters, rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    def _tables(self) -> dict:
        if not self._pairs:
            for w, f in self.filters.items():
                self._pairs[w] = [(f[k][:, None] + f[k + 1][None]).reshape(65536, FILTERS) for k in range(0, w - 1, 2)]
        return self._pairs

    def responses(self, x: np.ndarray, tables: dict) -> Iterator[tuple[int, np.ndarray]]:
        """For each width the filters' responses, ``(windows, places, FILTERS)``."""
        pairs = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
        for w, by_pair in tables.items():
            places = WINDOW - w + 1
            r = by_pair[0].take(pairs[:, :places], 0)
            for k, table in enumerate(by_pair[1:], 1):
                r += table.take(pairs[:, 2 * k : 2 * k + places], 0)
            if w % 2:
                r += self.filters[w][-1].take(x[:, w - 1 :], 0)
            yield w, r

    def probabilities(self, x: np.ndarray, block: int = 128) -> np.ndarray:
        tables, out = self._tables(), [np.empty((0, len(self.languages)), np.float32)]
        for i in range(0, len(x), block):
            peaks = np.concatenate([r.max(1) for _, r in self.responses(x[i : i + block], tables)], 1)
            out.append(_softmax(np.maximum(peaks, 0) @ self.dense + self.bias))
        return np.concatenate(out)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
        """Adam on the cross-entropy of windows ``x`` with language numbers ``y``."""
        rng, step = np.random.default_rng(seed), 0
        params = [*self.filters.values(), self.dense, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                for p, (m, v), g in zip(params, moments, self._gradients(x[chosen], y[chosen])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        self._pairs.clear()
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        rows, tops, peaks = np.arange(len(x))[:, None], [], []
        for w, f in self.filters.items():
            places = WINDOW - w + 1
            r = sum(f[k].take(x[:, k : k + places], 0) for k in range(w))
            tops.append(r.argmax(1))
            peaks.append(r.max(1))
        hidden = np.maximum(np.concatenate(peaks, 1), 0)
        error = _softmax(hidden @ self.dense + self.bias)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.dense.T) * (hidden > 0)
        grads = []
        for i, (w, f) in enumerate(self.filters.items()):
            g, column = np.zeros_like(f), np.arange(FILTERS)[None]
            for k in range(w):
                np.add.at(g[k], (x[rows, tops[i] + k], column), back[:, i * FILTERS : (i + 1) * FILTERS])
            grads.append(g)
        return [*grads, hidden.T @ error, error.sum(0)]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(labelled: DataFrame, texts_per_language: int = 1000, windows_per_text: int = 4) -> ByteNetwork:
    """A network trained on ``labelled(text, lang)``; rows without text or language are left out.

    The sample is bounded: about ``texts_per_language`` texts of each language, drawn by a hash of
    text and row, so that repeated texts don't come together, and of each text ``windows_per_text`` stretches spread over its whole length. It is the only part
    that reaches the driver. Without any labelled text the network knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork.new([])
    share = F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, texts_per_language / counts[lang]))))
    drawn = labelled.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    starts = F.transform(F.sequence(F.lit(0), F.lit(windows_per_text - 1)), lambda i: (i * F.length("text") / windows_per_text).cast("int") + 1)
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(WINDOW))))
    number = {lang: i for i, lang in enumerate(languages)}
    sample = [(windows(p)[:1], number[lang]) for lang, texts in drawn.select("lang", pieces).toLocalIterator() for p in texts if has_letter(p)]
    if not sample:
        return ByteNetwork.new([])
    return ByteNetwork.new(languages).fit(np.concatenate([w for w, _ in sample]), np.array([i for _, i in sample]))


def language(text: Column, network: ByteNetwork) -> Column:
    """``struct(lang, score)`` of whole texts: the windows' mean probabilities decide. A text that is null
    or has no letter, and any text if the network knows no language, is undetermined with score 0."""

    @F.pandas_udf("lang string, score double")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            langs, scores = [], []
            for t in texts:
                if t is None or not network.languages or not has_letter(t):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                x = windows(t)
                p = np.average(network.probabilities(x), 0, (x > 0).sum(1) + 1e-9)
                langs.append(network.languages[int(p.argmax())])
                scores.append(float(min(1.0, p.max())))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)
