"""Trained models: held-out accuracy on invented text, and defined results for odd rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapwrangle.llm import language_id, masked_lm, toxicity

SYLLABLES = {"aa": ["the", "ing", "and", "ow", "sh"], "bb": ["ung", "sch", "ein", "ö", "tz"], "cc": ["ción", "ll", "os", "ñ", "que"]}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    network = language_id.train(spark.createDataFrame(rows[:200] + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "", None), (902, "12 % 3", None), (903, sentence(rng, "bb", 20_000), "bb")]
    held_out = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, lang string")
    found = {r[0]: r[1] for r in held_out.select("doc_id", language_id.language(F.col("text"), network)).collect()}
    assert np.mean([found[i].lang == lang for i, _, lang in rows[200:]]) >= 0.97
    assert all(0 < found[i].score <= 1 for i, _, _ in rows[200:])
    assert [found[i].lang for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]


def test_no_labelled_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert docs.select(language_id.language(F.col("text"), language_id.train(docs))).first()[0].lang == "und"


def test_chain_on_held_out_texts(spark):
    # Made-up words stand for insults and threats; threats come mostly with insults.
    rng = random.Random(4)
    rows = []
    for i in range(900):
        insult = rng.random() < 0.3
        threat = rng.random() < (0.6 if insult else 0.05)
        extra = rng.choices(["zork", "blarg", "fnord"], k=3) * insult + rng.choices(["krill", "vrool"], k=2) * threat
        rows.append((i, " ".join(rng.sample(sentence(rng, "aa").split() + extra, 40 + len(extra))), int(insult), int(threat)))
    schema = "doc_id long, text string, insult int, threat int"
    chain = toxicity.train(spark.createDataFrame(rows[:600] + [(0, None, 1, 1), (0, "x", None, 1)], schema), ["insult", "threat"])
    assert chain[1].earlier.shape == (1,) and chain[1].earlier[0] > 0
    test = spark.createDataFrame(rows[600:] + [(900, None, 0, 0), (901, "", 0, 0)], schema)
    found = {r[0]: r[1] for r in test.select("doc_id", toxicity.category_probabilities(F.col("text"), chain)).collect()}
    right = [((found[i][0] > 0.5) == a, (found[i][1] > 0.5) == b) for i, _, a, b in rows[600:]]
    assert np.mean(right, axis=0).min() >= 0.95
    assert found[900] == found[901] and found[900][1] < 0.5


def test_chain_without_labels(spark):
    none = spark.createDataFrame([], "text string, a int")
    chain = toxicity.train(none, ["a"])
    assert spark.createDataFrame([("x",)], "text string").select(toxicity.category_probabilities(F.col("text"), chain)).first()[0] == [0.5]


def test_likelihood_prefers_ordered_text(spark):
    rng = random.Random(6)
    follow = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}

    def walk(n):
        w = "a"
        for _ in range(n):
            yield w
            w = rng.choice(follow[w])

    ordered = [(i, " ".join(walk(200))) for i in range(400)]
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), 200))) for i, t in ordered[:40]]
    rows = ordered + shuffled + [(5000, None), (5001, " . "), (None, "a b"), ordered[0]]
    found = masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    score = {r.doc_id: r for r in found}
    assert np.mean([score[i].mean_log_likelihood > score[1000 + i].mean_log_likelihood for i in range(40)]) >= 0.95
    assert [(score[i].n_tokens, score[i].log_likelihood, score[i].mean_log_likelihood) for i in (5000, 5001)] == [(0, 0.0, None)] * 2


def test_every_word_has_its_own_probability(spark):
    # Made-up words: 800 frequent ones, then two of one group of rare words, one seen more often than the other.
    often, *others = [w for w in (f"rare{i}" for i in range(5000)) if zlib.crc32(w.encode()) % masked_lm.RARE == 7][:3]
    rows = [(i, " ".join(f"w{(i + k) % 800}" for k in range(800))) for i in range(8)]
    rows += [(100, f"w1 w2 {often} w3 w4"), (101, f"w1 w2 {others[0]} w3 w4"), (102, f"{often} {often} {others[1]}")]
    score = {r.doc_id: r.log_likelihood for r in masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert score[100] - score[101] == pytest.approx(np.log(3))


def test_gradient_lowers_the_loss():
    rng = np.random.default_rng(1)
    row = np.r_[[0, 0], np.tile(rng.integers(1, 1000, 7), 300), [0, 0]]
    at = np.arange(2, len(row) - 2)
    network = masked_lm.WindowNetwork.new()
    before = network.log_probabilities(row, at).mean()
    pace = [np.zeros_like(a) for a in network.arrays()]
    for _ in range(40):
        network.train(row, at, pace)
    assert network.log_probabilities(row, at).mean() > before / 4


def test_no_documents(docs):
    assert masked_lm.score_documents(docs.limit(0)).count() == 0
