"""The whole-word street rule against an independent token-by-token implementation."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mapwrangle.functions import clean_street_name_corrected
from mapwrangle.operators.audit import street_values
from mapwrangle.sources.raw import read_nodes, read_ways
from tests.conftest import data_dir

SPACE = " \t\n\x0b\x0c\r"


def _is_word_char(ch):
    return unicodedata.category(ch) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd")


def _lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def _tokens(s):
    out = []
    for ch in s:
        w = _is_word_char(ch)
        if out and out[-1][0] == w:
            out[-1][1] += ch
        else:
            out.append([w, ch])
    return out


def _join(toks):
    return "".join(t for _, t in toks)


def _absorb_dot(toks, i):
    if i + 1 < len(toks) and not toks[i + 1][0] and toks[i + 1][1].startswith("."):
        toks[i + 1][1] = toks[i + 1][1][1:]


def _is_ordinal(word):
    w = _lower(word)
    for suffix in ("th", "st", "nd", "rd"):
        if w.endswith(suffix) and len(w) > 2 and w[-3].isascii() and w[-3].isdigit():
            return True
    return False


def corrected(s):
    if s is None:
        return None
    toks = _tokens(s)
    for i, (w, t) in enumerate(toks):
        if w and _lower(t) in ("road", "rd"):
            toks[i][1] = "Road"
            _absorb_dot(toks, i)
        elif w and _lower(t) == "main":
            toks[i][1] = "Main"
        elif w and _lower(t) in ("cross", "cros"):
            toks[i][1] = "Cross"
    for i, (w, t) in enumerate(toks):
        if w and _lower(t) in ("mn", "crs") and i >= 2:
            sep, prev = toks[i - 1][1], toks[i - 2]
            if sep and all(c in SPACE for c in sep) and prev[0] and _is_ordinal(prev[1]):
                toks[i][1] = "Main" if _lower(t) == "mn" else "Cross"
                _absorb_dot(toks, i)
    toks = [t for t in toks if t[1]]
    merged = []
    for w, t in toks:
        if merged and merged[-1][0] == w:
            merged[-1][1] += t
        else:
            merged.append([w, t])
    toks = merged
    out = []
    for i, (w, t) in enumerate(toks):
        out.append([w, t])
        if w and t in ("Main", "Cross"):
            followed = (
                i + 2 < len(toks)
                and all(c in SPACE for c in toks[i + 1][1])
                and toks[i + 2][1] == "Road"
            )
            if not followed:
                out.append([False, " "])
                out.append([True, "Road"])
    text = _join(out)
    toks = _tokens(text)
    for i, (w, t) in enumerate(toks):
        if w and t == "Road":
            return _join(toks[: i + 1])
    return text


def _spark_corrected(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.c for r in df.select("v", clean_street_name_corrected(F.col("v")).alias("c")).collect()}


def test_corrected_rule_on_street_values(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        values = [r.value for r in street_values(read_nodes(spark, folder), read_ways(spark, folder)).distinct().collect()]
        got = _spark_corrected(spark, values)
        bad = {v: (got[v], corrected(v)) for v in values if got[v] != corrected(v)}
        assert not bad, list(bad.items())[:10]


WORDS = ["road", "Rd", "rd.", "RD", "main", "Main", "MAIN", "cross", "cros", "Cross", "mn", "Mn.", "crs", "CRS.",
         "5th", "21st", "2nd", "3rd", "Broadway", "Mainland", "crossing", "3rd.", "ರಸ್ತೆ", "x", "Road", "Lane"]
SEPS = [" ", "  ", ", ", ".", "\t", "-", ""]


NAMES = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), min_size=1, max_size=6).map(
    lambda parts: "".join(w + s for w, s in parts)
)


@settings(max_examples=25, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=60))
def test_corrected_rule_on_generated_names(spark, texts):
    got = _spark_corrected(spark, texts)
    assert {t: got[t] for t in texts} == {t: corrected(t) for t in texts}
