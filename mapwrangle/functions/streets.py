"""Street-name normalisation, in two profiles.

*Literal* is the established rule set applied to every tag value: nine ordered substring steps with
no word boundaries (so ``Broadway`` becomes ``BRoad``). Every "any case" match ignores ASCII case only,
which is what Java's ``(?i)`` does; everything else is case-sensitive.

*Corrected* works on whole words and only on street tags, and does what the literal rules were meant
to do (``5th main road`` becomes ``5th Main Road``, ``MG Rd.`` becomes ``MG Road``).

Each step is a plain Column function. The composed cleaners bind every step's input to a lambda
variable (``transform`` over a one-element array), so a step that reads its input three times does
not copy the whole chain below it three times: the expression stays linear in the number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal endings that introduce an abbreviated 'Main' or 'Cross'.
ORDINAL_ENDINGS = "(th|st|nd|rd)"


def _replace(c: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(c, F.lit(pattern), F.lit(replacement))


def street_road_case(c: Column) -> Column:
    """Step 1: every 'road', in any case, becomes 'Road'."""
    return _replace(c, "(?i)road", "Road")


def street_main_cross_case(c: Column) -> Column:
    """Steps 2-3: with 'cross' present every 'road' becomes 'Cross'; then with 'main', 'Main'."""
    crossed = F.when(c.rlike("(?i)cross"), _replace(c, "(?i)road", "Cross")).otherwise(c)
    return _bind(crossed, lambda y: F.when(y.rlike("(?i)main"), _replace(y, "(?i)road", "Main")).otherwise(y))


def street_expand_rd(c: Column) -> Column:
    """Step 4: ' rd' becomes ' Road'. With ' rd.' present only the text ' rd\\.' (with a backslash) is
    replaced, so 'MG Rd.' stays as it is."""
    return F.when(c.rlike(r"(?i) rd\."), _replace(c, r"(?i) rd\\\.", " Road")).otherwise(
        _replace(c, "(?i) rd", " Road")
    )


def _expand_after_ordinal(c: Column, abbreviation: str, word: str, fallback: str | None) -> Column:
    dotted = f"(?i){ORDINAL_ENDINGS} {abbreviation}\\."
    plain = f"(?i){ORDINAL_ENDINGS} {abbreviation}"
    out = F.when(c.rlike(dotted), _replace(c, f"(?i){abbreviation}\\.", word)).when(
        c.rlike(plain), _replace(c, f"(?i){abbreviation}", word)
    )
    if fallback is not None:
        out = out.when(c.rlike(f"(?i){fallback}"), _replace(c, f"(?i){abbreviation}", word))
    return F.when(c.contains(word), c).otherwise(out.otherwise(c))


def street_expand_mn(c: Column) -> Column:
    """Step 5: unless 'Main' occurs, 'mn.' (or else 'mn') after an ordinal ending becomes 'Main'."""
    return _expand_after_ordinal(c, "mn", "Main", None)


def street_suffix_main(c: Column) -> Column:
    """Step 6: unless 'Main Road' occurs, every 'Main' becomes 'Main Road' (case-sensitive)."""
    return F.when(c.contains("Main Road"), c).otherwise(_replace(c, "Main", "Main Road"))


def street_expand_crs(c: Column) -> Column:
    """Step 7: as step 5 for 'crs' and 'Cross'; a bare 'cros' also triggers the 'crs' replacement."""
    return _expand_after_ordinal(c, "crs", "Cross", "cros")


def street_suffix_cross(c: Column) -> Column:
    """Step 8: unless 'Cross Road' occurs, every 'Cross' becomes 'Cross Road' (case-sensitive)."""
    return F.when(c.contains("Cross Road"), c).otherwise(_replace(c, "Cross", "Cross Road"))


def street_drop_area(c: Column) -> Column:
    """Step 9: cut everything after the first 'Road' (case-sensitive)."""
    return F.when(c.contains("Road"), F.concat(F.substring_index(c, "Road", 1), F.lit("Road"))).otherwise(c)


LITERAL_STEPS: Sequence[Callable[[Column], Column]] = (
    street_road_case,
    street_main_cross_case,
    street_expand_rd,
    street_expand_mn,
    street_suffix_main,
    street_expand_crs,
    street_suffix_cross,
    street_drop_area,
)

# Values that match none of these substrings pass every literal step unchanged: each step needs one
# of them to fire, and no step can create a trigger without consuming another.
LITERAL_TRIGGER = "(?i)road|cross|main| rd|mn|crs"


def _bind(c: Column, step: Callable[[Column], Column]) -> Column:
    """Apply ``step`` to ``c`` through a lambda variable, so ``c`` is evaluated once."""
    return F.transform(F.array(c), step)[0]


def _chain(c: Column, steps: Sequence[Callable[[Column], Column]]) -> Column:
    arr = F.array(c)
    for step in steps:
        arr = F.transform(arr, step)
    return arr[0]


def clean_street_name(c: Column) -> Column:
    """The literal street rules, steps 1-9 in order, on a trimmed value."""
    return _bind(c, lambda v: F.when(v.rlike(LITERAL_TRIGGER), _chain(v, LITERAL_STEPS)).otherwise(v))


# Whole words are maximal runs of letters and digits.
_W = r"[\p{L}\p{Nd}]"
_START = f"(?<!{_W})"
_END = f"(?!{_W})"


def _corrected_words(c: Column) -> Column:
    # Words are those of the value as given: Main and Cross first, then Road, whose absorbed dot
    # could otherwise join two words into one.
    c = _replace(c, f"(?i){_START}main{_END}", "Main")
    c = _replace(c, f"(?i){_START}cross?{_END}", "Cross")
    return _replace(c, f"(?i){_START}(road|rd){_END}\\.?", "Road")


def _corrected_ordinals(c: Column) -> Column:
    ordinal = f"([0-9]+{ORDINAL_ENDINGS}{_END}\\s+)"
    c = _replace(c, f"(?i){ordinal}mn{_END}\\.?", "$1Main")
    return _replace(c, f"(?i){ordinal}crs{_END}\\.?", "$1Cross")


def _corrected_suffix_and_cut(c: Column) -> Column:
    c = _replace(c, f"{_START}(Main|Cross){_END}(?!\\s+Road{_END})", "$1 Road")
    return _replace(c, f"(?s)^(.*?{_START}Road{_END}).*$", "$1")


CORRECTED_STEPS: Sequence[Callable[[Column], Column]] = (
    _corrected_words,
    _corrected_ordinals,
    _corrected_suffix_and_cut,
)


def clean_street_name_corrected(c: Column) -> Column:
    """Whole-word street rule: road/rd/main/cross/cros, then mn/crs after an ordinal, then the
    ' Road' suffix after Main and Cross and a cut after the first word 'Road'."""
    return _bind(c, lambda v: F.when(v.rlike("(?i)road|rd|main|cros|mn|crs"), _chain(v, CORRECTED_STEPS)).otherwise(v))
