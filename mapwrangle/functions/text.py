"""Text and number helpers shared by shaping and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace stripped from both ends of text: space, tab, newline, carriage return, form feed,
# vertical tab. Spark's plain ``trim`` removes spaces only.
ASCII_WHITESPACE = " \t\n\r\f\v"

# An integer is an optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A float is a decimal number with an optional exponent, or NaN / Inf / Infinity in any case, signed.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(?i:nan|inf|infinity)\z"


def trim_text(c: Column) -> Column:
    """Strip ASCII whitespace from both ends; inner and non-ASCII whitespace stay."""
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def is_integer_text(c: Column) -> Column:
    """True when the (already trimmed) text is an optional sign plus decimal digits."""
    return c.rlike(INTEGER_PATTERN)


def is_float_text(c: Column) -> Column:
    """True when the (already trimmed) text is a decimal, exponent form, NaN or infinity."""
    return c.rlike(FLOAT_PATTERN)


def parse_long(c: Column) -> Column:
    """Trimmed text read as a 64-bit integer; null when it is not one (or overflows)."""
    t = trim_text(c)
    return F.when(is_integer_text(t), t.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Trimmed text read as a double; null when it is not a number in the accepted forms."""
    t = trim_text(c)
    return F.when(is_float_text(t), t.try_cast("double"))


def strip_quotes(c: Column) -> Column:
    """Delete every ASCII apostrophe and double quote, as the table load does."""
    return F.translate(c, "'\"", "")


def underscores_to_spaces(value: Column, raw_key: Column) -> Column:
    """Underscores become spaces, except in values of the key ``created_by``."""
    return F.when(raw_key == F.lit("created_by"), value).otherwise(F.translate(value, "_", " "))
