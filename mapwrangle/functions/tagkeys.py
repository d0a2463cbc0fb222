"""Tag keys: splitting a raw key into (type, key) and auditing odd keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mapwrangle.functions.text import trim_text

# Default tag type for keys without a colon.
DEFAULT_TYPE = "regular"
# Language code of the local script whose keys are kept whole (Kannada).
LOCAL_LANGUAGE = "kn"

# Keys that start lower_case:lower_case.
LOWER_COLON_PATTERN = r"^[a-z_]+:[a-z_]+"
# Keys holding any of these characters need attention: = + / & < > ; ' " ? % # $ @ , . space tab CR LF.
PROBLEM_CHARS_PATTERN = "[=+/&<>;'\"?%#$@,. \t\r\n]"


def split_tag_key(k: Column) -> Column:
    """Split at the first colon: ``struct(type, key)``; no colon gives type 'regular' and the whole key.

    Later colons stay in the key, so ``addr:street:name`` gives ``(addr, street:name)``.
    """
    pos = F.instr(k, ":")
    return F.when(k.isNull(), F.struct(F.lit(None).cast("string").alias("type"), k.alias("key"))).when(
        pos == 0, F.struct(F.lit(DEFAULT_TYPE).alias("type"), k.alias("key"))
    ).otherwise(
        F.struct(
            F.substring_index(k, ":", 1).alias("type"),
            F.substr(k, pos + 1).alias("key"),
        )
    )


def split_language_key(k: Column, language: str = LOCAL_LANGUAGE) -> Column:
    """Split a raw key as stored, keeping local-language keys whole; type and key are trimmed.

    When the first colon is directly followed by the (case-sensitive) language code, as in
    ``name:kn``, the key is not split and gets type 'regular'. Otherwise as :func:`split_tag_key`.
    """
    pos = F.instr(k, ":")
    local = (pos > 0) & (F.substr(k, pos + 1, F.lit(len(language))) == F.lit(language))
    split = split_tag_key(k)
    picked = F.when(local, F.struct(F.lit(DEFAULT_TYPE).alias("type"), k.alias("key"))).otherwise(split)
    return F.struct(trim_text(picked["type"]).alias("type"), trim_text(picked["key"]).alias("key"))


def audit_flags(k: Column) -> tuple[Column, Column]:
    """(lower_colon, problem_chars) flags of a raw key; null keys give nulls."""
    return k.rlike(LOWER_COLON_PATTERN), k.rlike(PROBLEM_CHARS_PATTERN)
