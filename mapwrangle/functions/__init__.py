"""Column expressions: every function takes and returns ``pyspark.sql.Column`` and runs inside the JVM."""

from mapwrangle.functions.streets import (
    clean_street_name,
    clean_street_name_corrected,
    street_drop_area,
    street_expand_crs,
    street_expand_mn,
    street_expand_rd,
    street_main_cross_case,
    street_road_case,
    street_suffix_cross,
    street_suffix_main,
)
from mapwrangle.functions.tagkeys import audit_flags, split_language_key, split_tag_key
from mapwrangle.functions.text import (
    parse_double,
    parse_long,
    strip_quotes,
    trim_text,
    underscores_to_spaces,
)

__all__ = [
    "audit_flags",
    "clean_street_name",
    "clean_street_name_corrected",
    "parse_double",
    "parse_long",
    "split_language_key",
    "split_tag_key",
    "street_drop_area",
    "street_expand_crs",
    "street_expand_mn",
    "street_expand_rd",
    "street_main_cross_case",
    "street_road_case",
    "street_suffix_cross",
    "street_suffix_main",
    "strip_quotes",
    "trim_text",
    "underscores_to_spaces",
]
