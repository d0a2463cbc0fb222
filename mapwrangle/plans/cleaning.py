"""Jobs that show what the text functions make of every distinct key or value in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.functions import streets
from mapwrangle.operators import audit
from mapwrangle.operators.shaping import shape_node_tags, shape_way_tags
from mapwrangle.plans import sqltext as sql
from mapwrangle.sources.raw import read_nodes, read_ways


def _raw(spark: SparkSession, folder: str):
    return read_nodes(spark, folder), read_ways(spark, folder)


def split_tag_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw tag key split into type and key at its first colon."""
    return audit.split_tag_keys(*_raw(spark, folder))


def split_language_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw tag key as the tables store it, local-language keys kept whole."""
    return audit.split_language_keys(*_raw(spark, folder))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct contributor name and tag value with its trimmed form."""
    return audit.trimmed_texts(*_raw(spark, folder))


def clean_street_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct trimmed tag value under the literal street rules."""
    return audit.value_step(*_raw(spark, folder), streets.clean_street_name, "cleaned")


def clean_street_name_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct street value under the whole-word street rule."""
    return audit.corrected_street_names(*_raw(spark, folder))


def street_road_case(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1 of the literal street rules alone, on every distinct trimmed tag value."""
    return audit.value_step(*_raw(spark, folder), streets.street_road_case)


def street_main_cross_case(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 2-3 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_main_cross_case)


def street_expand_rd(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_expand_rd)


def street_expand_mn(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_expand_mn)


def street_suffix_main(spark: SparkSession, folder: str) -> DataFrame:
    """Step 6 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_suffix_main)


def street_expand_crs(spark: SparkSession, folder: str) -> DataFrame:
    """Step 7 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_expand_crs)


def street_suffix_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Step 8 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_suffix_cross)


def street_drop_area(spark: SparkSession, folder: str) -> DataFrame:
    """Step 9 of the literal street rules alone."""
    return audit.value_step(*_raw(spark, folder), streets.street_drop_area)


def strip_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tag values holding quotes, and what the table load stores for them."""
    nodes, ways = _raw(spark, folder)
    return audit.quoted_values(shape_node_tags(nodes), shape_way_tags(ways))


def underscores_to_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """The underscore rule on every distinct (key, value) pair holding an underscore."""
    return audit.underscore_values(*_raw(spark, folder))


def audit_tag_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Tag entries counted by the lower_colon and problem_chars key flags."""
    return audit.audit_tag_keys(*_raw(spark, folder))


def street_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Street values that the literal or the corrected cleaning changes, with their frequency."""
    return audit.street_name_changes(*_raw(spark, folder))


# ---------------------------------------------------------------- DuckDB SQL stating each result

_ALL_TAGS = "(SELECT unnest(tags) AS t FROM osm_node UNION ALL SELECT unnest(tags) AS t FROM osm_way)"
_DISTINCT_KEYS = f"keys AS (SELECT DISTINCT t.k AS k FROM {_ALL_TAGS} WHERE t.k IS NOT NULL)"
_DISTINCT_VALUES = f"vals AS (SELECT DISTINCT {sql.trim('t.v')} AS raw FROM {_ALL_TAGS} WHERE t.v IS NOT NULL)"

SPLIT_TAG_KEY_SQL = sql.with_(
    [_DISTINCT_KEYS],
    "SELECT k, CASE WHEN strpos(k, ':') = 0 THEN 'regular' ELSE substr(k, 1, strpos(k, ':') - 1) END AS type, "
    "CASE WHEN strpos(k, ':') = 0 THEN k ELSE substr(k, strpos(k, ':') + 1) END AS key FROM keys",
)

SPLIT_LANGUAGE_KEY_SQL = sql.with_(
    [_DISTINCT_KEYS], "SELECT k, {} AS type, {} AS key FROM keys".format(*sql.split_key("k"))
)

TRIM_TEXT_SQL = sql.with_(
    [
        "texts AS (SELECT \"user\" AS raw FROM osm_node UNION ALL SELECT \"user\" FROM osm_way "
        f"UNION ALL SELECT t.v FROM {_ALL_TAGS})"
    ],
    f"SELECT DISTINCT raw, {sql.trim('raw')} AS trimmed FROM texts WHERE raw IS NOT NULL",
)

CLEAN_STREET_NAME_SQL = sql.with_(
    [_DISTINCT_VALUES, *sql.chain("cleaned", "vals", sql.LITERAL_STEPS)],
    "SELECT raw AS value, v AS cleaned FROM cleaned",
)


def _step_sql(step: str) -> str:
    return sql.with_(
        [_DISTINCT_VALUES, *sql.chain("stepped", "vals", sql.STREET_STEPS[step])],
        "SELECT raw AS value, v AS result FROM stepped",
    )


STREET_ROAD_CASE_SQL = _step_sql("street_road_case")
STREET_MAIN_CROSS_CASE_SQL = _step_sql("street_main_cross_case")
STREET_EXPAND_RD_SQL = _step_sql("street_expand_rd")
STREET_EXPAND_MN_SQL = _step_sql("street_expand_mn")
STREET_SUFFIX_MAIN_SQL = _step_sql("street_suffix_main")
STREET_EXPAND_CRS_SQL = _step_sql("street_expand_crs")
STREET_SUFFIX_CROSS_SQL = _step_sql("street_suffix_cross")
STREET_DROP_AREA_SQL = _step_sql("street_drop_area")

STRIP_QUOTES_SQL = sql.with_(
    [*sql.node_tags(), *sql.way_tags()],
    "SELECT DISTINCT value, regexp_replace(value, '[''\"]', '', 'g') AS stripped FROM "
    "(SELECT value FROM node_tags_t UNION ALL SELECT value FROM way_tags_t) WHERE regexp_matches(value, '[''\"]')",
)

UNDERSCORES_TO_SPACES_SQL = sql.with_(
    [f"pairs AS (SELECT DISTINCT t.k AS k, {sql.trim('t.v')} AS value FROM {_ALL_TAGS} WHERE t.k IS NOT NULL AND t.v IS NOT NULL)"],
    "SELECT k, value, CASE WHEN k = 'created_by' THEN value ELSE replace(value, '_', ' ') END AS result "
    "FROM pairs WHERE contains(value, '_')",
)

AUDIT_TAG_KEYS_SQL = (
    "SELECT regexp_matches(t.k, '^[a-z_]+:[a-z_]+') AS lower_colon, "
    "regexp_matches(t.k, '[=+/&<>;''\"?%#$@,. \\t\\r\\n]') AS problem_chars, count(*) AS num "
    f"FROM {_ALL_TAGS} WHERE t.k IS NOT NULL GROUP BY 1, 2"
)

_STREET_ENTRIES = (
    "street_entries AS ("
    "SELECT t.v AS v FROM (SELECT unnest(tags) AS t FROM osm_node) WHERE t.k = 'addr:street' "
    "UNION ALL SELECT t.v FROM (SELECT unnest(tags) AS t, len(list_filter(coalesce(tags, []), lambda x: x.k = 'highway')) > 0 AS hw "
    "FROM osm_way) WHERE t.k = 'addr:street' OR (t.k = 'name' AND hw))"
)
_STREET_VALUES = f"street_vals AS (SELECT {sql.trim('v')} AS raw FROM street_entries WHERE v IS NOT NULL)"

CLEAN_STREET_NAME_CORRECTED_SQL = sql.with_(
    [_STREET_ENTRIES, _STREET_VALUES, "distinct_vals AS (SELECT DISTINCT raw FROM street_vals)",
     *sql.chain("fixed", "distinct_vals", sql.CORRECTED_STEPS)],
    "SELECT raw AS value, v AS cleaned FROM fixed",
)

STREET_NAME_CHANGES_SQL = sql.with_(
    [
        _STREET_ENTRIES,
        _STREET_VALUES,
        "counted AS (SELECT raw, count(*) AS num FROM street_vals GROUP BY raw)",
        *sql.chain("lit", "counted", sql.LITERAL_STEPS),
        *sql.chain("cor", "counted", sql.CORRECTED_STEPS),
    ],
    "SELECT c.raw AS value, l.v AS literal, r.v AS corrected, c.num FROM counted c JOIN lit l ON l.raw = c.raw "
    "JOIN cor r ON r.raw = c.raw WHERE l.v <> c.raw OR r.v <> c.raw",
)
