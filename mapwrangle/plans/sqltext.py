"""DuckDB SQL text for the shaped tables, from which each job's result SQL is composed.

The result SQL states what a job returns in a second engine, over the raw tables registered as
views under their own names (``osm_node``, ``osm_way``). It spells every rule out independently of
the Spark code: ASCII-only case folding is written as character classes (``[rR][oO][aA][dD]``), so
the two engines agree on non-ASCII text too.
"""

from __future__ import annotations

_META = set("\\.^$|?*+()[]{}")

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim(x: str) -> str:
    return f"trim({x}, {WHITESPACE})"


def parse_long(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def is_float(t: str) -> str:
    return (
        f"(regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match({t}, '[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))"
    )


def parse_double(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN {is_float(t)} THEN TRY_CAST({t} AS DOUBLE) END)"


def ascii_ci(text: str) -> str:
    """RE2 pattern matching ``text`` with ASCII letters in either case and nothing else folded."""
    out = []
    for ch in text:
        if ch.isascii() and ch.isalpha():
            out.append(f"[{ch.lower()}{ch.upper()}]")
        elif ch in _META:
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def has(x: str, text: str) -> str:
    """``x`` contains ``text``, ASCII case ignored."""
    return f"regexp_matches({x}, '{ascii_ci(text)}')"


def sub(x: str, text: str, replacement: str) -> str:
    """Every ASCII-case-insensitive occurrence of ``text`` in ``x`` replaced."""
    return f"regexp_replace({x}, '{ascii_ci(text)}', '{replacement}', 'g')"


def _after_ordinal(v: str, abbr: str, word: str, fallback: str | None) -> str:
    ordinals = ("th", "st", "nd", "rd")
    dotted = " OR ".join(has(v, f"{o} {abbr}.") for o in ordinals)
    plain = " OR ".join(has(v, f"{o} {abbr}") for o in ordinals)
    extra = f" WHEN {has(v, fallback)} THEN {sub(v, abbr, word)}" if fallback else ""
    return (
        f"CASE WHEN contains({v}, '{word}') THEN {v} WHEN {dotted} THEN {sub(v, abbr + '.', word)} "
        f"WHEN {plain} THEN {sub(v, abbr, word)}{extra} ELSE {v} END"
    )


# The literal street steps as SQL over a column named v, in order; steps 2 and 3 are one rule.
STREET_STEPS = {
    "street_road_case": [sub("v", "road", "Road")],
    "street_main_cross_case": [
        f"CASE WHEN {has('v', 'cross')} THEN {sub('v', 'road', 'Cross')} ELSE v END",
        f"CASE WHEN {has('v', 'main')} THEN {sub('v', 'road', 'Main')} ELSE v END",
    ],
    "street_expand_rd": [
        f"CASE WHEN {has('v', ' rd.')} THEN {sub('v', ' rd' + chr(92) + '.', ' Road')} ELSE {sub('v', ' rd', ' Road')} END"
    ],
    "street_expand_mn": [_after_ordinal("v", "mn", "Main", None)],
    "street_suffix_main": ["CASE WHEN contains(v, 'Main Road') THEN v ELSE replace(v, 'Main', 'Main Road') END"],
    "street_expand_crs": [_after_ordinal("v", "crs", "Cross", "cros")],
    "street_suffix_cross": ["CASE WHEN contains(v, 'Cross Road') THEN v ELSE replace(v, 'Cross', 'Cross Road') END"],
    "street_drop_area": ["CASE WHEN contains(v, 'Road') THEN substr(v, 1, strpos(v, 'Road') + 3) ELSE v END"],
}
LITERAL_STEPS = [s for steps in STREET_STEPS.values() for s in steps]


def chain(name: str, source: str, steps: list[str]) -> list[str]:
    """CTEs mapping each distinct ``raw`` of ``source`` (a CTE with a ``raw`` column) through the
    steps; the last CTE is ``name`` with columns ``raw, v``."""
    ctes = [f"{name}_0 AS (SELECT raw, raw AS v FROM {source})"]
    for i, step in enumerate(steps, start=1):
        target = name if i == len(steps) else f"{name}_{i}"
        ctes.append(f"{target} AS (SELECT raw, {step} AS v FROM {name}_{i - 1})")
    return ctes


def with_(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def shaped_nodes(name: str = "node_t", source: str = "osm_node") -> str:
    return (
        f"{name} AS (SELECT {parse_long('id')} AS id, {parse_double('lat')} AS lat, {parse_double('lon')} AS lon, "
        f"{trim('user')} AS \"user\", {parse_long('uid')} AS uid, {trim('version')} AS version, "
        f"{parse_long('changeset')} AS changeset, {trim('timestamp')} AS timestamp FROM {source})"
    )


def shaped_ways(name: str = "way_t") -> str:
    return (
        f"{name} AS (SELECT {parse_long('id')} AS id, {trim('user')} AS \"user\", {parse_long('uid')} AS uid, "
        f"{trim('version')} AS version, {parse_long('changeset')} AS changeset, timestamp FROM osm_way)"
    )


def shaped_way_nodes(name: str = "way_nodes_t") -> str:
    return (
        f"{name} AS (SELECT {parse_long('id')} AS id, {parse_long('ref')} AS node_id, CAST(pos - 1 AS INTEGER) AS position "
        f"FROM (SELECT id, unnest(nds) AS ref, unnest(generate_series(1, len(nds))) AS pos FROM osm_way))"
    )


def tag_entries(name: str, table: str) -> str:
    """Every tag entry of a raw table: parsed parent ``id``, raw ``k`` and ``v``."""
    return f"{name} AS (SELECT {parse_long('id')} AS id, t.k AS k, t.v AS v FROM (SELECT id, unnest(tags) AS t FROM {table}))"


def split_key(k: str = "k") -> tuple[str, str]:
    """SQL for (type, key) of a raw key as stored: split at the first colon unless that colon starts
    ':kn'; both trimmed."""
    p = f"strpos({k}, ':')"
    whole = f"({p} = 0 OR substr({k}, {p} + 1, 2) = 'kn')"
    type_ = f"CASE WHEN {k} IS NULL THEN NULL WHEN {whole} THEN 'regular' ELSE substr({k}, 1, {p} - 1) END"
    key = f"CASE WHEN {whole} THEN {k} ELSE substr({k}, {p} + 1) END"
    return trim(type_), trim(key)


def shaped_tags(name: str, table: str) -> list[str]:
    """CTEs ending in ``name``: the literal-profile tag rows ``id, key, value, type`` of a raw table."""
    type_, key = split_key("e.k")
    ctes = [
        tag_entries(f"{name}_e", table),
        f"{name}_d AS (SELECT DISTINCT {trim('v')} AS raw FROM {name}_e WHERE v IS NOT NULL)",
        *chain(f"{name}_c", f"{name}_d", LITERAL_STEPS),
        f"{name} AS (SELECT e.id AS id, {key} AS key, c.v AS value, {type_} AS type "
        f"FROM {name}_e e LEFT JOIN {name}_c c ON c.raw = {trim('e.v')})",
    ]
    return ctes


def node_tags(name: str = "node_tags_t") -> list[str]:
    return shaped_tags(name, "osm_node")


def way_tags(name: str = "way_tags_t") -> list[str]:
    return shaped_tags(name, "osm_way")


def all_tables() -> list[str]:
    """CTEs for the five shaped tables: node_t, node_tags_t, way_t, way_nodes_t, way_tags_t."""
    return [shaped_nodes(), *node_tags(), shaped_ways(), shaped_way_nodes(), *way_tags()]


def top(table: str, key: str, where: str = "TRUE", k: int = 10) -> str:
    """The k most frequent values of ``key`` among rows of ``table`` matching ``where``."""
    return (
        f"SELECT {key}, count(*) AS num FROM {table} WHERE {where} GROUP BY {key} "
        f"ORDER BY num DESC, {key} ASC NULLS FIRST LIMIT {k}"
    )


def latest_coordinates(name: str = "latest_t") -> str:
    """lat and lon of each node id's highest-version row."""
    v = "TRY_CAST(version AS BIGINT)"
    return f"{name} AS (SELECT id, arg_max(lat, {v}) AS lat, arg_max(lon, {v}) AS lon FROM node_t GROUP BY id)"


def _field_error(field: str) -> str:
    col = f'"{field}"'
    t = trim(col)
    err = f"WHEN {col} IS NULL THEN 'required'"
    if field in ("id", "uid", "changeset"):
        err += f" WHEN NOT regexp_full_match({t}, '[+-]?[0-9]+') THEN 'integer'"
    elif field in ("lat", "lon"):
        err += f" WHEN NOT {is_float(t)} THEN 'float'"
    return f"CASE {err} END"


NODE_FIELDS = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
WAY_FIELDS = ("id", "user", "uid", "version", "changeset", "timestamp")


def element_violations(kind: str, table: str, fields) -> str:
    parts = [
        f"SELECT '{kind}' AS table_name, id, '{f}' AS field, {_field_error(f)} AS error FROM {table}"
        for f in fields
    ]
    return " UNION ALL ".join(parts)


def tag_violations(kind: str, table: str) -> str:
    src = f"(SELECT id, unnest(tags) AS t FROM {table})"
    return (
        f"SELECT '{kind}_tags' AS table_name, id, 'key' AS field, CASE WHEN t.k IS NULL THEN 'required' END AS error FROM {src} "
        f"UNION ALL SELECT '{kind}_tags', id, 'value', CASE WHEN t.v IS NULL THEN 'required' END FROM {src}"
    )


def reference_violations(table: str = "osm_way") -> str:
    return (
        "SELECT 'way_nodes' AS table_name, id, 'node_id' AS field, CASE WHEN ref IS NULL THEN 'required' "
        f"WHEN NOT regexp_full_match({trim('ref')}, '[+-]?[0-9]+') THEN 'integer' END AS error "
        f"FROM (SELECT id, unnest(nds) AS ref FROM {table})"
    )


def valid_row(fields, with_refs: bool) -> str:
    """SQL predicate: a raw element row, its tags (and references) pass the schema."""
    own = " AND ".join(f"({_field_error(f)}) IS NULL" for f in fields)
    tags = "len(list_filter(coalesce(tags, []), lambda t: t.k IS NULL OR t.v IS NULL)) = 0"
    pred = f"({own}) AND {tags}"
    if with_refs:
        bad = f"r IS NULL OR NOT regexp_full_match({trim('r')}, '[+-]?[0-9]+')"
        pred += f" AND len(list_filter(coalesce(nds, []), lambda r: {bad})) = 0"
    return pred


# The whole-word street rule over token lists: a value is split into maximal runs of letters and
# digits (words) and runs of anything else; each step rewrites tokens by their neighbours.
_WORD = r"[\p{L}\p{Nd}]+"
_BLANKS = "[ \\t\\n\\x0B\\f\\r]+"


def _tokens(x: str) -> str:
    return rf"regexp_extract_all({x}, '{_WORD}|[^\p{{L}}\p{{Nd}}]+')"


def _is(t: str, *words: str) -> str:
    return f"regexp_full_match({t}, '{'|'.join(ascii_ci(w) for w in words)}')"


def _word_step(v: str) -> str:
    toks = _tokens(v)
    return (
        f"array_to_string(list_transform({toks}, lambda t, i: CASE "
        f"WHEN {_is('t', 'road', 'rd')} THEN 'Road' "
        f"WHEN {_is('t', 'main')} THEN 'Main' "
        f"WHEN {_is('t', 'cross', 'cros')} THEN 'Cross' "
        f"WHEN i > 1 AND starts_with(t, '.') AND {_is(f'{toks}[i - 1]', 'road', 'rd')} THEN substr(t, 2) "
        "ELSE t END), '')"
    )


def _ordinal_step(v: str) -> str:
    toks = _tokens(v)
    ordinal = "'[0-9]([tT][hH]|[sS][tT]|[nN][dD]|[rR][dD])$'"

    def after_ordinal(j: str) -> str:
        return (
            f"{j} > 2 AND regexp_full_match({toks}[{j} - 1], '{_BLANKS}') "
            f"AND regexp_full_match({toks}[{j} - 2], '{_WORD}') AND regexp_matches({toks}[{j} - 2], {ordinal})"
        )

    return (
        f"array_to_string(list_transform({toks}, lambda t, i: CASE "
        f"WHEN {_is('t', 'mn')} AND {after_ordinal('i')} THEN 'Main' "
        f"WHEN {_is('t', 'crs')} AND {after_ordinal('i')} THEN 'Cross' "
        f"WHEN i > 1 AND starts_with(t, '.') AND {_is(f'{toks}[i - 1]', 'mn', 'crs')} AND {after_ordinal('(i - 1)')} "
        "THEN substr(t, 2) ELSE t END), '')"
    )


def _suffix_step(v: str) -> str:
    toks = _tokens(v)
    followed = f"(regexp_full_match(coalesce({toks}[i + 1], ''), '{_BLANKS}') AND {toks}[i + 2] = 'Road')"
    return (
        f"array_to_string(list_transform({toks}, lambda t, i: CASE "
        f"WHEN t IN ('Main', 'Cross') AND NOT coalesce({followed}, FALSE) THEN t || ' Road' ELSE t END), '')"
    )


def _cut_step(v: str) -> str:
    toks = _tokens(v)
    return (
        f"CASE WHEN list_position({toks}, 'Road') IS NULL THEN {v} "
        f"ELSE array_to_string({toks}[1:list_position({toks}, 'Road')], '') END"
    )


CORRECTED_STEPS = [_word_step("v"), _ordinal_step("v"), _suffix_step("v"), _cut_step("v")]


def corrected_tags(name: str, table: str, is_way: bool) -> list[str]:
    """CTEs ending in ``name``: the corrected-profile tag rows ``id, key, value, type``."""
    type_, key = split_key("e.k")
    street = "e.k = 'addr:street'"
    if is_way:
        street = f"({street} OR (e.k = 'name' AND e.highway))"
    highway = ", len(list_filter(coalesce(tags, []), lambda t: t.k = 'highway')) > 0 AS highway" if is_way else ""
    return [
        f"{name}_e AS (SELECT {parse_long('id')} AS id, t.k AS k, t.v AS v{', highway' if is_way else ''} "
        f"FROM (SELECT id, unnest(tags) AS t{highway} FROM {table}))",
        f"{name}_u AS (SELECT e.*, CASE WHEN e.k = 'created_by' THEN {trim('e.v')} "
        f"ELSE replace({trim('e.v')}, '_', ' ') END AS v1, {street} AS street FROM {name}_e e)",
        f"{name}_d AS (SELECT DISTINCT v1 AS raw FROM {name}_u WHERE street AND v1 IS NOT NULL)",
        *chain(f"{name}_c", f"{name}_d", CORRECTED_STEPS),
        f"{name} AS (SELECT u.id AS id, {key.replace('e.k', 'u.k')} AS key, "
        f"CASE WHEN u.street THEN c.v ELSE u.v1 END AS value, {type_.replace('e.k', 'u.k')} AS type "
        f"FROM {name}_u u LEFT JOIN {name}_c c ON c.raw = u.v1)",
    ]
