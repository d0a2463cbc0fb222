"""Report jobs: the shaped tables derived from the raw elements, then one question each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.operators import audit, contributors, history, network, reports
from mapwrangle.operators.shaping import (
    CORRECTED,
    shape_node_tags,
    shape_nodes,
    shape_way_nodes,
    shape_way_tags,
    shape_ways,
)
from mapwrangle.operators.topk import count_rows
from mapwrangle.plans import sqltext as sql
from mapwrangle.sources.raw import read_nodes, read_ways


def _nodes(spark, folder):
    return shape_nodes(read_nodes(spark, folder))


def _ways(spark, folder):
    return shape_ways(read_ways(spark, folder))


def _node_tags(spark, folder, profile="literal"):
    return shape_node_tags(read_nodes(spark, folder), profile)


def _way_tags(spark, folder):
    return shape_way_tags(read_ways(spark, folder))


def _way_nodes(spark, folder):
    return shape_way_nodes(read_ways(spark, folder))


def language_node_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Node tags in the local language (stored key contains ':kn')."""
    return reports.language_tags(_node_tags(spark, folder))


def language_way_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Way tags in the local language."""
    return reports.language_tags(_way_tags(spark, folder))


def top_amenities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common amenity values among node tags."""
    return reports.top_amenities(_node_tags(spark, folder))


def top_banks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common bank names under name, operator and brand tags of nodes."""
    return reports.top_banks(_node_tags(spark, folder))


def food_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of nodes tagged restaurant, cafe or fast_food."""
    return reports.food_node_ids(_node_tags(spark, folder))


def top_cuisines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common cuisines among food nodes."""
    return reports.top_cuisines(_node_tags(spark, folder))


def top_cuisines_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common cuisines among food nodes under the corrected cleaning profile."""
    return reports.top_cuisines(_node_tags(spark, folder, CORRECTED), values=reports.FOOD_VALUES_CORRECTED)


def road_count(spark: SparkSession, folder: str) -> DataFrame:
    """Way tags whose value mentions a road."""
    return reports.road_count(_way_tags(spark, folder))


def busiest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most referenced node ids, kept when they exist among the nodes."""
    return reports.busiest_nodes(_way_nodes(spark, folder), _nodes(spark, folder))


def busiest_node_tags(spark: SparkSession, folder: str) -> DataFrame:
    """All tags of the busiest nodes."""
    return reports.busiest_node_tags(busiest_nodes(spark, folder), _node_tags(spark, folder))


def busiest_node_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of the busiest nodes, to look them up on a map."""
    return reports.busiest_node_locations(_way_nodes(spark, folder), _nodes(spark, folder))


def count_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the node table."""
    return count_rows(_nodes(spark, folder))


def count_node_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the node tag table."""
    return count_rows(_node_tags(spark, folder))


def count_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the way table."""
    return count_rows(_ways(spark, folder))


def count_way_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the way-node reference table."""
    return count_rows(_way_nodes(spark, folder))


def count_way_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the way tag table."""
    return count_rows(_way_tags(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of all five tables."""
    return reports.table_row_counts(
        {
            "node": _nodes(spark, folder),
            "node_tags": _node_tags(spark, folder),
            "way": _ways(spark, folder),
            "way_nodes": _way_nodes(spark, folder),
            "way_tags": _way_tags(spark, folder),
        }
    )


def distinct_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contributor ids over nodes and ways."""
    return reports.distinct_contributors(_nodes(spark, folder), _ways(spark, folder))


def top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contributor names with most nodes plus ways."""
    return reports.top_contributors(_nodes(spark, folder), _ways(spark, folder))


def contributor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, ways, total, names used and rank of every contributor id."""
    return contributors.contributor_ranking(_nodes(spark, folder), _ways(spark, folder))


def user_uid_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Contributor ids seen under more than one name."""
    return contributors.user_uid_conflicts(_nodes(spark, folder), _ways(spark, folder))


def approx_distinct_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct contributor ids (HyperLogLog++)."""
    return contributors.approx_distinct_contributors(_nodes(spark, folder), _ways(spark, folder))


def approx_top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten busiest contributor names (frequent-items sketch)."""
    return contributors.approx_top_contributors(_nodes(spark, folder), _ways(spark, folder))


def approx_busiest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten most referenced existing nodes (frequent-items sketch)."""
    return contributors.approx_busiest_nodes(_way_nodes(spark, folder), _nodes(spark, folder))


def way_node_degree(spark: SparkSession, folder: str) -> DataFrame:
    """References and distinct ways of every referenced node id."""
    return network.way_node_degree(_way_nodes(spark, folder))


def junction_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Existing nodes where two or more ways meet."""
    return network.junction_nodes(_way_nodes(spark, folder), _nodes(spark, folder))


def top_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten existing nodes crossed by most ways, with their coordinates."""
    return network.top_junctions(_way_nodes(spark, folder), _nodes(spark, folder))


def way_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length in metres of the current version of every way."""
    return network.way_lengths(read_ways(spark, folder), _nodes(spark, folder))


def amenity_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Amenity nodes per 0.01-degree cell of their current coordinates."""
    return network.amenity_grid_density(read_nodes(spark, folder))


def tag_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag rows per element kind, stored type and key."""
    return audit.tag_key_counts(_node_tags(spark, folder), _way_tags(spark, folder))


def latest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The current node snapshot: each id's highest-version row."""
    return history.latest_versions(_nodes(spark, folder))


def edits_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Node and way edits per calendar year."""
    return history.edits_per_year(_nodes(spark, folder), _ways(spark, folder))


# ---------------------------------------------------------------- DuckDB SQL stating each result

_FOOD = "('restaurant', 'cafe', 'fast_food')"
_BUSY = (
    "busy AS (SELECT node_id AS id, num FROM (SELECT node_id, count(*) AS num FROM way_nodes_t WHERE node_id IS NOT NULL "
    "GROUP BY node_id ORDER BY num DESC, node_id ASC LIMIT 10) WHERE node_id IN (SELECT id FROM node_t WHERE id IS NOT NULL))"
)
_BUSY_CTES = [sql.shaped_nodes(), sql.shaped_way_nodes(), _BUSY]
_CONTRIBUTORS = "contrib AS (SELECT uid, \"user\", timestamp FROM node_t UNION ALL SELECT uid, \"user\", timestamp FROM way_t)"
_JUNCTIONS = (
    "junctions AS (SELECT node_id, count(DISTINCT id) AS ways FROM way_nodes_t WHERE node_id IS NOT NULL AND id IS NOT NULL "
    "GROUP BY node_id HAVING count(DISTINCT id) >= 2 AND node_id IN (SELECT id FROM node_t WHERE id IS NOT NULL))"
)

LANGUAGE_NODE_TAGS_SQL = sql.with_(sql.node_tags(), f"SELECT count(*) AS num FROM node_tags_t WHERE {sql.has('key', ':kn')}")
LANGUAGE_WAY_TAGS_SQL = sql.with_(sql.way_tags(), f"SELECT count(*) AS num FROM way_tags_t WHERE {sql.has('key', ':kn')}")
TOP_AMENITIES_SQL = sql.with_(sql.node_tags(), sql.top("node_tags_t", "value", sql.has("key", "amenity")))
TOP_BANKS_SQL = sql.with_(
    sql.node_tags(), sql.top("node_tags_t", "value", f"key IN ('name', 'operator', 'brand') AND {sql.has('value', 'bank')}")
)
FOOD_NODE_IDS_SQL = sql.with_(sql.node_tags(), f"SELECT DISTINCT id FROM node_tags_t WHERE value IN {_FOOD} AND id IS NOT NULL")
TOP_CUISINES_SQL = sql.with_(
    sql.node_tags(),
    sql.top("node_tags_t", "value", f"key = 'cuisine' AND id IN (SELECT id FROM node_tags_t WHERE value IN {_FOOD})"),
)
ROAD_COUNT_SQL = sql.with_(sql.way_tags(), f"SELECT count(*) AS num FROM way_tags_t WHERE {sql.has('value', 'road')}")
BUSIEST_NODES_SQL = sql.with_(_BUSY_CTES, "SELECT id, num FROM busy")
BUSIEST_NODE_TAGS_SQL = sql.with_(
    [*_BUSY_CTES, *sql.node_tags()],
    "SELECT t.id, t.key, t.value, t.type, b.id AS node_id FROM node_tags_t t JOIN busy b ON t.id = b.id",
)
BUSIEST_NODE_LOCATIONS_SQL = sql.with_(
    [*_BUSY_CTES, sql.latest_coordinates()],
    "SELECT b.id, l.lat, l.lon, b.num FROM busy b JOIN latest_t l ON l.id = b.id",
)
COUNT_NODES_SQL = "SELECT count(*) AS num FROM osm_node"
COUNT_NODE_TAGS_SQL = "SELECT CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS num FROM osm_node"
COUNT_WAYS_SQL = "SELECT count(*) AS num FROM osm_way"
COUNT_WAY_NODES_SQL = "SELECT CAST(coalesce(sum(len(nds)), 0) AS BIGINT) AS num FROM osm_way"
COUNT_WAY_TAGS_SQL = "SELECT CAST(coalesce(sum(len(tags)), 0) AS BIGINT) AS num FROM osm_way"
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, num FROM ({q})"
    for name, q in (
        ("node", COUNT_NODES_SQL),
        ("node_tags", COUNT_NODE_TAGS_SQL),
        ("way", COUNT_WAYS_SQL),
        ("way_nodes", COUNT_WAY_NODES_SQL),
        ("way_tags", COUNT_WAY_TAGS_SQL),
    )
)
DISTINCT_CONTRIBUTORS_SQL = sql.with_(
    [sql.shaped_nodes(), sql.shaped_ways(), _CONTRIBUTORS], "SELECT count(DISTINCT uid) AS num FROM contrib WHERE uid IS NOT NULL"
)
TOP_CONTRIBUTORS_SQL = sql.with_([sql.shaped_nodes(), sql.shaped_ways(), _CONTRIBUTORS], sql.top("contrib", '"user"'))
CONTRIBUTOR_RANKING_SQL = sql.with_(
    [
        sql.shaped_nodes(),
        sql.shaped_ways(),
        "marked AS (SELECT uid, \"user\", 1 AS is_node FROM node_t UNION ALL SELECT uid, \"user\", 0 FROM way_t)",
        "per AS (SELECT uid, CAST(sum(is_node) AS BIGINT) AS nodes, count(*) AS total, count(DISTINCT \"user\") AS names "
        "FROM marked WHERE uid IS NOT NULL GROUP BY uid)",
    ],
    "SELECT uid, nodes, total - nodes AS ways, total, names, CAST(rank() OVER (ORDER BY total DESC) AS BIGINT) AS rank FROM per",
)
USER_UID_CONFLICTS_SQL = sql.with_(
    [
        sql.shaped_nodes(),
        sql.shaped_ways(),
        _CONTRIBUTORS,
        f"r AS (SELECT uid, \"user\", {sql.trim('timestamp')} AS ts FROM contrib WHERE uid IS NOT NULL AND \"user\" IS NOT NULL)",
        "f AS (SELECT uid, \"user\" AS first_name FROM r QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts ASC, \"user\" ASC) = 1)",
        "l AS (SELECT uid, \"user\" AS last_name FROM r QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, \"user\" ASC) = 1)",
        "g AS (SELECT uid, count(DISTINCT \"user\") AS names, count(*) AS rows FROM r GROUP BY uid HAVING count(DISTINCT \"user\") >= 2)",
    ],
    "SELECT g.uid, g.names, g.rows, f.first_name, l.last_name FROM g JOIN f USING (uid) JOIN l USING (uid)",
)
WAY_NODE_DEGREE_SQL = sql.with_(
    [sql.shaped_way_nodes()],
    "SELECT node_id, count(*) AS num, count(DISTINCT id) AS ways FROM way_nodes_t WHERE node_id IS NOT NULL GROUP BY node_id",
)
JUNCTION_NODES_SQL = sql.with_([sql.shaped_nodes(), sql.shaped_way_nodes(), _JUNCTIONS], "SELECT node_id, ways FROM junctions")
TOP_JUNCTIONS_SQL = sql.with_(
    [sql.shaped_nodes(), sql.shaped_way_nodes(), _JUNCTIONS, sql.latest_coordinates()],
    "SELECT j.node_id, j.ways, l.lat, l.lon FROM (SELECT * FROM junctions ORDER BY ways DESC, node_id ASC LIMIT 10) j "
    "LEFT JOIN latest_t l ON l.id = j.node_id",
)
TAG_KEY_COUNTS_SQL = sql.with_(
    [*sql.node_tags(), *sql.way_tags()],
    "SELECT kind, type, key, count(*) AS num FROM (SELECT 'node' AS kind, type, key FROM node_tags_t "
    "UNION ALL SELECT 'way', type, key FROM way_tags_t) GROUP BY kind, type, key",
)
LATEST_NODES_SQL = sql.with_(
    [sql.shaped_nodes()],
    "SELECT id, lat, lon, \"user\", uid, version, changeset, timestamp FROM node_t WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(version AS BIGINT) DESC NULLS LAST, timestamp DESC NULLS LAST) = 1",
)
EDITS_PER_YEAR_SQL = sql.with_(
    [
        sql.shaped_nodes(),
        sql.shaped_ways(),
        f"y AS (SELECT 'node' AS kind, {sql.trim('timestamp')} AS ts FROM node_t UNION ALL SELECT 'way', {sql.trim('timestamp')} FROM way_t)",
    ],
    "SELECT CAST(substr(ts, 1, 4) AS INTEGER) AS year, count(*) FILTER (WHERE kind = 'node') AS nodes, "
    "count(*) FILTER (WHERE kind = 'way') AS ways, count(*) AS total FROM y WHERE regexp_matches(ts, '^[0-9]{4}-') GROUP BY 1",
)
TOP_CUISINES_CORRECTED_SQL = sql.with_(
    sql.corrected_tags("node_tags_t", "osm_node", False),
    sql.top(
        "node_tags_t",
        "value",
        "key = 'cuisine' AND id IN (SELECT id FROM node_tags_t WHERE value IN ('restaurant', 'cafe', 'fast food'))",
    ),
)
WAY_LENGTHS_SQL = sql.with_(
    [
        sql.shaped_nodes(),
        f"ways AS (SELECT {sql.parse_long('id')} AS id, {sql.trim('version')} AS version, {sql.trim('timestamp')} AS ts, nds FROM osm_way)",
        "cur AS (SELECT * FROM ways WHERE id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY id ORDER BY TRY_CAST(version AS BIGINT) DESC NULLS LAST, ts DESC NULLS LAST) = 1)",
        f"refs AS (SELECT id AS way_id, pos, {sql.parse_long('ref')} AS node_id FROM "
        "(SELECT id, unnest(nds) AS ref, unnest(generate_series(1, len(nds))) AS pos FROM cur))",
        "coords AS (SELECT id, CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END AS lat, "
        "CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END AS lon "
        "FROM node_t WHERE id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY id ORDER BY TRY_CAST(version AS BIGINT) DESC NULLS LAST, timestamp DESC NULLS LAST) = 1)",
        "located AS (SELECT r.way_id, r.pos, c.lat, c.lon FROM refs r LEFT JOIN coords c ON c.id = r.node_id)",
        "segs AS (SELECT way_id, lat, 2 * 6371008.8 * asin(sqrt(pow(sin((radians(lat) - radians(lag(lat) OVER w)) / 2), 2) "
        "+ cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(lag(lon) OVER w)) / 2), 2))) AS seg "
        "FROM located WINDOW w AS (PARTITION BY way_id ORDER BY pos))",
    ],
    "SELECT cur.id AS way_id, count(segs.way_id) AS refs, count(lat) AS located, round(coalesce(sum(seg), 0.0), 2) AS length_m "
    "FROM cur LEFT JOIN segs ON segs.way_id = cur.id GROUP BY cur.id",
)
AMENITY_GRID_DENSITY_SQL = sql.with_(
    [
        f"nodes AS (SELECT {sql.parse_long('id')} AS id, {sql.trim('version')} AS version, {sql.parse_double('lat')} AS lat, "
        f"{sql.parse_double('lon')} AS lon, list_transform(tags, lambda t: {sql.trim('t.k')}) AS keys FROM osm_node)",
        "cur AS (SELECT lat, lon, keys FROM nodes WHERE id IS NOT NULL QUALIFY row_number() OVER "
        "(PARTITION BY id ORDER BY TRY_CAST(version AS BIGINT) DESC NULLS LAST) = 1)",
    ],
    "SELECT floor(lat * 100) / 100 AS cell_lat, floor(lon * 100) / 100 AS cell_lon, count(*) AS nodes FROM cur "
    "WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND list_contains(keys, 'amenity') GROUP BY 1, 2",
)
