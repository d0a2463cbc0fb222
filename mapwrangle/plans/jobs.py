"""Storage jobs: raw elements or XML extract files to stored tables and CSV, loads and reloads.

Outputs go to the session's shared checkpoint folder (see :mod:`mapwrangle.workspace`). The
building blocks take explicit folders and databases, for callers that keep tables elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwrangle import schemas
from mapwrangle.operators import quality, reports
from mapwrangle.operators.relations import shape_relations
from mapwrangle.operators.shaping import shape_all, shape_node_tags
from mapwrangle.plans import reports as report_sql
from mapwrangle.plans import shaping as shaping_sql
from mapwrangle.plans import sqltext as sql
from mapwrangle.sources import catalog, csv, osmfiles, tables, xml
from mapwrangle.sources.raw import read_extract_files, read_nodes, read_relations, read_ways
from mapwrangle.workspace import job_dir, staging_dir


# ---------------------------------------------------------------- building blocks

def elements_to_tables_at(
    raw_nodes: DataFrame, raw_ways: DataFrame, folder: str, mode: str = "errorifexists", strict: bool = False
) -> None:
    """Shape raw nodes and ways (literal profile, repeats kept) and write the five tables; ``mode``
    as in :func:`mapwrangle.sources.tables.write_tables`.

    With ``strict`` the elements are validated first and the job fails, naming a violation, before
    anything is written (the search stops at the first violation found). To keep the valid elements
    and set the others aside instead, use :func:`validated_elements_to_tables_at`.
    """
    if strict:
        quality.fail_on_violations(quality.validate_schema(raw_nodes, raw_ways))
    tables.write_tables(shape_all(raw_nodes, raw_ways), folder, mode)


class MalformedFileError(ValueError):
    """Raised when a file that is to be loaded as a whole is not well-formed XML."""


def stage_extract_files(files: DataFrame, staging: str) -> DataFrame:
    """Parse every extract file once and keep the parsed elements, one a row, as a Parquet table in the new folder
    ``staging``, so the five tables are shaped from it without parsing any document again and without the
    lineage back to the raw documents."""
    xml.by_element(xml.parse_documents(files, ("node", "way"))).write.parquet(staging)
    return files.sparkSession.read.parquet(staging)


def xml_extract_to_tables_at(files: DataFrame, folder: str, mode: str = "errorifexists", validate: bool = False) -> dict[str, int]:
    """Shape the node and way elements of extract files into the five tables (relations skipped).

    Malformed files are listed in ``<folder>/malformed_files``. With ``validate``, invalid elements are set
    aside as by :func:`validated_elements_to_tables_at`. Returns the rows set aside, by table.
    """
    spark, aside = files.sparkSession, {}
    with staging_dir(spark, folder) as staging:
        parsed = stage_extract_files(files, staging)
        nodes, ways = xml.scan_nodes(parsed), xml.scan_ways(parsed)
        if validate:
            aside = validated_elements_to_tables_at(nodes, ways, folder, mode)
        else:
            elements_to_tables_at(nodes, ways, folder, mode)
        bad = xml.malformed_files(parsed)
        bad.write.mode(mode).parquet(f"{folder}/malformed_files")
        return aside | {"malformed_files": bad.count()}


def osm_file_to_tables_at(
    spark: SparkSession, path: str, folder: str, mode: str = "errorifexists", strict: bool = False,
    split_bytes: int = osmfiles.SPLIT_BYTES,
) -> dict[str, int]:
    """One large ``.osm`` file to the five tables, read and parsed in parallel (relations skipped).

    Invalid elements are set aside as by :func:`validated_elements_to_tables_at`; returns how many. With
    ``strict`` they fail the job instead, and a file that is not well-formed always does, both before any
    table is written.
    """
    with staging_dir(spark, folder) as staging:
        parsed = stage_extract_files(osmfiles.read_large_extract(spark, path, split_bytes), staging)
        bad = parsed.where("malformed").agg(F.min("file_id")).first()[0]
        if bad is not None:
            raise MalformedFileError(f"{path} is not well-formed XML after byte {bad}")
        nodes, ways = xml.scan_nodes(parsed), xml.scan_ways(parsed)
        if strict:
            elements_to_tables_at(nodes, ways, folder, mode, strict)
            return {}
        return validated_elements_to_tables_at(nodes, ways, folder, mode)


def validated_elements_to_tables_at(
    raw_nodes: DataFrame, raw_ways: DataFrame, folder: str, mode: str = "errorifexists"
) -> dict[str, int]:
    """Write the five tables from valid elements only; each invalid element row goes whole, with its
    violations, to ``rejected_node`` or ``rejected_way``. Returns how many went to each.

    The elements are read and checked once and staged with their violations, and the tables are written
    from there."""
    spark, good, counts = raw_nodes.sparkSession, {}, {}
    with staging_dir(spark, folder) as staging:
        for kind, raw, valid in (("node", raw_nodes, quality.is_valid_node()), ("way", raw_ways, quality.is_valid_way())):
            errors = F.when(~valid, quality.all_errors(kind == "way"))
            raw.withColumn("violations", errors).write.parquet(f"{staging}/{kind}")
            staged = spark.read.parquet(f"{staging}/{kind}")
            good[kind] = staged.where("violations is null").select(raw.columns)
            rejected = staged.where("violations is not null")
            rejected.write.mode(mode).parquet(f"{folder}/rejected_{kind}")
            counts[f"rejected_{kind}"] = rejected.count()
        elements_to_tables_at(good["node"], good["way"], folder, mode)
    return counts


def _written_counts(spark: SparkSession, folder: str, extra: dict[str, int] | None = None) -> DataFrame:
    written = tables.row_counts(spark, tables.read_tables(spark, folder))
    if not extra:
        return written
    return written.unionByName(tables.counts_frame(spark, extra))


def _fresh_database(spark: SparkSession, job: str) -> str:
    database = f"mapwrangle_{job}_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, database, f"{job_dir(spark, job)}/{database}.db")
    return database


def _buckets(spark: SparkSession) -> int:
    """Buckets for loaded catalog tables: one per shuffle partition, so bucketed tables line up with
    the shuffles of the other side of a join."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _catalog_counts(spark: SparkSession, database: str) -> DataFrame:
    return tables.row_counts(spark, catalog.read_tables(spark, database))


# ---------------------------------------------------------------- registered jobs

# The registered jobs write inside this application's own checkpoint subfolder (see
# mapwrangle.workspace), so replacing there only ever replaces this run's earlier output.
REPLACE = "overwrite"

def elements_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The main batch job: raw nodes and ways to the five stored tables; rows written per table."""
    out = job_dir(spark, "elements_to_tables", folder)
    elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), out, REPLACE)
    return _written_counts(spark, out)


def relations_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Raw relations to the tables ``relation``, ``relation_tags`` and ``relation_members``; returns the members,
    with those marked that the map lacks."""
    out = job_dir(spark, "relations_to_tables", folder)
    tables.write_tables(shape_relations(read_relations(spark, folder), read_nodes(spark, folder), read_ways(spark, folder)), out, REPLACE)
    return tables.read_tables(spark, out, ["relation_members"])["relation_members"]


def xml_extract_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Raw XML extract files to the five stored tables, malformed files set aside and counted."""
    out = job_dir(spark, "xml_extract_to_tables", folder)
    aside = xml_extract_to_tables_at(read_extract_files(spark, folder), out, REPLACE)
    return _written_counts(spark, out, aside)


def validated_xml_extract_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Raw XML extract files to the five tables; invalid elements, with their file and violations, and
    malformed files are set aside."""
    out = job_dir(spark, "validated_xml_extract_to_tables", folder)
    aside = xml_extract_to_tables_at(read_extract_files(spark, folder), out, REPLACE, validate=True)
    return _written_counts(spark, out, aside)


def osm_file_to_tables(spark: SparkSession, path: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """One ``.osm`` file to the five tables in the new folder ``target``, by default one of the job's own;
    rows stored and set aside, by table. With ``strict`` an invalid element fails the job instead of being
    set aside. A file that is not well-formed always does."""
    out = target or job_dir(spark, "osm_file_to_tables", path)
    aside = osm_file_to_tables_at(spark, path, out, "errorifexists" if target else REPLACE, strict)
    return _written_counts(spark, out, aside)


def validated_elements_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The main job with validation on: valid elements stored, invalid ones quarantined."""
    out = job_dir(spark, "validated_elements_to_tables", folder)
    rejected = validated_elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), out, REPLACE)
    return _written_counts(spark, out, rejected)


def _export(spark: SparkSession, folder: str, job: str, compression: str = "none") -> tuple[str, dict[str, int]]:
    out = f"{job_dir(spark, job, folder)}/csv"
    return out, csv.export_tables(shape_all(read_nodes(spark, folder), read_ways(spark, folder)), out, REPLACE, compression)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The five shaped tables as CSV with headers and fixed column order; records written per table."""
    return tables.counts_frame(spark, _export(spark, folder, "csv_export")[1])


def extract_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """First stage of the two-stage load: raw elements to five CSV files; records written per table."""
    return tables.counts_frame(spark, _export(spark, folder, "extract_to_csv")[1])


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """The node tag table exported to CSV and read back by its header into typed rows."""
    out = f"{job_dir(spark, 'csv_import', folder)}/csv"
    csv.write_csv(shape_node_tags(read_nodes(spark, folder)), f"{out}/node_tags", schemas.TAG_ROW, REPLACE)
    return csv.read_csv(spark, f"{out}/node_tags", schemas.TAG_ROW)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the five typed tables when absent; a database already loaded with the shaped tables
    keeps them. Returns the columns of the five tables."""
    database = _fresh_database(spark, "create_tables")
    for name, df in shape_all(read_nodes(spark, folder), read_ways(spark, folder)).items():
        df.write.saveAsTable(f"`{database}`.`{name}`")
    catalog.create_tables(spark, database)
    return catalog.table_columns(spark, database)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Second stage: the five CSV exports appended to typed catalog tables, quotes stripped."""
    csv_folder, _ = _export(spark, folder, "load_tables")
    database = _fresh_database(spark, "load_tables")
    catalog.load_tables(spark, csv_folder, database, buckets=_buckets(spark))
    return _catalog_counts(spark, database)


def reload_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The load run twice in replace mode: the tables hold exactly one load's rows."""
    csv_folder, _ = _export(spark, folder, "reload_tables", "gzip")
    database = _fresh_database(spark, "reload_tables")
    catalog.load_tables(spark, csv_folder, database, replace=True, buckets=_buckets(spark))
    catalog.load_tables(spark, csv_folder, database, replace=True, buckets=_buckets(spark))
    return _catalog_counts(spark, database)


def append_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tables written from the raw element tables, then the XML extract files appended to them. Every run
    has a folder of its own, so that nothing is appended to an earlier run's tables."""
    out = f"{job_dir(spark, 'append_extract_load', folder)}/{uuid.uuid4().hex}"
    elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), out)
    xml_extract_to_tables_at(read_extract_files(spark, folder), out, mode="append")
    return _written_counts(spark, out)


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the five tables from the raw elements and return them as read back from storage."""
    out = job_dir(spark, "stored_tables", folder)
    elements_to_tables_at(read_nodes(spark, folder), read_ways(spark, folder), out, REPLACE)
    return tables.read_tables(spark, out)


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Raw elements to CSV, CSV loaded into fresh catalog tables; returns the loaded tables."""
    csv_folder, _ = _export(spark, folder, "full_run")
    database = _fresh_database(spark, "full_run")
    catalog.load_tables(spark, csv_folder, database, buckets=_buckets(spark))
    return catalog.read_tables(spark, database)



def map_report(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen report queries over the stored tables, as one report."""
    return reports.map_report(stored_tables(spark, folder))


def stored_tables_report(spark: SparkSession, location: str) -> DataFrame:
    """All fifteen report answers from the five tables stored in ``location``; nothing is written."""
    return reports.answers(tables.read_tables(spark, location))


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Raw elements to CSV, CSV into typed tables (quotes stripped), then the fifteen reports."""
    return reports.map_report(loaded_tables(spark, folder))


# ---------------------------------------------------------------- DuckDB SQL stating each result

# Jobs that write the five tables report the rows of each, which the shaped-table counts state.
ELEMENTS_TO_TABLES_SQL = report_sql.TABLE_ROW_COUNTS_SQL
EXTRACT_TO_CSV_SQL = report_sql.TABLE_ROW_COUNTS_SQL
CSV_EXPORT_SQL = report_sql.TABLE_ROW_COUNTS_SQL
LOAD_TABLES_SQL = report_sql.TABLE_ROW_COUNTS_SQL
RELOAD_TABLES_SQL = report_sql.TABLE_ROW_COUNTS_SQL
CSV_IMPORT_SQL = shaping_sql.SHAPE_NODE_TAGS_SQL

_VALID_NODES = f"vn AS (SELECT * FROM osm_node WHERE {sql.valid_row(sql.NODE_FIELDS, False)})"
_VALID_WAYS = f"vw AS (SELECT * FROM osm_way WHERE {sql.valid_row(sql.WAY_FIELDS, True)})"
VALIDATED_ELEMENTS_TO_TABLES_SQL = sql.with_(
    [_VALID_NODES, _VALID_WAYS],
    "SELECT 'node' AS table_name, count(*) AS num FROM vn "
    "UNION ALL SELECT 'node_tags', CAST(coalesce(sum(len(tags)), 0) AS BIGINT) FROM vn "
    "UNION ALL SELECT 'way', count(*) FROM vw "
    "UNION ALL SELECT 'way_nodes', CAST(coalesce(sum(len(nds)), 0) AS BIGINT) FROM vw "
    "UNION ALL SELECT 'way_tags', CAST(coalesce(sum(len(tags)), 0) AS BIGINT) FROM vw "
    "UNION ALL SELECT 'rejected_node', (SELECT count(*) FROM osm_node) - (SELECT count(*) FROM vn) "
    "UNION ALL SELECT 'rejected_way', (SELECT count(*) FROM osm_way) - (SELECT count(*) FROM vw)",
)

CREATE_TABLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', {pos}, '{f.name}', '{f.dataType.simpleString()}')"
    for name, schema in schemas.TABLES.items()
    for pos, f in enumerate(schema.fields, start=1)
) + ") AS t(table_name, position, column_name, data_type)"
