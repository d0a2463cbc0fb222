"""CSV export and import of the five tables.

Spark's CSV defaults lose data (values trimmed, quotes escaped with a backslash, embedded newlines
breaking records, empty strings read back as null). These options keep every value intact: quotes
are doubled, fields with newlines are quoted and read in multi-line mode, blanks are kept, and null
is told apart from '' by reading with a null marker that XML text can never hold (NUL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapwrangle import schemas
from mapwrangle.sources.tables import run_concurrently

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # A file whose columns stand in another order than the first file's fails the read.
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists", compression: str = "none") -> int:
    """Write one table as CSV with a header, in the table's column order, and return how many records
    were written; ``mode="overwrite"`` replaces older output. Files with a ``compression`` such as ``gzip`` are read
    back like plain ones."""
    written = Observation()
    rows = df.select(*[f.name for f in schema.fields]).observe(written, F.count(F.lit(1)).alias("num"))
    rows.write.mode(mode).options(**WRITE_OPTIONS, compression=compression).csv(path)
    return written.get["num"]


def export_tables(tables: dict[str, DataFrame], folder: str, mode: str = "errorifexists", compression: str = "none") -> dict[str, int]:
    """Write each of the five tables to ``<folder>/<name>``, the writes running concurrently; returns the
    records written, by table."""
    counts: dict[str, int] = {}

    def writer(name: str, df: DataFrame):
        return lambda: counts.__setitem__(name, write_csv(df, f"{folder.rstrip('/')}/{name}", schemas.TABLES[name], mode, compression))

    run_concurrently(writer(n, df) for n, df in tables.items())
    return {n: counts[n] for n in tables}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported table, matching columns by the header's names and typing them by ``schema``.

    The header is read as text columns; each declared column is then picked by name and cast, so an
    export whose columns come in another order still loads correctly. All files of one export must
    agree on the order; the read fails if one differs.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; header has {raw.columns}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
