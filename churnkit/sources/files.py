"""File sources and sinks: headed CSV, JSON records and stored tables.

CSV is written so that it reads back to the same rows: a NULL is an empty
field, an empty string is a quoted empty field, quotes are doubled,
surrounding spaces are kept and multi-line text is kept inside quotes. Readers always take a declared schema.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.csv_records import csv_records

# Quoted empty fields are read as this marker, then turned back into "", so
# they stay apart from unquoted empty fields, which are NULL.
_EMPTY_MARK = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder. ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read headed CSV files with a declared schema.

    Text fields may hold line breaks, and large files are still read by many
    tasks. With ``strict`` the header must name the declared columns and a
    malformed record fails the read.
    """
    records = csv_records(spark, path, schema.names if strict else None)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = _CSV_OPTIONS | {"multiLine": "true", "emptyValue": _EMPTY_MARK, "mode": "FAILFAST" if strict else "PERMISSIVE"}
    df = records.select(F.from_csv("record", ddl, options).alias("row")).select("row.*")
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def write_json(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write records as JSON lines (one document per row); NULL fields are kept."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path``; return the stored copy.

    Each run writes a new ``v<time>-<id>`` folder under ``path`` and readers
    take the newest one (``latest_table``), so a re-run replaces what readers
    see and never appends, while nothing already written is deleted. Reading
    the stored copy back also cuts the lineage for whatever is computed from
    it.
    """
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), root


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is a folder of part files rather than one file."""
    fs, root = _hadoop(spark, path)
    return fs.getFileStatus(root).isDirectory()


def listing(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file of a stored table."""
    fs, root = _hadoop(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(found))


def latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version of the table at ``path``."""
    fs, root = _hadoop(spark, path)
    there = fs.listStatus(root) if fs.exists(root) else []
    found = [st.getPath() for st in there if st.isDirectory() and st.getPath().getName().startswith("v")]
    # Spark marks a finished write; an interrupted one is passed over.
    versions = sorted(p.getName() for p in found if fs.exists(p.suffix("/_SUCCESS")))
    if not versions:
        raise FileNotFoundError(f"no stored version under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")
