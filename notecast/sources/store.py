"""Stored tables, views, model sets and chart exports.

Tables live in the session catalog with their files under a warehouse
folder the caller names (on a cluster, a shared folder). Writes cast to the
declared schema first, replace the previous contents in full and return only
after the data is committed, so a reader signalled afterwards always sees
the finished table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notecast.schemas import NOTES
from notecast.session import session_settings


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types, in declared order."""
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def check_schema(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema]
    want = [(f.name, f.dataType.simpleString()) for f in schema]
    if got != want:
        raise SchemaMismatch(f"{what}: expected {want}, found {got}")
    return df


def _split(table: str) -> tuple[str, str]:
    if "." not in table:
        raise ValueError(f"table name must be namespace.table, got {table!r}")
    namespace, name = table.split(".", 1)
    return namespace, name


def ensure_namespace(spark: SparkSession, namespace: str, warehouse: str) -> str:
    """Create the namespace if absent, located under the warehouse folder."""
    location = f"{warehouse.rstrip('/')}/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    return location


def write_table(df: DataFrame, table: str, warehouse: str, schema: StructType) -> None:
    """Replace the whole table with ``df`` (declared schema), creating its namespace."""
    spark = df.sparkSession
    namespace, name = _split(table)
    location = ensure_namespace(spark, namespace, warehouse)
    (conform(df, schema).write.mode("overwrite").format("parquet")
     .option("path", f"{location}/{name}").saveAsTable(f"`{namespace}`.`{name}`"))


def write_notes(notes: DataFrame, table: str, warehouse: str) -> None:
    """Store notes as the named table, replacing earlier contents."""
    write_table(notes, table, warehouse, NOTES)


def read_notes(spark: SparkSession, table: str) -> DataFrame:
    """The stored notes table; fails on a missing table or a schema mismatch."""
    if not spark.catalog.tableExists(table):
        raise SchemaMismatch(f"table {table} does not exist")
    return check_schema(spark.table(table), NOTES, table)


def read_notes_files(spark: SparkSession, path: str) -> DataFrame:
    """Notes stored as Parquet files at ``path``, checked against the declared schema.

    The files' own schema is read (not imposed), so a mismatched column type
    is reported instead of being silently cast.
    """
    return check_schema(spark.read.parquet(path), NOTES, path)


def register_files(spark: SparkSession, table: str, path: str, warehouse: str,
                   schema: StructType) -> None:
    """Register existing Parquet files as a catalog table (left alone if present)."""
    namespace, _ = _split(table)
    ensure_namespace(spark, namespace, warehouse)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


GAP_VIEW_SQL = """
SELECT product, date, releases,
       CAST(datediff(lead(date) OVER (PARTITION BY product ORDER BY date), date) AS BIGINT)
         AS days_until_next_release
FROM (SELECT product, date, count(*) AS releases FROM {table} GROUP BY product, date)
"""


def create_gap_view(spark: SparkSession, table: str, view: str) -> bool:
    """Create the gap view over ``table`` if no view of that name exists.

    The view is stored SQL, so it reads the table's contents at query time.
    Returns True when the view was created, False when it already existed.
    """
    if spark.catalog.tableExists(view):
        return False
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS " + GAP_VIEW_SQL.format(table=table))
    return True


def save_models(models: DataFrame, path: str) -> None:
    """Store a model set at ``path`` and make it the current one once it is complete.

    Each set has its own folder, so results that still read an earlier set stay
    as they are. Sets are never deleted here.
    """
    name = uuid.uuid4().hex
    models.write.parquet(f"{path}/sets/{name}")
    models.sparkSession.range(1).select(F.lit(name).alias("name"), F.lit(time.time_ns()).alias("stored")).write.mode(
        "append").parquet(f"{path}/current")


def load_models(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The current model set at ``path``; sets stored later do not change what it holds."""
    latest = spark.read.schema("name string, stored long").parquet(f"{path}/current").agg(F.max_by("name", "stored"))
    return spark.read.schema(ddl).parquet(f"{path}/sets/{latest.first()[0]}")


# Times are written with microseconds (the JSON default keeps milliseconds).
TIME_FORMATS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


# A local folder gets no checksum file beside each of its many files: creating and
# marking those takes longer than writing the rows. Other file systems ignore this.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def _write_by(points: DataFrame, column: str, part: Column, path: str) -> None:
    """Replace the export at ``path``; rows of equal ``column`` and ``part`` make one file."""
    slots = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points.repartition(slots, column, part).drop("_files").write.mode("overwrite").options(
        **TIME_FORMATS, **PLAIN_FILES).partitionBy(column).json(path)


def export_by(points: DataFrame, column: str, path: str, parts: int = 4) -> None:
    """Write JSON lines, one sub-folder per value of ``column``, replacing any earlier export.

    The rows of a value are dealt over at most ``parts`` tasks, which bounds its
    files and shares out a frequent one.
    """
    _write_by(points, column, F.pmod(F.xxhash64(*points.columns), F.lit(parts)), path)


# Rows in a file of an export by product, about 100 MB of notes.
FILE_ROWS = 250_000


def export_by_product(points: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write one sub-folder of JSON lines per product, replacing any earlier export.

    There are many products, and a file costs more time than its rows: each has
    one file, and only those of more than ``file_rows`` rows are dealt over several.
    """
    frequent = points.groupBy("product").agg(F.ceil(F.count("*") / file_rows).alias("_files")).where("_files > 1")
    part = F.pmod(F.xxhash64(*points.columns), F.coalesce("_files", F.lit(1)))
    _write_by(points.join(F.broadcast(frequent), "product", "left"), "product", part, path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back; the column that it is split by is restored from the folder names.

    Spark lists up to 10,000 folders in a task each, which takes far longer than
    the listing itself, so the folders are dealt over the tasks of a shuffle.
    """
    slots = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": slots}):
        export = spark.read.schema(schema).options(**TIME_FORMATS).json(path)
    return export.select(*schema.fieldNames())
