"""Page snapshots stored as HTML files instead of table rows.

A crawler that saves each fetch as one file (``<page_id>/<anything>.html``
below a folder) can feed extraction directly: every file becomes one
``note_pages`` row. The page comes from the first folder or file-name number
in the path, the fetch time from the file's modification time, and the
snapshot id is a hash of path and time, so re-reading the same files gives
the same ids. Product and url come from the page list.

An archive that names its files ``<page_id>/<fetch time>-<snapshot_id>.html``
keeps ids and fetch times exactly; ``read_archive`` takes them from there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.schemas import NOTE_PAGES


def read_page_files(spark: SparkSession, folder: str, manifest: DataFrame,
                    pattern: str = "*.html") -> DataFrame:
    """``note_pages`` rows from HTML files below ``folder``, one row per file."""
    raw = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True,
                           pathGlobFilter=pattern)
           .select(F.col("value").alias("html"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_modification_time").alias("mtime")))
    page_id = F.regexp_extract(F.col("path"), r"/(\d+)[^/]*(?:/[^/]*)?$", 1)
    with_keys = raw.select(
        F.xxhash64("path", "mtime").alias("snapshot_id"),
        page_id.cast("long").alias("page_id"), "html",
        F.col("mtime").cast("timestamp_ntz").alias("fetched_at"))
    rows = with_keys.join(manifest.select("page_id", "product", "url"), "page_id", "inner")
    return rows.select(*NOTE_PAGES.fieldNames())


ARCHIVE_NAME = r"/(\d+)/(\d+)-(-?\d+)\.html$"


def _named(files: DataFrame) -> DataFrame:
    """``path`` of archive files taken apart: snapshot_id, page_id, fetched_at and the other columns."""
    def part(group: int):
        return F.regexp_extract("path", ARCHIVE_NAME, group).cast("long")

    return files.where(F.col("path").rlike(ARCHIVE_NAME)).select(
        part(3).alias("snapshot_id"), part(1).alias("page_id"), *(name for name in files.columns if name != "path"),
        F.timestamp_add("MICROSECOND", part(2), F.lit("1970-01-01").cast("timestamp_ntz")).alias("fetched_at"))


def read_archive(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The files of an archive with their whole texts, and the same files without them.

    Both have one row per file with snapshot_id, page_id and fetched_at, the
    first also ``html``. Files are named
    ``<page_id>/<fetch time>-<snapshot_id>.html``, the time in microseconds
    since 1970. Executors list the folders and read the files. Spark's sources
    skip empty files, which are fetches too: they are those of the listing that
    the source does not return.
    """
    path = F.col("_metadata.file_path").alias("path")
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    whole = _named(texts.select(path, F.col("value").alias("html")))
    listed = _named(spark.createDataFrame(pa.table({"path": pa.array(texts.inputFiles(), pa.string())})))
    filled = _named(spark.read.format("binaryFile").load(folder, recursiveFileLookup=True).select(path, "length"))
    empty = listed.join(filled, listed.columns, "left_anti").withColumn("html", F.lit(""))
    return whole.unionByName(empty), listed
