"""Durable state for ``foreachBatch`` sinks.

Logs: each micro-batch writes its rows to its own folder ``batch_id=<id>``.
Reading the root back is ordinary Parquet partition discovery, so the batch id
comes back as a column and filters on it prune folders.

Tables that later batches look up by key are kept in buckets of keys
(``BucketTable``). A batch reads and rewrites only the buckets it touches, so
what it reads does not grow with the number of batches before it.

A batch replayed after a failure writes the same rows again, which makes every
sink idempotent. Spark's write protocol only moves a task's files into place when
it commits, and staging folders (names starting with ``_``) are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) one batch's folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, ddl: str, upto: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (ids at most ``upto``), with a ``batch_id`` column."""
    df = read_folder(spark, root, f"{ddl}, {BATCH} long")
    return df if upto is None else df.where(F.col(BATCH) <= upto)


def read_folder(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A Parquet folder, or no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


class BucketTable:
    """Rows by key at ``root``, in buckets with two slots each.

    The slot of the latest batch is a bucket's current one. A batch writes the
    bucket anew into the other slot, so a batch that fails halfway leaves the
    state before it whole. ``buckets`` must stay as it was when the table began;
    more of them suit larger tables.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str, key: str = "page_id", buckets: int = 32) -> None:
        self.spark, self.root, self.ddl, self.key, self.buckets = spark, root, ddl, key, buckets
        self.columns = spark.createDataFrame([], ddl).columns

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def slots(self, before: int | None, touched: list[int] | None) -> tuple[DataFrame, dict[int, int]]:
        """The stored rows, read from the touched buckets only, and the current slot of each bucket."""
        rows = read_folder(self.spark, self.root, f"{self.ddl}, {BATCH} long, bucket int, slot int")
        if touched is not None:
            rows = rows.where(F.col("bucket").isin(touched))
        known = rows if before is None else rows.where(F.col(BATCH) < before)
        current = known.groupBy("bucket").agg(F.max_by("slot", BATCH).alias("slot")).collect()
        return rows, {row.bucket: row.slot for row in current}

    def read(self, before: int | None = None, touched: list[int] | None = None) -> DataFrame:
        """Current rows, of the batches before ``before`` and the touched buckets if these are given."""
        rows, slots = self.slots(before, touched)
        return self.current(rows, slots)

    def current(self, rows: DataFrame, slots: dict[int, int]) -> DataFrame:
        live = reduce(Column.__or__, ((F.col("slot") == slot) & F.col("bucket").isin(
            [b for b, s in slots.items() if s == slot]) for slot in (0, 1)))
        return rows.where(live & F.col(self.key).isNotNull()).select(*self.columns)

    def touched(self, keys: DataFrame) -> list[int]:
        return [row[0] for row in keys.select(self.bucket()).distinct().collect()]

    def replace(self, keys: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        """Replace all rows of the given keys by ``fresh``; rows of other keys stay."""
        touched = self.touched(keys)
        if not touched:
            return
        rows, slots = self.slots(batch_id, touched)
        kept = self.current(rows, slots).join(keys.select(self.key).distinct(), self.key, "left_anti")
        new = kept.select(*self.columns).union(fresh.select(*self.columns)).withColumn("bucket", self.bucket())
        # A row without a key marks each bucket, so that one left empty is current too.
        marks = self.spark.createDataFrame([(bucket,) for bucket in touched], "bucket int")
        slot = F.when(F.col("bucket").isin([b for b, s in slots.items() if s == 0]), 1).otherwise(0)
        (new.unionByName(marks, allowMissingColumns=True).withColumns({BATCH: F.lit(batch_id).cast("long"), "slot": slot})
         .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "slot").parquet(self.root))


def file_stream(spark: SparkSession, table: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a Parquet table as a stream: one file, or a folder to which files are added."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A plain path must be a folder; a pattern, here one that only the table matches, may name a file.
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (a scheduled run)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
