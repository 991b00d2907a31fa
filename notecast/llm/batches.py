"""Helpers for operators that run Python inside Spark tasks.

Texts range from nothing to many megabytes, so Arrow batches are cut by text
size and long texts are walked block by block: a task's memory follows the
block size and the longest single text, never the partition.
"""

from __future__ import annotations

import ctypes
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from notecast.functions.arrow_batches import small_batches
from notecast.session import checkpoint_root, session_settings

BLOCK_CHARS = 1 << 20
# A batch of rows for Python is full with this much, so that a task holds few texts at once, not thousands.
BATCH_BYTES = 4 << 20
# The border between a word and the space after it.
WORD_END = re.compile(r"(?<=[^ ])(?= )")


def return_free_memory() -> None:
    """Give back to the system what earlier tasks have freed in this worker process.

    Workers serve one task after another, and Arrow and the C library keep freed
    memory for themselves. Of the C libraries, glibc can be asked for it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(0)


def word_blocks(text: str, limit: int = BLOCK_CHARS) -> Iterator[str]:
    """Consecutive pieces of ``text`` of about ``limit`` characters, cut after whole words."""
    start = 0
    while len(text) - start > limit:
        border = WORD_END.search(text, start + limit)
        if border is None:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


def int_lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column whose rows are the given arrays."""
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, kind))


def with_results(docs: DataFrame, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]], results: str,
                 carry: Sequence[str] = ("doc_id",), also: Sequence[str] = ()) -> DataFrame:
    """The ``carry`` columns of every row, and after them what ``compute`` finds from its text.

    ``compute`` gets small batches, which hold ``text`` and the columns of
    ``also``, and returns one array per column of ``results`` (names and types).
    """
    added = StructType.fromDDL(results)
    names = [*carry, *added.names]

    def run(batches):
        return_free_memory()
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([*map(batch.column, carry), *compute(batch)], names)

    read = docs.select(*dict.fromkeys([*carry, "text", *also]))
    return read.mapInArrow(run, StructType([*(docs.schema[name] for name in carry), *added]))


def on_rows(docs: DataFrame, change: Callable[[DataFrame], DataFrame],
            read: Sequence[str] = ("doc_id", "text", "lang")) -> DataFrame:
    """Filter or change rows of ``docs`` while columns that ``change`` does not read are out of its way.

    Their names may equal those of its results; they come back as they were.
    """
    names = [name if name in read else f"carried_{i}" for i, name in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def few_texts_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """While this lasts, jobs that run hand rows to Python in batches of about ``BATCH_BYTES``.

    Spark holds each task's batch outside its heap, beside the worker's copy.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)})


def small_table(spark: SparkSession, rows: Sequence[tuple], columns: str) -> DataFrame:
    """A few rows of the driver's as a table of ``columns`` (names and types).

    Spark turns a list of rows into a table in Python workers, which then stay on
    every executor beside those of other jobs; Arrow data needs none.
    """
    schema = StructType.fromDDL(columns)
    arrays = [pa.array([row[i] for row in rows], to_arrow_type(field.dataType)) for i, field in enumerate(schema)]
    return spark.createDataFrame(pa.table(arrays, schema.names), schema)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then survive the loss of executors and never repeat the work
    behind ``df``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``staged``, in buckets of ``key``: a join on it then moves only the other side."""
    spark = df.sparkSession
    name = f"staged_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).format("parquet").option(
        "path", f"{checkpoint_root(spark)}/staged/{name}").saveAsTable(name)
    return spark.table(name)
