"""Folder-of-Parquet tables: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
