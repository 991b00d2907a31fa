"""Declared schemas of every stored table and dataset.

Tables are always read and written with these schemas, never inferred, so
that a stray type in one file fails loudly instead of changing a column.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NOTES = _schema(
    ("date", DateType()), ("release_type", StringType()), ("description", StringType()),
    ("hyperlink", StringType()), ("product", StringType()), ("page_id", LongType()),
    ("pos", IntegerType()))

NOTE_PAGES = _schema(
    ("snapshot_id", LongType()), ("page_id", LongType()), ("product", StringType()),
    ("url", StringType()), ("html", StringType()), ("fetched_at", TimestampNTZType()))

PAGE_MANIFEST = _schema(("page_id", LongType()), ("product", StringType()), ("url", StringType()))

PRODUCT_CATALOG = _schema(("product", StringType()), ("productname", StringType()),
                          ("colors", StringType()))

MODEL_FORECASTS = _schema(
    ("product", StringType()), ("time_series_timestamp", TimestampNTZType()),
    ("time_series_type", StringType()), ("time_series_data", DoubleType()),
    ("prediction_interval_lower_bound", DoubleType()),
    ("prediction_interval_upper_bound", DoubleType()), ("standard_error", DoubleType()),
    ("confidence_level", DoubleType()))

GAPS = _schema(("product", StringType()), ("date", DateType()), ("releases", LongType()),
               ("days_until_next_release", LongType()))

PAGE_NODES = _schema(
    ("snapshot_id", LongType()), ("page_id", LongType()), ("seq", IntegerType()),
    ("in_scope", BooleanType()), ("tag", StringType()), ("id", StringType()),
    ("classes", ArrayType(StringType())), ("text", StringType()))

TABLE_SCHEMAS = {
    "release_notes": NOTES,
    "note_pages": NOTE_PAGES,
    "page_manifest": PAGE_MANIFEST,
    "product_catalog": PRODUCT_CATALOG,
    "model_forecasts": MODEL_FORECASTS,
}
