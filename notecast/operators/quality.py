"""Stored-note hygiene: exact duplicates, recoding and per-product defect counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.functions.columns import RELEASE_TYPE_LABELS, as_date, is_blank, recode_type

NOTE_COLUMNS = ["date", "release_type", "description", "hyperlink", "product", "page_id", "pos"]


def union_notes(*frames: DataFrame) -> DataFrame:
    """Concatenate notes tables by column name, keeping every row (a bag union)."""
    if not frames:
        raise ValueError("union_notes needs at least one DataFrame")
    out = frames[0].select(*NOTE_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*NOTE_COLUMNS))
    return out


def recode_types(notes: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Replace mapped class codes by their labels; every other value stays."""
    return notes.withColumn("release_type", recode_type(F.col("release_type"), mapping))


RECODE_RELEASE_TYPES_SQL = """
SELECT date,
       CASE release_type WHEN 'release-fixed' THEN 'Fix' WHEN 'release-issue' THEN 'Issue'
         WHEN 'release-changed' THEN 'Change' WHEN 'release-feature' THEN 'Feature'
         WHEN 'release-announcement' THEN 'Announcement' ELSE release_type END AS release_type,
       description, hyperlink, product, page_id, pos
FROM release_notes
"""


def duplicate_groups(notes: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal) with more than one member."""
    return (notes.groupBy(*NOTE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_NOTE_REPORT_SQL = """
SELECT date, release_type, description, hyperlink, product, page_id, pos,
       count(*)::BIGINT AS copies
FROM release_notes GROUP BY ALL HAVING count(*) > 1
"""


def quality_report(notes: DataFrame, catalog: DataFrame, as_of=None) -> DataFrame:
    """Per-product defect counts that affect cadence and charts.

    Rows are first collapsed to distinct rows with a copy count (one
    shuffle on the full row, partially aggregated), then summed per product;
    every defect flag is a property of the distinct row.
    """
    day = as_date(as_of)
    labels = list(RELEASE_TYPE_LABELS.values())
    distinct = notes.groupBy(*NOTE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")

    def count_if(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    per_product = distinct.groupBy("product").agg(
        F.sum(c).cast("long").alias("notes"),
        F.sum(c - 1).cast("long").alias("duplicate_rows"),
        count_if(F.col("description").isNull()).alias("null_descriptions"),
        count_if(F.col("description").isNotNull() & is_blank(F.col("description")))
        .alias("blank_descriptions"),
        count_if(~F.coalesce(F.col("release_type").isin(labels), F.lit(False)))
        .alias("unmapped_types"),
        count_if(F.col("date") > day).alias("future_rows"),
        count_if(F.col("page_id").isNull()).alias("no_page"))
    cat = catalog.select("product", F.lit(True).alias("_in"))
    return (per_product.join(cat, "product", "left")
            .withColumn("in_catalog", F.coalesce(F.col("_in"), F.lit(False))).drop("_in"))


# The blank test lists the same white-space and zero-width characters as the
# Spark expression.
NOTES_QUALITY_REPORT_SQL = """
WITH d AS (SELECT date, release_type, description, hyperlink, product, page_id, pos,
                  count(*) AS c FROM release_notes GROUP BY ALL)
SELECT product, sum(c)::BIGINT AS notes, sum(c - 1)::BIGINT AS duplicate_rows,
  sum(CASE WHEN description IS NULL THEN c ELSE 0 END)::BIGINT AS null_descriptions,
  sum(CASE WHEN description IS NOT NULL AND regexp_full_match(description,
      '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{200B}\\x{2060}\\x{FEFF}]*')
      THEN c ELSE 0 END)::BIGINT AS blank_descriptions,
  sum(CASE WHEN release_type IN ('Fix', 'Issue', 'Change', 'Feature', 'Announcement')
      THEN 0 ELSE c END)::BIGINT AS unmapped_types,
  sum(CASE WHEN date > current_date THEN c ELSE 0 END)::BIGINT AS future_rows,
  sum(CASE WHEN page_id IS NULL THEN c ELSE 0 END)::BIGINT AS no_page,
  bool_or(product IN (SELECT product FROM product_catalog)) AS in_catalog
FROM d GROUP BY product
"""
