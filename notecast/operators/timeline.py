"""Chart-ready timeline datasets and the catalog lookups they need.

The product catalog is a dimension table (one row per product). Joins with it
are plain equi-joins: the planner broadcasts the catalog when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks that at run time), and falls back to a shuffle join when
the catalog grows beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notecast.functions.columns import pretty_date


def in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose product is in the catalog, with productname and colors attached."""
    return df.join(catalog.select("product", "productname", "colors"), "product", "inner")


def missing_from_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose product the catalog lacks (the quarantine side of the join)."""
    return df.join(catalog.select("product"), "product", "left_anti")


def product_slice(df: DataFrame, product: str) -> DataFrame:
    """Rows of one product, compared exactly."""
    return df.where(F.col("product") == F.lit(product))


def timeline_points(notes: DataFrame, catalog: DataFrame) -> DataFrame:
    """History timeline dataset: one point per stored note of a catalogued product."""
    joined = in_catalog(notes, catalog)
    return joined.select(
        "date", F.col("release_type").alias("release"), F.col("description").alias("tip"),
        F.col("hyperlink").alias("url"), "product", "productname", "colors",
        pretty_date(F.col("date")).alias("date_pretty"))


TIMELINE_POINTS_SQL = """
SELECT n.date, n.release_type AS release, n.description AS tip, n.hyperlink AS url, n.product,
       c.productname, c.colors, strftime(n.date, '%m/%d/%Y') AS date_pretty
FROM release_notes n JOIN product_catalog c ON n.product = c.product
"""


def point_labels(points: DataFrame) -> DataFrame:
    """Two label lines per history point: date and product name, then the entry text."""
    return points.select(
        "product", "date",
        F.concat(F.col("date_pretty"), F.lit(" "), F.col("productname")).alias("headline"),
        F.col("tip").alias("detail"))


POINT_LABELS_SQL = """
SELECT n.product, n.date, strftime(n.date, '%m/%d/%Y') || ' ' || c.productname AS headline,
       n.description AS detail
FROM release_notes n JOIN product_catalog c ON n.product = c.product
"""


# Periods that one marker of the timeline can stand for, from the closest view to the widest.
ZOOM_LEVELS = ["day", "week", "month", "year"]


def zoom_markers(notes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One marker per zoom level, period and release type, with its busiest product.

    Notes are counted per day and product first, so the wide levels add up
    small counts. Of equally busy products the first by name counts. Products
    that the catalog lacks are left out.
    """
    daily = notes.groupBy("date", "release_type", "product").agg(F.count(F.lit(1)).alias("n"))
    known = daily.join(catalog.select("product"), "product", "left_semi")
    periods = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), (F.col("date") if level == "day" else F.trunc("date", level)).alias("period"))
        for level in ZOOM_LEVELS]))
    marker = ["level", "period", "release_type"]
    markers = (known.select(periods.alias("at"), "release_type", "product", "n")
               .groupBy("at.level", "at.period", "release_type", "product").agg(F.sum("n").alias("n"))
               .groupBy(*marker).agg(F.sum("n").alias("notes"), F.count(F.lit(1)).alias("products"),
                                     F.min_by("product", F.struct(-F.col("n"), "product")).alias("product")))
    return in_catalog(markers, catalog).select(*marker, "notes", "products", "product", "productname", "colors")


ZOOM_MARKERS_SQL = """
WITH counted AS (
    SELECT level, CASE level WHEN 'day' THEN date ELSE date_trunc(level, date)::DATE END AS period,
           release_type, product, productname, colors, count(*) AS n
    FROM release_notes JOIN product_catalog USING (product), unnest(['day', 'week', 'month', 'year']) AS levels(level)
    GROUP BY ALL)
SELECT level, period, release_type, sum(n)::BIGINT AS notes, count(*)::BIGINT AS products,
       first(product ORDER BY n DESC, product) AS product, first(productname ORDER BY n DESC, product) AS productname,
       first(colors ORDER BY n DESC, product) AS colors
FROM counted GROUP BY level, period, release_type
"""


def unknown_products(notes: DataFrame, forecasts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products used by notes or forecasts that the catalog lacks, with row counts."""
    def per_source(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
        return (missing_from_catalog(counts, catalog)
                .select(F.lit(name).alias("source"), "product", "rows"))
    return per_source(notes, "release_notes").unionByName(per_source(forecasts, "model_forecasts"))


UNKNOWN_PRODUCT_QUARANTINE_SQL = """
SELECT 'release_notes' AS source, product, count(*)::BIGINT AS rows FROM release_notes
WHERE product NOT IN (SELECT product FROM product_catalog) GROUP BY product
UNION ALL
SELECT 'model_forecasts', product, count(*)::BIGINT FROM model_forecasts
WHERE product NOT IN (SELECT product FROM product_catalog) GROUP BY product
"""
