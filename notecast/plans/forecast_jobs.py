"""Jobs over stored model forecasts: cutoff selection, target dates, chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.operators import cadence, forecast_select as fs, ordering, timeline
from notecast.plans.folders import quarantine_unknown_products, state_dir
from notecast.sources import store
from notecast.sources.tables import read_table


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_forecasts")


def forecast_before_cutoff(spark: SparkSession, data_dir: str, as_of=None,
                           days: int = 7) -> DataFrame:
    """Forecast points strictly before ``as_of + days`` (default: today)."""
    return fs.before_cutoff(_forecasts(spark, data_dir), as_of, days)


def latest_forecast_day(spark: SparkSession, data_dir: str, as_of=None,
                        days: int = 7) -> DataFrame:
    """Per product, the latest forecast day before the cutoff."""
    return fs.latest_forecast_day(_forecasts(spark, data_dir), as_of, days)


def select_next_forecast(spark: SparkSession, data_dir: str, as_of=None,
                         days: int = 7) -> DataFrame:
    """Each product's predicted next-release time and 80% range."""
    return fs.select_next(_forecasts(spark, data_dir), as_of, days)


def forecast_target_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast point as predicted release times."""
    return fs.target_dates(_forecasts(spark, data_dir))


def forecast_chart_points(spark: SparkSession, data_dir: str, as_of=None, days: int = 7,
                          help_link: str = fs.DEFAULT_HELP_LINK,
                          root: str | None = None) -> DataFrame:
    """Forecast chart dataset with display names, colours and formatted dates.

    Selected forecasts of products the catalog lacks go to a quarantine folder.
    """
    selected = fs.select_next(_forecasts(spark, data_dir), as_of, days)
    catalog = read_table(spark, data_dir, "product_catalog")
    quarantine_unknown_products(selected, catalog, state_dir(
        spark, data_dir, "forecast_points_quarantine", root))
    return fs.forecast_points(selected, catalog, help_link)


def forecast_extent(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Right edge of the forecast chart: the latest selected upper bound."""
    return fs.forecast_extent(fs.select_next(_forecasts(spark, data_dir), as_of, days))


def chart_categories_with_forecast(spark: SparkSession, data_dir: str, as_of=None,
                                   days: int = 7) -> DataFrame:
    """Category axis: stored types in order, then the forecast label if any is shown."""
    selected = fs.select_next(_forecasts(spark, data_dir), as_of, days)
    return fs.categories_with_forecast(read_table(spark, data_dir, "release_notes"), selected)


def forecast_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error, bias and coverage against the gaps observed in the notes."""
    gaps = cadence.release_gaps(read_table(spark, data_dir, "release_notes"))
    return fs.accuracy_report(_forecasts(spark, data_dir), gaps)


def forecast_viewport(spark: SparkSession, data_dir: str, n: int = 101, as_of=None,
                      days: int = 7) -> DataFrame:
    """Forecast chart range: n-th newest entry to the latest selected upper bound."""
    view = ordering.timeline_viewport(read_table(spark, data_dir, "release_notes"), n)
    extent = fs.forecast_extent(fs.select_next(_forecasts(spark, data_dir), as_of, days))
    both = (view.select(F.col("start_date"), F.col("end_date"),
                        F.lit(None).cast("timestamp_ntz").alias("extent"))
            .unionByName(extent.select(F.lit(None).cast("date").alias("start_date"),
                                       F.lit(None).cast("date").alias("end_date"), "extent")))
    one = both.agg(F.max("start_date").alias("s"), F.max("end_date").alias("e"),
                   F.max("extent").alias("x"))
    return one.select(F.col("s").cast("timestamp_ntz").alias("start_at"),
                      F.coalesce(F.col("x"), F.col("e").cast("timestamp_ntz")).alias("end_at"))


def forecast_chart_dataset(spark: SparkSession, data_dir: str, as_of=None, days: int = 7,
                           help_link: str = fs.DEFAULT_HELP_LINK,
                           root: str | None = None) -> DataFrame:
    """History points plus selected forecast range points, for catalogued products.

    The dataset is exported as JSON lines per product (replacing the previous
    export) and returned as read back; rows of products the catalog lacks go
    to a quarantine folder.
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    notes = read_table(spark, data_dir, "release_notes")
    history = notes.select(
        F.lit("history").alias("kind"), F.col("date").cast("timestamp_ntz").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("at_lower"),
        F.lit(None).cast("timestamp_ntz").alias("at_upper"),
        F.col("release_type").alias("release"), F.col("description").alias("tip"),
        F.col("hyperlink").alias("url"), "product")
    selected = fs.select_next(_forecasts(spark, data_dir), as_of, days)
    future = selected.select(
        F.lit("forecast").alias("kind"), F.col("target").alias("at"),
        F.col("targetL").alias("at_lower"), F.col("targetU").alias("at_upper"),
        F.col("release_type").alias("release"), F.col("description").alias("tip"),
        F.lit(help_link).alias("url"), "product")
    points = history.unionByName(future)
    quarantine_unknown_products(points, catalog, state_dir(
        spark, data_dir, "forecast_chart_quarantine", root))
    rows = timeline.in_catalog(points, catalog).select(
        "kind", "at", "at_lower", "at_upper", "release", "tip", "url", "product", "productname",
        "colors", F.date_format("at", "MM/dd/yyyy").alias("date_pretty"))
    out = state_dir(spark, data_dir, "forecast_chart_dataset", root)
    store.export_by_product(rows, out)
    return store.read_export(spark, out, spark.createDataFrame([], CHART_DATASET_DDL).schema)


CHART_DATASET_DDL = ("kind string, at timestamp_ntz, at_lower timestamp_ntz, "
                     "at_upper timestamp_ntz, release string, tip string, url string, "
                     "product string, productname string, colors string, date_pretty string")


FORECAST_VIEWPORT_SQL = f"""
WITH v AS ({ordering.TIMELINE_VIEWPORT_SQL}), x AS ({fs.FORECAST_EXTENT_SQL})
SELECT CAST(v.start_date AS TIMESTAMP) AS start_at,
       coalesce(x.extent, CAST(v.end_date AS TIMESTAMP)) AS end_at
FROM v, x
"""

FORECAST_CHART_DATASET_SQL = f"""
WITH s AS ({fs.SELECT_NEXT_FORECAST_SQL}),
u AS (SELECT 'history' AS kind, CAST(date AS TIMESTAMP) AS at, NULL::TIMESTAMP AS at_lower,
             NULL::TIMESTAMP AS at_upper, release_type AS release, description AS tip,
             hyperlink AS url, product FROM release_notes
      UNION ALL
      SELECT 'forecast', target, targetL, targetU, release_type, description,
             '{fs.DEFAULT_HELP_LINK}', product FROM s)
SELECT u.*, c.productname, c.colors, strftime(u.at, '%m/%d/%Y') AS date_pretty
FROM u JOIN product_catalog c ON u.product = c.product
"""

CHART_CATEGORIES_WITH_FORECAST_SQL = fs.CHART_CATEGORIES_WITH_FORECAST_SQL_TEMPLATE.format(
    order=ordering.RELEASE_TYPE_ORDER_SQL, selected=fs.SELECT_NEXT_FORECAST_SQL)

FORECAST_ACCURACY_REPORT_SQL = f"""
WITH g AS ({cadence.RELEASE_GAPS_SQL}),
s AS (SELECT f.product, f.time_series_data - g.days_until_next_release AS err,
             coalesce(f.prediction_interval_lower_bound <= g.days_until_next_release
                      AND g.days_until_next_release <= f.prediction_interval_upper_bound,
                      false) AS covered
      FROM model_forecasts f JOIN g ON f.product = g.product
       AND CAST(f.time_series_timestamp AS DATE) = g.date
      WHERE f.time_series_type = 'forecast' AND g.days_until_next_release IS NOT NULL)
SELECT product, count(*)::BIGINT AS scored, avg(abs(err)) AS mae, avg(err) AS bias,
       avg(covered::INT::DOUBLE) AS coverage
FROM s GROUP BY product
"""


def forecast_point_labels(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Label lines of every forecast chart point (target, product, note, both bounds)."""
    points = forecast_chart_points(spark, data_dir, as_of, days)
    return fs.forecast_point_labels(points)


FORECAST_POINT_LABELS_SQL = f"""
SELECT product, target, 'Next release expected ' || date_pretty_target AS headline,
       productnameF AS product_line, tipF AS detail,
       'Hardly before ' || date_pretty_targetL AS lower_line,
       'Hardly after ' || date_pretty_targetU AS upper_line
FROM ({fs.FORECAST_CHART_POINTS_SQL}) p
"""


def forecast_interval_calibration(spark: SparkSession, data_dir: str, level: float = 0.8) -> DataFrame:
    """Share of later observed gaps inside the stored prediction intervals, per horizon step."""
    gaps = cadence.release_gaps(read_table(spark, data_dir, "release_notes"))
    return fs.interval_calibration(_forecasts(spark, data_dir), gaps, level)


FORECAST_INTERVAL_CALIBRATION_SQL = fs.FORECAST_INTERVAL_CALIBRATION_SQL_TEMPLATE.format(
    gaps=cadence.RELEASE_GAPS_SQL)


def expected_release_calendar(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Products due on each coming day, and how many could release then."""
    return fs.release_calendar(fs.select_next(_forecasts(spark, data_dir), as_of, days), as_of)
