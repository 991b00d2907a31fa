"""Jobs over the stored notes table (and the product catalog).

Each job takes a session and the folder holding the tables, reads what it
needs with declared schemas and returns the result DataFrame unevaluated.
Parameters default to the values the timeline and forecast charts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import cadence, lifecycle, ordering, quality, timeline
from notecast.plans.folders import quarantine_unknown_products, state_dir
from notecast.sources.tables import read_table


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_notes")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def daily_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per product and release day."""
    return cadence.daily_counts(_notes(spark, data_dir)).select("product", "date", "releases")


def release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per product-day and days until the product's next release day."""
    return cadence.release_gaps(_notes(spark, data_dir))


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (product, date, gap) series the forecast models train on."""
    return cadence.training_series(cadence.release_gaps(_notes(spark, data_dir)))


def regularize_gap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's gap series on a daily grid, interpolated, with observed flags."""
    series = cadence.training_series(cadence.release_gaps(_notes(spark, data_dir)))
    return cadence.regularize_series(series)


def product_cadence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product entry, release-day and gap statistics."""
    return cadence.cadence_summary(_notes(spark, data_dir))


def days_since_last_release(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest release day on or before ``as_of`` (default today) per product."""
    return cadence.days_since_last_release(_notes(spark, data_dir), as_of)


def release_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry count and share per product and release type."""
    return cadence.release_type_mix(_notes(spark, data_dir))


def monthly_release_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and release days per product and calendar month."""
    return cadence.monthly_activity(_notes(spark, data_dir))


def gap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of each product's gaps."""
    return cadence.gap_quantiles(_notes(spark, data_dir))


def approx_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and releasing products per month."""
    return cadence.products_per_month(_notes(spark, data_dir))


def recode_release_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored notes with raw class codes replaced by their labels."""
    return quality.recode_types(_notes(spark, data_dir))


def duplicate_note_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical stored rows and their copy counts."""
    return quality.duplicate_groups(_notes(spark, data_dir))


def notes_quality_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-product defect counts of the stored notes."""
    return quality.quality_report(_notes(spark, data_dir), _catalog(spark, data_dir), as_of)


def newest_first_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored notes with their deterministic newest-first rank."""
    return ordering.newest_first(_notes(spark, data_dir))


def release_type_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline category axis: release types by first appearance, newest first."""
    return ordering.first_appearance_order(_notes(spark, data_dir), "release_type")


def product_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline legend order: products by first appearance, newest first."""
    return ordering.first_appearance_order(_notes(spark, data_dir), "product")


def timeline_viewport(spark: SparkSession, data_dir: str, n: int = 101) -> DataFrame:
    """Initial visible range of the timeline: n-th newest entry to the newest."""
    return ordering.timeline_viewport(_notes(spark, data_dir), n)


# The product the per-product chart layer example selects: the busiest one.
DEFAULT_SLICE_PRODUCT = "quarrydb"


def product_slice(spark: SparkSession, data_dir: str,
                  product: str = DEFAULT_SLICE_PRODUCT) -> DataFrame:
    """One product's stored entries."""
    return timeline.product_slice(_notes(spark, data_dir), product)


PRODUCT_SLICE_SQL = f"SELECT * FROM release_notes WHERE product = '{DEFAULT_SLICE_PRODUCT}'"


def timeline_points(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """History timeline dataset for catalogued products.

    Notes of products the catalog lacks are written to a quarantine folder
    (below the checkpoint folder, or ``root``) instead of being dropped
    silently.
    """
    notes, catalog = _notes(spark, data_dir), _catalog(spark, data_dir)
    quarantine_unknown_products(notes, catalog,
                                state_dir(spark, data_dir, "timeline_points_quarantine", root))
    return timeline.timeline_points(notes, catalog)


def point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two label lines per history timeline point."""
    points = timeline.timeline_points(_notes(spark, data_dir), _catalog(spark, data_dir))
    return timeline.point_labels(points)


def unknown_product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of notes or forecasts missing from the catalog, with row counts."""
    return timeline.unknown_products(_notes(spark, data_dir),
                                     read_table(spark, data_dir, "model_forecasts"),
                                     _catalog(spark, data_dir))


def release_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive release days per product."""
    return cadence.release_streaks(_notes(spark, data_dir))


def product_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active, stale or single-release status of each product on ``as_of``."""
    return cadence.product_activity(_notes(spark, data_dir), as_of)


def cadence_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of each product's largest change of release rhythm, with its significance."""
    return cadence.cadence_shifts(_notes(spark, data_dir))


def feature_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's way from preview to removal, as the notes tell it."""
    return lifecycle.feature_lifecycle(_notes(spark, data_dir))
