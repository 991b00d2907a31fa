"""Jobs that store tables and exports: notes table, gap view, timeline export, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import extract, timeline
from notecast.plans.extraction_jobs import latest_page_entries
from notecast.plans.folders import forecast_requests, namespace_for, quarantine_unknown_products, state_dir
from notecast.schemas import NOTES
from notecast.sources import store
from notecast.sources.tables import read_table, table_path

TIMELINE_POINTS_DDL = ("date date, release string, tip string, url string, product string, "
                       "productname string, colors string, date_pretty string")


def write_notes_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the given notes as the named table (replacing it) and read it back."""
    table = f"{namespace_for(data_dir, 'store')}.release_notes"
    store.write_notes(read_table(spark, data_dir, "release_notes"), table,
                      state_dir(spark, data_dir, "warehouse", root))
    return store.read_notes(spark, table)


def read_notes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored notes files with their declared schema; refuses a mismatch."""
    return store.read_notes_files(spark, table_path(data_dir, "release_notes"))


def create_gap_view(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the gap view over the stored notes if absent; return its rows."""
    ns = namespace_for(data_dir)
    table = f"{ns}.release_notes"
    store.register_files(spark, table, table_path(data_dir, "release_notes"),
                         state_dir(spark, data_dir, "warehouse", root), NOTES)
    view = f"{ns}.release_gaps"
    store.create_gap_view(spark, table, view)
    return spark.table(view)


def export_timeline(notes: DataFrame, catalog: DataFrame, export_dir: str,
                    quarantine_dir: str) -> None:
    """Export history points per product; rows of unknown products go to quarantine."""
    store.export_by_product(timeline.timeline_points(notes, catalog), export_dir)
    (timeline.missing_from_catalog(notes, catalog).write.mode("overwrite")
     .parquet(quarantine_dir))


def export_timeline_points(spark: SparkSession, data_dir: str,
                           root: str | None = None) -> DataFrame:
    """Publish timeline points as per-product JSON folders; return them as read back."""
    out = state_dir(spark, data_dir, "timeline_points", root)
    export_timeline(read_table(spark, data_dir, "release_notes"),
                    read_table(spark, data_dir, "product_catalog"), out,
                    state_dir(spark, data_dir, "timeline_quarantine", root))
    return store.read_export(spark, out, _points_schema(spark))


def chart_zoom_levels(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Timeline markers for each zoom level, exported per level and returned as read back.

    Notes of products that the catalog lacks go to a quarantine folder.
    """
    notes, catalog = (read_table(spark, data_dir, name) for name in ("release_notes", "product_catalog"))
    quarantine_unknown_products(notes, catalog, state_dir(spark, data_dir, "zoom_levels_quarantine", root))
    markers = timeline.zoom_markers(notes, catalog)
    out = state_dir(spark, data_dir, "zoom_levels", root)
    store.export_by(markers, "level", out)
    return store.read_export(spark, out, markers.schema)


def _points_schema(spark: SparkSession):
    return spark.createDataFrame([], TIMELINE_POINTS_DDL).schema


def refresh_timeline(manifest: DataFrame, pages: DataFrame, catalog: DataFrame, table: str,
                     warehouse: str, export_dir: str, quarantine_dir: str,
                     on_written=None) -> None:
    """Rebuild the notes table from each listed page's newest snapshot, then export.

    Rejected blocks and section-less pages are written to the quarantine
    folder; the notes table is replaced in full; ``on_written`` (the signal
    for the forecast job) runs only after the table write has committed.
    """
    notes, annotated = latest_page_entries(manifest, pages)
    # Both the quarantine and the table are cut from the same parsed blocks;
    # keep them for the second write instead of parsing every page twice.
    annotated.persist()
    try:
        extract.quarantine(annotated).write.mode("overwrite").parquet(quarantine_dir)
        store.write_notes(notes, table, warehouse)
    finally:
        annotated.unpersist()
    if on_written is not None:
        on_written(table)
    stored = store.read_notes(manifest.sparkSession, table)
    export_timeline(stored, catalog, export_dir, f"{quarantine_dir}_unknown_products")


def release_timeline_refresh(spark: SparkSession, data_dir: str,
                             root: str | None = None, on_written=None) -> DataFrame:
    """Scheduled timeline refresh; returns the stored notes table as written.

    ``on_written`` is called with the table's name once it is complete; by
    default it leaves a request for the forecast job.
    """
    table = f"{namespace_for(data_dir, 'timeline')}.release_notes"
    refresh_timeline(read_table(spark, data_dir, "page_manifest"),
                     read_table(spark, data_dir, "note_pages"),
                     read_table(spark, data_dir, "product_catalog"), table,
                     state_dir(spark, data_dir, "warehouse", root),
                     state_dir(spark, data_dir, "timeline_export", root),
                     state_dir(spark, data_dir, "extraction_quarantine", root),
                     on_written or forecast_requests(spark, state_dir(spark, data_dir, "forecast_requests", root)))
    return store.read_notes(spark, table)
