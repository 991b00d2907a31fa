"""Streaming jobs over a folder of tables, run as scheduled (available-now) triggers.

Each stream reads one table of the folder, whether that is a single file or a
folder of part files; files added to it are picked up by the next run. State
and checkpoints live below the session's shared checkpoint folder, so a rerun
resumes where the previous one stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.models import gap_models
from notecast.plans.folders import forecast_requests, state_dir
from notecast.plans.model_jobs import refresh_forecast, stored_forecast
from notecast.sources.tables import read_table, table_path
from notecast.streaming import gap_stream, snapshot_streams


def streaming_gap_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gap series kept current from appended notes."""
    return gap_stream.run_gap_update(spark, table_path(data_dir, "release_notes"),
                                     state_dir(spark, data_dir, "gap_stream", root))


def streaming_new_entries(spark: SparkSession, data_dir: str,
                          root: str | None = None) -> DataFrame:
    """New release-note entries of arriving snapshots."""
    return snapshot_streams.run_new_entries(
        spark, table_path(data_dir, "note_pages"), state_dir(spark, data_dir, "new_entry_stream", root))


def page_arrival_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                         on_written=None) -> DataFrame:
    """Notes table kept equal to extraction over each page's newest snapshot.

    ``on_written`` is called with the batch number after each completed write;
    by default it leaves a request for the forecast job.
    """
    work_dir = state_dir(spark, data_dir, "page_refresh_stream", root)
    return snapshot_streams.run_page_refresh(
        spark, table_path(data_dir, "note_pages"), read_table(spark, data_dir, "page_manifest"), work_dir,
        on_written=on_written or forecast_requests(spark, f"{work_dir}/forecast_requests"))


def refresh_on_arrival(spark: SparkSession, data_dir: str, root: str | None = None,
                       files_per_trigger: int | None = None, as_of=None, days: int = 7,
                       horizon: int = gap_models.FORECAST_HORIZON,
                       level: float = gap_models.CONFIDENCE_LEVEL) -> DataFrame:
    """Arriving snapshots -> notes table -> forecast refresh, batch after batch.

    After each micro-batch has committed its notes, the models are refitted on
    the stored table and the chart points exported. The result is selected from
    the stored models by this call's parameters, whether or not pages arrived.
    """
    work_dir = state_dir(spark, data_dir, "arrival_forecast", root)
    catalog = read_table(spark, data_dir, "product_catalog")
    models, points = f"{work_dir}/models", f"{work_dir}/forecast_points"
    written = []

    def on_written(batch_id: int) -> None:
        notes = snapshot_streams.stored_notes(spark, f"{work_dir}/pages")
        refresh_forecast(notes, catalog, models, points, as_of=as_of, days=days, horizon=horizon, level=level)
        written.append(batch_id)

    snapshot_streams.run_page_refresh(
        spark, table_path(data_dir, "note_pages"), read_table(spark, data_dir, "page_manifest"),
        f"{work_dir}/pages", files_per_trigger, on_written)
    return stored_forecast(spark, catalog, models, None if written else points, as_of, days, horizon, level)
