"""Forecasting jobs: daily gap series, fixed and automatic models, next release.

Jobs that store state (models, views, exports) put it below the session's
shared checkpoint folder (``spark.checkpoint.dir``) unless a folder is
passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.models import gap_models as gm
from notecast.models import replay, series_parts, shared_gaps
from notecast.operators import cadence, forecast_select as fs
from notecast.plans.folders import namespace_for, state_dir
from notecast.sources import store
from notecast.sources.tables import read_table, table_path


def daily_grid(notes: DataFrame, python_bound: bool = True) -> DataFrame:
    """The interpolated daily gap series every model trains on.

    For Python-bound model fitting the per-product stage gets a fixed
    partition count of four per task slot (so uneven series lengths balance
    out): the groups are small in bytes, and letting adaptive execution
    coalesce them by size would put every product into one task. JVM-only
    consumers (fixed-order models, spike cleaning) leave the count to
    adaptive execution. Days are counted (partially aggregated) before that
    shuffle, so a hot product's raw rows never meet in one task.
    """
    parts = gm.model_partitions(notes.sparkSession) if python_bound else None
    return cadence.regularize_series(cadence.training_series(
        cadence.release_gaps(notes, partitions=parts)))


def _grid(spark: SparkSession, data_dir: str, python_bound: bool = True) -> DataFrame:
    return daily_grid(read_table(spark, data_dir, "release_notes"), python_bound)


# ------------------------------------------------------------ fixed orders
def mean_gap_forecast(spark: SparkSession, data_dir: str, horizon: int = gm.FORECAST_HORIZON,
                      level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """Order (0,0,0) forecast: series mean with a constant interval."""
    models = gm.mean_models(_grid(spark, data_dir, False), max(horizon, gm.TRAINED_HORIZON))
    return gm.forecast_from_models(models, horizon, level).select(*gm.FORECAST_COLUMNS)


def naive_gap_forecast(spark: SparkSession, data_dir: str, horizon: int = gm.FORECAST_HORIZON,
                       level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """Order (0,1,0) forecast: last value with an interval widening as sqrt(h)."""
    models = gm.naive_models(_grid(spark, data_dir, False), max(horizon, gm.TRAINED_HORIZON))
    return gm.forecast_from_models(models, horizon, level).select(*gm.FORECAST_COLUMNS)


MEAN_GAP_FORECAST_SQL = gm.forecast_sql("mean", grid_sql=cadence.REGULARIZE_GAP_SERIES_SQL)
NAIVE_GAP_FORECAST_SQL = gm.forecast_sql("naive", grid_sql=cadence.REGULARIZE_GAP_SERIES_SQL)
NAIVE_NEXT_RELEASE_SQL = fs.select_next_sql(f"({NAIVE_GAP_FORECAST_SQL})")


def clean_gap_spikes(spark: SparkSession, data_dir: str, k: int = 3, t: float = 3.0) -> DataFrame:
    """Spikes of each product's daily gap series, flagged and replaced by the local median."""
    return cadence.clean_spikes(_grid(spark, data_dir, False), k, t)


# --------------------------------------------------------------- pipeline
def run_forecast(spark: SparkSession, notes: DataFrame, model_dir: str, fit,
                 trained_horizon: int, horizon: int, level: float) -> DataFrame:
    """Fit, store (replacing the previous set), reload and forecast."""
    if horizon > trained_horizon:
        raise ValueError(f"forecast horizon {horizon} exceeds the trained horizon "
                         f"{trained_horizon}")
    grid = daily_grid(notes, python_bound=fit is gm.fit_models)
    store.save_models(fit(grid, trained_horizon), model_dir)
    models = store.load_models(spark, model_dir, gm.MODEL_DDL)
    return gm.forecast_from_models(models, horizon, level)


def refresh_forecast(notes: DataFrame, catalog: DataFrame, model_dir: str, export_dir: str,
                     fit=gm.fit_models, as_of=None, days: int = 7,
                     horizon: int = gm.FORECAST_HORIZON, level: float = gm.CONFIDENCE_LEVEL,
                     trained_horizon: int = gm.TRAINED_HORIZON,
                     help_link: str = fs.DEFAULT_HELP_LINK) -> DataFrame:
    """Models -> forecast -> next release -> chart export, from any notes DataFrame.

    Replaces the stored model set and the per-product forecast export; returns
    the selected next-release rows (read from the stored models).
    """
    run_forecast(notes.sparkSession, notes, model_dir, fit, trained_horizon, horizon, level)
    return stored_forecast(notes.sparkSession, catalog, model_dir, export_dir, as_of, days, horizon, level, help_link)


def stored_forecast(spark: SparkSession, catalog: DataFrame, model_dir: str, export_dir: str | None, as_of=None,
                    days: int = 7, horizon: int = gm.FORECAST_HORIZON, level: float = gm.CONFIDENCE_LEVEL,
                    help_link: str = fs.DEFAULT_HELP_LINK) -> DataFrame:
    """Next-release rows selected from the stored models, exported for the chart if ``export_dir`` is given."""
    models = store.load_models(spark, model_dir, gm.MODEL_DDL)
    selected = fs.select_next(gm.forecast_from_models(models, horizon, level), as_of, days)
    if export_dir is not None:
        store.export_by_product(fs.forecast_points(selected, catalog, help_link), export_dir)
    return selected


def next_release_plan(spark: SparkSession, data_dir: str, fit, kind: str, as_of=None,
                      days: int = 7, horizon: int = gm.FORECAST_HORIZON,
                      level: float = gm.CONFIDENCE_LEVEL,
                      trained_horizon: int = gm.TRAINED_HORIZON,
                      help_link: str = fs.DEFAULT_HELP_LINK, root: str | None = None,
                      on_written=None) -> DataFrame:
    """Stored notes -> gap view -> models -> forecast -> next release -> chart export.

    Reads the notes through a catalog table with its declared schema,
    creates the gap view if absent, replaces the stored model set, selects
    each product's next-release point and exports the forecast chart points
    per product (replacing the previous export). ``on_written`` is called
    with the export folder once the export is complete.
    """
    warehouse = state_dir(spark, data_dir, "warehouse", root)
    ns = namespace_for(data_dir)
    table = f"{ns}.release_notes"
    store.register_files(spark, table, table_path(data_dir, "release_notes"), warehouse,
                         store.NOTES)
    notes = store.read_notes(spark, table)
    store.create_gap_view(spark, table, f"{ns}.release_gaps")
    export_dir = state_dir(spark, data_dir, f"forecast_points_{kind}", root)
    selected = refresh_forecast(notes, read_table(spark, data_dir, "product_catalog"),
                                state_dir(spark, data_dir, f"models_{kind}", root), export_dir,
                                fit, as_of, days, horizon, level, trained_horizon, help_link)
    if on_written is not None:
        on_written(export_dir)
    return selected


def naive_next_release(spark: SparkSession, data_dir: str, as_of=None, days: int = 7,
                       horizon: int = gm.FORECAST_HORIZON,
                       level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """End-to-end next release with the fixed (0,1,0) model."""
    return next_release_plan(spark, data_dir, gm.naive_models, "naive", as_of, days, horizon,
                             level)


def next_release_forecast(spark: SparkSession, data_dir: str, as_of=None, days: int = 7,
                          horizon: int = gm.FORECAST_HORIZON,
                          level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """End-to-end next release with the automatic per-product ARIMA model."""
    return next_release_plan(spark, data_dir, gm.fit_models, "auto", as_of, days, horizon, level)


def release_forecast_refresh(spark: SparkSession, data_dir: str, as_of=None,
                             days: int = 7) -> DataFrame:
    """Scheduled forecast refresh; returns the exported forecast chart points."""
    next_release_plan(spark, data_dir, gm.fit_models, "refresh", as_of, days)
    return spark.read.schema(FORECAST_POINTS_DDL).options(**store.TIME_FORMATS).json(
        state_dir(spark, data_dir, "forecast_points_refresh"))


FORECAST_POINTS_DDL = ("release string, productnameF string, url string, "
                       "target timestamp_ntz, targetL timestamp_ntz, targetU timestamp_ntz, "
                       "tipF string, colors string, date_pretty_target string, "
                       "date_pretty_targetL string, date_pretty_targetU string, product string")


# -------------------------------------------------------- automatic models
def fit_gap_models(spark: SparkSession, data_dir: str,
                   horizon: int = gm.TRAINED_HORIZON) -> DataFrame:
    """One automatically chosen ARIMA model per product, trained for ``horizon`` steps."""
    return gm.fit_models(_grid(spark, data_dir), horizon)


def store_gap_models(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit, replace the stored model set, and return it as loaded back."""
    path = state_dir(spark, data_dir, "models_auto", root)
    store.save_models(gm.fit_models(_grid(spark, data_dir)), path)
    return store.load_models(spark, path, gm.MODEL_DDL)


def forecast_gap_series(spark: SparkSession, data_dir: str, horizon: int = gm.FORECAST_HORIZON,
                        level: float = gm.CONFIDENCE_LEVEL, root: str | None = None) -> DataFrame:
    """Forecast points from the stored automatic models (fitted and stored first)."""
    notes = read_table(spark, data_dir, "release_notes")
    return run_forecast(spark, notes, state_dir(spark, data_dir, "models_auto", root),
                        gm.fit_models, gm.TRAINED_HORIZON, horizon, level)


def explain_gap_forecast(spark: SparkSession, data_dir: str, horizon: int = gm.FORECAST_HORIZON,
                         level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """History rows with components and forecast rows per product."""
    return gm.explain_forecast(_grid(spark, data_dir), horizon, level)


def detect_gap_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and yearly seasonal strength per product and whether each is kept."""
    return series_parts.seasonality(_grid(spark, data_dir, False))


def choose_differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences (0-2) each product's gap series needs, by the KPSS test."""
    return series_parts.differencing_order(_grid(spark, data_dir, False))


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (p, q) candidates of the AICc search per product."""
    return gm.order_search(_grid(spark, data_dir))


def forecast_accuracy_backtest(spark: SparkSession, data_dir: str, holdout: int = 10) -> DataFrame:
    """Hold-out error and coverage of the automatic model against a naive forecast."""
    return gm.backtest(_grid(spark, data_dir), holdout)


def next_release_backtest(spark: SparkSession, data_dir: str, days: int = 7, horizon: int = gm.FORECAST_HORIZON,
                          level: float = gm.CONFIDENCE_LEVEL) -> DataFrame:
    """How far past next-release predictions of the fixed-order models were from what happened."""
    notes = read_table(spark, data_dir, "release_notes")
    return replay.prediction_record(replay.past_predictions(notes, days, horizon, level))


def shared_release_model(spark: SparkSession, data_dir: str, as_of="2026-12-01") -> DataFrame:
    """Every product's next release day, predicted by one model of all products' histories."""
    return shared_gaps.shared_release_model(read_table(spark, data_dir, "release_notes"), as_of)
