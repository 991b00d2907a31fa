"""Per-product gap forecasting on Spark.

Fixed-order models have closed forms and are plain aggregates over the daily
series (no Python): order (0,0,0) forecasts the series mean with its
population standard deviation; order (0,1,0) without drift forecasts the
last value with a standard error growing as the square root of the step.

The automatic model gathers each product's daily series into one row
(``notecast.models.series_parts``), and tasks fit one ARIMA to each, many
products at a time (``notecast.models.arima``). A model row stores the chosen
orders, coefficients and the forecast mean and standard-error paths up to the
trained horizon, so forecasting later is a JVM-side ``posexplode`` with no
Python at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.models import arima, series_parts

TRAINED_HORIZON = 20
FORECAST_HORIZON = 10
CONFIDENCE_LEVEL = 0.8

MODEL_DDL = ("product string, status string, p int, d int, q int, ar array<double>, "
             "ma array<double>, constant double, sigma2 double, aicc double, "
             "seasonal_periods array<int>, seasonal_strengths array<double>, last_date date, "
             "step_days int, n_points long, n_observed long, horizon int, mean array<double>, "
             "se array<double>, seasonal array<double>")

FORECAST_COLUMNS = ["product", "time_series_timestamp", "time_series_type", "time_series_data",
                    "standard_error", "prediction_interval_lower_bound",
                    "prediction_interval_upper_bound", "confidence_level"]


def z_value(level: float) -> float:
    """Standard normal quantile at (1 + level) / 2."""
    return NormalDist().inv_cdf((1.0 + level) / 2.0)


# ------------------------------------------------------------ fixed orders
def _fixed_model_rows(stats: DataFrame, status: str, p: int, d: int, q: int,
                      horizon: int) -> DataFrame:
    """Model rows from per-product (point, sigma, scale_by_sqrt_h) aggregates."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    mean = F.array_repeat(F.col("point"), horizon)
    se = F.transform(steps, lambda h: F.when(F.col("grow"), F.col("sigma") * F.sqrt(h))
                     .otherwise(F.col("sigma")))
    return stats.select(
        "product", F.lit(status).alias("status"), F.lit(p).alias("p"), F.lit(d).alias("d"),
        F.lit(q).alias("q"), F.array().cast("array<double>").alias("ar"),
        F.array().cast("array<double>").alias("ma"),
        F.lit(None).cast("double").alias("constant"), (F.col("sigma") ** 2).alias("sigma2"),
        F.lit(None).cast("double").alias("aicc"),
        F.array().cast("array<int>").alias("seasonal_periods"),
        F.array().cast("array<double>").alias("seasonal_strengths"),
        "last_date", F.lit(1).alias("step_days"), "n_points", "n_observed",
        F.lit(horizon).alias("horizon"), mean.cast("array<double>").alias("mean"),
        se.cast("array<double>").alias("se"),
        F.array_repeat(F.lit(0.0), horizon).alias("seasonal"))


def mean_models(grid: DataFrame, horizon: int = TRAINED_HORIZON) -> DataFrame:
    """Order (0,0,0): the series mean, population standard deviation for every step."""
    stats = grid.groupBy("product").agg(
        F.avg("value").alias("point"),
        F.coalesce(F.stddev_pop("value"), F.lit(0.0)).alias("sigma"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("observed"), 1)).alias("n_observed"),
        F.lit(False).alias("grow"))
    return _fixed_model_rows(stats, "fixed_order", 0, 0, 0, horizon)


def naive_models(grid: DataFrame, horizon: int = TRAINED_HORIZON) -> DataFrame:
    """Order (0,1,0) without drift: last value, sigma from day-to-day differences."""
    w = Window.partitionBy("product").orderBy("date")
    diffs = grid.withColumn("_diff", F.col("value") - F.lag("value").over(w))
    stats = diffs.groupBy("product").agg(
        F.max_by("value", "date").alias("point"),
        F.coalesce(F.sqrt(F.avg(F.col("_diff") * F.col("_diff"))), F.lit(0.0)).alias("sigma"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("observed"), 1)).alias("n_observed"),
        F.lit(True).alias("grow"))
    return _fixed_model_rows(stats, "fixed_order", 0, 1, 0, horizon)


# --------------------------------------------------------------- forecasts
def forecast_from_models(models: DataFrame, horizon: int = FORECAST_HORIZON,
                         level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Forecast rows for steps 1..horizon from stored paths; no Python involved.

    A horizon beyond a model's trained horizon fails the query when it runs.
    """
    z = z_value(level)
    checked = models.select(
        "product", "last_date", "step_days", "mean", "se",
        F.when(F.lit(horizon) > F.col("horizon"),
               F.raise_error(F.concat(F.lit("forecast horizon %d exceeds the trained horizon of "
                                            % horizon), F.col("horizon").cast("string"))))
        .alias("_check"))
    steps = checked.select(
        "product", "last_date", "step_days", "_check",
        F.posexplode(F.slice(F.arrays_zip("mean", "se"), 1, horizon)).alias("i", "ms"))
    ts = F.timestamp_add("DAY", (F.col("i") + 1) * F.col("step_days"),
                         F.col("last_date").cast("timestamp_ntz"))
    value = F.col("ms.mean")
    se = F.col("ms.se")
    return steps.where(F.col("_check").isNull()).select(
        "product", ts.alias("time_series_timestamp"), F.lit("forecast").alias("time_series_type"),
        value.alias("time_series_data"), se.alias("standard_error"),
        (value - F.lit(z) * se).alias("prediction_interval_lower_bound"),
        (value + F.lit(z) * se).alias("prediction_interval_upper_bound"),
        F.lit(level).alias("confidence_level"))


def forecast_sql(kind: str, horizon: int = FORECAST_HORIZON, level: float = CONFIDENCE_LEVEL,
                 grid_sql: str = "grid") -> str:
    """DuckDB form of the fixed-order forecasts over a daily grid relation."""
    z = repr(z_value(level))
    if kind == "mean":
        stats = (f"SELECT product, avg(value) AS point, coalesce(stddev_pop(value), 0) AS sigma, "
                 f"max(date) AS last_date, false AS grow FROM ({grid_sql}) g GROUP BY product")
    else:
        stats = (f"SELECT product, arg_max(value, date) AS point, "
                 f"coalesce(sqrt(avg(df * df)), 0) AS sigma, max(date) AS last_date, "
                 f"true AS grow FROM (SELECT *, value - lag(value) OVER (PARTITION BY product "
                 f"ORDER BY date) AS df FROM ({grid_sql}) g0) g GROUP BY product")
    se = "CASE WHEN grow THEN sigma * sqrt(h) ELSE sigma END"
    return f"""
SELECT product, CAST(last_date + h * INTERVAL 1 DAY AS TIMESTAMP) AS time_series_timestamp,
       'forecast' AS time_series_type, point AS time_series_data, {se} AS standard_error,
       point - {z} * {se} AS prediction_interval_lower_bound,
       point + {z} * {se} AS prediction_interval_upper_bound, {level}::DOUBLE AS confidence_level
FROM ({stats}) s, range(1, {horizon} + 1) t(h)
"""


# ------------------------------------------------------------ automatic fit
def model_partitions(spark) -> int:
    return series_parts.partitions_for(spark)


def stationary(series: series_parts.Series) -> np.ndarray:
    return np.diff(series.adjusted, n=series.d)


def steady(series: series_parts.Series) -> bool:
    return len(series.value) < 3 or np.ptp(series.value) == 0


def fit_all(some: list[series_parts.Series], max_order: int = 5) -> list[arima.ArmaFit | None]:
    """The best model of each series; the orders of all are scored together."""
    moving = [series for series in some if not steady(series)]
    fits = arima.best_fits([stationary(s) for s in moving], [s.d <= 1 for s in moving], max_order)
    found = dict(zip(map(id, moving), fits))
    return [found.get(id(series)) for series in some]


def model_row(series: series_parts.Series, fit: arima.ArmaFit | None, horizon: int) -> dict:
    """A product's model with its forecast paths.

    The innovation variance behind the intervals is the larger of the fit's
    and the mean squared one-step error on observed days only: interpolated
    days are smooth and would otherwise make the intervals too narrow at the
    days that matter.
    """
    y, n = series.value, len(series.value)
    row = dict(product=series.product, last_date=day(series.first_day + n - 1), step_days=1, n_points=n,
               n_observed=int(series.observed.sum()), horizon=horizon)
    if fit is None:
        sigma = float(y.std())
        status = "too_short" if n < 3 else "constant" if steady(series) else "fallback_mean"
        return row | dict(status=status, p=0, d=0, q=0, ar=[], ma=[], constant=None, sigma2=sigma * sigma, aicc=None,
                          seasonal_periods=[], seasonal_strengths=[], mean=[float(y.mean())] * horizon,
                          se=[sigma] * horizon, seasonal=[0.0] * horizon)
    mean, se = arima.forecast_arima(series.adjusted, series.d, fit, horizon)
    sigma2 = fit.sigma2
    at_observed = fit.resid[series.observed[n - len(fit.resid):]]
    if sigma2 > 0 and len(at_observed) >= 3:
        sigma2 = max(sigma2, float(at_observed @ at_observed) / len(at_observed))
        se = se * np.sqrt(sigma2 / fit.sigma2)
    kept = [season for season in series.seasons if season.kept]
    ahead = series.first_day + n + np.arange(horizon)
    seasonal = sum((season.effects[ahead % season.period] for season in kept), np.zeros(horizon))
    return row | dict(status="ok", p=fit.p, d=series.d, q=fit.q, ar=fit.phi.tolist(), ma=fit.theta.tolist(),
                      constant=fit.c, sigma2=sigma2, aicc=fit.aicc, seasonal_periods=[s.period for s in kept],
                      seasonal_strengths=[s.strength for s in kept], mean=(mean + seasonal).tolist(), se=se.tolist(),
                      seasonal=seasonal.tolist())


def day(number: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=number)


def fit_models(grid: DataFrame, horizon: int = TRAINED_HORIZON, clean: bool = True, seasonal: bool = True,
               max_order: int = 5, horizons: DataFrame | None = None) -> DataFrame:
    """One automatically chosen ARIMA model row per product of the daily grid.

    ``horizons`` (``product``, ``horizon``) may train each product for as many
    steps as it needs, and leaves out those it does not name.
    """
    def fit(some: list[series_parts.Series]) -> Iterable[dict]:
        return (model_row(series, found, series.horizon or horizon) for series, found in zip(some, fit_all(some, max_order)))

    return series_parts.by_series(grid, fit, MODEL_DDL, clean, seasonal, horizons)


EXPLAIN_DDL = ("product string, time_series_timestamp timestamp_ntz, time_series_type string, "
               "time_series_data double, standard_error double, "
               "prediction_interval_lower_bound double, prediction_interval_upper_bound double, "
               "confidence_level double, trend double, seasonal double, spike double, "
               "residual double")


def explain_forecast(grid: DataFrame, horizon: int = FORECAST_HORIZON, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """History and forecast rows of one fit per product, each with the parts that sum to its value.

    On history rows the trend is the model's one-step prediction (the series
    itself before the first one). Forecast rows have no spike or residual.
    """
    z = z_value(level)

    def explain(some: list[series_parts.Series]) -> Iterable[dict]:
        for series, fit in zip(some, fit_all(some)):
            y, n = series.value, len(series.value)
            if fit is None:
                trend, season, spike = np.full(n, y.mean()), np.zeros(n), np.zeros(n)
            else:
                fitted = arima.one_step_fitted(series.adjusted, series.d, fit)
                trend = np.where(np.isnan(fitted), series.adjusted, fitted)
                season, spike = series.cleaned - series.adjusted, y - series.cleaned
            start = dt.datetime.combine(day(series.first_day), dt.time())
            for i, parts in enumerate(zip(y.tolist(), trend.tolist(), season.tolist(), spike.tolist())):
                value, *rest = parts
                yield dict(zip(("trend", "seasonal", "spike"), rest), product=series.product, residual=value - sum(rest),
                           time_series_timestamp=start + dt.timedelta(days=i), time_series_type="history",
                           time_series_data=value)
            model = model_row(series, fit, horizon)
            for i, (mean, se, season) in enumerate(zip(model["mean"], model["se"], model["seasonal"])):
                yield dict(product=series.product, time_series_timestamp=start + dt.timedelta(days=n + i),
                           time_series_type="forecast", time_series_data=mean, standard_error=se,
                           prediction_interval_lower_bound=mean - z * se, prediction_interval_upper_bound=mean + z * se,
                           confidence_level=level, trend=mean - season, seasonal=season, spike=0.0, residual=0.0)

    return series_parts.by_series(grid, explain, EXPLAIN_DDL)


def order_search(grid: DataFrame, max_order: int = 5) -> DataFrame:
    """Every order (p, q) with p + q <= max_order and its AICc per product, the best flagged.

    All orders of a product are regressions on parts of the same columns, so its
    series is reduced to their products once. Each order is then a row of its own
    with the part that it needs, and rows of any products are solved together.
    """
    def reduced(some: list[series_parts.Series]) -> Iterable[dict]:
        for series in some:
            if not steady(series):
                days, products = arima.moments(stationary(series), series.d <= 1, max_order)
                yield dict(product=series.product, d=series.d, days=days, products=products.ravel().tolist())

    moments = series_parts.by_series(grid, reduced, "product string, d int, days long, products array<double>")
    orders = F.array(*(F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p, q in arima.orders(max_order)))
    candidates = moments.withColumn("order", F.explode(orders)).select("product", "d", "order.*", "days", "products")

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                p, q, days, constant = (np.asarray(c) for c in (batch.column("p"), batch.column("q"), batch.column("days"),
                                                                pc.less_equal(batch.column("d"), 1)))
                products = batch.column("products").flatten().to_numpy().reshape(len(p), 2 * max_order + 2, -1)
                aicc = arima.order_scores(days, products, p, q, constant, max_order)
                yield pa.RecordBatch.from_arrays([*map(batch.column, ("product", "d", "p", "q")),
                                                  pa.array(aicc, mask=~np.isfinite(aicc))], ["product", "d", "p", "q", "aicc"])

    best = F.row_number().over(Window.partitionBy("product").orderBy(F.col("aicc").asc_nulls_last(), "p", "q")) == 1
    return candidates.mapInArrow(score, "product string, d int, p int, q int, aicc double").withColumn(
        "chosen", best & F.col("aicc").isNotNull())


def backtest(grid: DataFrame, holdout: int = 10, level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Hold out each product's last observed gaps, refit, score against a naive forecast.

    Days between two releases are interpolated, so those that lead to the
    first held-out gap already lean towards it: training ends before them.
    """
    product = Window.partitionBy("product")
    from_end = product.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = grid.repartition(model_partitions(grid.sparkSession), "product").withColumns({
        "known": F.count_if("observed").over(product), "later": F.count_if("observed").over(from_end)})
    marked = marked.withColumn("trained", F.col("later") > holdout)
    marked = marked.withColumn("train_end", F.max(F.when(F.col("trained"), F.col("date"))).over(product)).withColumn(
        "horizon", F.datediff(F.max("date").over(product), "train_end"))
    usable = marked.where(F.col("known") >= holdout + 3)
    train = usable.where("trained")
    ahead = train.groupBy("product").agg(F.first("horizon").alias("horizon"), F.max_by("value", "date").alias("naive"))
    models = fit_models(train.select(*grid.columns), horizons=ahead)
    steps = models.select("product", "status", F.posexplode(F.arrays_zip("mean", "se")).alias("i", "m"), "last_date")
    held = usable.where("observed AND NOT trained").select("product", "date", "value", "train_end")
    scored = (steps.withColumn("date", F.date_add("last_date", F.col("i") + 1)).join(held, ["product", "date"])
              .join(ahead.select("product", "naive"), "product"))
    error = F.abs(F.col("m.mean") - F.col("value"))
    scores = scored.groupBy("product").agg(
        F.first("train_end").alias("train_end"), F.count("*").alias("holdout"), F.avg(error).alias("mae_model"),
        F.avg(F.abs(F.col("naive") - F.col("value"))).alias("mae_naive"),
        F.avg((error <= z_value(level) * F.col("m.se")).cast("double")).alias("coverage"),
        F.first("status").alias("status"))
    return grid.select("product").distinct().join(scores, "product", "left").select(
        "product", "train_end", F.coalesce("holdout", F.lit(0)).alias("holdout"), "mae_model", "mae_naive", "coverage",
        F.when(F.col("mae_naive") > 0, 1 - F.col("mae_model") / F.col("mae_naive")).alias("skill"),
        F.coalesce("status", F.lit("too_short")).alias("status"))
