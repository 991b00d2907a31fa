"""Preparing each product's daily gap series for its model.

Spark gathers a product's days once, bounded by the days it spans, and deals
products over all tasks. There, spikes are replaced, weekly and yearly patterns
are taken off if they are strong, and a stationarity test decides how often the
rest has to be differenced. Each step is a few operations on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Days of a season; odd, so that a centred average weighs all its days alike.
PERIODS = (7, 365)
# A season is kept if it explains this share of the series' movement around its trend.
KEPT_STRENGTH = 0.64
# The level-stationarity test rejects at 5% beyond this value.
KPSS_CRITICAL = 0.463


@dataclass
class Season:
    period: int
    strength: float
    effects: np.ndarray  # by day number since 1970 modulo the period
    kept: bool


@dataclass
class Series:
    """One product's days and what was found in them."""

    product: str
    first_day: int  # since 1970
    value: np.ndarray
    observed: np.ndarray
    cleaned: np.ndarray
    adjusted: np.ndarray  # cleaned, without the seasons that are kept
    seasons: list[Season]
    kpss: list[float]
    horizon: int | None = None

    @property
    def d(self) -> int:
        """How often to difference: the first order that passes the test, at most 2."""
        return next((i for i in (0, 1) if self.kpss[i] < KPSS_CRITICAL), 2)


def without_spikes(value: np.ndarray, k: int = 3, t: float = 3.0) -> np.ndarray:
    """Values further than ``t`` deviations from the median of the days around them, replaced by it."""
    near = np.lib.stride_tricks.sliding_window_view(np.pad(value, k, constant_values=np.nan), 2 * k + 1)
    days = np.minimum(np.minimum(np.arange(len(value)), np.arange(len(value))[::-1]) + k + 1, min(len(value), 2 * k + 1))
    if len(value) <= 2 * k:
        days = np.count_nonzero(~np.isnan(near), axis=1)

    def middle(rows: np.ndarray) -> np.ndarray:  # missing days sort last
        ordered, at = np.sort(rows, axis=1), np.arange(len(rows))
        return (ordered[at, (days - 1) // 2] + ordered[at, days // 2]) / 2

    median = middle(near)
    spread = middle(np.abs(near - median[:, None]))
    return np.where(np.abs(value - median) > t * 1.4826 * spread, median, value)


def find_season(series: np.ndarray, first_day: int, period: int, threshold: float) -> Season | None:
    """The mean distance from the trend by place in the season; None for series shorter than two seasons."""
    n, half = len(series), period // 2
    if n <= 2 * period:
        return None
    total = np.append(0.0, np.cumsum(series))
    off = series[half:n - half] - (total[period:] - total[:n - period + 1]) / period
    place = (first_day + half + np.arange(len(off))) % period
    usual = np.bincount(place, off, period) / np.bincount(place, minlength=period)
    effects = usual - usual.mean()
    moved = off.var()
    strength = max(0.0, 1 - (off - effects[place]).var() / moved) if moved > 1e-9 else 0.0
    return Season(period, strength, effects, strength >= threshold)


def kpss_statistic(series: np.ndarray) -> float:
    """The level-stationarity statistic, with a triangle of weights in the long-run variance."""
    n = len(series)
    if n < 4:
        return 0.0
    off = series - series.mean()
    sums = np.cumsum(off)
    m = min(int(12 * (n / 100) ** 0.25), n - 1) + 1
    # Weighing covariances by a triangle equals the mean square of all sums over m neighbouring days.
    ends = np.pad(sums, (0, m)) - np.pad(sums, (m, 0))
    variance = ends @ ends / (n * m)
    return float(sums @ sums / (variance * n * n)) if variance > 1e-12 else 0.0


def prepare(product: str, first_day: int, value: np.ndarray, observed: np.ndarray, clean: bool = True,
            threshold: float = KEPT_STRENGTH, horizon: int | None = None) -> Series:
    cleaned = without_spikes(value)
    adjusted, seasons = cleaned if clean else value, []
    days = first_day + np.arange(len(value))
    for period in PERIODS:
        season = find_season(adjusted, first_day, period, threshold)
        if season:
            seasons.append(season)
            if season.kept:
                adjusted = adjusted - season.effects[days % period]
    tests = [kpss_statistic(np.diff(adjusted, n=i)) for i in range(3)]
    return Series(product, first_day, value, observed, cleaned, adjusted, seasons, tests, horizon)


def partitions_for(spark) -> int:
    """Partitions for Python-bound work by product: four per task slot, so that uneven lengths balance out."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_series(grid: DataFrame, compute: Callable[[list[Series]], Iterable[dict]], ddl: str, clean: bool = True,
              seasonal: bool = True, horizons: DataFrame | None = None) -> DataFrame:
    """Rows (as dictionaries) that ``compute`` finds from some products' prepared series at a time.

    ``grid`` has ``product``, ``date``, ``value`` and ``observed`` for every
    day. ``horizons`` may give each product its own ``horizon``.
    """
    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)
    days = F.sort_array(F.collect_list(F.struct("date", "value", "observed")))
    # A fixed number of partitions: by their bytes, all series would go to one task.
    rows = grid.select("product", "date", F.col("value").cast("double").alias("value"), "observed").repartition(
        partitions_for(grid.sparkSession), "product").groupBy("product").agg(days.alias("days"))
    rows = rows.join(horizons.select("product", "horizon"), "product") if horizons else rows.withColumn(
        "horizon", F.lit(None).cast("int"))
    rows = rows.select("product", F.unix_date(F.col("days")[0]["date"]).alias("first_day"), "days.value", "days.observed",
                       "horizon")

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                series = [prepare(product, first_day, value.values.to_numpy(), observed.values.to_numpy(zero_copy_only=False),
                                  clean, KEPT_STRENGTH if seasonal else np.inf, horizon)
                          for product, first_day, value, observed, horizon in zip(
                              part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2), part.column(3),
                              part.column(4).to_pylist())]
                yield from pa.Table.from_pylist(list(compute(series)), arrow).combine_chunks().to_batches()

    return rows.mapInArrow(run, schema)


def seasonality(grid: DataFrame) -> DataFrame:
    """Per product and season long enough to test: its strength, whether it is kept, and its pattern.

    ``pattern[i]`` is the effect on days whose number since 1970 modulo the period is i.
    """
    def found(some: list[Series]) -> Iterable[dict]:
        for series in some:
            for season in series.seasons:
                yield dict(product=series.product, period=season.period, strength=season.strength, kept=season.kept,
                           amplitude=float(np.ptp(season.effects)), pattern=season.effects.tolist(),
                           n_points=len(series.value))

    return by_series(grid, found, "product string, period int, strength double, kept boolean, amplitude double, "
                                  "pattern array<double>, n_points long")


def differencing_order(grid: DataFrame, clean: bool = True, seasonal: bool = True) -> DataFrame:
    """Per product: how often its series must be differenced (0 to 2), with the test's statistics."""
    return by_series(grid, lambda some: (dict(product=s.product, d=s.d, kpss=s.kpss, n_points=len(s.value)) for s in some),
                     "product string, d int, kpss array<double>, n_points long", clean, seasonal)
