"""Forecast models: closed forms, statistical recovery, horizons and components."""

import datetime as dt
import math

import numpy as np
import pytest
from notecast.models import arima, series_parts
from notecast.models import gap_models as gm
from notecast.operators import cadence

GRID_DDL = "product string, date date, value double, observed boolean"


def grid_df(spark, series: dict[str, list[float]], start=dt.date(2021, 1, 1)):
    rows = [(p, start + dt.timedelta(days=i), float(v), True)
            for p, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, GRID_DDL)


def test_weekly_release_gives_zero_width(spark):
    grid = grid_df(spark, {"w": [7.0] * 30})
    rows = gm.forecast_from_models(gm.mean_models(grid), 10, 0.8).collect()
    assert len(rows) == 10
    assert all(r.time_series_data == 7 and r.prediction_interval_lower_bound == 7
               and r.prediction_interval_upper_bound == 7 for r in rows)
    auto = gm.forecast_from_models(gm.fit_models(grid), 10).collect()
    assert all(abs(r.time_series_data - 7) < 1e-9 and r.standard_error == 0 for r in auto)


def test_naive_standard_error_grows_with_sqrt_step(spark):
    vals = [3.0, 5.0, 4.0, 8.0]
    grid = grid_df(spark, {"n": vals})
    sigma = math.sqrt(np.mean(np.diff(vals) ** 2))
    rows = sorted(gm.forecast_from_models(gm.naive_models(grid), 10).collect(),
                  key=lambda r: r.time_series_timestamp)
    z = 1.2815515655446004
    for h, r in enumerate(rows, start=1):
        assert r.time_series_data == 8.0
        assert r.standard_error == pytest.approx(sigma * math.sqrt(h))
        assert r.prediction_interval_lower_bound == pytest.approx(8 - z * sigma * math.sqrt(h))
    assert rows[0].time_series_timestamp == dt.datetime(2021, 1, 5)


def test_horizon_beyond_training_is_refused(spark):
    grid = grid_df(spark, {"n": [1.0, 2.0, 3.0]})
    with pytest.raises(Exception, match="exceeds the trained horizon"):
        gm.forecast_from_models(gm.naive_models(grid, 20), 21).collect()


def test_ar1_coefficient_recovered():
    rng = np.random.default_rng(7)
    estimates = []
    for _ in range(5):
        e = rng.normal(size=2100)
        x = np.zeros(2100)
        for t in range(1, 2100):
            x[t] = 0.7 * x[t - 1] + e[t]
        fit = arima.fit_arma(x[100:], 1, 0, True)
        estimates.append(fit.phi[0])
    assert abs(np.mean(estimates) - 0.7) < 0.05


def test_interval_coverage_near_level():
    rng = np.random.default_rng(11)
    hits, total = 0, 0
    for _ in range(60):
        e = rng.normal(size=400)
        x = np.zeros(400)
        for t in range(1, 400):
            x[t] = 0.5 * x[t - 1] + e[t]
        train, test = x[:390], x[390:]
        fit, _ = arima.order_search(train, constant=True)
        mean, se = arima.forecast_arima(train, 0, fit, 10)
        z = 1.2815515655446004
        hits += int(np.sum((mean - z * se <= test) & (test <= mean + z * se)))
        total += 10
    assert 0.7 <= hits / total <= 0.9


def test_weekly_pattern_and_spike_are_separated(spark):
    rng = np.random.default_rng(3)
    n = 140
    pattern = np.array([0, 3, 1, -2, 4, -3, -3], dtype=float)
    y = 10 + pattern[np.arange(n) % 7] + rng.normal(scale=0.2, size=n)
    y[70] += 40
    grid = grid_df(spark, {"s": list(y)})
    assert [r.period for r in series_parts.seasonality(grid).where("kept").collect()] == [7]
    spikes = (series_parts.without_spikes(y) != y).tolist()
    assert spikes == [r.spike for r in cadence.clean_spikes(grid).orderBy("date").collect()]
    assert spikes[70] and sum(spikes) <= 3
    hist = gm.explain_forecast(grid).where("time_series_type = 'history'").collect()
    assert len(hist) == n
    for r in hist:
        total = r.trend + r.seasonal + r.spike + r.residual
        assert total == pytest.approx(r.time_series_data)


def test_single_value_series_has_no_spread(spark):
    grid = grid_df(spark, {"one": [4.0]})
    model = gm.fit_models(grid).first()
    assert model.status == "too_short" and model.mean[0] == 4.0 and model.se[0] == 0.0


def test_gap_spike_cleaning_flags_isolated_jump(spark):
    vals = [5.0] * 10 + [50.0] + [5.0] * 10
    got = {r.date.day: r for r in cadence.clean_spikes(grid_df(spark, {"p": vals})).collect()}
    assert got[11].spike and got[11].cleaned == 5.0
    assert sum(r.spike for r in got.values()) == 1


def test_forecast_parts_add_up_with_seasonality(spark):
    rng = np.random.default_rng(5)
    n = 140
    pattern = np.array([0, 3, 1, -2, 4, -3, -3], dtype=float)
    y = 10 + pattern[np.arange(n) % 7] + rng.normal(scale=0.2, size=n)
    grid = grid_df(spark, {"s": list(y)})
    models = gm.fit_models(grid)
    assert models.first().seasonal_periods == [7]
    rows = gm.explain_forecast(grid).where("time_series_type = 'forecast'").collect()
    assert len(rows) == 10
    assert any(abs(r.seasonal) > 0.5 for r in rows)
    for r in rows:
        assert r.trend + r.seasonal == pytest.approx(r.time_series_data)


def test_chosen_order_has_the_lowest_score_of_all():
    rng = np.random.default_rng(4)
    for _ in range(5):
        noise = rng.normal(size=300)
        x = np.convolve(noise, [1, 0.6, -0.3])[:300]
        fit, log = arima.order_search(x, constant=True)
        assert len(log) == 21
        assert (fit.p, fit.q) == min(log, key=lambda row: row[2])[:2]


def test_differencing_against_the_test_written_out(spark):
    rng = np.random.default_rng(8)
    noise = rng.normal(size=300)
    series = {"level": noise, "walk": np.cumsum(noise), "twice": np.cumsum(np.cumsum(noise)), "short": noise[:3]}
    # Without spike cleaning or seasons, the statistic is that of the series itself.
    grid = grid_df(spark, {p: list(x) for p, x in series.items()})
    got = {r.product: r for r in series_parts.differencing_order(grid, False, False).collect()}
    for name, x in series.items():
        for i in range(3):
            e = np.diff(x, n=i) - np.diff(x, n=i).mean()
            n = len(e)
            if n < 4:
                assert got[name].kpss[i] == 0
                continue
            lags = int(12 * (n / 100) ** 0.25)
            variance = sum((1 if k == 0 else 2 * (1 - k / (lags + 1))) * (e[k:] @ e[:n - k]) / n for k in range(lags + 1))
            assert got[name].kpss[i] == pytest.approx(np.sum(np.cumsum(e) ** 2) / n ** 2 / variance)
    assert got["level"].d == 0 and got["walk"].d == 1 and got["short"].d == 0


def test_held_out_gaps_do_not_reach_the_training_data(spark):
    rng = np.random.default_rng(2)
    first = list(rng.integers(3, 9, 40).astype(float))
    changed = first[:30] + [v * 5 for v in first[30:]]
    rows = {r.product: r for r in gm.backtest(grid_df(spark, {"a": first, "b": changed, "c": first[:12]})).collect()}
    assert rows["a"].train_end == rows["b"].train_end == dt.date(2021, 1, 30)
    assert rows["a"].holdout == 10 and rows["c"].status == "too_short" and rows["c"].holdout == 0
    naive = np.mean([abs(v - first[29]) for v in first[30:]])
    assert rows["a"].mae_naive == pytest.approx(naive)


@pytest.mark.parametrize("size", [1, 2, 5, 6, 7, 40])
def test_spikes_of_short_series_equal_the_table_job(spark, size):
    values = np.random.default_rng(size).choice([3.0, 4.0, 5.0, 30.0], size)
    found = [r.cleaned for r in cadence.clean_spikes(grid_df(spark, {"p": list(values)})).orderBy("date").collect()]
    assert series_parts.without_spikes(values).tolist() == found


def test_orders_solved_together_equal_single_regressions(spark):
    rng = np.random.default_rng(6)
    series = {f"s{i}": np.cumsum(rng.normal(size=120 + 40 * i)) if i % 2 else rng.normal(size=120 + 40 * i) for i in range(4)}
    rows = gm.order_search(grid_df(spark, {name: list(x) for name, x in series.items()})).collect()
    assert len(rows) == 4 * 21 and sum(r.chosen for r in rows) == 4
    for row in rows:
        x = np.diff(series_parts.prepare("", 18628, series[row.product], np.ones(len(series[row.product]), bool)).adjusted, n=row.d)
        e, long_p = arima.long_ar_residuals(x, row.d <= 1)
        at = np.arange(long_p + 5, len(x))
        columns = [x[at - i] for i in range(1, row.p + 1)] + [e[at - i] for i in range(1, row.q + 1)]
        columns += [np.ones(len(at))] if row.d <= 1 else []
        left = x[at]
        if columns:
            left = left - np.column_stack(columns) @ np.linalg.lstsq(np.column_stack(columns), left, rcond=None)[0]
        k, n = len(columns) + 1, len(at)
        assert row.aicc == pytest.approx(n * (math.log(2 * math.pi * (left @ left) / n) + 1) + 2 * k + 2 * k * (k + 1) / (n - k - 1),
                                         rel=1e-4, abs=0.01)
    for name in series:
        own = [r for r in rows if r.product == name]
        assert min(own, key=lambda r: r.aicc).chosen
