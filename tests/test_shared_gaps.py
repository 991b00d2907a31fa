"""The model that all products share: laws, a plain refit, and its error on held-out gaps."""

import datetime as dt
import math
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from notecast.models import shared_gaps
from notecast.plans import model_jobs
from notecast.sources.tables import read_table

START = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 6, 1)


def notes_on(spark, days_by_product):
    rows = [(p, START + dt.timedelta(days=d)) for p, days in days_by_product.items() for d in days]
    return spark.createDataFrame(rows, "product string, date date")


def features(logs):
    """What is known after gaps with these logarithms, written out plainly."""
    def level(n):
        return sum(logs[-n:]) / (len(logs[-n:]) + 1)
    known = len(logs[-shared_gaps.LONG:])
    return [1, known / (known + 1), level(shared_gaps.LONG), level(shared_gaps.RECENT), logs[-1] if logs else 0]


def test_equals_a_plain_regression(spark):
    rng = np.random.default_rng(4)
    days = {f"p{i}": np.cumsum(rng.integers(1, 4 + 3 * i, 4 + 6 * i)).tolist() for i in range(7)} | {"new": [100]}
    rows, answers = [], []
    for seen in days.values():
        logs = np.log(np.diff(seen)).tolist()
        for i in range(len(logs) - 1):
            rows.append(features(logs[:i]))
            answers.append(logs[i])
    x = np.array(rows)
    weights = np.linalg.solve(x.T @ x + shared_gaps.RIDGE * np.eye(x.shape[1]), x.T @ np.array(answers))
    got = {r.product: r for r in shared_gaps.shared_release_model(notes_on(spark, days), "2025-12-01").collect()}
    for product, seen in days.items():
        row, gaps = got[product], np.diff(seen).tolist()
        assert (row.gaps, row.last_release) == (len(gaps), START + dt.timedelta(days=seen[-1]))
        assert row.expected_on > dt.date(2025, 12, 1)
        if gaps:
            assert row.test_gap == gaps[-1]
            assert row.test_prediction == pytest.approx(math.exp(weights @ features(np.log(gaps[:-1]).tolist())))
        else:
            assert row.test_gap is None and row.test_prediction is None


def test_steady_new_and_overdue_products(spark):
    weekly = {f"w{i}": range(i, 152, 7) for i in range(7)}
    notes = notes_on(spark, weekly | {"new": [152], "quiet": [0, 7, 14], "later": [300]})
    got = {r.product: r for r in shared_gaps.shared_release_model(notes, AS_OF).collect()}
    assert "later" not in got
    assert abs((got["new"].expected_on - AS_OF).days - 7) <= 1
    assert all(0 < (got[p].expected_on - AS_OF).days <= 8 for p in weekly)
    assert got["quiet"].expected_on > AS_OF
    alone = shared_gaps.shared_release_model(notes_on(spark, {"only": [0]}), AS_OF).first()
    assert alone.gaps == 0 and alone.expected_on > AS_OF
    assert shared_gaps.shared_release_model(notes.limit(0), AS_OF).count() == 0


def test_better_than_repeating_the_previous_gap(spark, sf001):
    notes = read_table(spark, sf001, "release_notes")
    gaps = {}
    for r in (shared_gaps.gap_examples(notes.where(F.col("date") <= "2026-12-01")).where("gap IS NOT NULL")
              .orderBy("date").collect()):
        gaps.setdefault(r.product, []).append(r.gap)
    tested = [r for r in model_jobs.shared_release_model(spark, sf001).collect() if r.gaps > 1]
    assert mean(abs(r.test_prediction - r.test_gap) for r in tested) < mean(
        abs(gaps[r.product][-2] - r.test_gap) for r in tested)
