"""One model of the days between releases, learned from all products together.

Products with few releases have too short a series for a model of their own.
Here every gap of every product is an example: its logarithm is predicted from
the gaps before it by one linear regression, in which a short history weighs
less and a new product gets what is usual for products at that point. The
regression needs only sums of products, which Spark adds up in one pass; the
driver solves a system of ``len(FEATURES)`` equations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from notecast.functions.columns import as_date, days_between
from notecast.operators.cadence import release_gaps

RECENT, LONG = 5, 30  # gaps looked back on
FEATURES = ["always", "known", "long_level", "recent_level", "previous"]
RIDGE = 1e-3
# Spread of log gaps that is assumed at least, so that a steady product can still be late.
LEAST_SPREAD = 0.05


def gap_examples(notes: DataFrame) -> DataFrame:
    """One row per release day with its gap, the features known on that day and ``latest``.

    The gap of a product's last day is null, and ``latest`` marks the day before it.
    """
    by_day = Window.partitionBy("product").orderBy("date")
    log = F.log(F.col("gap").cast("double"))

    def level(length: int) -> Column:
        """Mean of the last logs, drawn to 0 as if one more gap of a day had been seen."""
        back = by_day.rowsBetween(-length, -1)
        return F.coalesce(F.sum(log).over(back), F.lit(0.0)) / (F.count("gap").over(back) + 1)

    seen = F.count("gap").over(by_day.rowsBetween(-LONG, -1))
    return release_gaps(notes).select("product", "date", F.col("days_until_next_release").alias("gap")).select(
        "product", "date", "gap", log.alias("log_gap"), F.lit(1.0).alias("always"), (seen / (seen + 1)).alias("known"),
        level(LONG).alias("long_level"), level(RECENT).alias("recent_level"),
        F.coalesce(F.lag(log).over(by_day), F.lit(0.0)).alias("previous"),
        (F.col("gap").isNotNull() & F.lead("gap").over(by_day).isNull()).alias("latest"))


def _sums(keep: Column, name: str) -> list[Column]:
    terms = [*FEATURES, "log_gap"]
    return [F.sum(F.when(keep, F.col(a) * F.col(b))).alias(f"{name}_{i}_{j}")
            for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j]


def solve(sums: Row, name: str) -> tuple[list[float], float]:
    """Weights of the features, and the spread of log gaps around what they predict."""
    size = len(FEATURES)
    moments = np.array([[sums[f"{name}_{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(size + 1)] for i in range(size + 1)])
    weights = np.linalg.solve(moments[:size, :size] + RIDGE * np.eye(size), moments[:size, size])
    errors = np.append(weights, -1.0)
    variance = errors @ moments @ errors / max(moments[0, 0], 1.0)
    return weights.tolist(), max(math.sqrt(max(variance, 0.0)), LEAST_SPREAD)


def usual_gap(weights: Sequence[float]) -> Column:
    return F.exp(sum(F.lit(weight) * F.col(name) for weight, name in zip(weights, FEATURES)))


def still_to_come(usual: Column, waited: Column, spread: float) -> Column:
    """Median gap, in days, of those that last longer than the days already waited.

    Log gaps are taken to follow a logistic distribution around the usual gap.
    """
    shape = math.pi / (spread * math.sqrt(3))
    return usual * F.pow(1 + 2 * F.pow(waited / usual, F.lit(shape)), F.lit(1 / shape))


def shared_release_model(notes: DataFrame, as_of) -> DataFrame:
    """Each product's next release day after ``as_of``, and a test on its latest gap.

    ``test_prediction`` comes from the same model learned without the latest gap
    of any product. Notes dated after ``as_of`` are not read.
    """
    day = as_date(as_of)
    examples = gap_examples(notes.where(F.col("date") <= day))
    known = F.col("gap").isNotNull()
    sums = examples.agg(*_sums(known, "all"), *_sums(known & ~F.col("latest"), "earlier")).first()
    (weights, spread), (test_weights, _) = solve(sums, "all"), solve(sums, "earlier")
    waited = days_between(day, F.col("date"))
    expected = F.greatest(F.round(still_to_come(usual_gap(weights), waited, spread)).cast("long"), waited + 1)
    last = F.col("gap").isNull()
    return examples.groupBy("product").agg(
        F.max("date").alias("last_release"), F.count("gap").alias("gaps"),
        F.max(F.when(last, F.date_add("date", expected.cast("int")))).alias("expected_on"),
        F.max(F.when(F.col("latest"), F.col("gap"))).alias("test_gap"),
        F.max(F.when(F.col("latest"), usual_gap(test_weights))).alias("test_prediction"))
