"""Replaying the next-release prediction on every past release day.

On each release day the fixed-order models see only what was known then: the
gaps between the product's release days so far. Refitting them per day would
repeat the whole series for every release. Their parameters are sums over
the daily series, though, and between two release days that series is a
straight line, so each stretch adds a closed-form amount and running sums
over the release days give every past model in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.models.gap_models import CONFIDENCE_LEVEL, FORECAST_HORIZON, z_value
from notecast.operators.cadence import release_gaps
from notecast.operators.forecast_select import LOWER, UPPER, VALUE, with_target_dates


def past_predictions(notes: DataFrame, days: int = 7, horizon: int = FORECAST_HORIZON,
                     level: float = CONFIDENCE_LEVEL) -> DataFrame:
    """Per product, run day and model ('naive', 'mean'): the predicted and the actual next release.

    Run days are release days with both an earlier and a later one. The
    prediction is the forecast point of the latest day before ``days`` after
    the run day, as the chart selects it.
    """
    in_time = Window.partitionBy("product").orderBy("date")
    known = in_time.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("days_until_next_release").cast("double")
    # Values are taken relative to the product's first gap, which keeps the
    # variance exact for steady series.
    series = release_gaps(notes).select(
        "product", "date", gap.alias("gap"), F.lead("date").over(in_time).alias("run_day"),
        F.lead("date", 2).over(in_time).alias("actual"), F.first("date").over(in_time).alias("first_day"),
        F.first(gap).over(in_time).alias("base"), F.lead(gap).over(in_time).alias("next_gap"))
    v, step, n = F.col("gap") - F.col("base"), F.col("next_gap") - F.col("gap"), F.col("gap")
    line = series.withColumns({
        "line_sum": n * v + step * (n - 1) / 2,
        "line_squares": n * v * v + v * step * (n - 1) + step * step * (n - 1) * (2 * n - 1) / (6 * n),
        "line_changes": step * step / n})
    points = F.datediff("date", "first_day") + 1
    fitted = line.withColumns({
        "points": points,
        "mean": (F.coalesce(F.sum("line_sum").over(known), F.lit(0.0)) + v) / points,
        "squares": (F.coalesce(F.sum("line_squares").over(known), F.lit(0.0)) + v * v) / points,
        "changes": F.coalesce(F.sum("line_changes").over(known) / (points - 1), F.lit(0.0)),
    }).where(F.col("actual").isNotNull())
    ahead = F.least(F.lit(horizon), F.col("gap").cast("int") + days - 1)
    spread = F.sqrt(F.greatest(F.col("squares") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    models = F.array(
        F.struct(F.lit("naive").alias("model"), F.col("gap").alias("value"),
                 F.sqrt(F.col("changes") * F.col("ahead")).alias("se")),
        F.struct(F.lit("mean").alias("model"), (F.col("mean") + F.col("base")).alias("value"), spread.alias("se")))
    forecasts = (fitted.withColumn("ahead", ahead).where(F.col("ahead") >= 1)
                 .select("product", "run_day", F.col("actual").cast("timestamp_ntz").alias("actual"),
                         F.date_add("date", F.col("ahead")).cast("timestamp_ntz").alias("time_series_timestamp"),
                         F.explode(models).alias("m")))
    z = F.lit(z_value(level))
    return with_target_dates(forecasts.select(
        "product", "run_day", "actual", "time_series_timestamp", "m.model", F.col("m.value").alias(VALUE),
        (F.col("m.value") - z * F.col("m.se")).alias(LOWER), (F.col("m.value") + z * F.col("m.se")).alias(UPPER)))


def prediction_record(predictions: DataFrame) -> DataFrame:
    """Per product and model: number of predictions, error and bias in days, interval coverage."""
    error = F.timestamp_diff("MICROSECOND", F.col("actual"), F.col("target")) / F.lit(86400000000.0)
    inside = F.col("actual").between(F.col("targetL"), F.col("targetU"))
    return predictions.groupBy("product", "model").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(inside.cast("double")).alias("coverage"))
