"""Keep the per-product gap series current as notes are appended.

The stream counts entries per (product, day) with Spark's stateful streaming
aggregation (state kept in the checkpoint) and emits, in update mode, only
the (product, day) counts a micro-batch changed, as absolute totals. The sink
appends exactly those rows, tagged with the batch id, to a committed folder
per batch, so a batch costs what it changed and notes are never re-read. The
current daily table is, per (product, day), the count from the latest batch
that touched it; gaps are the ``lead`` over each product's days, computed
when the table is read: a late day splits its neighbour's gap, a day past the
end turns the old null gap into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notecast.operators.cadence import days_between
from notecast.schemas import NOTES
from notecast.streaming import state

DAILY_DDL = "product string, date date, releases long"


def daily_sink(daily_root: str):
    """foreachBatch function appending this batch's updated (product, day) totals."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("product", "date", F.col("count").alias("releases"))
        state.write_batch(updates, daily_root, batch_id)
    return sink


def current_daily(spark: SparkSession, daily_root: str) -> DataFrame:
    """Per (product, day), the total from the latest committed batch that changed it."""
    log = state.read_batches(spark, daily_root, DAILY_DDL)
    return log.groupBy("product", "date").agg(
        F.max_by("releases", state.BATCH).alias("releases"))


def start_gap_stream(notes_stream: DataFrame, daily_root: str, checkpoint: str):
    """A stream writer: notes -> per-day counts (stateful) -> stored daily table."""
    counts = notes_stream.groupBy("product", "date").count()
    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(daily_sink(daily_root)))


def current_gaps(spark: SparkSession, daily_root: str) -> DataFrame:
    """Gap series over the latest committed daily table."""
    daily = current_daily(spark, daily_root)
    w = Window.partitionBy("product").orderBy("date")
    return daily.select("product", "date", "releases",
                        days_between(F.lead("date").over(w), F.col("date"))
                        .alias("days_until_next_release"))


def run_gap_update(spark: SparkSession, source: str, work_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Process the notes files available now and return the current gap series."""
    stream = state.file_stream(spark, source, NOTES, files_per_trigger)
    state.run_available(start_gap_stream(stream, f"{work_dir}/daily", f"{work_dir}/checkpoint"))
    return current_gaps(spark, f"{work_dir}/daily")
