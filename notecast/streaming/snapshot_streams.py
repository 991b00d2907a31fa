"""Streams over arriving page snapshots: new-entry alerts and the notes table.

Both sinks extract only the snapshots of the current micro-batch (the HTML
walker runs once per arriving page) and keep what later batches need in tables
bucketed by page, of which a batch reads and rewrites only the buckets it
touches:

* ``new_entries`` keeps every snapshot's key and extracted entries, and
  recomputes the new-entry rows of the pages the batch touched -- a late
  snapshot can change which snapshot precedes another.
* ``page_refresh`` keeps each page's newest snapshot seen so far and its notes.
  Pages whose newest snapshot is in the batch are extracted anew, and their rows
  replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecast.operators import extract, snapshots
from notecast.schemas import NOTE_PAGES, NOTES
from notecast.sources import store
from notecast.streaming import state

SNAPSHOT_DDL = "snapshot_id long, page_id long, fetched_at timestamp_ntz"
ENTRY_DDL = ("snapshot_id long, page_id long, product string, seq int, date date, "
             "release_type string, description string, hyperlink string")
ENTRY_COLUMNS = ["snapshot_id", "page_id", "product", "seq", "date", "release_type",
                 "description", "hyperlink"]
NEW_ENTRY_DDL = ("snapshot_id long, page_id long, product string, fetched_at timestamp_ntz, "
                 "date date, release_type string, description string, hyperlink string")
NEW_ENTRY_COLUMNS = ["snapshot_id", "page_id", "product", "fetched_at", "date", "release_type",
                     "description", "hyperlink"]


# ------------------------------------------------------------- new entries
def new_entries_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snaps = state.BucketTable(spark, f"{root}/snapshots", SNAPSHOT_DDL)
        shown = state.BucketTable(spark, f"{root}/entries", ENTRY_DDL)
        batch = batch.persist()
        pages = batch.select("page_id").distinct().persist()
        touched = snaps.touched(pages)

        def with_earlier(table: state.BucketTable, arrived: DataFrame, key: list[str]) -> DataFrame:
            earlier = table.read(batch_id, touched).join(pages, "page_id", "left_semi").select(*arrived.columns)
            return earlier.union(arrived).dropDuplicates(key)

        found = extract.entries(extract.annotate_blocks(extract.entry_nodes(batch)))
        page_snaps = with_earlier(snaps, batch.select("snapshot_id", "page_id", "fetched_at"), ["snapshot_id"]).persist()
        page_entries = with_earlier(shown, found.select(*ENTRY_COLUMNS), ["snapshot_id", "seq"]).persist()
        fresh = snapshots.new_entries(page_entries, snapshots.snapshot_successors(page_snaps))
        state.BucketTable(spark, f"{root}/new_entries", NEW_ENTRY_DDL).replace(pages, fresh, batch_id)
        shown.replace(pages, page_entries, batch_id)
        snaps.replace(pages, page_snaps, batch_id)
        for cached in (page_entries, page_snaps, pages, batch):
            cached.unpersist()
    return sink


def run_new_entries(spark: SparkSession, source: str, work_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Process the snapshots available now; return the new-entry table so far."""
    stream = state.file_stream(spark, source, NOTE_PAGES, files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
              .foreachBatch(new_entries_sink(work_dir)))
    state.run_available(writer)
    return current_new_entries(spark, work_dir)


def current_new_entries(spark: SparkSession, root: str) -> DataFrame:
    """New-entry rows of every page as of the latest batch that touched it."""
    return state.BucketTable(spark, f"{root}/new_entries", NEW_ENTRY_DDL).read().select(*NEW_ENTRY_COLUMNS)


# ------------------------------------------------------------ page refresh
STORED_NOTES_DDL = ("date date, release_type string, description string, hyperlink string, product string, "
                    "page_id long, pos int")


def page_refresh_sink(root: str, manifest: DataFrame, on_written=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = state.BucketTable(spark, f"{root}/newest", SNAPSHOT_DDL)
        batch = batch.persist()
        arrived = snapshots.newest_snapshot_keys(batch).persist()
        before = newest.read(batch_id, newest.touched(arrived)).select(
            "page_id", F.struct("fetched_at", "snapshot_id").alias("old"))
        newer = arrived.join(before, "page_id", "left").where(
            F.col("old").isNull() | (F.struct("fetched_at", "snapshot_id") > F.col("old"))).drop("old").persist()
        listed = newer.join(manifest.select("page_id", "product", "url"), "page_id", "inner")
        blocks = extract.blocks_and_markers(extract.annotate_blocks(snapshots.chosen_nodes(batch, listed))).persist()
        state.write_batch(extract.quarantine(blocks), f"{root}/quarantine", batch_id)
        notes = snapshots.entries_as_notes(extract.entries(blocks))
        state.BucketTable(spark, f"{root}/notes", STORED_NOTES_DDL).replace(newer, notes, batch_id)
        newest.replace(newer, newer, batch_id)
        for cached in (blocks, newer, arrived, batch):
            cached.unpersist()
        if on_written is not None:
            on_written(batch_id)
    return sink


def stored_notes(spark: SparkSession, root: str) -> DataFrame:
    """The notes table: each page's rows from its newest snapshot seen so far."""
    return store.conform(state.BucketTable(spark, f"{root}/notes", STORED_NOTES_DDL).read(), NOTES)


def run_page_refresh(spark: SparkSession, source: str, manifest: DataFrame, work_dir: str,
                     files_per_trigger: int | None = None,
                     on_written=None) -> DataFrame:
    """Process the snapshots available now; return the stored notes table."""
    stream = state.file_stream(spark, source, NOTE_PAGES, files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
              .foreachBatch(page_refresh_sink(work_dir, manifest, on_written)))
    state.run_available(writer)
    return stored_notes(spark, work_dir)
