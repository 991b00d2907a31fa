"""Streams: results equal the batch jobs, whatever the batches, across restarts."""

import os
import time
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from notecast.operators import cadence
from notecast.plans import extraction_jobs, notes_jobs, storage_jobs, streaming_jobs
from notecast.schemas import NOTES
from notecast.streaming import gap_stream, snapshot_streams, state


def write_chunks(src_file: str, out_dir: str, parts: int, start: int = 0, stop: int | None = None):
    table = pq.read_table(src_file)
    size = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), f"{out_dir}/part-{i:03d}.parquet")
        time.sleep(0.01)


def bag(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_gap_stream_matches_batch_across_restarts(spark, sf001, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    notes_file = f"{sf001}/release_notes.parquet"
    write_chunks(notes_file, src, 5, 0, 2)
    gap_stream.run_gap_update(spark, src, work, files_per_trigger=1)
    write_chunks(notes_file, src, 5, 2, 5)
    result = gap_stream.run_gap_update(spark, src, work, files_per_trigger=1)
    expected = cadence.release_gaps(spark.read.schema(NOTES).parquet(notes_file))
    cols = ["product", "date", "releases", "days_until_next_release"]
    assert bag(result, cols) == bag(expected, cols)
    rerun = gap_stream.run_gap_update(spark, src, work, files_per_trigger=2)
    assert rerun.count() == expected.count()


def test_page_streams_match_batch(spark, sf001, scratch_dir):
    src, work_a, work_b = f"{scratch_dir}/src", f"{scratch_dir}/a", f"{scratch_dir}/b"
    pages_file = f"{sf001}/note_pages.parquet"
    manifest = spark.read.parquet(f"{sf001}/page_manifest.parquet")
    write_chunks(pages_file, src, 6, 0, 3)
    snapshot_streams.run_page_refresh(spark, src, manifest, work_a, files_per_trigger=1)
    snapshot_streams.run_new_entries(spark, src, work_b, files_per_trigger=2)
    write_chunks(pages_file, src, 6, 3, 6)
    signals = []
    notes = snapshot_streams.run_page_refresh(spark, src, manifest, work_a, files_per_trigger=1,
                                              on_written=signals.append)
    assert signals
    batch = storage_jobs.release_timeline_refresh(spark, sf001, root=f"{scratch_dir}/batch")
    cols = ["date", "release_type", "description", "hyperlink", "product", "page_id"]
    assert bag(notes, cols) == bag(batch, cols)
    fresh = snapshot_streams.run_new_entries(spark, src, work_b, files_per_trigger=2)
    expected = extraction_jobs.new_entries_per_snapshot(spark, sf001)
    assert bag(fresh, expected.columns) == bag(expected, expected.columns)
    assert fresh.where(F.col("snapshot_id").isNull()).count() == 0


STREAMS = {
    "streaming_gap_update": (notes_jobs.release_gaps, "release_notes"),
    "streaming_new_entries": (extraction_jobs.new_entries_per_snapshot, "note_pages"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_whole_tables(spark, sf001, scratch_dir, name):
    """One file, a folder of part files, and part files added later all give the batch result."""
    batch, table = STREAMS[name]
    stream = getattr(streaming_jobs, name)
    expected = batch(spark, sf001)
    assert bag(stream(spark, sf001, f"{scratch_dir}/one"), expected.columns) == bag(expected, expected.columns)
    parts = f"{scratch_dir}/tables/{table}.parquet"
    write_chunks(f"{sf001}/{table}.parquet", parts, 4, 0, 2)
    assert stream(spark, f"{scratch_dir}/tables", f"{scratch_dir}/many").count() > 0
    write_chunks(f"{sf001}/{table}.parquet", parts, 4, 2, 4)
    found = stream(spark, f"{scratch_dir}/tables", f"{scratch_dir}/many")
    assert bag(found, expected.columns) == bag(expected, expected.columns)


def test_refreshes_leave_a_request_after_each_write(spark, sf001, scratch_dir):
    calls = []
    streaming_jobs.page_arrival_refresh(spark, sf001, f"{scratch_dir}/a", calls.append)
    storage_jobs.release_timeline_refresh(spark, sf001, f"{scratch_dir}/a", calls.append)
    assert len(calls) == 2
    storage_jobs.release_timeline_refresh(spark, sf001, f"{scratch_dir}/b")
    requests = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch_dir}/b/forecast_requests")
    assert requests.count() == 1


def test_page_refresh_replays_a_failed_batch(spark, sf001, scratch_dir):
    """A batch that dies after writing part of its state is replayed without double effects."""
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/work"
    write_chunks(f"{sf001}/note_pages.parquet", src, 3)
    manifest = spark.read.parquet(f"{sf001}/page_manifest.parquet")
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("simulated loss after the write")

    with pytest.raises(Exception):
        snapshot_streams.run_page_refresh(spark, src, manifest, work, files_per_trigger=1,
                                          on_written=fail_once)
    notes = snapshot_streams.run_page_refresh(spark, src, manifest, work, files_per_trigger=1,
                                              on_written=fail_once)
    assert calls.count(1) == 2
    batch = storage_jobs.release_timeline_refresh(spark, sf001, root=f"{scratch_dir}/batch")
    cols = ["date", "release_type", "description", "hyperlink", "product", "page_id"]
    assert bag(notes, cols) == bag(batch, cols)


def test_a_batch_reads_only_the_buckets_it_touches(spark, scratch_dir):
    table = state.BucketTable(spark, f"{scratch_dir}/table", "page_id long, value string", buckets=8)
    pages = spark.range(400).withColumnRenamed("id", "page_id")
    table.replace(pages, pages.withColumn("value", F.lit("first")), 0)
    one = pages.where("page_id = 7")
    for batch_id in range(1, 5):
        rows, _ = table.slots(batch_id, table.touched(one))
        assert 0 < rows.count() <= 2 * 100  # two slots of one bucket, however many batches came before
        table.replace(one, one.withColumn("value", F.lit(f"batch {batch_id}")), batch_id)
    table.replace(one, one.withColumn("value", F.lit("again")), 4)  # a replay replaces what it wrote
    found = {r.page_id: r.value for r in table.read().collect()}
    assert found == {**dict.fromkeys(range(400), "first"), 7: "again"}
    assert {r.value for r in table.read(4).where("page_id = 7").collect()} == {"batch 3"}
    table.replace(pages, pages.withColumn("value", F.lit("")).limit(0), 5)
    assert table.read().count() == 0
