"""Stored tables, views, model sets and exports: write, reread, replace, refuse."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from notecast.plans import model_jobs, storage_jobs
from notecast.schemas import NOTES
from notecast.sources import store


def test_write_replaces_and_reads_back(spark, sf001, scratch_dir):
    notes = spark.read.schema(NOTES).parquet(f"{sf001}/release_notes.parquet")
    store.write_notes(notes.limit(50), "wtest.notes", scratch_dir)
    store.write_notes(notes, "wtest.notes", scratch_dir)
    back = store.read_notes(spark, "wtest.notes")
    assert back.count() == notes.count()
    assert back.exceptAll(notes).count() == 0 and notes.exceptAll(back).count() == 0
    store.write_notes(notes, "wtest.notes", scratch_dir)
    assert store.read_notes(spark, "wtest.notes").count() == notes.count()


def test_read_refuses_missing_or_mismatched(spark, scratch_dir):
    with pytest.raises(store.SchemaMismatch):
        store.read_notes(spark, "nowhere.notes")
    bad = spark.createDataFrame([("2021-01-01", "Fix")], "date string, release_type string")
    bad.write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(store.SchemaMismatch):
        store.read_notes_files(spark, f"{scratch_dir}/bad")


def test_gap_view_created_once_and_reads_at_query_time(spark, sf001, scratch_dir):
    notes = spark.read.schema(NOTES).parquet(f"{sf001}/release_notes.parquet")
    store.write_notes(notes.where(F.col("product") == "quarrydb"), "vtest.notes", scratch_dir)
    assert store.create_gap_view(spark, "vtest.notes", "vtest.gaps")
    first = spark.table("vtest.gaps").count()
    assert not store.create_gap_view(spark, "vtest.notes", "vtest.other_name_is_new") is False
    assert store.create_gap_view(spark, "vtest.notes", "vtest.gaps") is False
    store.write_notes(notes, "vtest.notes", scratch_dir)
    assert spark.table("vtest.gaps").count() > first


def test_export_replaces_previous_files(spark, sf001, scratch_dir):
    out = storage_jobs.export_timeline_points(spark, sf001, root=scratch_dir)
    n = out.count()
    products = out.select("product").distinct().count()
    again = storage_jobs.export_timeline_points(spark, sf001, root=scratch_dir)
    assert again.count() == n
    assert again.select("product").distinct().count() == products > 1


def test_models_stored_and_reloaded(spark, sf001, scratch_dir):
    models = model_jobs.store_gap_models(spark, sf001, root=scratch_dir)
    n = models.count()
    again = model_jobs.store_gap_models(spark, sf001, root=scratch_dir)
    assert again.count() == n > 0
    assert again.where(F.size("mean") != 20).count() == 0
    with pytest.raises(ValueError):
        model_jobs.run_forecast(spark, spark.read.parquet(f"{sf001}/release_notes.parquet"),
                                f"{scratch_dir}/m", None, 20, 21, 0.8)


def test_timeline_refresh_is_idempotent(spark, sf001, scratch_dir):
    a = storage_jobs.release_timeline_refresh(spark, sf001, root=scratch_dir).count()
    b = storage_jobs.release_timeline_refresh(spark, sf001, root=scratch_dir).count()
    assert a == b > 0


def test_export_keeps_odd_product_codes(spark, scratch_dir):
    # Product codes made up for the test: spaces, a slash, non-Latin text.
    codes = ["plain", " padded ", "a/b", "Ωmega", "x=y%z"]
    rows = [(dt.datetime(2021, 1, 1, 0, 0, 0, 123456), c) for c in codes]
    df = spark.createDataFrame(rows, "at timestamp_ntz, product string")
    store.export_by_product(df, f"{scratch_dir}/out")
    back = store.read_export(spark, f"{scratch_dir}/out", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_only_frequent_products_have_several_files(spark, scratch_dir):
    rows = [(i, code) for code, n in (("rare", 40), ("frequent", 400)) for i in range(n)]
    df = spark.createDataFrame(rows, "n long, product string").repartition(7)
    store.export_by_product(df, f"{scratch_dir}/out", file_rows=100)
    files = {code: [f for f in os.listdir(f"{scratch_dir}/out/product={code}") if f.startswith("part-")]
             for code in ("rare", "frequent")}
    assert len(files["rare"]) == 1 and 1 < len(files["frequent"]) <= 4
    assert sorted(map(tuple, store.read_export(spark, f"{scratch_dir}/out", df.schema).collect())) == sorted(rows)


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    df = spark.range(60).select(F.concat(F.lit("p"), "id").alias("product"), "id")
    store.export_by_product(df, f"{scratch_dir}/out")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("listing", "list the export")
    try:
        back = store.read_export(spark, f"{scratch_dir}/out", df.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert back.count() == 60
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 8


def part_files(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


CATALOG = [("a", "Product A", "#123456")], "product string, productname string, colors string"


def test_timeline_export_has_one_file_for_a_product(spark, scratch_dir):
    notes = spark.createDataFrame([(dt.date(2024, 1, 1), "Feature", f"note {i}", "u", "a", 1, i) for i in range(40)], NOTES)
    storage_jobs.export_timeline(notes, spark.createDataFrame(*CATALOG), f"{scratch_dir}/out", f"{scratch_dir}/unknown")
    assert len(part_files(f"{scratch_dir}/out/product=a")) == 1
    assert spark.read.json(f"{scratch_dir}/out").count() == 40


def test_timeline_refresh_exports_one_file_for_a_product(spark, scratch_dir):
    entries = "".join(f'<div class="release-feature"><p>note {i}</p></div>' for i in range(40))
    html = f'<section class="releases"><h2 id="d">March 1, 2021</h2>{entries}</section>'
    pages = spark.createDataFrame([(5, 1, "a", "u", html, dt.datetime(2024, 1, 1))],
                                  "snapshot_id long, page_id long, product string, url string, html string, fetched_at timestamp_ntz")
    manifest = spark.createDataFrame([(1, "a", "u")], "page_id long, product string, url string")
    storage_jobs.refresh_timeline(manifest, pages, spark.createDataFrame(*CATALOG), "one_file.notes", f"{scratch_dir}/tables",
                                  f"{scratch_dir}/out", f"{scratch_dir}/rejected")
    assert len(part_files(f"{scratch_dir}/out/product=a")) == 1
    assert spark.read.json(f"{scratch_dir}/out").count() == 40


def test_exports_hold_nothing_beside_their_rows(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "product string, n int")
    for _ in range(2):  # the second replaces the first
        store.export_by_product(df, f"{scratch_dir}/out")
        for code in "ab":
            names = os.listdir(f"{scratch_dir}/out/product={code}")
            assert len(names) == 1 and names == part_files(f"{scratch_dir}/out/product={code}")


def test_a_later_model_set_leaves_earlier_results_readable(spark, scratch_dir):
    numbers = spark.range(5)
    store.save_models(numbers, f"{scratch_dir}/models")
    first = store.load_models(spark, f"{scratch_dir}/models", "id long")
    store.save_models(numbers.where("id > 2"), f"{scratch_dir}/models")
    assert first.count() == 5 and store.load_models(spark, f"{scratch_dir}/models", "id long").count() == 2
