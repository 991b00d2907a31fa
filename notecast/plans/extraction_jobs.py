"""Jobs over raw page snapshots: element rows, entries, health reports, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import extract, fetching, history, links, snapshots
from notecast.plans.folders import namespace_for, state_dir
from notecast.sources import store
from notecast.sources.page_files import read_archive
from notecast.sources.tables import read_table

BLOCKS_DDL = ("snapshot_id long, page_id long, product string, url string, "
              "fetched_at timestamp_ntz, seq int, in_scope boolean, tag string, id string, "
              "classes array<string>, text string, is_block boolean, element_index int, "
              "heading string, heading_id string, date date, release_type string, "
              "description string, hyperlink string, reason string")


def staged_blocks(annotated: DataFrame, folder: str) -> DataFrame:
    """Write the parsed entry blocks once and read them back.

    Entries and the quarantine are both cut from these rows; staging them in
    the shared state folder parses every page once and cuts the lineage, so
    a lost executor later recomputes from the staged rows, not from HTML.
    """
    extract.blocks_and_markers(annotated).write.mode("overwrite").parquet(folder)
    return annotated.sparkSession.read.schema(BLOCKS_DDL).parquet(folder)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_pages")


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.annotate_blocks(extract.entry_nodes(_pages(spark, data_dir)))


def select_page_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of each distinct snapshot's release section, then later paragraphs."""
    return extract.select_nodes(extract.distinct_nodes(extract.parse_pages(
        _pages(spark, data_dir))))


def extract_release_notes(spark: SparkSession, data_dir: str,
                          root: str | None = None) -> DataFrame:
    """Dated, typed entries of every distinct snapshot.

    Rejected blocks and section-less snapshots are written, with their
    reason, to a quarantine folder below the state folder (or ``root``).
    """
    blocks = staged_blocks(_annotated(spark, data_dir),
                           state_dir(spark, data_dir, "extraction_blocks", root))
    extract.quarantine(blocks).write.mode("overwrite").parquet(
        state_dir(spark, data_dir, "extraction_quarantine_all", root))
    return extract.entries(blocks).select(*extract.ENTRY_COLUMNS)


def extraction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected entry block and section-less snapshot, with its reason."""
    return extract.quarantine(_annotated(spark, data_dir))


def page_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: section present, blocks, kept entries and rejected blocks."""
    return extract.page_faults(_annotated(spark, data_dir))


def heading_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct release-section heading texts with their parsed day (null if invalid)."""
    return extract.heading_dates(extract.entry_nodes(_pages(spark, data_dir)))


def scan_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fetched snapshot of every listed page."""
    return snapshots.scan_latest(read_table(spark, data_dir, "page_manifest"),
                                 _pages(spark, data_dir))


def new_entries_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each snapshot shows that its page's previous snapshot did not."""
    pages = _pages(spark, data_dir)
    found = extract.entries(extract.annotate_blocks(extract.entry_nodes(pages)))
    return snapshots.new_entries(found, snapshots.snapshot_successors(pages))


def latest_page_entries(manifest: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(notes rows, annotated elements) extracted from each listed page's newest snapshot."""
    nodes = snapshots.chosen_nodes(pages, snapshots.newest_listed(manifest, pages))
    annotated = extract.blocks_and_markers(extract.annotate_blocks(nodes))
    return snapshots.entries_as_notes(extract.entries(annotated)), annotated


def merge_snapshot_notes(spark: SparkSession, data_dir: str,
                         root: str | None = None) -> DataFrame:
    """Stored notes with each fetched page's rows replaced by its newest snapshot's entries.

    The merged table is written completely to a staging folder first, and
    only then replaces the stored notes table (a catalog table below the
    state folder); rejected blocks go to a quarantine folder. Merging again
    from the same input gives the same table.
    """
    manifest = read_table(spark, data_dir, "page_manifest")
    pages = _pages(spark, data_dir)
    nodes = snapshots.chosen_nodes(pages, snapshots.newest_listed(manifest, pages))
    blocks = staged_blocks(extract.annotate_blocks(nodes), state_dir(spark, data_dir, "merge_blocks", root))
    extract.quarantine(blocks).write.mode("overwrite").parquet(
        state_dir(spark, data_dir, "merge_quarantine", root))
    fresh = snapshots.entries_as_notes(extract.entries(blocks))
    replaced = snapshots.newest_snapshot_keys(pages).join(
        manifest.select("page_id"), "page_id", "inner")
    merged = snapshots.merge_notes(read_table(spark, data_dir, "release_notes"), fresh, replaced)
    staging = state_dir(spark, data_dir, "merge_staging", root)
    store.conform(merged, store.NOTES).write.mode("overwrite").parquet(staging)
    table = f"{namespace_for(data_dir, 'merged')}.release_notes"
    store.write_notes(spark.read.schema(store.NOTES).parquet(staging), table,
                      state_dir(spark, data_dir, "warehouse", root))
    return store.read_notes(spark, table)


def entry_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry any fetched page ever showed, traced to its first and last fetch."""
    pages = _pages(spark, data_dir)
    return snapshots.entry_archive(extract.entries(extract.annotate_blocks(extract.entry_nodes(pages))), pages)


def timeline_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored note's link still leads to an anchor on the newest copy of its page."""
    return links.link_status(read_table(spark, data_dir, "release_notes"),
                             read_table(spark, data_dir, "page_manifest"), _pages(spark, data_dir))


def history_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose entries may have come and gone between two fetches of a page."""
    found = extract.entries(_annotated(spark, data_dir))
    return history.history_holes(found, read_table(spark, data_dir, "page_manifest"),
                                 read_table(spark, data_dir, "release_notes"))


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a timeline refresh would lose and add per product; stores nothing."""
    rebuilt, _ = latest_page_entries(read_table(spark, data_dir, "page_manifest"), _pages(spark, data_dir))
    return history.refresh_impact(read_table(spark, data_dir, "release_notes"), rebuilt)


def fetch_schedule(spark: SparkSession, data_dir: str, as_of="2026-12-01", budget: float | None = None) -> DataFrame:
    """How often to fetch each listed page, and when next, within a number of fetches a day."""
    return fetching.fetch_schedule(*(read_table(spark, data_dir, name) for name in (
        "page_manifest", "note_pages", "release_notes")), as_of, budget)


def import_saved_pages(spark: SparkSession, archive: str, manifest: DataFrame, report_dir: str) -> DataFrame:
    """Page snapshots from an archive of HTML files, with product and url of the page list.

    Files of pages that the list lacks are stored in ``unlisted`` below
    ``report_dir``, and listed pages that have no file in ``without_file``.
    """
    saved, listed = read_archive(spark, archive)
    pages = manifest.select("page_id", "product", "url")
    saved.join(pages, "page_id", "left_anti").write.mode("overwrite").parquet(f"{report_dir}/unlisted")
    pages.join(listed, "page_id", "left_anti").write.mode("overwrite").parquet(
        f"{report_dir}/without_file")
    return saved.join(pages, "page_id", "inner").select(
        "snapshot_id", "page_id", "product", "url", "html", "fetched_at")
