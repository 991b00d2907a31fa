"""Choosing, comparing and merging page snapshots.

The newest snapshot of each page is chosen on key columns only. To read its
HTML, a bitmap of the chosen ids, whose size is fixed, goes to every task and
drops nearly all other rows where they lie. Pages are then parsed in place, and
the exact choice is applied to the small element rows, so no HTML is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.operators import extract
from notecast.operators.quality import union_notes
from notecast.schemas import NOTES


def newest_snapshot_keys(pages: DataFrame) -> DataFrame:
    """Per page_id, the snapshot with the greatest fetched_at, then greatest snapshot_id."""
    keys = pages.select("page_id", "snapshot_id", "fetched_at")
    best = keys.groupBy("page_id").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("k"))
    return best.select("page_id", F.col("k.snapshot_id").alias("snapshot_id"),
                       F.col("k.fetched_at").alias("fetched_at"))


# The bitmap has this many words of 64 bits, 16 MB with its keys at most. Up to some
# six million chosen ids, fewer than a tenth of the other rows pass it.
BITMAP_WORDS = 1 << 20


def likely_among(rows: DataFrame, chosen: DataFrame, column: str = "snapshot_id") -> DataFrame:
    """Rows whose ``column`` is in ``chosen``, and a few others, without a shuffle of ``rows``."""
    place = F.pmod(F.xxhash64(column), F.lit(64 * BITMAP_WORDS))
    bit = (place % 64).cast("int")
    words = chosen.select(F.floor(place / 64).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit")
                          ).groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    return (rows.withColumn("_word", F.floor(place / 64)).join(F.broadcast(words), "_word")
            .where(F.getbit("_bits", bit) == 1).select(*rows.columns))


def newest_listed(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Each listed page's newest snapshot with product and url of the page list; pages never fetched are absent."""
    return newest_snapshot_keys(pages).join(manifest.select("page_id", "product", "url"), "page_id", "inner")


def chosen_nodes(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Element rows of the chosen snapshots, with the product and url that ``chosen`` gives them."""
    nodes = extract.entry_nodes(likely_among(pages, chosen))
    return nodes.drop("product", "url").join(chosen.select("snapshot_id", "product", "url"), "snapshot_id").select(
        *nodes.columns)


def scan_latest(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per listed page with its newest snapshot's id, time and HTML."""
    chosen = newest_listed(manifest, pages)
    html = likely_among(pages.select("snapshot_id", "html"), chosen)
    return chosen.join(html, "snapshot_id").dropDuplicates(["snapshot_id"]).select(
        "page_id", "product", "url", "snapshot_id", "fetched_at", "html")


def snapshot_successors(pages: DataFrame) -> DataFrame:
    """Each distinct snapshot with the next snapshot of its page (null for the latest).

    Order within a page: fetched_at, then snapshot_id. Runs on key columns
    only; a page's partition holds one row per fetch of that page.
    """
    snaps = pages.select("snapshot_id", "page_id", "fetched_at").dropDuplicates(["snapshot_id"])
    order = Window.partitionBy("page_id").orderBy("fetched_at", "snapshot_id")
    return snaps.withColumn("next_snapshot_id", F.lead("snapshot_id").over(order))


ENTRY_KEY = ["date", "release_type", "description", "hyperlink"]


def new_entries(entries: DataFrame, successors: DataFrame) -> DataFrame:
    """Entries of each snapshot that its page's previous snapshot did not show.

    Each entry is read once: it is emitted for its own snapshot and, as a
    "seen before" mark, for its page's next snapshot; grouping by snapshot
    and entry then keeps entries that have no mark. No entry table is joined
    to itself.
    """
    tagged = (entries.select("snapshot_id", "product", *ENTRY_KEY)
              .join(successors, "snapshot_id", "inner"))
    own = F.struct(F.col("snapshot_id").alias("sid"), F.lit(False).alias("seen"),
                   F.col("page_id").alias("pid"), F.col("fetched_at").alias("ts"),
                   F.col("product").alias("prod"))
    mark = F.struct(F.col("next_snapshot_id").alias("sid"), F.lit(True).alias("seen"),
                    F.lit(None).cast("long").alias("pid"),
                    F.lit(None).cast("timestamp_ntz").alias("ts"),
                    F.lit(None).cast("string").alias("prod"))
    both = tagged.select(*ENTRY_KEY, F.explode(F.array(own, mark)).alias("e")).where(
        F.col("e.sid").isNotNull())
    grouped = both.groupBy(F.col("e.sid").alias("snapshot_id"), *ENTRY_KEY).agg(
        F.max(F.col("e.seen").cast("int")).alias("seen"),
        F.max("e.pid").alias("page_id"), F.max("e.ts").alias("fetched_at"),
        F.max("e.prod").alias("product"))
    return (grouped.where(F.col("seen") == 0)
            .select("snapshot_id", "page_id", "product", "fetched_at", *ENTRY_KEY))


def entries_as_notes(found: DataFrame) -> DataFrame:
    """Extracted entries shaped as stored notes; pos is the element's document position."""
    return found.select(*[F.col(f.name).cast(f.dataType) if f.name != "pos"
                          else F.col("seq").cast("int").alias("pos") for f in NOTES])


def merge_notes(stored: DataFrame, fresh_notes: DataFrame, replaced_pages: DataFrame) -> DataFrame:
    """Stored rows of pages not being replaced, plus the fresh rows of replaced pages.

    Rows with a null page_id never match a replaced page and are kept.
    """
    kept = stored.join(replaced_pages.select("page_id").distinct(), "page_id", "left_anti")
    return union_notes(kept.select(*NOTES.fieldNames()), fresh_notes.select(*NOTES.fieldNames()))


def entry_archive(found: DataFrame, pages: DataFrame) -> DataFrame:
    """Every entry any snapshot ever showed, with its first and last fetch.

    ``found`` holds the extracted entries of all snapshots, ``pages`` their
    page rows. ``listed`` tells whether the page's newest snapshot still
    shows the entry; a newest snapshot without entries lists none.
    """
    shown = found.select("snapshot_id", "page_id", "product", "fetched_at", *ENTRY_KEY).distinct()
    newest = newest_snapshot_keys(pages).select("page_id", F.col("snapshot_id").alias("newest_id"))
    return (shown.join(newest, "page_id", "inner").groupBy("page_id", "product", *ENTRY_KEY)
            .agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("first"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), F.bool_or(F.col("snapshot_id") == F.col("newest_id")).alias("listed"))
            .select("page_id", "product", *ENTRY_KEY, F.col("first.fetched_at").alias("first_seen"), "last_seen",
                    F.col("first.snapshot_id").alias("first_snapshot_id"), "snapshots", "listed"))
