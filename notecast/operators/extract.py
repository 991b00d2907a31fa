"""Release-note extraction: page snapshots -> element rows -> dated entries.

Plan shape:

1. ``parse_pages`` runs the element walker in Python workers with
   ``mapInArrow``, one Arrow batch of pages at a time, where the pages
   already sit (no shuffle of HTML). Each page yields its element rows plus
   one marker row (``seq = -1``) that records whether it has a release
   section, so pages without entries are still accounted for.
2. ``distinct_nodes`` shuffles the element rows once, on ``snapshot_id``,
   and drops the copies a redelivered snapshot produced. Every later step
   (windows over ``seq``, per-snapshot counts) reuses that partitioning.
3. ``annotate_blocks`` gives each ``div`` its heading (the latest ``h2``
   before it) and its description (the next ``p`` after it) with two
   windows over the snapshot's elements; the look-ahead is written as a
   look-back over the reversed order so both frames are running frames.
   Dates, type codes and links are built-in column expressions.

A page is processed whole by one task, so one page must fit in a worker;
pages are tens of kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.functions.arrow_batches import small_batches
from notecast.functions.columns import anchor_link, parse_heading_date, recode_type
from notecast.functions.html_nodes import page_nodes

MARKER_SEQ = -1


@dataclass(frozen=True)
class Rules:
    """Where entries live on a page and which elements make them up.

    The defaults describe changelog pages: the first ``section`` whose class
    tokens include ``releases``; ``h2`` headings carrying the date and the
    anchor id; ``div`` entry blocks whose first class is the type code; the
    next ``p`` as the description; ``ul`` lists are listed but not used.
    ``container_class=None`` accepts the first container element as is.
    """
    container_tag: str = "section"
    container_class: str | None = "releases"
    heading_tag: str = "h2"
    block_tag: str = "div"
    text_tag: str = "p"
    list_tag: str = "ul"

    @property
    def selected(self) -> tuple[str, ...]:
        return (self.heading_tag, self.block_tag, self.text_tag, self.list_tag)


DEFAULT_RULES = Rules()

NODE_FIELDS = [
    ("snapshot_id", pa.int64()), ("page_id", pa.int64()), ("product", pa.string()),
    ("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("seq", pa.int32()),
    ("in_scope", pa.bool_()), ("tag", pa.string()), ("id", pa.string()),
    ("classes", pa.list_(pa.string())), ("text", pa.string()),
]
NODE_ARROW_SCHEMA = pa.schema(NODE_FIELDS)
NODE_DDL = ("snapshot_id long, page_id long, product string, url string, "
            "fetched_at timestamp_ntz, seq int, in_scope boolean, tag string, id string, "
            "classes array<string>, text string")
PAGE_COLUMNS = ["snapshot_id", "page_id", "product", "url", "fetched_at", "html"]

# Rejection reasons, in the order they are tested.
REASONS = ["no_class", "no_heading", "no_heading_id", "bad_date", "no_paragraph"]


def _walk_batches(batches, rules: Rules, rows_per_batch: int):
    types = [t for _, t in NODE_FIELDS]
    pending: list[tuple] = []

    def flush():
        columns = list(zip(*pending))
        pending.clear()
        arrays = [pa.array(list(col), type=t) for col, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays(arrays, schema=NODE_ARROW_SCHEMA)

    # A batch holds up to thousands of pages; only a few at a time become Python strings.
    for batch in small_batches(batches, "html"):
        cols = batch.to_pydict()
        for i in range(batch.num_rows):
            meta = (cols["snapshot_id"][i], cols["page_id"][i], cols["product"][i],
                    cols["url"][i], cols["fetched_at"][i])
            has_section, rows = page_nodes(cols["html"][i], rules.container_tag,
                                           rules.container_class, rules.selected,
                                           rules.text_tag)
            pending.append(meta + (MARKER_SEQ, has_section, "#page", None, None, None))
            pending.extend(meta + row for row in rows)
            if len(pending) >= rows_per_batch:
                yield flush()
    if pending:
        yield flush()


def parse_pages(pages: DataFrame, rules: Rules = DEFAULT_RULES,
                rows_per_batch: int = 20000) -> DataFrame:
    """Element rows of every page row (copies included) plus one marker row per page."""
    def walk(batches):
        return _walk_batches(batches, rules, rows_per_batch)

    return pages.select(*PAGE_COLUMNS).mapInArrow(walk, NODE_DDL)


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One copy of each snapshot's element rows, hash-partitioned by snapshot."""
    return nodes.repartition("snapshot_id").dropDuplicates(["snapshot_id", "seq"])


def entry_nodes(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One copy of each snapshot's element rows with only what entries are made of.

    Headings and paragraphs keep their text and blocks their classes. The rest
    repeats its paragraphs and is dropped before the shuffle.
    """
    return distinct_nodes(parse_pages(pages, rules).withColumns({
        "text": F.when(F.col("tag").isin(rules.heading_tag, rules.text_tag), F.col("text")),
        "classes": F.when(F.col("tag") == rules.block_tag, F.col("classes")),
    }))


def select_nodes(nodes: DataFrame) -> DataFrame:
    """The public element rows (without page markers)."""
    return (nodes.where(F.col("seq") >= 0)
            .select("snapshot_id", "page_id", "seq", "in_scope", "tag", "id", "classes", "text"))


def annotate_blocks(nodes: DataFrame, mapping: dict[str, str] | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every element row with, on entry blocks, the derived entry and its reject reason.

    Adds ``is_block`` (a ``div`` inside the section), ``element_index`` (the
    block's 0-based position among the section's blocks), ``heading``,
    ``heading_id``, ``date``, ``release_type``, ``description``,
    ``hyperlink`` and ``reason`` (null when the block emits an entry).
    """
    forward = Window.partitionBy("snapshot_id").orderBy("seq")
    running = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = (Window.partitionBy("snapshot_id").orderBy(F.col("seq").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    is_heading = (F.col("tag") == rules.heading_tag) & F.col("in_scope") & (F.col("seq") >= 0)
    is_block = (F.col("tag") == rules.block_tag) & F.col("in_scope") & (F.col("seq") >= 0)
    head = F.last(F.when(is_heading, F.struct(F.col("text").alias("t"), F.col("id").alias("i"))),
                  ignorenulls=True).over(running)
    next_p = F.last(F.when((F.col("tag") == rules.text_tag) & (F.col("seq") >= 0), F.col("text")),
                    ignorenulls=True).over(backward)
    blocks_so_far = F.sum(is_block.cast("int")).over(running)
    df = nodes.select("*", is_block.alias("is_block"), head.alias("_h"),
                      next_p.alias("description"),
                      (blocks_so_far - 1).cast("int").alias("element_index"))
    first_class = F.try_element_at(F.col("classes"), F.lit(1))
    date = parse_heading_date(F.col("_h.t"))
    reason = (F.when(first_class.isNull(), F.lit(REASONS[0]))
              .when(F.col("_h").isNull(), F.lit(REASONS[1]))
              .when(F.col("_h.i").isNull(), F.lit(REASONS[2]))
              .when(date.isNull(), F.lit(REASONS[3]))
              .when(F.col("description").isNull(), F.lit(REASONS[4])))
    return df.select(
        *nodes.columns, "is_block",
        F.when(F.col("is_block"), F.col("element_index")).alias("element_index"),
        F.col("_h.t").alias("heading"), F.col("_h.i").alias("heading_id"),
        date.alias("date"), recode_type(first_class, mapping).alias("release_type"),
        "description", anchor_link(F.col("url"), F.col("_h.i")).alias("hyperlink"),
        F.when(F.col("is_block"), reason).alias("reason"))


def entries(annotated: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Blocks that emit an entry, with their page metadata and element position.

    ``on_error='quarantine'`` (the default) leaves rejected blocks to
    ``quarantine``; ``on_error='raise'`` makes the query fail when it meets
    the first rejected block or section-less page, naming the snapshot and
    the reason (checked row by row in the JVM, no extra pass).
    """
    if on_error == "quarantine":
        return annotated.where(F.col("is_block") & F.col("reason").isNull())
    if on_error != "raise":
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    no_section = (F.col("seq") == MARKER_SEQ) & ~F.col("in_scope")
    bad = (F.col("is_block") & F.col("reason").isNotNull()) | no_section
    message = F.concat(F.lit("snapshot "), F.col("snapshot_id").cast("string"), F.lit(": "),
                       F.coalesce(F.col("reason"), F.lit("no_section")))
    checked = annotated.withColumn("_fail", F.when(bad, F.raise_error(message)))
    return (checked.where(F.col("_fail").isNull() & F.col("is_block") & F.col("reason").isNull())
            .drop("_fail"))


ENTRY_COLUMNS = ["snapshot_id", "page_id", "product", "date", "release_type", "description",
                 "hyperlink"]


def extract_entries(pages: DataFrame, mapping: dict[str, str] | None = None,
                    on_error: str = "quarantine", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dated, typed entries of every distinct snapshot."""
    annotated = annotate_blocks(entry_nodes(pages, rules), mapping, rules)
    return entries(annotated, on_error).select(*ENTRY_COLUMNS)


def quarantine(annotated: DataFrame) -> DataFrame:
    """Rejected blocks with their first failing rule, plus pages without a section.

    One filter over the annotated rows (a single pass, no union of two scans).
    """
    no_section = (F.col("seq") == MARKER_SEQ) & ~F.col("in_scope")
    reason = F.when(no_section, F.lit("no_section")).otherwise(F.col("reason"))
    rejected = annotated.where((F.col("is_block") & F.col("reason").isNotNull()) | no_section)
    return rejected.select(
        "snapshot_id", "page_id", reason.alias("reason"),
        F.when(F.col("is_block") & (F.col("reason") != "no_heading"), F.col("heading"))
        .alias("heading"),
        F.when(F.col("is_block"), F.col("element_index")).cast("int").alias("element_index"))


def blocks_and_markers(annotated: DataFrame) -> DataFrame:
    """Only the rows entries, quarantine and health reports need."""
    return annotated.where(F.col("is_block") | (F.col("seq") == MARKER_SEQ))


def page_faults(annotated: DataFrame) -> DataFrame:
    """Per snapshot: section present, blocks, emitted entries and rejected blocks.

    The rows are already partitioned by snapshot, so this aggregate adds no
    shuffle.
    """
    marker = F.col("seq") == MARKER_SEQ
    agg = annotated.groupBy("snapshot_id").agg(
        F.max(F.when(marker, F.col("page_id"))).alias("page_id"),
        F.max(F.when(marker, F.col("product"))).alias("product"),
        F.max(F.when(marker, F.col("fetched_at"))).alias("fetched_at"),
        F.max(F.when(marker, F.col("in_scope"))).alias("has_section"),
        F.count(F.when(F.col("is_block"), 1)).alias("blocks"),
        F.count(F.when(F.col("is_block") & F.col("reason").isNull(), 1)).alias("entries"))
    return agg.select("snapshot_id", "page_id", "product", "fetched_at", "has_section", "blocks",
                      "entries", (F.col("blocks") - F.col("entries")).alias("rejected"))


def heading_dates(nodes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct heading texts of release sections with their parsed day and count."""
    heads = nodes.where((F.col("tag") == rules.heading_tag) & F.col("in_scope") &
                        (F.col("seq") >= 0))
    return (heads.groupBy(F.col("text").alias("heading"))
            .agg(F.count(F.lit(1)).alias("headings"))
            .select("heading", parse_heading_date(F.col("heading")).alias("date"), "headings"))
