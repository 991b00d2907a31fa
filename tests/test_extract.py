"""Extraction: the element walker, the edge-case page, rejected blocks and a round trip."""

import datetime as dt
import html as html_lib
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from notecast.functions.columns import RELEASE_TYPE_LABELS
from notecast.functions.html_nodes import page_nodes
from notecast.operators import extract, snapshots
from notecast.operators.quality import union_notes
from notecast.schemas import NOTE_PAGES
from notecast.sources.tables import read_table

EDGE_PAGE = """<h2 id="out">January 1, 2020</h2>
<section class="wide releases">
  <h2 id="d10">March 10, 2021</h2>
  <div class="release-feature note"><p>Adds <b>A</b> &amp; B.</p><p>Second.</p></div>
  <div class="release-fixed"><ul><li>List only.</li></ul></div>
  <h2 id="unused">Not a date</h2>
  <h2 id="d03">March 3, 2021</h2>
  <div class="release-deprecated"><p>Old API.</p></div>
  <div class="release-changed"><div class="inner"><p>Nested.</p></div></div>
  <h2 id="d01">March 01, 2021</h2>
  <div class="release-issue"></div>
</section>
<section class="releases"><div class="release-fixed"><p>Outside.</p></div></section>"""

FAULTS = {
    "no_section": '<h2 id="a">March 1, 2021</h2><div class="release-fixed"><p>x</p></div>',
    "no_heading_id": '<section class="releases"><h2>March 1, 2021</h2>'
                     '<div class="release-fixed"><p>x</p></div></section>',
    "no_class": '<section class="releases"><h2 id="a">March 1, 2021</h2><div><p>x</p></div>'
                '</section>',
    "no_heading": '<section class="releases"><div class="release-fixed"><p>x</p></div>'
                  '<h2 id="a">March 1, 2021</h2></section>',
    "no_paragraph": '<section class="releases"><h2 id="a">March 1, 2021</h2>'
                    '<div class="release-fixed"><ul><li>x</li></ul></div></section>',
    "bad_date": '<section class="releases"><h2 id="a">February 30, 2021</h2>'
                '<div class="release-fixed"><p>x</p></div></section>',
}


def pages_df(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    data = [(sid, pid, prod, url, html, ts + dt.timedelta(hours=sid))
            for sid, pid, prod, url, html in rows]
    return spark.createDataFrame(data, NOTE_PAGES)


def test_walker_html5_rules():
    # A stray </p> makes an empty paragraph; a script's "</p>" is text; an
    # unclosed p ends where its div ends.
    page = ('<script>var s = "</p>";</script><section class="releases">'
            '<h2 id="x">May 2, 2022</h2><div class="a"><p>open</div></p>'
            '<div class="b"></div><p>later</section>')
    has, rows = page_nodes(page)
    assert has
    tags = [(r[2], r[5]) for r in rows]
    assert tags == [("h2", "May 2, 2022"), ("div", "open"), ("p", "open"), ("p", ""),
                    ("div", ""), ("p", "later")]


def test_edge_case_page(spark):
    pages = pages_df(spark, [(1, 10, "a", " https://example.com/a ", EDGE_PAGE)])
    got = extract.extract_entries(pages).select(
        "date", "release_type", "description", "hyperlink", "product").collect()
    d = dt.date
    expected = [
        (d(2021, 3, 10), "Feature", "Adds A & B.", "https://example.com/a#d10", "a"),
        (d(2021, 3, 10), "Fix", "Old API.", "https://example.com/a#d10", "a"),
        (d(2021, 3, 3), "release-deprecated", "Old API.", "https://example.com/a#d03", "a"),
        (d(2021, 3, 3), "Change", "Nested.", "https://example.com/a#d03", "a"),
        (d(2021, 3, 3), "inner", "Nested.", "https://example.com/a#d03", "a"),
        (d(2021, 3, 1), "Issue", "Outside.", "https://example.com/a#d01", "a"),
    ]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_one_reason_per_faulty_page(spark):
    rows = [(i + 1, 100 + i, "p", "https://example.com/p", page)
            for i, page in enumerate(FAULTS.values())]
    pages = pages_df(spark, rows + [rows[0]])  # the first page redelivered
    annotated = extract.annotate_blocks(extract.distinct_nodes(extract.parse_pages(pages)))
    got = {r.snapshot_id: r.reason for r in extract.quarantine(annotated).collect()}
    assert got == {i + 1: reason for i, reason in enumerate(FAULTS)}
    faults = {r.snapshot_id: r for r in extract.page_faults(annotated).collect()}
    assert len(faults) == len(FAULTS)
    assert faults[1].has_section is False and faults[1].blocks == 0
    assert all(f.entries == 0 and f.rejected == f.blocks for f in faults.values())


def test_round_trip_of_stored_notes(spark, sf001):
    """Render each product's stored notes as one page, extract it, get the notes back."""
    notes = (spark.read.parquet(f"{sf001}/release_notes.parquet")
             .where(F.col("description").isNotNull() & F.col("release_type").rlike(r"^\S+$"))
             .where(~F.col("description").rlike("[\\r\\x00-\\x08]")))
    inverse = {label: code for code, label in RELEASE_TYPE_LABELS.items()}
    local = notes.select("product", "date", "release_type", "description").collect()
    by_product = {}
    for r in local:
        by_product.setdefault(r.product, []).append(r)
    pages, expected = [], []
    for i, (product, rows) in enumerate(sorted(by_product.items())):
        url = f"https://example.com/{i}"
        parts = ['<html><body><section class="releases">']
        rows.sort(key=lambda r: (r.date, r.release_type, r.description), reverse=True)
        day = None
        for r in rows:
            if r.date != day:
                day = r.date
                text = f"{day.strftime('%B')} {day.day}, {day.year:04d}"
                parts.append(f'<h2 id="d{day.isoformat()}">{text}</h2>')
            cls = inverse.get(r.release_type, r.release_type)
            parts.append(f'<div class="{html_lib.escape(cls)}"><p>'
                         f'{html_lib.escape(r.description, quote=False)}</p></div>')
            label = RELEASE_TYPE_LABELS.get(cls, cls)
            expected.append((r.date, label, r.description, f"{url}#d{day.isoformat()}", product))
        parts.append("</section></body></html>")
        pages.append((i + 1, i + 1, product, url, "\n".join(parts)))
    got = extract.extract_entries(pages_df(spark, pages)).select(
        "date", "release_type", "description", "hyperlink", "product").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_newest_snapshot_wins_ties_by_id(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, 7, "a", "u", "<p>", t), (2, 7, "a", "u", "<p>", t),
            (3, 7, "a", "u", "<p>", t - dt.timedelta(days=1)), (2, 7, "a", "u", "<p>", t)]
    pages = spark.createDataFrame(rows, NOTE_PAGES)
    manifest = spark.createDataFrame([(7, "a", " u ")], "page_id long, product string, url string")
    got = snapshots.scan_latest(manifest, pages).collect()
    assert [(r.page_id, r.snapshot_id, r.url) for r in got] == [(7, 2, " u ")]


def test_page_files_source(spark, scratch_dir):
    import os

    from notecast.sources.page_files import read_page_files
    for page, name in [(10, "first.html"), (10, "second.html"), (11, "only.html")]:
        os.makedirs(f"{scratch_dir}/{page}", exist_ok=True)
        with open(f"{scratch_dir}/{page}/{name}", "w", encoding="utf-8") as fh:
            fh.write(EDGE_PAGE)
    manifest = spark.createDataFrame([(10, "a", " https://example.com/a "),
                                      (11, "b", "https://example.com/b")],
                                     "page_id long, product string, url string")
    pages = read_page_files(spark, scratch_dir, manifest)
    assert sorted(r.page_id for r in pages.collect()) == [10, 10, 11]
    assert pages.select("snapshot_id").distinct().count() == 3
    found = extract.extract_entries(pages)
    assert found.count() == 18
    assert found.where("product = 'b'").first().hyperlink.startswith("https://example.com/b#")


def test_raise_mode_names_the_bad_snapshot(spark):
    import pytest
    pages = pages_df(spark, [(1, 10, "a", "https://example.com/a", EDGE_PAGE),
                             (2, 11, "a", "https://example.com/a", FAULTS["bad_date"])])
    with pytest.raises(Exception, match="snapshot 2: bad_date"):
        extract.extract_entries(pages, on_error="raise").collect()
    ok = pages_df(spark, [(1, 10, "a", "https://example.com/a",
                           EDGE_PAGE.replace("Not a date", "Not a date").replace(
                               '<div class="release-issue"></div>',
                               '<div class="release-issue"><p>p</p></div>'))])
    assert extract.extract_entries(ok, on_error="raise").count() == 6


def test_other_selectors_on_messy_pages(spark):
    """Generic web pages have no release section; an article/h1 rule still walks them."""
    import os
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet"
    raw = spark.read.parquet(data)
    pages = raw.select(F.col("page_id").alias("snapshot_id"), "page_id",
                       F.lit("web").alias("product"), "url", "html",
                       F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("fetched_at"))
    annotated = extract.annotate_blocks(extract.distinct_nodes(extract.parse_pages(pages)))
    reasons = {r.reason for r in extract.quarantine(annotated).collect()}
    assert reasons == {"no_section"}
    rules = extract.Rules(container_tag="article", container_class=None, heading_tag="h1")
    nodes = extract.select_nodes(extract.distinct_nodes(extract.parse_pages(pages, rules)))
    per_page = nodes.where("in_scope").groupBy("snapshot_id").agg(
        F.sum((F.col("tag") == "h1").cast("int")).alias("h1"),
        F.sum((F.col("tag") == "p").cast("int")).alias("p"))
    assert per_page.count() == raw.count()
    assert per_page.where("h1 < 1 or p < 1").count() == 0
    assert nodes.where(F.col("text").contains("</p>")).count() == 0


def test_merge_replaces_only_fetched_pages_and_is_idempotent(spark):
    from notecast.plans.extraction_jobs import latest_page_entries
    from notecast.schemas import NOTES
    d = dt.date(2020, 1, 1)
    stored = spark.createDataFrame([
        (d, "Fix", "old a", "u#1", "a", 10, 1),   # page 10 is refetched: replaced
        (d, "Fix", "legacy", "u#1", "a", None, None),   # no page: kept
        (d, "Fix", "legacy", "u#1", "a", None, None),   # its copy: kept
        (d, "Fix", "b stays", "u#1", "b", 12, 3),   # page 12 never fetched: kept
        (d, "Fix", "c goes", "u#1", "c", 11, 2),   # page 11 refetched with no entries
    ], NOTES)
    manifest = spark.createDataFrame([(10, "a", "https://example.com/a"),
                                      (11, "c", "https://example.com/c"),
                                      (12, "b", "https://example.com/b")],
                                     "page_id long, product string, url string")
    pages = pages_df(spark, [(1, 10, "a", "https://example.com/a", EDGE_PAGE),
                             (2, 11, "c", "https://example.com/c", FAULTS["no_section"])])
    fresh, _ = latest_page_entries(manifest, pages)
    replaced = snapshots.newest_snapshot_keys(pages)
    merged = snapshots.merge_notes(stored, fresh, replaced)
    rows = merged.collect()
    assert sorted(r.description for r in rows if r.page_id != 10) == ["b stays", "legacy",
                                                                      "legacy"]
    assert len([r for r in rows if r.page_id == 10]) == 6
    again = snapshots.merge_notes(merged, fresh, replaced)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_attributes_without_a_value_are_empty():
    page = '<section class="releases"><h2 id>March 1, 2021</h2><div class><p>x</p></div></section>'
    _, rows = page_nodes(page, "section", "releases", {"h2", "div", "p"}, "p")
    assert [(row[2], row[3], row[4]) for row in rows][:2] == [("h2", "", None), ("div", None, [])]


def test_heading_date_allows_nothing_around_it(spark):
    from notecast.functions.columns import parse_heading_date

    texts = ["March 10, 2021", "March 10, 2021\n", "\nMarch 10, 2021", "March 10, 2021\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_heading_date(F.col("text"))).collect()
    assert [row[0] for row in rows] == [dt.date(2021, 3, 10), None, None, None]


TEXT_PAGES = [  # made-up pages: (markup of the release section, expected (tag, classes, text) rows)
    ('<h2 id=a>May 1, 2024</h2><textarea>\n<div class="Fix">&lt;</div></textarea><div class="Fix"></div><p>x',
     [("h2", None, "May 1, 2024"), ("div", ["Fix"], ""), ("p", None, "x")]),
    ('<title><p>no</p>&amp;</title><p>yes', [("p", None, "yes")]),
    ('<div class="a"><iframe><div>&amp;</div></iframe></div>', [("div", ["a"], "<div>&amp;</div>")]),
    ('<div class="a"><textarea/><p>&amp;</textarea>b</div>', [("div", ["a"], "<p>&b")]),
    ('<p>one<xmp><p></xmp><plaintext></p><div>', [("p", None, "one")]),
    ('<div title="a>b" class=\'c d\' CLASS=e>1 < 2<!-- > --!><!-->3</div >', [("div", ["c", "d"], "1 < 23")]),
    ('<p>cut<div class="open', [("p", None, "cut")]),
]


@pytest.mark.parametrize("markup, rows", TEXT_PAGES)
def test_text_only_elements_hold_no_elements(markup, rows):
    found = page_nodes(f'<section class="releases">{markup}')[1]
    assert [(tag, classes, text) for _, _, tag, _, classes, text in found] == rows


def test_blocks_inside_a_textarea_are_neither_entries_nor_rejected(spark):
    # A made-up page with one entry, one faulty block, and both once more as text.
    blocks = '<div class="Fix"></div><p>one</p><div></div><p>two</p>'
    html = f'<section class="releases"><h2 id="a">May 1, 2024</h2>{blocks}<textarea>{blocks}</textarea></section>'
    pages = spark.createDataFrame([(1, 1, "p", "u", html, None)], NOTE_PAGES)
    annotated = extract.annotate_blocks(extract.entry_nodes(pages))
    assert [r.description for r in extract.entries(annotated).collect()] == ["one"]
    assert [r.reason for r in extract.quarantine(annotated).collect()] == ["no_class"]


def test_union_keeps_repeated_rows(spark, odd):
    notes = read_table(spark, odd, "release_notes")
    both = union_notes(notes, notes.withColumn("extra", F.lit(1)))
    assert both.count() == 2 * notes.count() and both.columns == notes.columns


def test_chosen_snapshots_pass_the_bitmap(spark):
    rows = spark.range(20000).withColumnRenamed("id", "snapshot_id")
    chosen = rows.where("snapshot_id % 7 = 0")
    found = snapshots.likely_among(rows, chosen)
    assert found.columns == ["snapshot_id"] and chosen.join(found, "snapshot_id", "left_anti").count() == 0
    assert found.count() < 1.01 * chosen.count()


def test_few_pages_of_a_batch_are_held_as_strings():
    pages = 40
    row = {"snapshot_id": 1, "page_id": 1, "product": "a", "url": "u", "fetched_at": dt.datetime(2024, 1, 1),
           "html": f"<!--{'x' * 1_000_000}-->"}
    batch = pa.RecordBatch.from_pylist([row] * pages)
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in extract._walk_batches([batch], extract.DEFAULT_RULES, 20000))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == pages and peak < 20_000_000
