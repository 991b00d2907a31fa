"""Jobs that look back: past predictions, rhythm changes, archives, links and saved pages."""

import datetime as dt
import os
from notecast.models import replay
from notecast.operators import cadence, extract, links, snapshots
from notecast.plans import extraction_jobs

DAY = dt.date(2024, 1, 1)


def notes_on(spark, days_by_product):
    rows = [(p, DAY + dt.timedelta(days=d)) for p, days in days_by_product.items() for d in days]
    return spark.createDataFrame(rows, "product string, date date")


def test_record_of_a_steady_product(spark):
    rows = replay.prediction_record(replay.past_predictions(notes_on(spark, {"w": [0, 7, 7, 14, 21]}))).collect()
    # The chosen point lies ten days after the last known gap, and a week is added to it.
    assert {(r.model, r.predictions, r.mae, r.bias, r.coverage) for r in rows} == {
        ("naive", 2, 3.0, 3.0, 0.0), ("mean", 2, 3.0, 3.0, 0.0)}


def test_rhythm_change_against_all_pairs(spark):
    gaps = {"faster": [7, 7, 1, 1], "flat": [3, 3, 3], "mixed": [5, 1, 9, 2, 2, 8, 1, 1, 4], "one": [4]}
    days = {p: [sum(g[:i]) for i in range(len(g) + 1)] for p, g in gaps.items()}
    got = {r.product: r for r in cadence.cadence_shifts(notes_on(spark, days)).collect()}
    assert set(got) == {"faster", "flat", "mixed"}
    for p, row in got.items():
        g = gaps[p]
        u = [abs(sum((a > b) - (a < b) for a in g[:c] for b in g[c:])) for c in range(1, len(g))]
        assert row.statistic == max(u)
        if max(u):
            assert row.changed_on == DAY + dt.timedelta(days=days[p][u.index(max(u)) + 1])
    assert (got["faster"].gap_before, got["faster"].gap_after) == (7.0, 1.0)
    assert got["flat"].changed_on is None and got["flat"].p_value == 1.0


PAGES_DDL = "snapshot_id long, page_id long, product string, url string, html string, fetched_at timestamp_ntz"


def page(*days):
    """A made-up changelog page with one entry on each of the given days of March."""
    blocks = "".join(f'<h2 id="m{d}">March {d}, 2024</h2><div class="release-fixed"><p>fix {d}</p></div>' for d in days)
    return f'<section class="releases">{blocks}</section>'


def test_archive_traces_entries_over_fetches(spark):
    at = dt.datetime
    url = " https://example.com/a "
    rows = [(1, 10, "a", url, page(1, 1), at(2024, 4, 1)), (2, 10, "a", url, page(2), at(2024, 4, 2)),
            (3, 10, "a", url, page(1, 3), at(2024, 4, 3)), (3, 10, "a", url, page(1, 3), at(2024, 4, 3)),
            (4, 11, "b", url, page(1), at(2024, 4, 1)), (5, 11, "b", url, page(), at(2024, 4, 2))]
    pages = spark.createDataFrame(rows, PAGES_DDL)
    found = extract.entries(extract.annotate_blocks(extract.entry_nodes(pages)))
    got = {(r.page_id, r.date.day): (r.first_seen.day, r.last_seen.day, r.first_snapshot_id, r.snapshots, r.listed)
           for r in snapshots.entry_archive(found, pages).collect()}
    assert got == {(10, 1): (1, 3, 1, 2, True), (10, 2): (2, 2, 2, 1, False), (10, 3): (3, 3, 3, 1, True),
                   (11, 1): (1, 1, 4, 1, False)}


def test_link_status(spark):
    manifest = spark.createDataFrame(
        [(10, "a", " https://example.com/a\n"), (11, "a", "https://example.com/a"), (12, "b", "https://example.com/b")],
        "page_id long, product string, url string")
    # A made-up page: ids in a script, a comment or a text area are no elements.
    html = ('<p id="x&amp;y"><script>"<p id=s>"</script><!-- <p id=c> --><textarea><p id=t></textarea>'
            '<td id=cell><table><tr id=row></table>')
    pages = spark.createDataFrame(
        [(1, 10, "a", "u", '<p id="old">', dt.datetime(2024, 1, 1)), (2, 10, "a", "u", html, dt.datetime(2024, 1, 2)),
         (3, 11, "a", "u", "<h2 ID=Second>", dt.datetime(2024, 1, 2))], PAGES_DDL)
    expected = {"a#x&y": "ok", "a#Second": "ok", "a#second": "broken", "a#old": "broken", "a#s": "broken",
                "a#c": "broken", "a#t": "broken", "a#cell": "broken", "a#row": "ok", "a": "ok", "a#": "ok",
                "a#b#x": "unlisted", "b#x": "not_fetched", "c#x": "unlisted"}
    notes = spark.createDataFrame([(f"https://example.com/{link}",) for link in [*expected, "a#old"]], "hyperlink string")
    got = {r.hyperlink.removeprefix("https://example.com/"): (r.notes, r.status)
           for r in links.link_status(notes, manifest, pages).collect()}
    assert got == {link: (2 if link == "a#old" else 1, status) for link, status in expected.items()}


def test_saved_pages_are_read_by_a_file_source(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/10")
    with open(f"{scratch_dir}/in/10/0-7.html", "w", encoding="utf-8") as out:
        out.write("x")
    manifest = spark.createDataFrame([(10, "a", "u")], "page_id long, product string, url string")
    got = extraction_jobs.import_saved_pages(spark, f"{scratch_dir}/in", manifest, f"{scratch_dir}/reports")
    assert "FileScan text" in got._jdf.queryExecution().executedPlan().toString()


def test_saved_pages_keep_their_text(spark, scratch_dir):
    odd_text = "\ufeff<p>a\r\nb\rc\n\u00a0\u200b\U0001f600\n"
    texts = {"10/1700000000000001-5": odd_text, "10/1700000000000001-6": odd_text, "10/0-7": "", "99/0-8": "x"}
    for name, text in texts.items():
        os.makedirs(f"{scratch_dir}/in/{name.split('/')[0]}", exist_ok=True)
        with open(f"{scratch_dir}/in/{name}.html", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    manifest = spark.createDataFrame([(10, "a", " u "), (11, "b", "v")], "page_id long, product string, url string")
    got = extraction_jobs.import_saved_pages(spark, f"{scratch_dir}/in", manifest, f"{scratch_dir}/reports")
    assert got.columns == ["snapshot_id", "page_id", "product", "url", "html", "fetched_at"]
    at = dt.datetime(2023, 11, 14, 22, 13, 20, 1)
    assert sorted(map(tuple, got.collect())) == [
        (5, 10, "a", " u ", odd_text, at), (6, 10, "a", " u ", odd_text, at), (7, 10, "a", " u ", "", dt.datetime(1970, 1, 1))]
    assert [r.snapshot_id for r in spark.read.parquet(f"{scratch_dir}/reports/unlisted").collect()] == [8]
    assert [r.page_id for r in spark.read.parquet(f"{scratch_dir}/reports/without_file").collect()] == [11]
