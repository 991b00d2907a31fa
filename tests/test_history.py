"""Holes in the collected history, the effect of a refresh, fetch times and feature life cycles."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from conftest import canon_rows

from notecast.operators import extract, fetching, history, lifecycle
from notecast.plans import extraction_jobs, notes_jobs
from notecast.sources.tables import read_table

MARCH = dt.date(2024, 3, 1)


def march(day):
    return MARCH + dt.timedelta(days=day - 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holes_equal_days_that_no_fetch_covers(spark, request, which):
    data_dir = request.getfixturevalue(which)
    oldest, covered, stored = {}, defaultdict(set), defaultdict(set)
    for r in extract.entries(extraction_jobs._annotated(spark, data_dir)).select(
            "snapshot_id", "page_id", "date", "fetched_at").collect():
        key = r.snapshot_id, r.page_id, r.fetched_at.date()
        oldest[key] = min(r.date, oldest.get(key, r.date))
    for (_, page_id, fetched), day in oldest.items():
        covered[page_id] |= set(range(day.toordinal() + 1, fetched.toordinal()))
    for r in read_table(spark, data_dir, "release_notes").select("page_id", "date").collect():
        stored[r.page_id].add(r.date.toordinal())
    products = {r.page_id: r.product for r in read_table(spark, data_dir, "page_manifest").collect()}
    expected = []
    for page_id, days in covered.items():
        days = sorted(days)
        for a, b in zip(days, days[1:]):
            if b > a + 1:
                expected.append((page_id, products.get(page_id), dt.date.fromordinal(a + 1), dt.date.fromordinal(b - 1),
                                 b - a - 1, len(stored[page_id] & set(range(a + 1, b)))))
    assert canon_rows(map(tuple, extraction_jobs.history_holes(spark, data_dir).collect())) == canon_rows(expected)


def test_a_hole_lies_between_covered_days(spark):
    shown = [(1, 10, 1, 10), (1, 10, 5, 10), (2, 10, 15, 20), (3, 11, 1, 10), (4, 11, 9, 20), (5, 12, 9, 9)]
    found = spark.createDataFrame(
        [(s, p, march(day), dt.datetime(2024, 3, fetched, 8)) for s, p, day, fetched in shown],
        "snapshot_id long, page_id long, date date, fetched_at timestamp_ntz")
    manifest = spark.createDataFrame([(11, "b")], "page_id long, product string")
    notes = spark.createDataFrame([(10, march(d)) for d in (9, 10, 12, 12, 15, 16)] + [(None, march(12))], "page_id long, date date")
    got = [tuple(r) for r in history.history_holes(found, manifest, notes).collect()]
    assert got == [(10, None, march(10), march(15), 6, 3)]


def test_refresh_impact_counts_copies(spark, odd):
    ddl = "product string, date date, release_type string, description string, hyperlink string"
    before = [("a", march(1), "Fix", None, "u")] * 3 + [("a", march(2), "Fix", "x", "u"), ("gone", march(1), "Fix", "x", "u")]
    after = [("a", march(1), "Fix", None, "u"), ("a", march(1), "fix", None, "u"), ("a", march(3), "Fix", "x", "u"),
             ("new", march(4), "Fix", "x", "u")]
    got = {r[0]: tuple(r)[1:] for r in history.refresh_impact(
        spark.createDataFrame(before, ddl), spark.createDataFrame(after, ddl)).collect()}
    assert got == {"a": (4, 3, 1, 3, 2, 1, 1, march(2), march(3)), "gone": (1, 0, 0, 1, 0, 1, 0, march(1), None),
                   "new": (0, 1, 0, 0, 1, 0, 1, None, march(4))}
    rows = extraction_jobs.refresh_impact(spark, odd).collect()
    assert Counter({r.product: r.stored for r in rows if r.stored}) == Counter(
        r.product for r in read_table(spark, odd, "release_notes").select("product").collect())


def test_budget_of_fetches_is_spent(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ("page_manifest", "note_pages", "release_notes")]
    pages = tables[0].count()
    for budget in (0.01, 1, pages * 0.9, pages, 3 * pages):
        rows = fetching.fetch_schedule(*tables, "2026-12-01", budget).collect()
        assert len(rows) == pages and min(r.every_days for r in rows) >= 1
        assert sum(1 / r.every_days for r in rows) == pytest.approx(min(budget, pages))
        assert min(r.next_fetch for r in rows) >= dt.date(2026, 12, 1)
    with pytest.raises(ValueError):
        fetching.fetch_schedule(*tables, budget=0)


def plain_lifecycle(notes):
    """All statements by one pattern, where every character of a name is checked for a forbidden word."""
    stages = list(lifecycle.STAGES)
    pattern = re.compile(rf"(?i)\bthe ((?:(?!\b(?:the|is)\b)[^.])+) is ({'|'.join(stages)})\b")
    days = defaultdict(list)
    for product, date, text in notes:
        for feature, stage in pattern.findall(re.sub(r"\s+", " ", text or "")):
            days[product, feature].append((date, stages.index(stage.lower())))
    return [(*key, *(min((d for d, s in seen if s == i), default=None) for i in range(4)), stages[max(seen)[1]])
            for key, seen in days.items()]


def test_feature_lifecycle(spark, sf001, odd):
    texts = ["The quota API is deprecated.", "the  quota\nAPI IS Generally  available, the old one is in preview",
             "The A. The B the C is deprecated", "the thing that is new is deprecated", "the is deprecated",
             "Bathe x is deprecated", "the x is deprecatedly", "the café theme is no longer supported!", None, "",
             "the " + "long name " * 3000 + "is in preview"]
    rows = [("p", march(i + 1), text) for i, text in enumerate(texts)] + [("p", march(2), "The quota API is in preview.")] * 2
    made = spark.createDataFrame(rows, "product string, date date, description string")
    got = canon_rows(map(tuple, lifecycle.feature_lifecycle(made).collect()))
    assert got == canon_rows(plain_lifecycle(rows)) and len(got) == 5
    for data_dir in (sf001, odd):
        notes = read_table(spark, data_dir, "release_notes").select("product", "date", "description").collect()
        expected = plain_lifecycle(notes)
        assert canon_rows(map(tuple, notes_jobs.feature_lifecycle(spark, data_dir).collect())) == canon_rows(expected)
