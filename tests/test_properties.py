"""Property tests on small generated note tables, checked against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from notecast.operators import cadence, ordering, quality
from notecast.schemas import NOTES

DAY0 = dt.date(2021, 1, 1)

note_rows = st.lists(
    st.tuples(
        st.integers(0, 40).map(lambda d: DAY0 + dt.timedelta(days=d)),
        st.sampled_from(["Fix", "Feature", "release-fixed", "Release-Fixed", "inner"]),
        st.one_of(st.none(), st.sampled_from(["", " x", "y ", "z"])),
        st.just("https://example.com/p#a"),
        st.sampled_from(["a", "b", "B", "a "]),
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.integers(0, 4)),
    ),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_rank(rows):
    def key(r):
        return (-r[0].toordinal(), r[4], (r[5] is None, r[5] or 0), (r[6] is None, r[6] or 0))
    keys = [key(r) for r in rows]
    return [1 + sum(1 for k in keys if k < mine) for mine in keys]


@SETTINGS
@given(rows=note_rows)
def test_rank_and_order_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, NOTES)
    got = sorted(((tuple(r[:7]), r.rank) for r in ordering.newest_first(df).collect()), key=repr)
    want = sorted(zip([tuple(r) for r in rows], brute_rank(rows)), key=repr)
    assert got == want
    order = {r.release_type: r.position
             for r in ordering.first_appearance_order(df, "release_type").collect()}
    ranked = sorted(zip(brute_rank(rows), [r[1] for r in rows]), key=lambda x: (x[0], x[1]))
    first_seen = []
    for _, t in ranked:
        if t not in first_seen:
            first_seen.append(t)
    assert order == {t: i + 1 for i, t in enumerate(first_seen)}


@SETTINGS
@given(rows=note_rows)
def test_gaps_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, NOTES)
    got = {(r.product, r.date): (r.releases, r.days_until_next_release)
           for r in cadence.release_gaps(df).collect()}
    want = {}
    for product in {r[4] for r in rows}:
        days = sorted({r[0] for r in rows if r[4] == product})
        for i, d in enumerate(days):
            count = sum(1 for r in rows if r[4] == product and r[0] == d)
            gap = (days[i + 1] - d).days if i + 1 < len(days) else None
            want[(product, d)] = (count, gap)
    assert got == want


@SETTINGS
@given(rows=note_rows)
def test_recoding_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, NOTES)
    once = quality.recode_types(df)
    twice = quality.recode_types(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()),
                                                                 key=str)
    assert once.count() == len(rows)
