"""Report jobs on a few hand-written rows whose results can be read off."""

import datetime as dt

import pytest

from notecast import schemas
from notecast.operators import cadence, quality
from notecast.plans import forecast_jobs

DAY = dt.date(2024, 5, 1)


def on(day):
    return DAY + dt.timedelta(days=day)


def at(day, hour=0):
    return dt.datetime.combine(on(day), dt.time(hour))


@pytest.fixture(scope="module")
def tables(spark):
    """Notes, forecasts and a catalog made up for these tests."""
    notes = [
        (on(0), "Fix", "a", "u#1", "alpha", 1, 0), (on(0), "Fix", "a", "u#1", "alpha", 1, 0),
        (on(0), "fix", None, "u#1", "alpha", 1, 1), (on(2), "Issue", " ​ ", "u#2", "alpha", 1, 2),
        (on(9), "Feature", "", "u#3", "alpha", None, None), (on(3), "release-fixed", "b", "v#1", "Alpha", 2, 0)]
    forecasts = [
        ("alpha", at(0), "forecast", 3.0, 1.0, 5.0, 1.0, 0.8), ("alpha", at(2, 12), "forecast", 5.0, None, 9.0, 1.0, 0.8),
        ("alpha", at(9), "forecast", 4.0, 0.0, 9.0, 1.0, 0.8), ("alpha", at(2), "history", 7.0, None, None, None, None),
        ("Alpha", at(3), "forecast", 1.5, 1.0, 2.0, 1.0, 0.8)]
    catalog = [("alpha", " Alpha  One", None), ("unused", "U", "#ABC")]
    return (spark.createDataFrame(notes, schemas.NOTES), spark.createDataFrame(forecasts, schemas.MODEL_FORECASTS),
            spark.createDataFrame(catalog, schemas.PRODUCT_CATALOG))


def by_product(df):
    return {r["product"]: tuple(r)[1:] for r in df.collect()}


def test_defects_of_notes(tables):
    notes, _, catalog = tables
    assert by_product(quality.quality_report(notes, catalog, on(3))) == {
        "alpha": (5, 1, 1, 2, 1, 1, 1, True), "Alpha": (1, 0, 0, 0, 1, 0, 0, False)}


def test_cadence_of_products(tables):
    assert by_product(cadence.cadence_summary(tables[0])) == {
        "alpha": (5, 3, on(0), on(9), 4.5, 2, 7, 4.5), "Alpha": (1, 1, on(3), on(3), None, None, None, None)}


def test_chart_holds_notes_and_next_release(spark, tables, scratch_dir):
    for table, name in zip(tables, ("release_notes", "model_forecasts", "product_catalog")):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = forecast_jobs.forecast_chart_dataset(spark, scratch_dir, on(0), help_link="h", root=f"{scratch_dir}/out").collect()
    shown = sorted((r.kind, r["at"], r.at_lower, r.at_upper, r.release, r.tip, r.url, r.date_pretty) for r in rows
                   if r.kind == "forecast" or r.release in ("Fix", "Issue"))
    fix = ("history", at(0), None, None, "Fix", "a", "u#1", "05/01/2024")
    assert shown == [
        ("forecast", at(7, 12), None, at(11, 12), "Forecasted Release Note", "Forecasted Timerange for Next Release Note",
         "h", "05/08/2024"),
        fix, fix, ("history", at(2), None, None, "Issue", " ​ ", "u#2", "05/03/2024")]
    assert len(rows) == 6 and {(r["product"], r.productname, r.colors) for r in rows} == {("alpha", " Alpha  One", None)}
