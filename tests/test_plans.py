"""Plan shape: no row-at-a-time Python, and whole-table windows only over small aggregates."""

import contextlib
import io
import os
import re

import pytest

from notecast.plans import extraction_jobs, forecast_jobs, model_jobs, notes_jobs
from notecast.sources.tables import read_table



def latest_entries(spark, data_dir):
    """Entries of each listed page's newest snapshot, as the timeline refresh takes them."""
    manifest, pages = (read_table(spark, data_dir, name) for name in ("page_manifest", "note_pages"))
    return extraction_jobs.latest_page_entries(manifest, pages)[0]


PURE_JOBS = [
    notes_jobs.release_gaps, notes_jobs.regularize_gap_series, notes_jobs.product_cadence_summary,
    notes_jobs.monthly_release_activity, notes_jobs.gap_quantiles_approx,
    notes_jobs.approx_products_per_month, notes_jobs.notes_quality_report,
    notes_jobs.newest_first_notes, notes_jobs.release_type_order, notes_jobs.product_order,
    notes_jobs.timeline_viewport, notes_jobs.timeline_points, notes_jobs.release_streaks,
    forecast_jobs.select_next_forecast, forecast_jobs.forecast_chart_dataset,
    forecast_jobs.chart_categories_with_forecast, forecast_jobs.forecast_viewport,
    extraction_jobs.extract_release_notes, extraction_jobs.new_entries_per_snapshot,
    extraction_jobs.page_fault_report, model_jobs.fit_gap_models,
    model_jobs.naive_gap_forecast, model_jobs.clean_gap_spikes,
]

# Jobs whose plan holds a window with no partition key. Each such window runs
# over aggregates, never over raw rows: one row per distinct release day, or one
# per category of a chart.
WHOLE_TABLE_WINDOWS = {"newest_first_notes", "release_type_order", "product_order",
                       "timeline_viewport", "chart_categories_with_forecast",
                       "forecast_viewport"}


def top_level_groups(arguments: str) -> list[str]:
    depth, groups, current = 0, [], []
    for ch in arguments:
        if ch == "[":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append("".join(current))
                continue
        if depth >= 1:
            current.append(ch)
    return groups


def has_unpartitioned_window(text: str) -> bool:
    """A window node whose argument lists hold functions and sort keys only."""
    for match in re.finditer(r"\) Window\nInput \[[^\n]*\]\nArguments: ([^\n]*)", text):
        rest = top_level_groups(match.group(1))[1:]
        partition = [g for g in rest if " ASC " not in f"{g} " and " DESC " not in f"{g} "]
        if not partition:
            return True
    return False


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_plan_shape(spark, job):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    text = plan_text(job(spark, data_dir))
    assert "BatchEvalPython" not in text
    assert has_unpartitioned_window(text) == (job.__name__ in WHOLE_TABLE_WINDOWS)


HTML_JOBS = [
    extraction_jobs.select_page_nodes, extraction_jobs.extract_release_notes, extraction_jobs.extraction_quarantine,
    extraction_jobs.page_fault_report, extraction_jobs.heading_date_parse, extraction_jobs.new_entries_per_snapshot,
    extraction_jobs.entry_archive, extraction_jobs.timeline_link_check, extraction_jobs.history_holes,
    extraction_jobs.refresh_impact, latest_entries,
]


@pytest.mark.parametrize("job", HTML_JOBS, ids=[j.__name__ for j in HTML_JOBS])
def test_pages_are_parsed_where_they_lie(spark, job):
    """No shuffle carries HTML, even where no table is small enough to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"\) (?:Broadcast)?Exchange\nInput[^\n]*html#", text)


@pytest.mark.parametrize("job, scans", [
    (notes_jobs.newest_first_notes, 2), (notes_jobs.release_type_order, 1), (notes_jobs.product_order, 1),
    (forecast_jobs.chart_categories_with_forecast, 2)], ids=lambda x: getattr(x, "__name__", x))
def test_orders_read_their_tables_once(spark, sf001, job, scans):
    """A rank of every row reads the notes twice: to count them and to attach the ranks."""
    found = job(spark, sf001)
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") <= scans
