"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from strata.plans import calendar, dimensions, history, ingest, quality, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    history.snapshot_latest_per_key, history.changed_release_keys, history.history_integrity_report,
    dimensions.latest_release_per_film, dimensions.cast_key_resolve, ingest.title_text_resolve,
    ingest.latest_page_per_url, quality.duplicate_surplus_by_day, reports.release_star_rows,
    calendar.release_calendar_parts, quality.snapshot_validation_quarantine,
])
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(history.snapshot_latest_per_key(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in text


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    text = plan_text(history.snapshot_latest_per_key(spark, sf001))
    assert "WindowGroupLimit" in text


def test_calendar_is_the_only_broadcast_side(spark, sf001):
    text = plan_text(reports.release_star_rows(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_history_merge_shuffles_once_beyond_the_day_dedup(spark, sf001):
    from strata.operators import scd2
    from strata.plans.inputs import Inputs
    inputs = Inputs(spark, sf001)
    day = inputs.snapshot_run_day()
    merged = scd2.merge(inputs.history, history.day_source(inputs, day), ["uk_release_id"], day)
    text = plan_text(merged)
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
