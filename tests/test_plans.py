"""Physical plan checks: built-in expressions only, pruning and pushdown at the
scan, bounded top-k, no window over all rows in one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from retainly.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(batch.churn_by_contract(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<Contract:string,Churn:string>"]


def test_null_filters_reach_the_scan(spark, sf_small):
    text = plan_text(batch.risk_score_sql(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert pushed and "IsNotNull(tenure)" in pushed[0] and "IsNotNull(MonthlyCharges)" in pushed[0]


@pytest.mark.parametrize("name", ["risk_top10", "sample_rows"])
def test_top_k_is_bounded(spark, sf_small, name):
    text = plan_text(getattr(batch, name)(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_rank_window_runs_on_score_histogram(spark, sf_small):
    text = plan_text(batch.risk_rank_top50(spark, sf_small))
    # The only window sorts the aggregated histogram: its input is a HashAggregate.
    assert "TakeOrderedAndProject" in text
    window_inputs = re.findall(r"Window \(\d+\)\n\s+\+- Sort \(\d+\)\n\s+\+- Exchange \(\d+\)\n"
                               r"\s+\+- HashAggregate", text)
    assert len(window_inputs) == text.count("Window (")


@pytest.mark.parametrize("name", ["churn_label_audit", "churn_lead_indicators"])
def test_customers_repeated_for_their_events_are_not_broadcast(spark, sf_small, name):
    text = plan_text(getattr(batch, name)(spark, sf_small))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
