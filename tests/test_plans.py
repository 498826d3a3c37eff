"""Physical plans: filters reach the scan, no Python runs per row, no needless shuffles."""

from __future__ import annotations

from cakeledger.operators.flatten import flatten_orders
from cakeledger.plans import reports
from cakeledger.plans.common import DEFAULT_AS_OF, active_versions, order_pages, orders
from cakeledger.operators import reports as report_ops


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_upcoming_filter_is_pushed_to_the_scan(spark, sf_tiny):
    df = report_ops.future_orders(orders(spark, sf_tiny), active_versions(spark, sf_tiny), DEFAULT_AS_OF)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(pickup_date), GreaterThan(pickup_date" in text
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in text


def test_flattening_needs_no_shuffle_and_no_python(spark, sf_tiny):
    text = plan(flatten_orders(order_pages(spark, sf_tiny)))
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_prune_columns(spark, sf_tiny):
    text = plan(reports.request_rollup(spark, sf_tiny))
    assert "ReadSchema: struct<order_id:bigint,updated_at:timestamp>" in text
