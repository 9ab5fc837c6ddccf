"""Physical-plan checks: pushdown, top-k, and no Python evaluation in reports."""

from __future__ import annotations

import pytest

from clicklake.jobs import layers, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.top_purchased_products,
        reports.running_spend,
        reports.event_profile,
        reports.category_conversion,
        reports.join_events_users,
        layers.purchase_funnel,
        layers.daily_revenue_trend,
    ],
    ids=lambda f: f.__name__,
)
def test_reports_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_top_k_is_one_step_and_pushes_filters(spark, sf001):
    text = plan(reports.top_purchased_products(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in text
    assert "ReadSchema: struct<event_type:string,product_id:bigint,category_code:string,price:decimal(12,2)>" in text


def test_dedup_combines_before_the_shuffle(spark, sf001):
    text = plan(reports.dedup_events_user_time(spark, sf001))
    exchange = text.index("Exchange")
    assert "Aggregate" in text[exchange:], "a partial aggregate should sit below the exchange"
