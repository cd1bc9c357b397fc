"""Physical plans: no Python evaluation, no Cartesian products, pushed filters and pruned reads."""

from __future__ import annotations

import pytest

from riverbed.operators.changes import MergeSpec, WhenMatched, WhenNotMatched, merge
from riverbed.plans import  products, shoppers, visits
from riverbed.session import load_table


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    
    shoppers.shoppers_null_profile,
    shoppers.shopper_key_checks, products.item_revenue_report, products.unsold_products,
    
])
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(bad in plan for bad in FORBIDDEN), plan


def test_merge_plan_has_no_cartesian_product(spark, sf001):
    t = load_table(spark, sf001, "shoppers")
    s = load_table(spark, sf001, "shopper_updates").dropDuplicates(["user_id"])
    out = merge(t, s, MergeSpec(on=["user_id"], matched=[WhenMatched("update", None, "*")],
                                not_matched=[WhenNotMatched(None, "*")]))
    plan = _plan(out)
    assert not any(bad in plan for bad in FORBIDDEN)


def test_margins_read_events_once_and_only_the_needed_item_fields(spark, sf001):
    margins = visits.order_margin_by_source(spark, sf001)
    margins.collect()
    final = margins._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReadSchema: struct<event_timestamp:bigint,traffic_source:string,user_id:string>") == 1
    assert "quantity:bigint" in final and "item_name" not in final
