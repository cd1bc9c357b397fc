"""Each library job against its result SQL, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from riverbed.plans import (
     orders,
    reconcile, visits,
)


def test_top_orders_are_in_rank_order(spark, sf001):
    rows = orders.top_revenue_orders(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    revenue = [r["purchase_revenue_in_usd"] for r in rows]
    assert revenue == sorted(revenue, reverse=True)
