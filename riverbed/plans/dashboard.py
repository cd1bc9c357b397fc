"""Dashboard figures over the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import load_table


def price_by_priority(orders: DataFrame) -> DataFrame:
    """Total order price per order date and priority (NULLs form their own groups)."""
    return (orders.groupBy(F.to_date("o_orderdate").alias("order_date"), "o_orderpriority")
            .agg(F.sum("o_totalprice").alias("total_price")))


def order_price_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order price per order date and priority, for a dashboard chart."""
    return price_by_priority(load_table(spark, data_dir, "orders"))


PRICE_BY_PRIORITY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS order_date, o_orderpriority, sum(o_totalprice) AS total_price
FROM orders GROUP BY ALL
"""
