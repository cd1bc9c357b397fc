"""What shoppers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import load_table


def bought_together(orders: DataFrame) -> DataFrame:
    """For each two items that an order holds: orders with both, their share among the first one's, and the lift.

    Pairs are made within a basket and counted before they are shuffled, so the work follows the
    sizes of baskets and not how often an item sells.
    """
    held = F.array_compact(F.array_distinct(F.transform("items", lambda item: item["item_id"])))
    baskets = orders.groupBy("order_id").agg(F.first(held).alias("held")).where(F.size("held") > 0)
    sold = baskets.select(F.explode("held").alias("item_id")).groupBy("item_id").agg(F.count("*").alias("orders"))
    pairs = (baskets.select("held", F.explode("held").alias("item_id"))
             .select("item_id", F.explode("held").alias("other_item_id")).where("item_id <> other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("orders_together")))
    other = sold.select(F.col("item_id").alias("other_item_id"), F.col("orders").alias("other_orders"))
    share, all_orders = F.col("orders_together") / F.col("orders"), baskets.agg(F.count("*")).scalar()
    return (pairs.join(sold, "item_id").join(other, "other_item_id")
            .select("item_id", "other_item_id", "orders_together", share.alias("share"),
                    (share * all_orders / F.col("other_orders")).alias("lift")))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each other item is bought with an item, for 'often bought together' hints."""
    return bought_together(load_table(spark, data_dir, "web_orders"))


# -- result SQL (DuckDB dialect) describing the result above ---------------------

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, item.item_id AS item_id FROM (SELECT order_id, unnest(items) AS item FROM web_orders)
           WHERE item.item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS orders FROM i GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS orders_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT p.*, orders_together / n.orders AS share,
       orders_together / n.orders / (m.orders / (SELECT count(DISTINCT order_id) FROM i)) AS lift
FROM p JOIN n USING (item_id) JOIN n m ON m.item_id = p.other_item_id
"""
