"""Visits of shoppers, and the traffic source behind each order.

A few shoppers (scrapers, test accounts) send a large part of all events, so no step puts
a shopper's whole history in order at once. Rows are reduced within one shopper's minute first;
what a minute hands on to the next ones (the visit still open, the latest touch) is one row,
and only those are ordered over a shopper's minutes. Their number doesn't grow with the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import load_table

DAY_MICROS = 86_400_000_000
SLICE_MICROS = 60 * 1_000_000
#: A visit ends when no event follows for this long.
VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def _slice(micros: str, width: int = SLICE_MICROS) -> Column:
    return F.floor(F.col(micros) / width).alias("slice")


def _utc_week(micros: str) -> Column:
    """The Monday of the week of an epoch-microsecond number, in UTC."""
    day = F.floor(F.col(micros) / DAY_MICROS)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))        # day 0 was a Thursday


def _numbered_runs(rows: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Add ``run``: rows of one key in order of ``start`` share it until ``gap`` lies after every earlier end."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col(start) - before >= gap).cast("int"), F.lit(1))
    return rows.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)).drop("opens")


def visits(events: DataFrame, gap: int = VISIT_GAP_MICROS) -> DataFrame:
    """One row per visit: a longest run of a user's events less than ``gap`` microseconds apart."""
    sold = F.col("event_name") == "finalize"
    # A slice is no longer than the gap, so all events in it belong to one visit.
    in_slice = (events.distinct().groupBy("user_id", _slice("event_timestamp", min(SLICE_MICROS, gap)))
                .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
                     F.count("*").alias("events"), F.count_if(sold).alias("purchases"),
                     F.sum(F.when(sold, F.col("ecommerce.purchase_revenue_in_usd"))).alias("revenue")))
    return (_numbered_runs(in_slice, ["user_id"], "first", "last", gap).groupBy("user_id", "run")
            .agg(F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
            .drop("run"))


def last_touches(orders: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct order with the latest event, up to its time, of any account with its e-mail."""
    email = F.lower(F.trim("email")).alias("email")
    orders = orders.select("order_id", email, "transaction_timestamp",
                           F.col("purchase_revenue_in_usd").alias("revenue")).distinct()
    users = accounts.where("user_id IS NOT NULL AND email IS NOT NULL").select("user_id", email).distinct()
    asked = (orders.where("transaction_timestamp IS NOT NULL").join(users, "email")
             .select("user_id", "order_id", F.col("transaction_timestamp").alias("at")))
    touch = F.struct(F.col("event_timestamp").alias("at"), "traffic_source")
    touches = events.join(users.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", F.lit(None).cast("bigint").alias("order_id"), F.col("event_timestamp").alias("at"), touch.alias("touch"))
    rows = touches.unionByName(asked, allowMissingColumns=True).withColumn("slice", _slice("at"))
    # Within the slice: a range up to the order's time takes in all events of that moment.
    so_far = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("touch", F.max("touch").over(so_far))
    # Slices are summed up from the rows as they are dealt out for the window, and only those with orders are looked up.
    carried = (rows.groupBy("user_id", "slice").agg(F.max("touch").alias("touch"), F.count("order_id").alias("orders"))
               .select("user_id", "slice", "orders", F.max("touch").over(earlier).alias("carried"))
               .where("orders > 0").drop("orders"))
    found = (rows.where("order_id IS NOT NULL").join(carried, ["user_id", "slice"], "left")
             .groupBy("order_id").agg(F.max(F.coalesce("touch", "carried")).alias("touch")))
    return orders.join(found, "order_id", "left").select(
        "order_id", "revenue", "touch.traffic_source", F.col("touch.at").alias("touch_timestamp"))


def source_margins(orders: DataFrame, touches: DataFrame, returns: DataFrame) -> DataFrame:
    """Revenue and refunds per week and traffic source, by the week of the order.

    ``touches`` are the orders' sources (see :func:`last_touches`). Goods are refunded at the price paid,
    up to the quantity bought.
    """
    items = F.arrays_zip("items.item_id", "items.quantity", "items.item_revenue_in_usd")      # all that refunds depend on
    once = orders.groupBy("order_id").agg(F.min("transaction_timestamp").alias("at"), F.first(items).alias("items"))
    lines = (once.select("order_id", F.inline("items")).groupBy("order_id", "item_id")
             .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("bought"),
                  F.sum(F.coalesce("item_revenue_in_usd", F.lit(0.0))).alias("paid")))
    back = returns.distinct().where("quantity > 0").groupBy("order_id", "item_id").agg(F.sum("quantity").alias("returned"))
    refunds = (lines.where("bought > 0").join(back, ["order_id", "item_id"]).groupBy("order_id")
               .agg(F.sum(F.col("paid") * F.least("returned", "bought") / F.col("bought")).alias("refund")))
    return (touches.join(once.select("order_id", _utc_week("at").alias("week")), "order_id").join(refunds, "order_id", "left")
            .groupBy("week", "traffic_source")
            .agg(F.sum("revenue").alias("revenue"), F.sum(F.coalesce("refund", F.lit(0.0))).alias("refunds"))
            .withColumn("net_revenue", F.col("revenue") - F.col("refunds")))


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in the event history: how long they lasted and what was bought."""
    return visits(load_table(spark, data_dir, "web_events"))


def order_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic source that last brought each order's shopper to the shop."""
    return last_touches(*(load_table(spark, data_dir, name) for name in ("web_orders", "shoppers", "web_events")))


def order_margin_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each traffic source's orders earned per week, less what was refunded for returned goods."""
    orders = load_table(spark, data_dir, "web_orders")
    return source_margins(orders, order_source_attribution(spark, data_dir), load_table(spark, data_dir, "returns"))


# -- result SQL (DuckDB dialect) describing the results above --------------------

VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM web_events),
g AS (SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS gap FROM e),
v AS (SELECT *, count(*) FILTER (gap IS NULL OR gap >= 1800000000)
             OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM g)
SELECT user_id, make_timestamp(min(event_timestamp)) AS visit_start, make_timestamp(max(event_timestamp)) AS visit_end,
       count(*) AS events, count(*) FILTER (event_name = 'finalize') AS purchases,
       sum(ecommerce.purchase_revenue_in_usd) FILTER (event_name = 'finalize') AS revenue
FROM v GROUP BY user_id, visit
"""

LAST_TOUCHES_SQL = """
WITH o AS (SELECT DISTINCT order_id, lower(trim(email)) AS email, transaction_timestamp AS at,
                  purchase_revenue_in_usd AS revenue FROM web_orders),
u AS (SELECT DISTINCT user_id, lower(trim(email)) AS email FROM shoppers WHERE user_id IS NOT NULL),
t AS (SELECT o.order_id, e.traffic_source, e.event_timestamp,
             row_number() OVER (PARTITION BY o.order_id
                                ORDER BY e.event_timestamp DESC, e.traffic_source DESC NULLS LAST) AS n
      FROM o JOIN u USING (email) JOIN web_events e ON e.user_id = u.user_id AND e.event_timestamp <= o.at)
SELECT o.order_id, o.revenue, t.traffic_source, t.event_timestamp AS touch_timestamp
FROM o LEFT JOIN t ON t.order_id = o.order_id AND t.n = 1
"""

SOURCE_MARGINS_SQL = f"""
WITH a AS ({LAST_TOUCHES_SQL}),
o AS (SELECT DISTINCT order_id, transaction_timestamp, items FROM web_orders),
i AS (SELECT order_id, unnest(items) AS item FROM o),
l AS (SELECT order_id, item.item_id AS item_id, sum(coalesce(item.quantity, 0)) AS bought,
             sum(coalesce(item.item_revenue_in_usd, 0)) AS paid FROM i GROUP BY ALL),
b AS (SELECT order_id, item_id, sum(quantity) AS returned FROM (SELECT DISTINCT * FROM returns) WHERE quantity > 0 GROUP BY ALL),
r AS (SELECT order_id, sum(paid * least(returned, bought) / bought) AS refund
      FROM l JOIN b USING (order_id, item_id) WHERE bought > 0 GROUP BY ALL),
w AS (SELECT date_trunc('week', make_timestamp(o.transaction_timestamp))::DATE AS week, a.traffic_source,
             sum(a.revenue) AS revenue, sum(coalesce(r.refund, 0)) AS refunds
      FROM a JOIN o USING (order_id) LEFT JOIN r USING (order_id) GROUP BY ALL)
SELECT *, revenue - refunds AS net_revenue FROM w
"""
