"""Product catalogue jobs: managed and copied lookup tables, stored SQL functions,
literal inserts, and item-level sales reports over web orders.

Web orders are deduplicated on ``order_id`` first (repeated rows of an order
are identical copies); baskets are exploded into one row per order line. The
product lookup is small and is joined by Spark's size-checked broadcast.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.catalog import create_price_tier, create_yelling
from riverbed.operators.catalog import Workspace
from riverbed.operators.changes import MergeSpec, WhenMatched, WhenNotMatched, merge_into
from riverbed.operators.tables import VersionedTable, sync_copy
from riverbed.session import load_table, new_work_dir, sql_quote

log = logging.getLogger(__name__)

# Literal rows appended to the product lookup in one write.
MANUAL_PRODUCTS = [
    ("TST_OAK_S", "Small Oak Test Stool", 19.5),
    ("TST_OAK_L", "Large Oak Test Stool", 29.5),
    ("TST_STL_S", None, None),
]


def distinct_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order id (repeats are identical copies), reduced map-side.

    Selecting the needed columns first and taking ``distinct`` keeps the
    aggregation hash-based and the scan narrow.
    """
    return orders.select(*(columns or orders.columns)).distinct()


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per basket element: order_id plus the item's fields."""
    return orders.select("order_id", F.explode("items").alias("i")).select("order_id", "i.*")


def create_managed_lookup(spark: SparkSession, path: str, table: str,
                          if_not_exists: bool = False) -> DataFrame:
    """``CREATE TABLE t AS SELECT * FROM parquet.`path` ``: a managed copy whose drop removes its files."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{table} USING parquet AS "
              f"SELECT item_id, name, price FROM parquet.`{sql_quote(path)}`")
    return spark.table(table)


def insert_literal_rows(spark: SparkSession, table: str, rows: list[tuple]) -> None:
    """``INSERT INTO t VALUES (...), (...)``: all rows in one write."""
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return repr(v)
    values = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    spark.sql(f"INSERT INTO {table} VALUES {values}")


def distinct_order_lines(orders: DataFrame, fields: list[str]) -> DataFrame:
    """One row per (order_id, basket position) with the given item fields.

    Repeated copies of an order share ids and positions, so deduplicating the
    exploded lines on (order_id, pos) equals deduplicating whole orders, but
    it aggregates flat columns map-side instead of whole baskets, and only the
    item fields used are read from the files.
    """
    # items.<field> reads one nested column each; zip them back into lines.
    zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    lines = orders.select("order_id", F.posexplode(zipped).alias("pos", "i")).select(
        "order_id", "pos", *[F.col(f"i.{f}").alias(f) for f in fields])
    # Copies are identical, so a distinct over flat columns (a hash aggregate,
    # reduced map-side) removes them.
    return lines.distinct()


def item_revenue(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Units, revenue and order count per item, with lookup name and list price."""
    lines = distinct_order_lines(orders, ["item_id", "quantity", "item_revenue_in_usd"]) \
        .filter(F.col("item_id").isNotNull())
    # Per item and order first, so the distinct order count is a plain count.
    per_order = lines.groupBy("item_id", "order_id").agg(
        F.sum("quantity").alias("q"), F.sum("item_revenue_in_usd").alias("r"))
    per_item = per_order.groupBy("item_id").agg(
        F.sum("q").cast("bigint").alias("units"),
        F.sum("r").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))
    names = lookup.select("item_id", F.col("name").alias("lookup_name"),
                          F.col("price").alias("list_price"))
    return per_item.join(names, "item_id", "left").select(
        "item_id", "lookup_name", "list_price", "units", "revenue", "orders")


def unsold(lookup: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lookup item ids that appear in no order basket (EXCEPT DISTINCT)."""
    sold = order_lines(orders).select("item_id")
    return lookup.select("item_id").subtract(sold)


def item_quantities(lines: DataFrame) -> DataFrame:
    """Total quantity per (item_id, item_name)."""
    return lines.groupBy("item_id", "item_name").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def event_item_quantities(events: DataFrame) -> DataFrame:
    """Quantities per item over completed checkouts, repeated rows counted each time."""
    fin = events.filter(F.col("event_name") == "finalize")
    return item_quantities(fin.select(F.explode("items").alias("i")).select("i.*"))


def accumulate_spec() -> MergeSpec:
    """Add quantities on a matching (item_id, item_name); insert only catalogued items."""
    return MergeSpec(
        on=["item_id", "item_name"],
        matched=[WhenMatched("update", None, {"quantity": "t.quantity + s.quantity"})],
        not_matched=[WhenNotMatched(condition="s.catalogued",
                                    values={"item_id": "item_id", "item_name": "item_name",
                                            "quantity": "quantity"})])


def accumulate_item_sales(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create the per-item event quantities table, then merge order quantities into it."""
    table = VersionedTable(spark, new_work_dir(spark, "item_sales"))
    target = event_item_quantities(load_table(spark, data_dir, "web_events"))
    table.publish(target, "CREATE", counts={"num_inserted": F.count(F.lit(1))})
    lines = distinct_order_lines(load_table(spark, data_dir, "web_orders"),
                                 ["item_id", "item_name", "quantity"])
    source = item_quantities(lines)
    catalogued = load_table(spark, data_dir, "product_lookup").select(
        "item_id", F.lit(True).alias("catalogued")).dropDuplicates(["item_id"])
    source = source.join(catalogued, "item_id", "left").select(
        "item_id", "item_name", "quantity", F.coalesce("catalogued", F.lit(False)).alias("catalogued"))
    merge_into(table, source, accumulate_spec())
    return table


# -- registered jobs -------------------------------------------------------------------

def product_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product lookup as a managed table with CREATE TABLE AS SELECT."""
    ws = Workspace(spark, "products")
    return create_managed_lookup(spark, f"{data_dir}/product_lookup.parquet", ws.name("product_lookup"))


def lookup_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep an independent copy of the product lookup; an unchanged rerun commits nothing."""
    copy = VersionedTable(spark, new_work_dir(spark, "lookup_copy"))
    source = load_table(spark, data_dir, "product_lookup")
    sync_copy(source, copy)
    if sync_copy(source, copy) is not None:
        raise RuntimeError("an unchanged source produced a new copy version")
    return copy.read()


def product_name_yell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored function yelling() to every product name."""
    ws = Workspace(spark, "functions")
    fn = create_yelling(spark, ws.name("yelling"))
    load_table(spark, data_dir, "product_lookup").createOrReplaceTempView(f"{ws.database}_products")
    return spark.sql(f"SELECT item_id, name, {fn}(name) AS yelled FROM {ws.database}_products")


def product_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every product with the stored function price_tier()."""
    ws = Workspace(spark, "functions")
    fn = create_price_tier(spark, ws.name("price_tier"))
    load_table(spark, data_dir, "product_lookup").createOrReplaceTempView(f"{ws.database}_products")
    return spark.sql(f"SELECT item_id, price, {fn}(price) AS tier FROM {ws.database}_products")


def product_manual_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three literal product rows to a copy of the lookup in one write."""
    ws = Workspace(spark, "products")
    name = ws.name("product_lookup")
    create_managed_lookup(spark, f"{data_dir}/product_lookup.parquet", name)
    insert_literal_rows(spark, name, MANUAL_PRODUCTS)
    return spark.table(name)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup items that appear in no order basket."""
    return unsold(load_table(spark, data_dir, "product_lookup"), load_table(spark, data_dir, "web_orders"))


def item_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and orders per item, with lookup name and list price."""
    return item_revenue(load_table(spark, data_dir, "web_orders"),
                        load_table(spark, data_dir, "product_lookup"))


def item_sales_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-item order quantities into per-item checkout quantities."""
    return accumulate_item_sales(spark, data_dir).read()


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of the item sales table: its creation and the merge."""
    return accumulate_item_sales(spark, data_dir).history().select(
        "version", "operation", "num_updated", "num_inserted", "num_deleted", "num_output_rows")


# -- result SQL (DuckDB dialect) ---------------------------------------------------------

LOOKUP_SQL = "SELECT item_id, name, price FROM product_lookup"

YELLED_NAMES_SQL = "SELECT item_id, name, upper(name) || '!!!' AS yelled FROM product_lookup"

PRICE_TIERS_SQL = """
SELECT item_id, price,
       CASE WHEN price IS NULL THEN 'unknown' WHEN price >= 200 THEN 'premium'
            WHEN price >= 50 THEN 'standard' ELSE 'budget' END AS tier
FROM product_lookup
"""

LOOKUP_WITH_MANUAL_ROWS_SQL = """
SELECT item_id, name, price FROM product_lookup
UNION ALL SELECT * FROM (VALUES ('TST_OAK_S', 'Small Oak Test Stool', 19.5::DOUBLE),
                               ('TST_OAK_L', 'Large Oak Test Stool', 29.5::DOUBLE),
                               ('TST_STL_S', NULL, NULL)) v(item_id, name, price)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT item_id FROM product_lookup
EXCEPT
SELECT u.i.item_id FROM (SELECT unnest(items) AS i FROM web_orders) u
"""

_DISTINCT_ORDERS_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM web_orders) WHERE rn = 1"

ITEM_REVENUE_SQL = f"""
WITH l AS (SELECT order_id, unnest(items) AS i FROM ({_DISTINCT_ORDERS_SQL})),
a AS (SELECT i.item_id AS item_id, sum(i.quantity)::BIGINT AS units, sum(i.item_revenue_in_usd) AS revenue,
             count(DISTINCT order_id)::BIGINT AS orders
      FROM l WHERE i.item_id IS NOT NULL GROUP BY i.item_id)
SELECT a.item_id, p.name AS lookup_name, p.price AS list_price, a.units, a.revenue, a.orders
FROM a LEFT JOIN product_lookup p ON a.item_id = p.item_id
"""

ACCUMULATED_ITEM_SALES_SQL = f"""
WITH t AS (SELECT i.item_id AS item_id, i.item_name AS item_name, sum(i.quantity)::BIGINT AS quantity
           FROM (SELECT unnest(items) AS i FROM web_events WHERE event_name = 'finalize') GROUP BY ALL),
s AS (SELECT i.item_id AS item_id, i.item_name AS item_name, sum(i.quantity)::BIGINT AS quantity
      FROM (SELECT unnest(items) AS i FROM ({_DISTINCT_ORDERS_SQL})) GROUP BY ALL)
SELECT t.item_id, t.item_name, t.quantity + coalesce(s.quantity, 0) AS quantity
FROM t LEFT JOIN s ON t.item_id = s.item_id AND t.item_name = s.item_name
UNION ALL
SELECT s.item_id, s.item_name, s.quantity FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.item_id = s.item_id AND t.item_name = s.item_name)
  AND s.item_id IN (SELECT item_id FROM product_lookup)
"""

MERGE_AUDIT_SQL = f"""
WITH t AS (SELECT i.item_id AS item_id, i.item_name AS item_name, sum(i.quantity)::BIGINT AS quantity
           FROM (SELECT unnest(items) AS i FROM web_events WHERE event_name = 'finalize') GROUP BY ALL),
s AS (SELECT i.item_id AS item_id, i.item_name AS item_name, sum(i.quantity)::BIGINT AS quantity
      FROM (SELECT unnest(items) AS i FROM ({_DISTINCT_ORDERS_SQL})) GROUP BY ALL),
m AS (SELECT count(*)::BIGINT AS n FROM t JOIN s ON t.item_id = s.item_id AND t.item_name = s.item_name),
ins AS (SELECT count(*)::BIGINT AS n FROM s
        WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.item_id = s.item_id AND t.item_name = s.item_name)
          AND s.item_id IN (SELECT item_id FROM product_lookup))
SELECT 0::BIGINT AS version, 'CREATE' AS operation, 0::BIGINT AS num_updated,
       (SELECT count(*) FROM t)::BIGINT AS num_inserted, 0::BIGINT AS num_deleted,
       (SELECT count(*) FROM t)::BIGINT AS num_output_rows
UNION ALL
SELECT 1, 'MERGE', m.n, ins.n, 0, m.n + ins.n FROM m, ins
"""
