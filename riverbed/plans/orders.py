"""Web orders: top-k report, views, appends, generated columns and partition overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbed.functions.scalars import utc_date_from_micros
from riverbed.operators.catalog import Workspace, create_table, insert
from riverbed.operators.joins import spread_for_partitioned_write
from riverbed.operators.quality import Constraint
from riverbed.operators.schema import with_generated
from riverbed.operators.tables import VersionedTable
from riverbed.plans.products import distinct_orders
from riverbed.session import load_table, new_work_dir, sql_quote

ORDER_DDL = (
    "order_id BIGINT, email STRING, transaction_timestamp BIGINT, total_item_quantity INT, "
    "purchase_revenue_in_usd DOUBLE, unique_items INT, "
    "items ARRAY<STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, "
    "item_revenue_in_usd: DOUBLE, price_in_usd: DOUBLE, quantity: BIGINT>>")

# The order date is generated from the microsecond transaction time, in UTC.
ORDER_DATE_EXPR = "date_from_unix_date(CAST(floor(transaction_timestamp / 86400000000) AS INT))"
ORDER_DATE_CONSTRAINT = Constraint("valid_date", "date > DATE'2020-01-01'")

HIGH_VALUE_FILTER = "purchase_revenue_in_usd > 500 AND total_item_quantity >= 3"


def top_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct orders with the highest revenue (NULL last, then order id).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task ever holds more than ``n`` rows per partition.
    """
    cols = ["order_id", "email", "purchase_revenue_in_usd", "total_item_quantity"]
    top = (distinct_orders(orders, cols)
           .orderBy(F.col("purchase_revenue_in_usd").desc_nulls_last(), F.col("order_id").asc())
           .limit(n))
    rank = F.row_number().over(Window.orderBy(
        F.col("purchase_revenue_in_usd").desc_nulls_last(), F.col("order_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "order_id", "email",
                      "purchase_revenue_in_usd", "total_item_quantity")


def create_high_value_views(spark: SparkSession, orders_path: str, database: str, base: str) -> dict:
    """Persistent, session-only and application-wide views of high-value orders.

    Each is a stored query over the order files, evaluated anew on every read.
    """
    body = f"SELECT * FROM parquet.`{sql_quote(orders_path)}` WHERE {HIGH_VALUE_FILTER}"
    persistent = f"{database}.{base}"
    spark.sql(f"CREATE OR REPLACE VIEW {persistent} AS {body}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {base}_session AS {body}")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {base}_app AS {body}")
    return {"persistent": persistent, "temporary": f"{base}_session",
            "global": f"global_temp.{base}_app"}


def generated_orders_table(spark: SparkSession, root: str) -> VersionedTable:
    """A versioned orders table whose writes get a generated date and a date constraint."""
    table = VersionedTable(spark, root)
    table.add_constraint(ORDER_DATE_CONSTRAINT)
    return table


def write_generated(table: VersionedTable, orders: DataFrame, append: bool = False):
    """Write orders with the generated ``date``; a supplied differing date aborts the write."""
    rows = with_generated(orders, {"date": ORDER_DATE_EXPR})
    cols = orders.columns if "date" in orders.columns else orders.columns + ["date"]
    rows = rows.select(*cols)
    return table.append(rows) if append else table.publish(rows, "CREATE")


def overwrite_partitions(batch: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``batch``; all others keep their rows.

    Uses dynamic partition overwrite on the write itself, so the session
    setting is untouched. Laying rows out by the partition column keeps a few
    well-sized files per partition.
    """
    (spread_for_partitioned_write(batch, [partition_col]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


# -- registered jobs -------------------------------------------------------------------

def top_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten distinct web orders with the highest revenue, ranked."""
    return top_orders(load_table(spark, data_dir, "web_orders"))


def high_value_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value orders through persistent, session and application-wide views."""
    ws = Workspace(spark, "order_views")
    views = create_high_value_views(spark, f"{data_dir}/web_orders.parquet", ws.database,
                                    f"{ws.database}_high_value")
    return spark.table(views["persistent"])


def orders_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all web orders to an empty table twice; the rows appear twice."""
    ws = Workspace(spark, "orders_append")
    name = ws.name("web_orders")
    create_table(spark, name, ORDER_DDL)
    orders = load_table(spark, data_dir, "web_orders")
    insert(orders, name)
    insert(orders, name)
    return spark.table(name)


def orders_generated_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders with a generated UTC order date under a date constraint."""
    table = generated_orders_table(spark, new_work_dir(spark, "orders_dated"))
    write_generated(table, load_table(spark, data_dir, "web_orders"))
    return table.read()


def orders_partition_overwrite(spark: SparkSession, data_dir: str,
                               since: str = "2023-07-12") -> DataFrame:
    """Overwrite only the order-date partitions present in a batch of recent orders."""
    path = new_work_dir(spark, "orders_by_date")
    orders = load_table(spark, data_dir, "web_orders").withColumn(
        "order_date", utc_date_from_micros("transaction_timestamp"))
    spread_for_partitioned_write(orders, ["order_date"]).write.partitionBy("order_date").parquet(path)
    batch = orders.filter(F.col("order_date") >= F.lit(since).cast("date")).distinct()
    overwrite_partitions(batch, path, "order_date")
    return spark.read.parquet(path)


# -- result SQL (DuckDB dialect) ---------------------------------------------------------

TOP_REVENUE_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY purchase_revenue_in_usd DESC NULLS LAST, order_id)::INT AS rank,
       order_id, email, purchase_revenue_in_usd, total_item_quantity
FROM (SELECT DISTINCT ON (order_id) * FROM web_orders)
ORDER BY purchase_revenue_in_usd DESC NULLS LAST, order_id LIMIT 10
"""

HIGH_VALUE_ORDERS_SQL = f"SELECT * FROM web_orders WHERE {HIGH_VALUE_FILTER}"

DOUBLED_ORDERS_SQL = "SELECT * FROM web_orders UNION ALL SELECT * FROM web_orders"

DATED_ORDERS_SQL = "SELECT *, CAST(make_timestamp(transaction_timestamp) AS DATE) AS date FROM web_orders"

PARTITION_OVERWRITE_SQL = """
WITH o AS (SELECT *, CAST(make_timestamp(transaction_timestamp) AS DATE) AS order_date FROM web_orders)
SELECT * FROM o WHERE order_date < DATE '2023-07-12'
UNION ALL
SELECT DISTINCT * FROM o WHERE order_date >= DATE '2023-07-12'
"""


def web_orders_external_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders at a chosen path as an external table, then replace its rows with distinct orders.

    ``CREATE TABLE ... LOCATION ... AS`` keeps the data at that path (a drop
    leaves the files); ``INSERT OVERWRITE`` replaces the rows and keeps the
    table's schema. The result is the table read back through a new table
    over the same path after the drop.
    """
    ws = Workspace(spark, "orders_external")
    location = ws.path("web_orders_external")
    name = ws.name("web_orders")
    source = f"parquet.`{sql_quote(data_dir)}/web_orders.parquet`"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{sql_quote(location)}' AS SELECT * FROM {source}")
    spark.sql(f"INSERT OVERWRITE {name} SELECT DISTINCT * FROM {source}")
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{sql_quote(location)}'")
    return spark.table(name)


DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM web_orders"
