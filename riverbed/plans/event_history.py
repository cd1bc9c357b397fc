"""Event history table: atomic replace, time travel, merges, schema rules and constraints.

The history is a :class:`VersionedTable`; every change is one atomic commit,
earlier versions stay readable, and appends write only the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.changes import MergeSpec, WhenNotMatched, merge_into
from riverbed.operators.quality import Constraint, constraint_violations
from riverbed.operators.schema import SchemaMismatch, conform
from riverbed.operators.tables import VersionedTable
from riverbed.session import load_table, new_work_dir
from riverbed.sources import bus

# Events before 2023-07-01 00:00 UTC, in epoch microseconds.
JULY_2023_MICROS = 1688169600000000

# Constraints on event rows.
EVENT_CONSTRAINTS = [
    Constraint("user_id_not_null", "user_id IS NOT NULL"),
    Constraint("valid_timestamp", "event_timestamp > 1577836800000000"),
    Constraint("previous_before_event",
               "event_previous_timestamp IS NULL OR event_previous_timestamp <= event_timestamp"),
]


def history_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, new_work_dir(spark, label))


def clickstream_source(spark: SparkSession, data_dir: str,
                       extra_fields: dict[str, str] | None = None) -> DataFrame:
    """Clickstream events of the bus dump, one per distinct record, as history columns."""
    records = bus.distinct_records(load_table(spark, data_dir, "bus_records"), bus.PAYLOAD_COLUMNS)
    return bus.payload_events(records, extra_fields)


def replace_history(table: VersionedTable, rows: DataFrame | str) -> int:
    """Replace all rows atomically; the previous version stays readable.

    ``rows`` may be a DataFrame (written as a new folder) or the path of
    existing Parquet files holding the full history, which then become the new
    version without being copied.
    """
    if isinstance(rows, str):
        return table.adopt(rows, "REPLACE").version
    return table.publish(rows, "REPLACE").version


def merge_new_email_events(table: VersionedTable, source: DataFrame):
    """Insert-only merge of e-mail-sourced events not yet in the history.

    Matches on (user_id, event_timestamp); NULL keys never match. Only the
    inserted rows are written.
    """
    spec = MergeSpec(on=["user_id", "event_timestamp"],
                     not_matched=[WhenNotMatched(condition="s.traffic_source = 'email'")])
    return merge_into(table, source, spec)


def append_conformed(table: VersionedTable, incoming: DataFrame, evolve: bool = False):
    """Append rows matched to the table by column name and cast to its types.

    Columns the table lacks are refused unless ``evolve`` is set, in which
    case the schema is widened and older rows read back NULL for them.
    """
    schema = table.schema()
    rows = conform(incoming, schema, evolve=evolve)
    widened = rows.schema if evolve else None
    return table.append(rows, "WRITE", schema=widened)


def publish_checked(table: VersionedTable, rows: DataFrame,
                    constraints: list[Constraint]) -> tuple[DataFrame, bool]:
    """Report violations per constraint; publish under the constraints only if there are none.

    Returns the report (one row per constraint) and whether the rows were
    published. Later writes to the table are checked against the same
    constraints inside the write itself.
    """
    report = constraint_violations(rows, constraints).collect()
    spark = rows.sparkSession
    report_df = spark.createDataFrame(report, "constraint_name string, violations bigint")
    if any(r["violations"] for r in report):
        return report_df, False
    for c in constraints:
        table.add_constraint(c)
    table.publish(rows, "CREATE")
    return report_df, True


# -- registered jobs -------------------------------------------------------------------

def events_history_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an event table holding the events before July 2023 with the whole history, atomically."""
    events = load_table(spark, data_dir, "web_events")
    table = history_table(spark, "events_history")
    table.publish(events.filter(F.col("event_timestamp") < JULY_2023_MICROS), "CREATE")
    replace_history(table, f"{data_dir}/web_events.parquet")
    return table.read()


def previous_run_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the version an event table held before its latest replace."""
    events = load_table(spark, data_dir, "web_events")
    table = history_table(spark, "events_history")
    first = table.publish(events.filter(F.col("event_timestamp") < JULY_2023_MICROS), "CREATE")
    replace_history(table, f"{data_dir}/web_events.parquet")
    return table.read(first.version)


def events_merge_new_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert e-mail-sourced clickstream events missing from the history (insert-only merge)."""
    table = history_table(spark, "events_merge")
    table.adopt(f"{data_dir}/web_events.parquet")
    merge_new_email_events(table, clickstream_source(spark, data_dir))
    return table.read()


def event_schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded events with an extra field, widening the schema on request only."""
    table = history_table(spark, "events_evolve")
    table.adopt(f"{data_dir}/web_events.parquet")
    incoming = clickstream_source(spark, data_dir, {"app_version": "STRING"})
    try:
        append_conformed(table, incoming)
        raise AssertionError("a wider schema was accepted without evolution")
    except SchemaMismatch:
        pass
    append_conformed(table, incoming, evolve=True)
    return table.read()


def event_constraints_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations of the event history; publish only when there are none."""
    table = history_table(spark, "events_checked")
    report, _ = publish_checked(table, load_table(spark, data_dir, "web_events"),
                                EVENT_CONSTRAINTS)
    return report


# -- result SQL (DuckDB dialect) ---------------------------------------------------------

ALL_EVENTS_SQL = "SELECT * FROM web_events"

EVENTS_BEFORE_JULY_SQL = f"SELECT * FROM web_events WHERE event_timestamp < {JULY_2023_MICROS}"

EVENT_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'user_id_not_null' AS constraint_name,
       count(*) FILTER (WHERE NOT coalesce(user_id IS NOT NULL, false))::BIGINT AS violations FROM web_events
UNION ALL
SELECT 'valid_timestamp',
       count(*) FILTER (WHERE NOT coalesce(event_timestamp > 1577836800000000, false))::BIGINT FROM web_events
UNION ALL
SELECT 'previous_before_event',
       count(*) FILTER (WHERE NOT coalesce(event_previous_timestamp IS NULL
                                           OR event_previous_timestamp <= event_timestamp, false))::BIGINT
FROM web_events
"""

_CLICK_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT * FROM bus_records),
p AS (SELECT *, decode(value) AS raw FROM r WHERE topic = 'clickstream' AND value IS NOT NULL),
q AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS t FROM p),
e AS (SELECT t FROM q WHERE json_type(t) = 'OBJECT'
      AND (t->>'$.user_id') IS NOT NULL AND (t->>'$.event_timestamp') IS NOT NULL)
SELECT t->>'$.device' AS device,
       {'purchase_revenue_in_usd': (t->>'$.ecommerce.purchase_revenue_in_usd')::DOUBLE,
        'total_item_quantity': (t->>'$.ecommerce.total_item_quantity')::BIGINT,
        'unique_items': (t->>'$.ecommerce.unique_items')::BIGINT} AS ecommerce,
       t->>'$.event_name' AS event_name,
       (t->>'$.event_previous_timestamp')::BIGINT AS event_previous_timestamp,
       (t->>'$.event_timestamp')::BIGINT AS event_timestamp,
       {'city': t->>'$.geo.city', 'state': t->>'$.geo.state'} AS geo,
       CAST(json_extract(t, '$.items') AS STRUCT(coupon VARCHAR, item_id VARCHAR, item_name VARCHAR,
            item_revenue_in_usd DOUBLE, price_in_usd DOUBLE, quantity BIGINT)[]) AS items,
       t->>'$.traffic_source' AS traffic_source,
       (t->>'$.user_first_touch_timestamp')::BIGINT AS user_first_touch_timestamp,
       t->>'$.user_id' AS user_id,
       t->>'$.app_version' AS app_version
FROM e
"""

MERGED_EMAIL_EVENTS_SQL = f"""
WITH s AS ({_CLICK_PAYLOADS_SQL})
SELECT * FROM web_events
UNION ALL
SELECT * EXCLUDE (app_version) FROM s
WHERE s.traffic_source = 'email'
  AND NOT EXISTS (SELECT 1 FROM web_events w
                  WHERE w.user_id = s.user_id AND w.event_timestamp = s.event_timestamp)
"""

EVOLVED_EVENTS_SQL = f"""
SELECT *, NULL::VARCHAR AS app_version FROM web_events
UNION ALL
SELECT * FROM ({_CLICK_PAYLOADS_SQL})
"""
