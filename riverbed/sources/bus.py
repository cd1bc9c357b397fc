"""Message-bus dumps: typed raw load, payload decoding and quarantine.

A bus record is ``key BINARY, offset BIGINT, partition INT, timestamp BIGINT,
topic STRING, value BINARY``; the value of a clickstream record is a UTF-8 JSON
object. Redelivered records share ``(partition, offset)`` and are identical.

A record is a *clickstream event* when its topic is exactly 'clickstream' and
its value parses to a JSON object with non-NULL ``user_id`` and
``event_timestamp``. Parsing uses ``from_json`` with a corrupt-record column,
so truncated or non-object payloads are recognised without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared raw layout of a bus dump, in column order.
RAW_BUS_DDL = ("key BINARY, offset BIGINT, partition INT, timestamp BIGINT, "
               "topic STRING, value BINARY")
RAW_BUS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()), T.StructField("timestamp", T.LongType()),
    T.StructField("topic", T.StringType()), T.StructField("value", T.BinaryType())])

# The clickstream payload, as typed event history columns.
EVENT_DDL = (
    "device STRING, "
    "ecommerce STRUCT<purchase_revenue_in_usd: DOUBLE, total_item_quantity: BIGINT, unique_items: BIGINT>, "
    "event_name STRING, event_previous_timestamp BIGINT, event_timestamp BIGINT, "
    "geo STRUCT<city: STRING, state: STRING>, "
    "items ARRAY<STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, "
    "item_revenue_in_usd: DOUBLE, price_in_usd: DOUBLE, quantity: BIGINT>>, "
    "traffic_source STRING, user_first_touch_timestamp BIGINT, user_id STRING")
_ITEM = T.StructType([
    T.StructField("coupon", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()), T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("price_in_usd", T.DoubleType()), T.StructField("quantity", T.LongType())])
EVENT_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType())])),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()), T.StructField("state", T.StringType())])),
    T.StructField("items", T.ArrayType(_ITEM)),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("user_id", T.StringType())])

CLICKSTREAM_TOPIC = "clickstream"

DECODED_COLUMNS = [
    "partition", "offset", "producer_ts", "user_id", "event_name", "device",
    "traffic_source", "city", "state", "event_timestamp",
    "event_previous_timestamp", "user_first_touch_timestamp", "revenue", "item_count",
]


def payload_text(value: Column | str = "value") -> Column:
    """The value bytes as UTF-8 text, NULL where they are not (a payload may be cut inside a letter)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


def with_payload(df: DataFrame, fields: str, name: str = "payload") -> DataFrame:
    """Add the value parsed to a struct of ``fields`` (in DDL).

    It is NULL unless the value is one JSON object and nothing else; a field of
    another type is NULL and does not spoil the others.
    """
    # In brackets, text after the object makes the whole value invalid. Exploding
    # the result keeps the optimizer from copying the parser into every filter.
    parsed = F.from_json(F.concat(F.lit("["), payload_text("value"), F.lit("]")), f"ARRAY<STRUCT<{fields}>>")
    out = df.select("*", F.explode_outer(F.array(parsed)).alias(name))
    return out.withColumn(name, F.when(F.size(name) == 1, F.col(name)[0]))


def parse_payload(df: DataFrame, fields: str = EVENT_DDL) -> DataFrame:
    """Add ``payload`` (see :func:`with_payload`) and ``is_event`` to bus records.

    ``is_event`` needs ``user_id`` and ``event_timestamp`` among the ``fields``.
    """
    out, p = with_payload(df, fields), F.col("payload")
    is_event = (F.coalesce(F.col("topic") == F.lit(CLICKSTREAM_TOPIC), F.lit(False))
                & F.coalesce(p.getField("user_id").isNotNull() & p.getField("event_timestamp").isNotNull(),
                             F.lit(False)))
    return out.withColumn("is_event", is_event)


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(partition, offset)``; redeliveries are identical copies.

    Because copies are identical, a ``distinct`` over (partition, offset) and
    any other raw columns is the same as keeping one row per record; it runs
    as a hash aggregate reduced map-side, so a burst of redeliveries collapses
    before the shuffle. ``columns`` limits the raw columns kept (and read) to
    those a job needs; by default all six are kept.
    """
    keep = ["partition", "offset"] + [c for c in (columns or RAW_BUS_SCHEMA.fieldNames())
                                      if c not in ("partition", "offset")]
    return df.select(*keep).distinct()


def decoded_columns(payload: str = "payload") -> list[Column]:
    """Decoded event columns from a parsed payload (see DECODED_COLUMNS)."""
    p = F.col(payload)
    items = p.getField("items")
    return [
        F.col("partition"), F.col("offset"),
        F.timestamp_millis(F.col("timestamp")).alias("producer_ts"),
        p.getField("user_id").alias("user_id"),
        p.getField("event_name").alias("event_name"),
        p.getField("device").alias("device"),
        p.getField("traffic_source").alias("traffic_source"),
        p.getField("geo").getField("city").alias("city"),
        p.getField("geo").getField("state").alias("state"),
        p.getField("event_timestamp").alias("event_timestamp"),
        p.getField("event_previous_timestamp").alias("event_previous_timestamp"),
        p.getField("user_first_touch_timestamp").alias("user_first_touch_timestamp"),
        p.getField("ecommerce").getField("purchase_revenue_in_usd").alias("revenue"),
        F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int").alias("item_count"),
    ]


def decode_events(records: DataFrame) -> DataFrame:
    """Clickstream events of bus records, one decoded row per input row."""
    return parse_payload(records).filter("is_event").select(*decoded_columns())


# Raw columns needed to decode payloads: the topic and the payload bytes.
PAYLOAD_COLUMNS = ["topic", "value"]


def payload_events(records: DataFrame, extra_fields: dict[str, str] | None = None) -> DataFrame:
    """Clickstream payloads as event-history columns, plus any extra payload fields.

    ``extra_fields`` maps payload field names to SQL types, e.g. ``{"app_version": "STRING"}``.
    """
    extra = extra_fields or {}
    ddl = ", ".join([EVENT_DDL, *(f"{k} {v}" for k, v in extra.items())])
    parsed = parse_payload(records, ddl).filter("is_event")
    names = EVENT_SCHEMA.fieldNames() + list(extra)
    return parsed.select(*[F.col("payload").getField(n).alias(n) for n in names])


# Strings of a JSON text are skipped, and each number between them is captured.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def exact_json(text: Column) -> Column:
    """JSON text whose numbers are written as strings, so that no parser rewrites them; NULL if it isn't valid."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1      # nothing follows the value
    return F.when(alone & F.try_parse_json(text).isNotNull(), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'))


def json_paths(text: Column, **paths: str) -> Column:
    """A struct with the text at each JSON path, NULL when the text is not valid JSON or has no such value.

    Strings come back unquoted and numbers exactly as written (``10.50``, ``1e3``). An object or
    array comes back as JSON whose numbers are strings.
    """
    # A lambda computes the text once for all paths.
    return F.transform(F.array(exact_json(text)), lambda json: F.struct(
        *(F.get_json_object(json, path).alias(name) for name, path in paths.items())))[0]
