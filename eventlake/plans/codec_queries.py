"""Topic and codec jobs: scanning the topic, decoding and encoding payloads, publishing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.codec import encode_event, event_fields, is_corrupt, parse_event
from eventlake.operators.backfill import orders_to_events
from eventlake.operators.payloads import payload_fields
from eventlake.schemas import EVENT_FIELDS
from eventlake.session import new_work_dir
from eventlake.sources.tables import read_table, table_path
from eventlake.sources.topic import DEFAULT_TOPIC, Topic, publish, read_topic

MESSAGES = "order_event_messages"


def message_topic(tables: str) -> Topic:
    """The topic as the tables folder holds it: one Parquet table of Kafka records."""
    return Topic(name=DEFAULT_TOPIC, transport="files", path=table_path(tables, MESSAGES))


def topic_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of the topic from the earliest offset, unchanged."""
    return read_topic(spark, message_topic(tables))


def decode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per message: its topic position and the eight decoded event fields (NULL where bad)."""
    messages = read_topic(spark, message_topic(tables))
    parsed = messages.select("topic", "partition", "offset", parse_event(F.col("value")).alias("e"))
    return parsed.select("topic", "partition", "offset", *event_fields(F.col("e")))


def corrupt_payload_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose payload does not decode cleanly, with the raw bytes kept."""
    messages = read_topic(spark, message_topic(tables))
    parsed = messages.select("*", parse_event(F.col("value")).alias("e"))
    return parsed.filter(is_corrupt(F.col("value"), F.col("e"))).select(
        "topic", "partition", "offset", "timestamp", F.col("value").alias("raw_payload")
    )


def payload_schema_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fields and types that the topic's messages carry, and since when."""
    return payload_fields(read_topic(spark, message_topic(tables)))


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Per Bronze row: its event id and the JSON payload with all eight keys."""
    bronze = read_table(spark, tables, "bronze_order_events")
    return bronze.select("event_id", encode_event(EVENT_FIELDS).alias("value"))


def event_codec_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode Bronze rows, decode them again and count rows whose fields come back equal."""
    bronze = read_table(spark, tables, "bronze_order_events")
    back = bronze.select(*EVENT_FIELDS, parse_event(encode_event(EVENT_FIELDS)).alias("d"))
    equal = F.lit(True)
    for name in EVENT_FIELDS:
        equal = equal & F.col(name).eqNullSafe(F.col("d").getField(name))
    return back.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(equal).alias("n_equal"),
        F.count_if(~equal).alias("n_different"),
    )


def _published(spark: SparkSession, events: DataFrame, name: str) -> DataFrame:
    topic = Topic(name=DEFAULT_TOPIC, transport="files", path=f"{new_work_dir(spark, name)}/topic")
    publish(spark, events, topic)
    return read_topic(spark, topic).select("key", "value", "topic")


def publish_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every Bronze row as an unkeyed JSON message and read the topic back."""
    bronze = read_table(spark, tables, "bronze_order_events").select(*EVENT_FIELDS)
    return _published(spark, bronze, "publish_events")


def backfill_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill events from the order tables, publish them to a topic and read it back."""
    events = orders_to_events(
        read_table(spark, tables, "orders"),
        read_table(spark, tables, "lineitem"),
        read_table(spark, tables, "part"),
    )
    return _published(spark, events, "backfill_to_topic")


# Reference SQL (DuckDB).

_STRING_FIELDS = ("event_id", "event_type", "order_id", "customer_id", "product_id", "event_timestamp")


def _json_field(name: str) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(doc, {path})"
    if name == "quantity":
        value = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, {path})::VARCHAR AS INTEGER) END"
    elif name == "unit_price":
        value = (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(doc, {path})::VARCHAR AS DECIMAL(10,2)) "
            f"WHEN {kind} = 'VARCHAR' THEN TRY_CAST(doc ->> {path} AS DECIMAL(10,2)) END"
        )
    else:
        value = (
            f"CASE WHEN {kind} = 'VARCHAR' THEN doc ->> {path} "
            f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(doc, {path})::VARCHAR END"
        )
    return f"CASE WHEN is_object THEN {value} END AS {name}"


# Messages as JSON documents: NULL, empty or undecodable payloads have no document.
MESSAGE_DOCS_CTE = """
docs AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS doc
    FROM order_event_messages
),
parsed AS (SELECT * REPLACE (CASE WHEN json_valid(doc) THEN doc END AS doc) FROM docs),
valid AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object FROM parsed),
objs AS (SELECT * REPLACE (CASE WHEN is_object THEN doc END AS doc) FROM valid)
"""

DECODED_FIELDS = ",\n       ".join(_json_field(f) for f in EVENT_FIELDS)

DECODE_EVENTS_SQL = f"""WITH {MESSAGE_DOCS_CTE}
SELECT topic, "partition", "offset",
       {DECODED_FIELDS}
FROM objs
"""

_NUMERIC_TEXT_SQL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

CORRUPT_PAYLOAD_CAPTURE_SQL = f"""WITH {MESSAGE_DOCS_CTE},
fields AS (
    SELECT topic, "partition", "offset", "timestamp", value, is_object,
           json_type(doc, '$.quantity') AS quantity_kind,
           json_type(doc, '$.unit_price') AS price_kind,
           doc ->> '$.unit_price' AS price_text,
           {_json_field("quantity")},
           {_json_field("unit_price")}
    FROM objs
)
SELECT topic, "partition", "offset", "timestamp", value AS raw_payload
FROM fields
WHERE NOT is_object
   OR (quantity_kind IS NOT NULL AND quantity_kind <> 'NULL' AND quantity IS NULL)
   OR (price_kind IS NOT NULL AND price_kind <> 'NULL' AND unit_price IS NULL
       AND NOT (price_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (price_kind = 'VARCHAR' AND regexp_full_match(price_text, {_NUMERIC_TEXT_SQL}))))
"""

PAYLOAD_SCHEMA_REPORT_SQL = f"""WITH {MESSAGE_DOCS_CTE},
messages AS (SELECT row_number() OVER () AS id, "timestamp", doc FROM objs WHERE is_object),
found AS (
    SELECT m.id, m."timestamp", e.key AS field, any_value(CASE
        WHEN e.type = 'VARCHAR' THEN 'string'
        WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CASE WHEN regexp_full_match(e.value::VARCHAR, '-?[0-9]+') THEN 'integer' ELSE 'decimal' END
        ELSE lower(e.type) END) AS json_type
    FROM messages m, json_each(m.doc) e GROUP BY ALL
),
expected AS (SELECT unnest({list(EVENT_FIELDS)}) AS field),
missing AS (
    SELECT m.id, m."timestamp", x.field, 'missing' AS json_type
    FROM messages m CROSS JOIN expected x ANTI JOIN found f ON f.id = m.id AND f.field = x.field
)
SELECT field, json_type, count(*) AS n_messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       field IN (SELECT field FROM expected) AS is_expected
FROM (FROM found UNION ALL FROM missing) GROUP BY field, json_type
"""

TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM order_event_messages
"""
