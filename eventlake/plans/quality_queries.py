"""Quality jobs over the Bronze table: rule flags, the valid/invalid split, quarantine and reports.

Each job takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import dedup, quality
from eventlake.sources.tables import read_table

BRONZE = "bronze_order_events"


def _bronze(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, BRONZE)


def _flagged(spark: SparkSession, tables: str, index: int) -> DataFrame:
    return quality.with_rule_flag(_bronze(spark, tables), quality.default_rules()[index])


def rule_required_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows plus ``required_ok``: event, order and customer ids and event time present."""
    return _flagged(spark, tables, 0)


def rule_event_type_allowed(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows plus ``type_ok``: the event type is one of the five, exactly."""
    return _flagged(spark, tables, 1)


def rule_item_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows plus ``item_ok``: item events carry a product and a positive quantity and price."""
    return _flagged(spark, tables, 2)


def valid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows that pass every rule."""
    return quality.valid_events(_bronze(spark, tables))


def invalid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows that fail a rule, including those a NULL would make unknown."""
    return quality.invalid_events(_bronze(spark, tables))


def quarantine_with_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid Bronze rows with the names of every rule each one fails."""
    return quality.quarantine_with_reasons(_bronze(spark, tables))


def quality_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per Bronze ingest batch: rows, valid, invalid and failures per rule."""
    return quality.quality_report(_bronze(spark, tables))


def dedup_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid Bronze rows, one per event id and batch; rows without an id all kept."""
    return dedup.dedup_keep_null_keys(quality.invalid_events(_bronze(spark, tables)))


# Reference SQL (DuckDB, tables as views) for the jobs above whose result is fully determined.

_REQUIRED = "(event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL)"
_TYPE = (
    "coalesce(event_type IN ('order_created', 'order_item_added', 'payment_completed', "
    "'order_shipped', 'order_delivered'), false)"
)
_ITEM = (
    "(CASE WHEN event_type IS NOT DISTINCT FROM 'order_item_added' THEN product_id IS NOT NULL "
    "AND coalesce(quantity > 0, false) AND coalesce(unit_price > 0, false) ELSE true END)"
)
_VALID = f"({_REQUIRED} AND {_TYPE} AND {_ITEM})"

RULE_REQUIRED_FIELDS_SQL = f"SELECT *, {_REQUIRED} AS required_ok FROM bronze_order_events"
RULE_EVENT_TYPE_ALLOWED_SQL = f"SELECT *, {_TYPE} AS type_ok FROM bronze_order_events"
RULE_ITEM_FIELDS_SQL = f"SELECT *, {_ITEM} AS item_ok FROM bronze_order_events"
VALID_EVENTS_SQL = f"SELECT * FROM bronze_order_events WHERE {_VALID}"
INVALID_EVENTS_SQL = f"SELECT * FROM bronze_order_events WHERE NOT {_VALID}"
QUARANTINE_WITH_REASONS_SQL = f"""
SELECT *, list_filter([
    CASE WHEN NOT {_REQUIRED} THEN 'required_fields' END,
    CASE WHEN NOT {_TYPE} THEN 'event_type_allowed' END,
    CASE WHEN NOT {_ITEM} THEN 'item_fields' END], lambda x: x IS NOT NULL) AS failed_rules
FROM bronze_order_events WHERE NOT {_VALID}
"""
QUALITY_RULE_REPORT_SQL = f"""
SELECT ingest_batch,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {_VALID})::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT {_VALID})::BIGINT AS n_invalid,
       count(*) FILTER (WHERE NOT {_REQUIRED})::BIGINT AS n_required_failed,
       count(*) FILTER (WHERE NOT {_TYPE})::BIGINT AS n_type_failed,
       count(*) FILTER (WHERE NOT {_ITEM})::BIGINT AS n_item_failed
FROM bronze_order_events GROUP BY ingest_batch
"""

DEDUP_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ingest_batch, event_id
        ORDER BY event_type ASC NULLS LAST, order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
                 product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                 event_timestamp ASC NULLS LAST) AS rn
    FROM ({INVALID_EVENTS_SQL}) WHERE event_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM ({INVALID_EVENTS_SQL}) WHERE event_id IS NULL
"""
