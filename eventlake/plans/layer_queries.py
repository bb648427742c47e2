"""Layer inspection and per-batch Silver jobs: scans, profile, preview, item events and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import summary
from eventlake.schemas import BRONZE_SCHEMA, GOLD_FILE_SCHEMA, SILVER_SCHEMA, schema_text
from eventlake.sources.layers import preview, profile
from eventlake.sources.tables import read_table

# Preview size and a stable order for it.
PREVIEW_ROWS = 20
PREVIEW_ORDER = ["ingest_batch", "event_id"]


def layer_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Silver as a batch table under its fixed schema."""
    return read_table(spark, tables, "silver_order_events")


def layer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and schema of Bronze, Silver and Gold."""
    parts = [
        profile(read_table(spark, tables, "bronze_order_events"), "bronze"),
        profile(read_table(spark, tables, "silver_order_events"), "silver"),
        profile(read_table(spark, tables, "gold_order_deltas"), "gold"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty Silver rows, the first by batch and event id."""
    return preview(read_table(spark, tables, "silver_order_events"), PREVIEW_ROWS, PREVIEW_ORDER)


def item_events(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of item events only."""
    return summary.item_events(read_table(spark, tables, "silver_order_events"))


def tag_batch_id(spark: SparkSession, tables: str, batch_id: int = 7) -> DataFrame:
    """Silver rows tagged with a micro-batch id (7 here) as BIGINT."""
    return summary.tag_batch_id(read_table(spark, tables, "silver_order_events"), batch_id)


def order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Silver taken as one batch, summarised per order: customer, units and amount."""
    return summary.order_summary(read_table(spark, tables, "silver_order_events"))


# Reference SQL (DuckDB).

LAYER_SCAN_SQL = "SELECT * FROM silver_order_events"
ITEM_EVENTS_SQL = "SELECT * FROM silver_order_events WHERE event_type = 'order_item_added'"
TAG_BATCH_ID_SQL = "SELECT *, CAST(7 AS BIGINT) AS batch_id FROM silver_order_events"
ORDER_SUMMARY_SQL = """
SELECT order_id, min(customer_id) AS customer_id,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(sum(line_amount) AS DECIMAL(22,2)) AS total_amount
FROM silver_order_events WHERE event_type = 'order_item_added' GROUP BY order_id
"""
LAYER_PROFILE_SQL = f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS n_rows, '{schema_text(BRONZE_SCHEMA)}' AS schema_text
FROM bronze_order_events
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), '{schema_text(SILVER_SCHEMA)}' FROM silver_order_events
UNION ALL
SELECT 'gold', CAST(count(*) AS BIGINT), '{schema_text(GOLD_FILE_SCHEMA)}' FROM gold_order_deltas
"""
